"""Append-based, merge-on-read partitioned Parquet tables with a single writer.

A commit writes only its own rows, once, plus a tombstone for each replaced key that hides the key's
earlier rows from readers. Write cost therefore scales with the size of the commit, not the table.
Files are sorted by day and station so that reads can skip irrelevant Parquet pages.
"""

import random
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import filesystem
from skyledger.operators.joins import (
    get_broadcast_byte_limit,
    broadcast_if_small,
    get_broadcast_row_limit,
    join_null_safe,
)
from skyledger.schema import STATION_ID
from skyledger.workspace import materialise

# Number of partitions in a station-bucketed table. It cannot change after the first write.
BUCKETS_SETTING = "spark.skyledger.stationBuckets"
# On every Nth commit, the partitions touched by that commit are compacted if needed.
COMPACT_EVERY = 16
# Extra files a partition may have, beyond what its size warrants, before it counts as fragmented.
SPARE_FILES = 100
_MIN_FILE_BYTES = 4 << 20
# With at most this many partitions, each task may write a file to all of them and skip the shuffle.
_SMALL_PARTITION_COUNT = 8
_FILE_SORT_COLUMNS = ("utc_day", STATION_ID, "observed_at")
_BUCKETS_MARKER = "_buckets-"
# Period columns, finest grain first, mapped to the SQL expression for their sequential index.
_PERIOD_INDEX_EXPRS = {
    "utc_day": "unix_date(utc_day)",
    "month": "year(month) * 12 + month(month)",
}
# A 64-bit word plus its index.
_BYTES_PER_BITMAP_WORD = 12


def _get_bucket_count() -> int:
    return int(SparkSession.active().conf.get(BUCKETS_SETTING, "8"))


def station_bucket() -> Column:
    """Return the hash bucket partition column for tables that are updated per station."""
    return F.expr(f"pmod(hash({STATION_ID}), {_get_bucket_count()}) AS station_bucket")


def _bitmap_position(period: str) -> tuple[Column, Column]:
    """Return the word index and bit mask of a day or month in a bitmap of 64-bit words."""
    index_expr = _PERIOD_INDEX_EXPRS[period]
    return F.expr(f"shiftright({index_expr}, 6)"), F.expr(
        f"shiftleft(1L, ({index_expr}) & 63)"
    )


@dataclass(frozen=True)
class Scope:
    """The keys affected by a commit, with their count and statistics for pruning.

    `values` lists their distinct days, months or buckets, and `ranges` holds their min and max ids.
    """

    keys: DataFrame
    size: int
    values: Mapping[str, list[str]]
    ranges: Mapping[str, list[int]]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], *derived_cols: str) -> "Scope":
        """Materialise the distinct keys of `df`, with the `derived_cols` that they determine."""
        columns = dict.fromkeys([*keys, *derived_cols])
        return cls.of_stored(
            materialise(df.select(*columns).distinct()), keys, *derived_cols
        )

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], *derived_cols: str
    ) -> "Scope":
        """Build a scope from `df`, which must be cheap to re-read and have one row per key."""
        keys_df = df.select(*dict.fromkeys([*keys, *derived_cols]))
        value_cols = [
            name
            for name, dtype in keys_df.dtypes
            if name in derived_cols or dtype == "date"
        ]
        range_cols = [
            name
            for name, dtype in keys_df.dtypes
            if name not in value_cols and dtype == "bigint"
        ]
        stats = keys_df.selectExpr(
            "count(*)",
            *(
                f"CAST(collect_set({name}) AS ARRAY<STRING>) AS {name}"
                for name in value_cols
            ),
            *(f"array(min({name}), max({name})) AS {name}" for name in range_cols),
        ).first()
        return cls(
            keys_df,
            stats[0],
            *({n: stats[n] for n in names} for names in (value_cols, range_cols)),
        )

    def coarser(self, *columns: str) -> "Scope":
        """Roll the scope up to the grain of `columns`. The result's `size` is an upper bound."""
        values, ranges = (
            {name: stats[name] for name in columns if name in stats}
            for stats in (self.values, self.ranges)
        )
        return Scope(self.keys.select(*columns).distinct(), self.size, values, ranges)

    def around(self, df: DataFrame) -> DataFrame:
        """Return a cheap superset of `within`, using predicates that push down to the scan."""
        if not self.size:
            return df.limit(0)
        for name, dtype in df.dtypes:
            if name in self.ranges:
                df = df.filter(F.col(name).between(*self.ranges[name]))
            elif name in self.values and dtype == "date":
                date_literals = ", ".join(f"DATE '{day}'" for day in self.values[name])
                df = df.filter(f"{name} IN ({date_literals})")
        return df

    def within(self, df: DataFrame) -> DataFrame:
        """Semi-join `df` to the keys, shuffling only if neither keys nor bitmap can broadcast."""
        join_keys = [name for name in self.keys.columns if name in df.columns]
        keys_df = self.keys.select(join_keys)
        if self.size <= get_broadcast_row_limit(df.sparkSession):
            return join_null_safe(df, F.broadcast(keys_df), join_keys, "left_semi")
        if {STATION_ID, self._period} <= set(
            join_keys
        ) and self._period_bits is not None:
            word_index, bit_mask = _bitmap_position(self._period)
            is_bit_set = (
                F.try_element_at("_words", word_index).bitwiseAND(bit_mask) != 0
            )
            same_station = F.col(STATION_ID).eqNullSafe(F.col("_station"))
            return df.join(
                F.broadcast(self._period_bits), same_station & is_bit_set, "left_semi"
            )
        if set(join_keys) <= {STATION_ID, "station_bucket"}:
            # There may be far fewer distinct stations than the station-days counted in `size`.
            keys_df = broadcast_if_small(keys_df)
        return join_null_safe(df, keys_df, join_keys, "left_semi")

    @property
    def _period(self) -> str | None:
        """The `_PERIOD_INDEX_EXPRS` column that forms the key together with the station, if any."""
        if not set(self.keys.columns) <= {
            STATION_ID,
            "station_bucket",
            *_PERIOD_INDEX_EXPRS,
        }:
            return None
        return next(
            (name for name in _PERIOD_INDEX_EXPRS if name in self.keys.columns), None
        )

    @cached_property
    def _period_bits(self) -> DataFrame | None:
        """One row per station with a bitmap of its periods, or None if too large to broadcast."""
        spark, (word_index, bit_mask) = self.keys.sparkSession, _bitmap_position(
            self._period
        )
        bitmap_df = materialise(
            self.keys.dropna(subset=self._period)
            .groupBy(F.col(STATION_ID).alias("_station"), word_index.alias("word"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .groupBy("_station")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "_words"
                )
            )
        )
        num_stations, num_words = bitmap_df.selectExpr(
            "count(*)", "coalesce(sum(size(_words)), 0)"
        ).first()
        can_broadcast = num_stations <= get_broadcast_row_limit(
            spark
        ) and num_words * _BYTES_PER_BITMAP_WORD <= get_broadcast_byte_limit(spark)
        return bitmap_df if can_broadcast else None


@dataclass(frozen=True)
class PartitionedTable:
    """A table at `path`, partitioned by the `partition` column and upserted on `keys`.

    A table without keys is append-only. Commits are atomic for readers, and idempotent: any commit
    can safely be retried, even after an interruption.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str = "month"
    keys: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only `partitions` without listing the others. A new table is empty."""
        return self._current(self._scan(partitions)).select(self.columns)

    def read_within(self, scope: Scope) -> DataFrame:
        pruned_df = scope.around(self._scan(scope.values[self.partition]))
        return self._current(pruned_df, scope).select(self.columns)

    def create(self, df: DataFrame) -> None:
        """Write the initial data. Raise `FileExistsError` if the table already has a commit."""
        if self._changes("done"):
            raise FileExistsError(self.path)
        self._append(self._as_stored(df))

    def append_new(
        self, df: DataFrame, dedup_keys: Sequence[str], scope: Scope
    ) -> None:
        """Append the rows of `df` whose `dedup_keys` are not stored yet.

        All rows must be within `scope`, and rows with the same key must have the same partition,
        station and time. The data is shuffled only once.
        """
        self._append_leading(df, dedup_keys, scope, F.rank())

    def append_distinct(
        self, df: DataFrame, dedup_keys: Sequence[str], scope: Scope, *order_by: str
    ) -> None:
        """Like `append_new`, but also deduplicate within `df`.

        The first row per key by `order_by` is appended if it sorts before all stored duplicates.
        """
        self._append_leading(df, dedup_keys, scope, F.row_number(), order_by)

    def _append_leading(
        self,
        df: DataFrame,
        dedup_keys: Sequence[str],
        scope: Scope,
        rank_expr: Column,
        order_by: Sequence[str] = (),
    ) -> None:
        """Sort new and stored rows in file order, and append the new rows ranked first per key."""
        partitions = scope.values[self.partition]
        combined_df = df.select(*self.columns, F.lit(True).alias("_is_new"))
        if self._folders(partitions):
            compare_cols = dict.fromkeys([*self._file_order, *dedup_keys, *order_by])
            stored_df = self.read_within(scope).select(
                *compare_cols, F.lit(False).alias("_is_new")
            )
            combined_df = combined_df.unionByName(stored_df, allowMissingColumns=True)
        # Adding zero normalises -0.0 to 0.0.
        key_exprs = [
            F.col(name) + 0.0 if dtype == "double" else F.col(name)
            for name, dtype in combined_df.dtypes
            if name in dedup_keys and name not in self._file_order
        ]
        window = Window.partitionBy(*self._file_order, *key_exprs).orderBy(
            *order_by, "_is_new"
        )
        id_cols = [
            name
            for name, dtype in combined_df.dtypes
            if name in dedup_keys and dtype == "bigint"
        ]
        repartitioned_df = combined_df.repartitionByRange(
            *dict.fromkeys([*self._file_order, *id_cols])
        )
        ranked_df = repartitioned_df.withColumn("_n", rank_expr.over(window))
        self._append(
            self._as_stored(ranked_df.filter("_n = 1 AND _is_new")),
            partitions,
            is_dealt=True,
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing stored rows with the same keys. Keys must be unique in `df`."""
        df = materialise(df.select(self.columns))
        self.replace(df, Scope.of_stored(df, self.keys, self.partition))

    def replace(self, df: DataFrame, scope: Scope) -> None:
        """Replace all stored rows that match the keys of `scope` with `df`."""
        commit_df = self._as_stored(df)
        if self._folders(scope.values[self.partition]):
            key_cols = [name for name in scope.keys.columns if name in self.columns]
            tombstones_df = scope.keys.select(*key_cols, F.lit(True).alias("_hides"))
            commit_df = commit_df.unionByName(tombstones_df, allowMissingColumns=True)
        if scope.size:
            self._append(commit_df, scope.values[self.partition])

    def compact(self, partitions: Collection | None = None) -> None:
        """Rewrite any of `partitions` that are fragmented or mostly tombstones and stale rows."""
        self._finish_compaction()
        stored_df = self._scan(partitions)
        partition_col = F.col(self.partition).cast("string")
        total_counts, live_counts = (
            dict(df.groupBy(partition_col).count().collect())
            for df in (stored_df, self._current(stored_df))
        )

        def needs_compaction(value: str) -> bool:
            num_files, num_bytes = filesystem.get_disk_usage(
                self.spark, f"{self.path}/{self.partition}={value}"
            )
            is_fragmented = num_files > SPARE_FILES + num_bytes // _MIN_FILE_BYTES
            return is_fragmented or total_counts[value] > 2 * live_counts[value]

        if to_compact := list(filter(needs_compaction, live_counts)):
            # Overwrite partitions from a staged copy, so that a crash midway loses no data.
            live_df = self._current(self._scan(to_compact))
            live_df.write.parquet(self._copy, mode="overwrite")
            filesystem.touch(self.spark, f"{self._copy}/_WHOLE")
            self._finish_compaction()

    @property
    def _copy(self) -> str:
        return f"{self.path}.compacting"

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, _hides boolean, _change bigint"

    def _whole_copy(self) -> DataFrame | None:
        if not filesystem.exists(self.spark, f"{self._copy}/_WHOLE"):
            return None
        return self.spark.read.schema(self._stored_schema).parquet(self._copy)

    def _finish_compaction(self) -> None:
        if (staged_df := self._whole_copy()) is not None:
            self._overwrite_partitions(staged_df)
            filesystem.rename(
                self.spark, f"{self._copy}/_WHOLE", f"{self._copy}/_APPLIED"
            )
            self._scan([]).write.parquet(self._copy, mode="overwrite")

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

    def _changes(self, state: str) -> list[int]:
        """Return the id of the last `done` commit, or the ids of the commits left `open`."""
        markers = filesystem.list_directory(self.spark, f"{self.path}/_changes")
        return [
            int(name.partition("-")[2]) for name in markers if name.startswith(state)
        ]

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns, "false AS _hides")

    def _append(
        self, commit_df: DataFrame, partitions: Collection = (), is_dealt: bool = False
    ) -> None:
        if self._buckets_marker and self._buckets_marker not in self._child_names():
            filesystem.touch(self.spark, f"{self.path}/{self._buckets_marker}")
        self._finish_compaction()
        done_ids = self._changes("done")
        log_dir = f"{self.path}/_changes"
        commit_id = max([0, *done_ids, *self._changes("open")]) + 1
        if done_ids:
            filesystem.rename(
                self.spark,
                f"{log_dir}/done-{done_ids[0]}",
                f"{log_dir}/open-{commit_id}",
            )
        else:
            filesystem.touch(self.spark, f"{log_dir}/open-{commit_id}")
        is_dealt |= (
            self.partition == "station_bucket"
            and _get_bucket_count() <= _SMALL_PARTITION_COUNT
        )
        writer = self._writer(
            commit_df.withColumn("_change", F.lit(commit_id).cast("bigint")), is_dealt
        )
        # With a shared attempt id, the output committer would pick up files left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", random.getrandbits(30))
        writer.parquet(self.path, mode="append")
        filesystem.rename(
            self.spark, f"{log_dir}/open-{commit_id}", f"{log_dir}/done-{commit_id}"
        )
        if commit_id % COMPACT_EVERY == 0:
            self.compact(partitions)

    @property
    def _buckets_marker(self) -> str | None:
        return (
            f"{_BUCKETS_MARKER}{_get_bucket_count()}"
            if self.partition == "station_bucket"
            else None
        )

    def _child_names(self) -> set[str]:
        """List the table directory and validate its bucket count.

        With a different bucket count, a station's stored rows would be missed and so duplicated.
        """
        names = set(filesystem.list_directory(self.spark, self.path))
        for name in names:
            if name.startswith(_BUCKETS_MARKER) and name != self._buckets_marker:
                bucket_count = name.removeprefix(_BUCKETS_MARKER)
                raise ValueError(f"{self.path} needs {BUCKETS_SETTING}={bucket_count}")
        return names

    def _folders(self, partitions: Collection | None) -> list[str]:
        names = self._child_names()
        if partitions is not None:
            names &= {f"{self.partition}={value}" for value in partitions}
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(f"{self.partition}=")
        ]

    def _scan(self, partitions: Collection | None) -> DataFrame:
        """Read committed rows. Partitions being compacted are read from their staged copy."""
        reader = self.spark.read.schema(self._stored_schema)
        folders = self._folders(partitions)
        stored_df = (
            reader.option("basePath", self.path) if folders else reader
        ).parquet(*folders)
        if (staged_df := self._whole_copy()) is not None:
            stored_df = stored_df.join(
                staged_df.select(self.partition).distinct(), self.partition, "left_anti"
            )
            partition_filter = (
                F.lit(True)
                if partitions is None
                else F.col(self.partition).isin(*partitions)
            )
            stored_df = stored_df.unionByName(staged_df.filter(partition_filter))
        open_ids = self._changes("open")
        return (
            stored_df.filter(~F.col("_change").isin(open_ids))
            if open_ids
            else stored_df
        )

    def _current(self, stored_df: DataFrame, scope: Scope | None = None) -> DataFrame:
        """Apply tombstones and return the live rows, filtering to `scope` before any shuffle."""
        df = stored_df.filter("NOT _hides") if self.keys else stored_df
        df = scope.within(df) if scope else df
        if not self.keys:
            return df
        if self.partition == "station_bucket":
            # Skew is limited because a station has one summary per calendar period, and
            # downstream readers can reuse this shuffle.
            by_station_df = df.unionByName(stored_df.filter("_hides")).repartition(
                STATION_ID
            )
            last_tombstone = F.expr("max(if(_hides, _change, 0))").over(
                Window.partitionBy(*self.keys)
            )
            marked_df = by_station_df.withColumn("_hidden_by", last_tombstone)
            return marked_df.filter("NOT _hides AND _change >= _hidden_by").drop(
                "_hidden_by"
            )
        key_expr = f"struct({', '.join(self.keys)})"
        tombstones_df = stored_df.filter("_hides").selectExpr(
            f"{key_expr} AS _key", "_change AS _hidden_by"
        )
        is_superseded = F.expr(f"{key_expr} = _key AND _change < _hidden_by")
        return df.join(tombstones_df, is_superseded, "left_anti")

    @property
    def _file_order(self) -> list[str]:
        return [
            self.partition,
            *(name for name in _FILE_SORT_COLUMNS if name in self.columns),
        ]

    def _writer(self, df: DataFrame, is_dealt: bool = False) -> DataFrameWriter:
        """Return a partitioned writer for `df`, rebalanced and sorted in file order.

        Rebalancing keeps the file count per partition low while still splitting large partitions
        across tasks. Set `is_dealt` to skip it when each task already writes to few partitions.
        """
        balanced_df = df if is_dealt else df.hint("rebalance", self.partition)
        return balanced_df.sortWithinPartitions(*self._file_order).write.partitionBy(
            self.partition
        )
