"""Tests for in-place table updates: batch replay, crash recovery, late data and corrections."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger import filesystem
from skyledger.operators.cleaning import filter_valid_rows
from skyledger.plans.correcting import BackfilledMonths, CorrectedReadings
from skyledger.plans.incremental import (
    MonthlySummaries,
    TrackedDailyMeans,
    TrackedMonthlyTable,
    upsert_outcome,
    get_affected_days,
    with_partition_columns,
)
from skyledger.sinks.partitioned import PartitionedTable, Scope
from tests.building import correction, feed, make_df, observation, table
from tests.comparing import assert_same_rows


@pytest.fixture
def stored(spark, tmp_path):
    schema = "part bigint, key bigint"
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), schema, "part", ["key"]
    )
    partitioned_table.create(make_df(spark, part=[1, 1, 2, 3], key=[1, 2, 3, 4]))
    return partitioned_table


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def count_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_replace_writes_only_scoped_rows_and_can_empty_a_partition(spark, stored):
    files_before = list_data_files(stored.path)
    scope = Scope.of(make_df(spark, part=[1, 2, 4], key=[1, 3, 5]), ["key"], "part")
    stored.replace(make_df(spark, part=[4], key=[5]), scope)
    assert_same_rows(stored.read(), [(1, 2), (3, 4), (4, 5)])
    assert (
        files_before < list_data_files(stored.path)
        and count_rows(list_data_files(stored.path) - files_before) == 1 + 3
    )


def test_uncommitted_write_is_not_visible(spark, stored, monkeypatch):
    original_rename = filesystem.rename

    def fail_on_commit(session, source, destination):
        if "/done-" in destination:
            raise OSError("killed")
        original_rename(session, source, destination)

    scope = Scope.of(make_df(spark, part=[1, 1], key=[1, 9]), ["key"], "part")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(filesystem, "rename", fail_on_commit)
        stored.replace(make_df(spark, part=[1], key=[9]), scope)
    stored.upsert(make_df(spark, part=[1], key=[8]))
    assert_same_rows(stored.read([1]), [(1, 1), (1, 2), (1, 8)])
    stored.replace(make_df(spark, part=[1], key=[9]), scope)
    assert_same_rows(stored.read([1]), [(1, 2), (1, 8), (1, 9)])


def test_compaction_failure_during_overwrite_loses_no_rows(spark, stored, monkeypatch):
    def fail_during_overwrite(self, df):
        df.limit(0).drop("part").write.parquet(f"{self.path}/part=1", mode="overwrite")
        raise OSError("killed")

    monkeypatch.setattr("skyledger.sinks.partitioned.COMPACT_EVERY", 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(PartitionedTable, "_overwrite_partitions", fail_during_overwrite)
        stored.upsert(make_df(spark, part=[1, 1, 1], key=[1, 2, 9]))
    assert_same_rows(stored.read([1]), [(1, 1), (1, 2), (1, 9)])
    stored.upsert(make_df(spark, part=[4], key=[5]))
    assert_same_rows(stored.read([1, 4]), [(1, 1), (1, 2), (1, 9), (4, 5)])
    assert (
        count_rows(list_data_files(Path(stored.path).parent)) == stored.read().count()
    )


def test_append_ignores_existing_rows_and_orphaned_temp_files(spark, stored):
    batch_df = make_df(spark, part=[1, 1], key=[2, 9])
    orphaned_path = f"{stored.path}/_temporary/0/task_1_0000_m_000000"
    batch_df.selectExpr("*", "false AS _hides", "1L AS _change").write.parquet(
        orphaned_path, partitionBy="part"
    )
    stored.append_new(batch_df, ["key"], Scope.of(batch_df, ["key"], "part"))
    assert_same_rows(stored.read([1]), [(1, 1), (1, 2), (1, 9)])


def test_small_appends_are_compacted(spark, stored, monkeypatch):
    monkeypatch.setattr("skyledger.sinks.partitioned.SPARE_FILES", 2)
    monkeypatch.setattr("skyledger.sinks.partitioned.COMPACT_EVERY", 4)
    for key in range(10, 15):
        batch_df = make_df(spark, part=[3], key=[key])
        stored.append_new(batch_df, ["key"], Scope.of(batch_df, ["key"], "part"))
    assert len(stored.read([3]).inputFiles()) <= 3
    assert_same_rows(stored.read([3]), [(3, key) for key in [4, *range(10, 15)]])


def test_scope_too_large_to_broadcast_selects_same_rows(spark, stored, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    scope = Scope.of(make_df(spark, key=[2], part=[1]), ["key"], "part")
    scoped_df = stored.read_within(replace(scope, size=10**9))
    assert "Broadcast" not in scoped_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(scoped_df, [(1, 2)])


MONTH_ROWS = [
    observation(f"2023-03-{day:02}", station_id)
    for day in range(1, 32)
    for station_id in range(20)
]


def test_single_correction_writes_only_ledger_row_reading_and_tombstone(
    spark, tmp_path
):
    store = CorrectedReadings(spark, str(tmp_path))
    store.load(feed(spark, MONTH_ROWS))
    files_before = list_data_files(tmp_path)
    store.apply(
        table(spark, "corrections", [correction(1, "2023-03-09", "2023-06-01")])
    )
    assert (
        files_before < list_data_files(tmp_path)
        and count_rows(list_data_files(tmp_path) - files_before) == 3
    )
    assert store.readings.read().count() == len(MONTH_ROWS)


def test_late_row_merge_reads_and_writes_only_affected_station_day(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    summary = MonthlySummaries(spark, str(tmp_path))
    summary.merge(filter_valid_rows(feed(spark, MONTH_ROWS + FIRST_BATCH[::2])), 1)
    files_before = list_data_files(tmp_path)
    late_df = filter_valid_rows(feed(spark, [observation("2023-03-09 06:00", 7)]))
    summary.merge(late_df, 2)
    # Expect the new reading, plus one row and one tombstone each for the daily and monthly tables.
    assert (
        files_before < list_data_files(tmp_path)
        and count_rows(list_data_files(tmp_path) - files_before) == 1 + 2 + 2
    )
    assert summary.read().filter("station_id = 7").first().readings == 32
    for partitioned_table in (summary.log.table, summary.days):
        scoped_df = partitioned_table.read_within(
            get_affected_days(with_partition_columns(late_df))
        )
        assert (
            len(
                {
                    Path(file).parent
                    for file in scoped_df.inputFiles()
                    if partitioned_table.path in file
                }
            )
            == 1
        )
        plan = scoped_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "EqualTo(utc_day,2023-03-09)" in plan
            and "LessThanOrEqual(station_id,7)" in plan
        )


FIRST_BATCH = [
    observation("2023-02-01"),
    observation("2023-03-01"),
    observation("2023-04-01"),
]
SECOND_BATCH = [
    observation("2023-01-01"),
    FIRST_BATCH[0],
    observation("2023-03-01 06:00", temperature_c=20.0),
]


def merge_with_replay(spark, summary):
    for batch_id, rows in [
        (1, FIRST_BATCH),
        (2, SECOND_BATCH),
        (2, SECOND_BATCH),
        (3, SECOND_BATCH),
    ]:
        summary.merge(filter_valid_rows(feed(spark, rows)), batch_id)
    return summary.read().select("*", upsert_outcome(2))


def test_daily_means_include_late_rows_and_ignore_replays(spark, tmp_path):
    daily_df = merge_with_replay(spark, TrackedDailyMeans(spark, str(tmp_path)))
    assert_same_rows(
        daily_df.select("utc_day", "readings", "avg_temperature_c", "outcome"),
        [
            (date(2023, 1, 1), 1, 10.0, "inserted"),
            (date(2023, 2, 1), 1, 10.0, "kept"),
            (date(2023, 3, 1), 2, 15.0, "updated"),
            (date(2023, 4, 1), 1, 10.0, "kept"),
        ],
    )


def test_late_month_renumbers_subsequent_months(spark, tmp_path):
    monthly_df = merge_with_replay(spark, TrackedMonthlyTable(spark, str(tmp_path)))
    assert_same_rows(
        monthly_df.selectExpr("id", "month(month)", "readings", "outcome"),
        [
            (1, 1, 1, "inserted"),
            (2, 2, 1, "kept"),
            (3, 3, 2, "updated"),
            (4, 4, 1, "kept"),
        ],
    )


def test_latest_issued_correction_applies_regardless_of_arrival_order(spark, tmp_path):
    newer_batch = [
        correction(1, "2023-02-01", "2023-06-02", "delete"),
        correction(2, "2023-03-01", "2023-06-02", temperature_c=2.0),
        correction(3, "2023-04-01", "2023-06-02", "query"),
    ]
    older_batch = [
        correction(4, "2023-02-01", "2023-06-01", temperature_c=4.0),
        correction(5, "2023-03-01", "2023-06-01", "delete"),
        correction(6, "2023-04-01", "2023-06-01", humidity=None),
        correction(7, "2023-04-01", "2023-06-01", formatted_date="junk"),
    ]
    store = CorrectedReadings(spark, str(tmp_path))
    store.load(feed(spark, FIRST_BATCH))
    for batch in (newer_batch, older_batch, older_batch):
        store.apply(table(spark, "corrections", batch))
    assert_same_rows(
        store.readings.read().select("origin", "origin_id", "temperature_c"),
        [("correction", 2, 2.0), ("observation", 3, 10.0)],
    )
    assert_same_rows(
        store.quarantine.read().select("correction_id", "defect"),
        [(3, "unknown_kind"), (6, "missing_measure"), (7, "bad_time")],
    )


def test_backfill_deletes_empty_month_and_inserts_new_month(spark, tmp_path):
    correction_rows = [
        correction(1, "2023-02-01", "2023-06-01", "delete"),
        correction(2, "2023-03-09", "2023-06-01", "delete"),
        correction(3, "2023-05-01", "2023-06-01", temperature_c=3.0),
    ]
    store = BackfilledMonths(spark, str(tmp_path / "months"))
    store.load(feed(spark, FIRST_BATCH))
    for _ in range(2):
        store.backfill(
            feed(spark, FIRST_BATCH), table(spark, "corrections", correction_rows)
        )
        assert_same_rows(
            store.table.read().selectExpr(
                "month(month)", "avg_temperature_c", "rebuilt"
            ),
            [(3, 10.0, True), (4, 10.0, False), (5, 3.0, True)],
        )
