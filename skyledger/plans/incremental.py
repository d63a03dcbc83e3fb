"""Summary tables that are updated incrementally per delivery, without recomputing history.

A duplicate can arrive at any time after the original, so all past readings must be retained.
Each delivery reads only the station-days it affects. Those days are recomputed in full, which
makes every step idempotent, and monthly summaries are rolled up from the stored daily totals.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import month_start, utc_day
from skyledger.functions.wind import wind_strength
from skyledger.operators import rollups
from skyledger.operators.joins import join_null_safe
from skyledger.operators.weather_tables import with_monthly_ids
from skyledger.schema import (
    STATION_KEY,
    DAILY_MEAN_FIELDS,
    MONTHLY_FIELDS,
    READING_DEDUP_KEY,
    STATION_ID,
    VALUE_FIELDS,
)
from skyledger.sinks.partitioned import PartitionedTable, Scope, station_bucket
from skyledger.workspace import materialise, scratch_scope

STATION_DAY_KEY = (STATION_ID, "utc_day")
STATION_MONTH_KEY = (STATION_ID, "month")


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add the day, month and station bucket columns used to key and partition stored tables."""
    return df.select("*", utc_day(), month_start(), station_bucket())


def get_affected_days(df: DataFrame) -> Scope:
    """Return the scope of station-days in `df`, an output of `with_partition_columns`."""
    return Scope.of(df, STATION_DAY_KEY, "month", "station_bucket")


def open_station_table(
    spark: SparkSession, path: str, fields: str, keys: Sequence[str]
):
    """Open a summary table partitioned by station bucket, so per-station reads avoid a full scan."""
    return PartitionedTable(
        spark, path, f"{fields}, station_bucket int", "station_bucket", keys
    )


class ReadingLog:
    """Deduplicated log of all clean readings delivered so far."""

    def __init__(self, spark: SparkSession, path: str):
        fields = f"station_id bigint, observed_at timestamp_ntz, {VALUE_FIELDS}"
        self.table = PartitionedTable(
            spark, path, f"{fields}, utc_day date, month date"
        )

    def add(self, valid_df: DataFrame) -> Scope:
        """Append the new readings and return the station-days affected by the delivery."""
        readings = with_partition_columns(valid_df.select(*READING_DEDUP_KEY))
        affected_days = get_affected_days(readings)
        self.table.append_distinct(readings, READING_DEDUP_KEY, affected_days)
        return affected_days

    def read(self) -> DataFrame:
        return self.table.read().select(*READING_DEDUP_KEY)


class IncrementalSummary(ABC):
    """Base class for per-station daily summaries of clean readings, stored under `folder`."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = ReadingLog(spark, f"{folder}/readings")
        self.days = open_station_table(
            spark, f"{folder}/days", self.schema, STATION_DAY_KEY
        )

    @abstractmethod
    def summarise(self, readings: DataFrame) -> DataFrame:
        """Aggregate complete station-days of readings into summary rows."""

    def store(self, updates: DataFrame, scope: Scope, delivery_no: int) -> None:
        self.days.replace(updates, scope)

    def merge(self, valid_df: DataFrame, delivery_no: int) -> None:
        """Merge a delivery, including late and duplicate rows. This operation is idempotent."""
        with scratch_scope(self.spark):
            affected_days = self.log.add(valid_df)
            updates = self.summarise(self.log.table.read_within(affected_days))
            self.store(
                updates.select("*", station_bucket()), affected_days, delivery_no
            )

    def read(self) -> DataFrame:
        return self.days.read().drop("station_bucket")


class DailyMeans(IncrementalSummary):
    """Reading count, means and wind class per station and day."""

    schema = f"station_id bigint, utc_day date, readings bigint, {DAILY_MEAN_FIELDS}, wind_strength string"

    def summarise(self, readings: DataFrame) -> DataFrame:
        return rollups.day_means(readings).select(
            "*", wind_strength("avg_wind_speed_kmh")
        )


class MonthlySummaries(IncrementalSummary):
    """Reading count, means and precipitation mode per station and month, from daily totals."""

    schema = f"station_id bigint, utc_day date, month date, {rollups.TOTAL_FIELDS}"
    month_schema = f"station_id bigint, readings bigint, {MONTHLY_FIELDS}"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.months = open_station_table(
            spark, f"{folder}/months", self.month_schema, STATION_MONTH_KEY
        )

    def summarise(self, readings: DataFrame) -> DataFrame:
        return rollups.aggregate_totals(readings, [*STATION_DAY_KEY, "month"])

    def store(self, updates: DataFrame, scope: Scope, delivery_no: int) -> None:
        super().store(updates, scope, delivery_no)
        grain = [*STATION_MONTH_KEY, "station_bucket"]
        affected_months = scope.coarser(*grain)
        totals = rollups.roll_up_totals(self.days.read_within(affected_months), grain)
        self.store_months(
            rollups.summarise(totals, grain), affected_months, delivery_no
        )

    def store_months(self, updates: DataFrame, scope: Scope, delivery_no: int) -> None:
        self.months.replace(updates, scope)

    def read(self) -> DataFrame:
        return self.months.read().drop("station_bucket")


def _get_changed_rows(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str], delivery_no: int
) -> DataFrame:
    """Return rows that are new or whose reading count changed, with `inserted_by` and `changed_by`."""
    previous = existing.select(
        *keys, F.col("readings").alias("readings_before"), "inserted_by"
    )
    return (
        updates.join(previous, list(keys), "left")
        .filter(~F.col("readings").eqNullSafe(F.col("readings_before")))
        .withColumn("inserted_by", F.coalesce("inserted_by", F.lit(delivery_no)))
        .withColumn("changed_by", F.lit(delivery_no))
        .drop("readings_before")
    )


def upsert_outcome(delivery_no: int) -> Column:
    """Label each row of a tracked summary as inserted, updated or kept by the latest delivery."""
    return (
        F.when(F.col("inserted_by") == delivery_no, "inserted")
        .when(F.col("changed_by") == delivery_no, "updated")
        .otherwise("kept")
        .alias("outcome")
    )


class TrackedDailyMeans(DailyMeans):
    """Daily means that record which delivery inserted each row and which one last updated it."""

    schema = f"{DailyMeans.schema}, inserted_by int, changed_by int"

    def store(self, updates: DataFrame, scope: Scope, delivery_no: int) -> None:
        existing = self.days.read_within(scope)
        self.days.upsert(
            _get_changed_rows(updates, existing, STATION_DAY_KEY, delivery_no)
        )


class TrackedMonthlyTable(MonthlySummaries):
    """Per-station monthly table with row IDs and the same change tracking as `TrackedDailyMeans`."""

    month_schema = (
        f"{MonthlySummaries.month_schema}, id bigint, inserted_by int, changed_by int"
    )

    def store_months(self, updates: DataFrame, scope: Scope, delivery_no: int) -> None:
        """Upsert changed months. A late-arriving month also renumbers its station's later months."""
        existing = self.months.read_within(scope.coarser(STATION_ID, "station_bucket"))
        changed = materialise(
            _get_changed_rows(updates, existing, STATION_MONTH_KEY, delivery_no)
        )
        unchanged = join_null_safe(
            existing, changed.select(*STATION_MONTH_KEY), STATION_MONTH_KEY, "left_anti"
        )
        months = unchanged.withColumnRenamed("id", "old_id").unionByName(changed, True)
        self.months.upsert(
            with_monthly_ids(months, STATION_KEY).filter("id IS DISTINCT FROM old_id")
        )
