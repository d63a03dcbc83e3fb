"""Streaming pipeline that cleans, summarises, validates and publishes each station's data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cleaning import deduplicate_by_day, filter_valid_rows
from skyledger.operators.rollups import TOTAL_FIELDS
from skyledger.operators.weather_tables import preaggregate_by_day
from skyledger.plans.incremental import (
    STATION_DAY_KEY,
    open_station_table,
    get_affected_days,
    with_partition_columns,
)
from skyledger.plans.station_publish import StationPublisher
from skyledger.schema import (
    STATION_KEY,
    DAILY_TABLE,
    MONTHLY_TABLE,
    READING_DEDUP_KEY,
    STATION_ID,
    VALUE_FIELDS,
)
from skyledger.sinks.partitioned import PartitionedTable, station_bucket
from skyledger.streaming.job import StreamJob


class GatedPublishStream(StreamJob):
    """Publishes the stations affected by a batch, withholding those that fail a quality check.

    Each batch re-reads only the readings for the affected station days. A station's full history
    is validated from its stored daily aggregates.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.publisher = StationPublisher(spark, f"{folder}/published")
        self.readings = PartitionedTable(
            spark,
            f"{folder}/readings",
            f"row_id bigint, station_id bigint, observed_at timestamp_ntz, {VALUE_FIELDS}, "
            "utc_day date, month date",
        )
        fields = f"station_id bigint, utc_day date, source_order bigint, {TOTAL_FIELDS}"
        self.digest = open_station_table(
            spark, f"{folder}/digest", fields, STATION_DAY_KEY
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        valid_df = with_partition_columns(filter_valid_rows(batch_df))
        affected_days = get_affected_days(valid_df)
        # A later batch may contain a duplicate with a lower row ID, in which case both are stored.
        self.readings.append_distinct(
            valid_df, READING_DEDUP_KEY, affected_days, "row_id"
        )
        daily_totals_df = preaggregate_by_day(
            deduplicate_by_day(self.readings.read_within(affected_days)), STATION_KEY
        )
        self.digest.replace(
            daily_totals_df.select("*", station_bucket()), affected_days
        )
        history_df = self.digest.read_within(
            affected_days.coarser(STATION_ID, "station_bucket")
        )
        self.publisher.publish(history_df, batch_no)

    def result(self) -> DataFrame:
        """Return each station's status and published table statistics (null if it is withheld)."""
        published = self.publisher.published
        daily, monthly = (
            published[name].read().groupBy(STATION_ID)
            for name in (DAILY_TABLE, MONTHLY_TABLE)
        )
        daily_stats_df = daily.agg(F.count("*").alias("daily_rows"))
        monthly_stats_df = monthly.agg(
            F.count("*").alias("monthly_rows"),
            F.max("avg_temperature_c").alias("warmest_month_c"),
        )
        stat_columns = [
            F.when(F.col("status") == "published", F.col(name)).alias(name)
            for name in ("daily_rows", "monthly_rows", "warmest_month_c")
        ]
        return (
            self.publisher.statuses.read()
            .join(daily_stats_df, STATION_ID, "left")
            .join(monthly_stats_df, STATION_ID, "left")
            .fillna(0, ["daily_rows"])
            .select(STATION_ID, "status", "message", *stat_columns)
        )
