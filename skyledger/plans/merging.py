"""Merge the live feed, archived logs and uploaded CSV files into a single history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import month_start
from skyledger.operators.cleaning import filter_valid_rows
from skyledger.schema import CORE_MEASURES, STATION_ID
from skyledger.sinks.partitioned import PartitionedTable

# Source ID column for each origin, ordered from highest to lowest priority.
ORIGIN_ID_COLUMNS = {"feed": "row_id", "archive": "archive_id", "csv": "file_id"}

_HISTORY_SCHEMA = (
    "station_id bigint, observed_at timestamp_ntz, origin string, origin_id bigint, "
    "precip_type string, temperature_c double, apparent_temperature_c double, humidity double, "
    "wind_speed_kmh double, candidates bigint, origins bigint, month date"
)


def merge_sources(
    feed: DataFrame, archived: DataFrame, uploaded: DataFrame
) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the highest-priority origin's first valid row.

    `candidates` counts the valid rows for each key and `origins` counts their distinct origins.
    """
    sources = (
        feed.withColumn("record_no", F.lit(0).cast("bigint")),
        archived,
        uploaded,
    )
    candidates = [
        filter_valid_rows(source_df).select(
            STATION_ID,
            "observed_at",
            F.lit(rank).alias("rank"),
            F.col(id_column).alias("origin_id"),
            "record_no",
            "precip_type",
            *CORE_MEASURES,
        )
        for rank, (source_df, id_column) in enumerate(
            zip(sources, ORIGIN_ID_COLUMNS.values())
        )
    ]
    sort_key = F.struct("rank", "origin_id", "record_no", "precip_type", *CORE_MEASURES)
    deduplicated = (
        reduce(DataFrame.union, candidates)
        .groupBy(STATION_ID, "observed_at")
        .agg(
            F.min(sort_key).alias("best"),
            F.count("*").alias("candidates"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, rank)")))
            .cast("bigint")
            .alias("origins"),
        )
    )
    return deduplicated.select(
        STATION_ID,
        "observed_at",
        F.lit(list(ORIGIN_ID_COLUMNS))[F.col("best.rank")].alias("origin"),
        *(f"best.{name}" for name in ("origin_id", "precip_type", *CORE_MEASURES)),
        "candidates",
        "origins",
    )


def write_history(
    spark: SparkSession, merged: DataFrame, path: str
) -> PartitionedTable:
    """Write the merged history to a new table, partitioned by month."""
    history = PartitionedTable(spark, path, _HISTORY_SCHEMA)
    history.create(merged.select("*", month_start()))
    return history
