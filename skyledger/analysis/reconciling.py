"""Reconciliation of landed logs against the live feed: match counts and temperature differences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR_MS, epoch_millis
from skyledger.operators.cleaning import filter_valid_rows
from skyledger.operators.joins import join_null_safe
from skyledger.schema import STATION_ID
from skyledger.workspace import materialise

# Timestamps are whole milliseconds, so this bounds window partition size however dense the feed.
_TIME_BUCKET_MS = 4 * HOUR_MS


def find_nearest_points(
    timestamps_df: DataFrame, points_df: DataFrame, tolerance_ms: int
) -> DataFrame:
    """As-of join each distinct station and `at` in `timestamps_df` to the nearest of `points_df`.

    The match is returned in `partner` as a struct of `at` and `value`, or null if no point is
    within `tolerance_ms`. Ties go to the earlier point. The inputs are unioned and sorted within
    time buckets, and points near a boundary are replicated to both buckets.
    """
    at = F.col("at")

    def time_bucket(timestamp_ms: Column) -> Column:
        return F.floor(timestamp_ms / _TIME_BUCKET_MS)

    def last_point(order: Column) -> Column:
        window = Window.partitionBy(STATION_ID, "span").orderBy(
            order, F.col("point").isNull()
        )
        return F.last("point", True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    buckets = F.explode(
        F.sequence(time_bucket(at - tolerance_ms), time_bucket(at + tolerance_ms))
    ).alias("span")
    candidates_df = points_df.select(
        STATION_ID, at, buckets, F.struct("at", "value").alias("point")
    )
    probes_df = timestamps_df.select(
        STATION_ID, at, time_bucket(at).alias("span")
    ).distinct()
    prev_gap = at - F.col("earlier.at")
    next_gap = F.col("later.at") - at
    nearest = F.when(
        F.least(prev_gap, next_gap) == prev_gap, F.col("earlier")
    ).otherwise(F.col("later"))
    return (
        probes_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumns({"earlier": last_point(at), "later": last_point(at.desc())})
        .filter(F.col("point").isNull())
        .select(
            STATION_ID,
            at,
            F.when(F.least(prev_gap, next_gap) <= tolerance_ms, nearest).alias(
                "partner"
            ),
        )
    )


def reconcile_logs(
    readings: DataFrame,
    archived_df: DataFrame,
    uploaded_df: DataFrame,
    tolerance_minutes: int = 30,
) -> DataFrame:
    """Report feed match counts and temperature differences for each file with a valid record.

    A feed point is the mean temperature of a station's clean `readings` at one timestamp. Each
    record counts as `same_instant` (exact match), `nearby` (within tolerance) or `unmatched`.
    `bias_c` is the mean of record temperature minus nearest point temperature, and
    `max_difference_c` is the largest absolute difference.
    """
    at = epoch_millis(F.col("observed_at")).alias("at")

    def select_valid_records(df: DataFrame, origin: str, id_col: str) -> DataFrame:
        file_cols = (
            F.lit(origin).alias("origin"),
            F.col(id_col).alias("origin_id"),
            STATION_ID,
        )
        return filter_valid_rows(df).select(*file_cols, at, "temperature_c")

    records_df = materialise(
        select_valid_records(archived_df, "archive", "archive_id").union(
            select_valid_records(uploaded_df, "csv", "file_id")
        )
    )
    points_df = readings.groupBy(STATION_ID, at).agg(
        F.avg("temperature_c").alias("value")
    )
    matches_df = find_nearest_points(records_df, points_df, tolerance_minutes * 60_000)
    difference = F.col("temperature_c") - F.col("partner.value")
    return (
        join_null_safe(records_df, matches_df, [STATION_ID, "at"])
        .groupBy("origin", "origin_id", STATION_ID)
        .agg(
            F.count_if(F.col("partner.at") == F.col("at")).alias("same_instant"),
            F.count_if(F.col("partner.at") != F.col("at")).alias("nearby"),
            F.count_if(F.col("partner").isNull()).alias("unmatched"),
            F.avg(difference).alias("bias_c"),
            F.max(F.abs(difference)).alias("max_difference_c"),
        )
    )
