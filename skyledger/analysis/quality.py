"""Data quality reports on feed defects, rows dropped by cleaning, and gaps in the quality gates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import is_midnight, month_start
from skyledger.functions.values import any_of, nan_to_null
from skyledger.operators import gates
from skyledger.operators.cleaning import (
    deduplicate,
    has_core_measures,
    is_complete,
    parse_rows,
    filter_valid_rows,
)
from skyledger.operators.joins import join_null_safe
from skyledger.operators.rollups import day_means, fill_calendar
from skyledger.schema import MEASURES, READING_DEDUP_KEY, STATION_ID, VALUE_COLUMNS
from skyledger.workspace import materialise


def compute_cleaning_funnel(observations: DataFrame) -> DataFrame:
    """Count the raw rows dropped by each cleaning step, and the rows remaining, per station."""
    distinct_df = parse_rows(observations).groupBy(*READING_DEDUP_KEY).count()
    has_timestamp = F.col("observed_at").isNotNull()
    return distinct_df.groupBy(STATION_ID).agg(
        F.sum("count").alias("raw_rows"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(~has_core_measures()).alias("missing_measure"),
        F.count_if(has_core_measures() & ~has_timestamp).alias("bad_time"),
        F.count_if(has_core_measures() & has_timestamp).alias("clean_rows"),
    )


def profile_measures(observations: DataFrame) -> DataFrame:
    """Profile each raw measure per station: missing values, exact distinct count, range and mean.

    Values repeat within a station, but each input split has few rows per station. Rebalancing by
    station into bounded-size partitions first makes the partial aggregation by value effective.
    """
    histogram_df = (
        observations.select(STATION_ID, *MEASURES)
        .hint("rebalance", STATION_ID)
        .select(STATION_ID, F.posexplode(F.array(*MEASURES)).alias("index", "raw"))
        .groupBy(STATION_ID, "index", "raw")
        .count()
    )
    value = nan_to_null("raw")

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    grouped = histogram_df.groupBy(
        STATION_ID, F.lit(list(MEASURES))[F.col("index")].alias("measure")
    )
    return grouped.agg(
        count_rows_where(F.isnull("raw")).alias("null_rows"),
        count_rows_where(F.isnan("raw")).alias("nan_rows"),
        count_rows_where(value.isNotNull()).alias("value_rows"),
        F.count(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(
            F.sum(value * F.col("count")), count_rows_where(value.isNotNull())
        ).alias("mean_value"),
    )


def find_conflicting_readings(observations: DataFrame) -> DataFrame:
    """Find timestamps at which a station sent conflicting readings, and the columns that differ.

    A first pass over only the key columns finds the few duplicate keys; only those are compared.
    """
    key_cols = [STATION_ID, "observed_at"]
    valid_df = filter_valid_rows(observations)
    duplicate_keys_df = materialise(
        valid_df.groupBy(*key_cols).count().filter("count > 1").drop("count")
    )
    versions_df = deduplicate(
        join_null_safe(valid_df, duplicate_keys_df, key_cols, "left_semi")
    )
    differing_cols = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in VALUE_COLUMNS
    ]
    conflicts_df = versions_df.groupBy(*key_cols).agg(
        F.count("*").alias("versions"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        (F.max("temperature_c") - F.min("temperature_c")).alias("temperature_spread_c"),
        F.concat_ws(",", *differing_cols).alias("differing_columns"),
    )
    return conflicts_df.filter(F.col("versions") > 1)


def _build_calendar_with_midnight_counts(readings: DataFrame) -> DataFrame:
    midnight_counts = [
        F.count_if(is_midnight()).alias("midnight_readings"),
        F.count_if(is_midnight() & is_complete()).alias("daily_rows"),
    ]
    return fill_calendar(day_means(readings, also=midnight_counts)).fillna(
        0, ["daily_rows"]
    )


def find_missing_daily_rows(readings: DataFrame) -> DataFrame:
    """Find station-days missing from the daily table, with the reason for each."""
    reason = (
        F.when(F.col("readings") == 0, "no_readings")
        .when(F.col("midnight_readings") == 0, "no_midnight_reading")
        .otherwise("midnight_incomplete")
    )
    return (
        _build_calendar_with_midnight_counts(readings)
        .filter(F.col("daily_rows") == 0)
        .select(
            STATION_ID,
            "utc_day",
            reason.alias("reason"),
            "readings",
            "avg_temperature_c",
        )
    )


def audit_daily_filters(readings: DataFrame) -> DataFrame:
    """Apply the daily quality gates to every calendar day and count failures per station and month.

    `escaped_days` counts days whose readings fail a gate but go undetected because the day has no
    row in the daily table.
    """
    checks = {
        "null_days": gates.has_missing_daily_mean(),
        "bad_temperature_days": gates.is_temperature_out_of_range(),
        "bad_humidity_days": gates.is_humidity_out_of_range(),
        "negative_wind_days": gates.is_wind_negative(),
    }
    is_undetected = (
        (F.col("readings") > 0) & (F.col("daily_rows") == 0) & any_of(checks.values())
    )
    return (
        _build_calendar_with_midnight_counts(readings)
        .groupBy(STATION_ID, month_start("utc_day"))
        .agg(
            F.count("*").alias("days"),
            *(
                F.count_if(is_violation).alias(name)
                for name, is_violation in checks.items()
            ),
            F.count_if(is_undetected).alias("escaped_days"),
        )
    )
