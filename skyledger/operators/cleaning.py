"""Clean raw rows: parse UTC timestamps, convert NaN to null, require core measures and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import parse_utc, utc_day
from skyledger.functions.values import evaluate_once, nan_to_null
from skyledger.schema import (
    CORE_MEASURES,
    MEASURES,
    READING_DEDUP_KEY,
    STATION_ID,
    VALUE_COLUMNS,
)


def has_core_measures() -> Column:
    return F.expr(
        " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in CORE_MEASURES)
    )


def is_complete(columns: Sequence[str] = VALUE_COLUMNS) -> Column:
    """Return whether a parsed row is non-null in all of `columns`."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def parse_rows(raw: DataFrame) -> DataFrame:
    """Convert NaN to null and parse the timestamp into `observed_at` (null if invalid), keeping all rows."""
    without_nans = raw.withColumns({name: nan_to_null(name) for name in MEASURES})
    return without_nans.withColumn(
        "observed_at", evaluate_once(parse_utc("formatted_date"))
    )


def filter_valid_timestamps(raw: DataFrame) -> DataFrame:
    """Return the parsed rows that have a valid timestamp."""
    return parse_rows(raw).filter(F.col("observed_at").isNotNull())


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the parsed rows that have a valid timestamp and all core measures. Duplicates are kept."""
    return filter_valid_timestamps(raw.filter(has_core_measures()))


def deduplicate(
    df: DataFrame,
    key_columns: Sequence[str] = READING_DEDUP_KEY,
    first_by: str = "row_id",
) -> DataFrame:
    """Return one row per distinct `key_columns` value, with the smallest `first_by` among its duplicates.

    Partial aggregation merges duplicates before the shuffle, so a row that was resent a billion
    times costs one shuffled row per input split.
    """
    return (
        df.groupBy(*key_columns)
        .agg(F.min(first_by).alias(first_by))
        .select(first_by, *key_columns)
    )


def deduplicate_by_day(df: DataFrame) -> DataFrame:
    """Deduplicate after repartitioning by station and `utc_day`, so daily aggregations reuse the shuffle.

    This avoids a second shuffle of all readings, but sends all of a row's duplicates through one task.
    """
    partitioned = df.withColumn("utc_day", utc_day()).repartition(STATION_ID, "utc_day")
    return deduplicate(partitioned, [*READING_DEDUP_KEY, "utc_day"])


def clean_readings(observations: DataFrame) -> DataFrame:
    """Return the live feed's valid rows, deduplicated, keeping each reading's smallest `row_id`."""
    return deduplicate(filter_valid_rows(observations))
