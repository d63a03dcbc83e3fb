"""Individual transformations from the raw feed to the weather tables, for tracing row lineage.

Like the daily job, these queries treat all readings as a single series.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times, wind
from skyledger.functions.values import any_missing, nan_to_null, outside
from skyledger.operators import cleaning, rollups, weather_tables
from skyledger.operators.gates import TEMPERATURE_RANGE
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ordering import materialise_sorted, with_row_numbers
from skyledger.queries.inputs import readings
from skyledger.schema import STATION_ID
from skyledger.sinks.staging import as_written
from skyledger.sources.tables import observations
from skyledger.workspace import materialise


def parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed UTC value, which is null if invalid."""
    observed_at = times.parse_utc("formatted_date").alias("observed_at")
    return observations(spark, data_dir).select("row_id", "formatted_date", observed_at)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the parsed rows, valid or not, keeping the first occurrence of each."""
    return cleaning.deduplicate(cleaning.parse_rows(observations(spark, data_dir)))


def drop_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have all four core measures."""
    return observations(spark, data_dir).filter(cleaning.has_core_measures())


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows that have a valid timestamp."""
    return cleaning.filter_valid_timestamps(observations(spark, data_dir))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings, with UTC timestamps and all core measures present."""
    return readings(spark, data_dir)


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature, humidity and wind speed per UTC day."""
    return rollups.day_means(readings(spark, data_dir), keys=())


def _attach_means(clean_df: DataFrame, df: DataFrame, how: str) -> DataFrame:
    day_start = F.col("utc_day").cast("timestamp_ntz").alias("observed_at")
    means_df = rollups.day_means(clean_df, keys=()).select(
        day_start, *rollups.DAILY_MEAN_COLUMNS
    )
    # The means are safe to broadcast: one narrow row per calendar day.
    return join_null_safe(df, F.broadcast(means_df), ["observed_at"], how)


def attach_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join daily means to the clean readings on timestamp; only midnight rows match."""
    clean_df = materialise(readings(spark, data_dir))
    return _attach_means(clean_df, clean_df, "left")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `attach_daily_means` that have no nulls. These form the daily table."""
    clean_df = materialise(readings(spark, data_dir))
    joined_df = _attach_means(clean_df, clean_df.filter(times.is_midnight()), "inner")
    return joined_df.filter(cleaning.is_complete(joined_df.columns))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw wind speed as used for classification, with missing values set to 0."""
    return observations(spark, data_dir).select(
        "row_id",
        wind.fill_missing_wind_speed("wind_speed_kmh").alias("wind_speed_kmh"),
        any_missing("wind_speed_kmh").alias("filled"),
    )


def kmh_to_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw wind speed to metres per second."""
    speed = wind.kmh_to_mps(nan_to_null("wind_speed_kmh")).alias("wind_speed_ms")
    return observations(spark, data_dir).select("row_id", speed)


def wind_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the wind strength of each raw row from its own wind speed."""
    return observations(spark, data_dir).select(
        "row_id", wind.wind_strength("wind_speed_kmh")
    )


def daily_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id in the daily table to its source row in the feed."""
    df = readings(spark, data_dir).filter(times.is_midnight() & cleaning.is_complete())
    sorted_df = materialise_sorted(
        df.select("row_id", STATION_ID, "observed_at"), (), ["row_id"]
    )
    return with_row_numbers(sorted_df, "id", ())


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table with its published column names."""
    return as_written(weather_tables.build_daily_table(readings(spark, data_dir)))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily table columns used by the quality gates and outlier reports."""
    daily_df = weather_tables.build_daily_table(readings(spark, data_dir))
    return daily_df.select("id", "formatted_date", *rollups.DAILY_MEAN_COLUMNS)


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC month of each row that has a valid timestamp."""
    df = drop_bad_timestamps(spark, data_dir)
    return df.select("row_id", "formatted_date", times.month_start())


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and the five means per UTC month."""
    monthly_df = rollups.summarise_months(readings(spark, data_dir), keys=())
    return monthly_df.select("month", "readings", *rollups.MONTHLY_MEAN_COLUMNS)


def monthly_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent precipitation type per UTC month."""
    monthly_df = rollups.summarise_months(readings(spark, data_dir), keys=())
    return monthly_df.select("month", "mode_precip_type")


def monthly_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id in the monthly table to its month."""
    valid_df = cleaning.filter_valid_rows(observations(spark, data_dir))
    return weather_tables.with_monthly_ids(
        valid_df.select(times.month_start()).distinct()
    )


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose temperature is missing or outside the quality gates' range."""
    df = observations(spark, data_dir).filter(
        outside("temperature_c", *TEMPERATURE_RANGE)
    )
    return df.select(
        "row_id", STATION_ID, nan_to_null("temperature_c").alias("temperature_c")
    )
