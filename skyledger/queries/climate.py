"""Per-station time series and climate statistics."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import climate, clipping, series
from skyledger.operators.rollups import day_means, fill_calendar
from skyledger.queries.inputs import readings
from skyledger.sources.tables import observations


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily means on a dense calendar, including days with no readings."""
    return fill_calendar(day_means(readings(spark, data_dir)))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature hourly, interpolating gaps of up to six hours."""
    return series.resample_hourly(readings(spark, data_dir))


def readings_with_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily means and wind class to every complete reading, not just those at midnight."""
    return climate.add_daily_means(readings(spark, data_dir))


def wind_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's raw wind readings in each of the twelve wind classes."""
    return climate.count_wind_classes(observations(spark, data_dir))


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's days in local time instead of UTC."""
    return climate.summarise_local_days(observations(spark, data_dir))


def rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day means of each station's daily temperature."""
    return climate.compute_rolling_daily_means(readings(spark, data_dir))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station-month with its climate normal and with the previous year."""
    return climate.compute_monthly_anomalies(readings(spark, data_dir))


def outlier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cold spells, heat waves and wind storms lasting at least two days."""
    return climate.find_outlier_spells(readings(spark, data_dir))


def station_record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three hottest, coldest and windiest days."""
    return climate.find_extreme_days(readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with an 18-degree base."""
    return climate.compute_degree_days(readings(spark, data_dir))


def monthly_precip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full distribution of precipitation types per station-month, not just the mode."""
    return climate.count_precip_types(readings(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's deviation from the daily mean, showing how representative midnight is."""
    return climate.compute_diurnal_cycle(readings(spark, data_dir))


def sigma_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped monthly mean temperatures, which are robust to spikes."""
    return clipping.compute_sigma_clipped_means(readings(spark, data_dir))


def climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights and longest dry spell per station-year."""
    return climate.compute_climate_indices(readings(spark, data_dir))
