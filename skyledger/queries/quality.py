"""Data-quality reports on the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analysis import faults, lateness, quality, series
from skyledger.operators.cleaning import filter_valid_rows
from skyledger.plans.quarantine import quarantine_out_of_range
from skyledger.queries.inputs import readings
from skyledger.schema import STATION_ID
from skyledger.sources.tables import observations
from skyledger.workspace import new_scratch_folder


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each cleaning step, per station."""
    return quality.compute_cleaning_funnel(observations(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure per station: missing values, range, mean and cardinality."""
    return quality.profile_measures(observations(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps with conflicting readings, which pass cleaning and count twice in the means."""
    return quality.find_conflicting_readings(observations(spark, data_dir))


def days_missing_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-days missing from the daily table, with the reason for each."""
    return quality.find_missing_daily_rows(readings(spark, data_dir))


def calendar_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily quality gates on every calendar day, including those without a midnight row."""
    return quality.audit_daily_filters(readings(spark, data_dir))


def reading_range_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine out-of-range readings and return one row per failing measure."""
    quarantine_path = new_scratch_folder(spark, "quarantine")
    quarantine_out_of_range(
        readings(spark, data_dir),
        new_scratch_folder(spark, "accepted"),
        quarantine_path,
    )
    failures = spark.read.parquet(quarantine_path).select("*", F.inline("failures"))
    return failures.select(
        "row_id", "measure", STATION_ID, "observed_at", "bad_value", "side"
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order each station's rows arrive."""
    return lateness.compute_arrival_lateness(observations(spark, data_dir))


def late_row_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily means that were revised by rows arriving after the first nightly run."""
    return lateness.find_late_revisions(observations(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's outages: gaps of more than a day without a valid reading."""
    return series.find_reporting_gaps(filter_valid_rows(observations(spark, data_dir)))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant temperature spanning at least six readings and six hours."""
    return faults.find_stuck_runs(readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than ten degrees above, or below, both the previous and next reading."""
    return faults.spikes(readings(spark, data_dir))


def robust_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers per station and season using median absolute deviation (MAD)."""
    return faults.find_mad_outliers(readings(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's expected reporting interval and the fraction of reports received."""
    return series.completeness(filter_valid_rows(observations(spark, data_dir)))
