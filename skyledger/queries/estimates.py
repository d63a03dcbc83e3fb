"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import estimates
from skyledger.queries.inputs import readings
from skyledger.sources.tables import observations, stations


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the core measures per region, to set outlier thresholds."""
    return estimates.estimate_quantiles(
        readings(spark, data_dir), stations(spark, data_dir)
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct stations and station-hours per month, per year and overall."""
    return estimates.estimate_distinct_counts(observations(spark, data_dir))


def approx_frequent_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent observer notes per month."""
    return estimates.estimate_frequent_notes(observations(spark, data_dir))


def sampled_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly mean temperature from a 10% sample of readings."""
    return estimates.estimate_monthly_means(observations(spark, data_dir))
