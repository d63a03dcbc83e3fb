"""Approximate aggregates from mergeable sketches and samples, with cost independent of skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analysis.regions import period_labels, with_region
from skyledger.functions.times import epoch_hour, month_start
from skyledger.operators.cleaning import (
    deduplicate,
    filter_valid_timestamps,
    filter_valid_rows,
)
from skyledger.schema import CORE_MEASURES, READING_DEDUP_KEY, STATION_ID

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# With this many counters, the error in a note's count is under 0.1% of that month's rows.
_MAX_TRACKED_NOTES = 4096


def estimate_quantiles(
    readings: DataFrame, stations: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate core measure percentiles per region and month, with rank error of 1/`accuracy`."""
    probabilities = list(QUANTILES.values())
    sketches = [
        F.percentile_approx(name, probabilities, accuracy).alias(name)
        for name in CORE_MEASURES
    ]
    quantiles = [
        F.col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        with_region(readings, stations)
        .groupBy("region_code", month_start())
        .agg(F.count("*").alias("readings"), *sketches)
        .unpivot(
            ["region_code", "month", "readings"], CORE_MEASURES, "measure", "values"
        )
        .select("region_code", "month", "measure", "readings", *quantiles)
    )


def estimate_distinct_counts(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and station-hours per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    distinct_exprs = {
        "stations": F.col(STATION_ID),
        "station_hours": F.xxhash64(STATION_ID, epoch_hour(F.col("observed_at"))),
    }
    sketches = [
        F.hll_sketch_agg(expr, _HLL_BITS).alias(name)
        for name, expr in distinct_exprs.items()
    ]
    periods = F.array(*period_labels(F.col("month")).values(), F.lit("all"))
    return (
        filter_valid_timestamps(observations)
        .groupBy(month_start())
        .agg(F.count("*").alias("raw_rows"), *sketches)
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_exprs
            ),
        )
    )


def estimate_frequent_notes(
    observations: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find notes estimated to make up at least `min_share` of a month's non-null notes.

    Only fixed-size sketches are shuffled, never the long tail of rare notes.
    """
    # At most 1/min_share notes can meet the threshold; double that to allow for estimation error.
    top_notes = F.expr(
        f"approx_top_k(note, {int(2 / min_share)}, {_MAX_TRACKED_NOTES})"
    )
    return (
        filter_valid_timestamps(observations.filter(F.col("note").isNotNull()))
        .groupBy(month_start())
        .agg(F.count("*").alias("noted_rows"), top_notes.alias("leaders"))
        .select(
            "month", "noted_rows", F.inline("leaders").alias("note", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("noted_rows"))
        .select("month", "note", "noted_rows", "estimated_rows")
    )


def estimate_monthly_means(
    observations: DataFrame, sample_modulus: int = 10
) -> DataFrame:
    """Estimate monthly mean temperature and its standard error from a sample of clean readings.

    About one in `sample_modulus` readings is selected by content hash. The sample is deterministic
    and duplicates are selected together, so deduplication only has to shuffle the sample.
    """
    is_sampled = F.pmod(F.xxhash64(*READING_DEDUP_KEY), F.lit(sample_modulus)) == 0
    sample_df = deduplicate(filter_valid_rows(observations).filter(is_sampled))
    return sample_df.groupBy(month_start()).agg(
        F.count("*").alias("sampled"),
        F.avg("temperature_c").alias("estimate_c"),
        (F.stddev_samp("temperature_c") / F.sqrt(F.count("*"))).alias(
            "standard_error_c"
        ),
    )
