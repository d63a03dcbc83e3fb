"""Monthly mean temperatures with outliers removed by iterative sigma clipping.

Each station-month is first reduced to a histogram of its distinct temperatures. Histograms within
a size limit are clipped to convergence in a single task. Larger ones stay distributed and need
one aggregation per iteration. Both paths give the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import month_start
from skyledger.operators.joins import join_null_safe
from skyledger.schema import STATION_ID
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise

register_pickle_by_value(__name__)

CLIP_SIGMAS = 3.0
# Prevents floating-point error from clipping a group of equal values.
CLIP_TOLERANCE = 1e-9
MAX_IN_TASK_VALUES = 4096

_GROUP_KEYS = [STATION_ID, "month"]
_RESULT_FIELDS = {
    "readings": "bigint",
    "kept": "bigint",
    "rounds": "int",
    "avg_temperature_c": "double",
    "clipped_temperature_c": "double",
}


def _clip_histograms(histograms: pa.Array) -> pa.Array:
    """Sigma-clip a batch of histograms, excluding each from further iterations once it converges."""
    n_groups = len(histograms)
    group_ids = histograms.value_parent_indices().to_numpy()
    values, counts = (field.to_numpy() for field in histograms.flatten().flatten())
    n_readings = np.bincount(group_ids, counts, n_groups)
    raw_mean = np.bincount(group_ids, counts * values, n_groups) / n_readings
    n_kept = n_readings.copy()
    clipped_mean = raw_mean.copy()
    iterations = np.zeros(n_groups, np.int32)
    with np.errstate(invalid="ignore", over="ignore"):
        while group_ids.size:
            total = np.bincount(group_ids, counts, n_groups)
            mean = np.bincount(group_ids, counts * values, n_groups) / total
            n_kept[total > 0], clipped_mean[total > 0] = (
                total[total > 0],
                mean[total > 0],
            )
            deviation = np.abs(values - mean[group_ids])
            stddev = np.sqrt(
                np.bincount(group_ids, counts * deviation**2, n_groups) / total
            )
            is_outlier = deviation > CLIP_SIGMAS * stddev[group_ids] + CLIP_TOLERANCE
            has_outliers = np.bincount(group_ids, is_outlier, n_groups) > 0
            iterations += has_outliers
            is_active = has_outliers[group_ids] & ~is_outlier
            group_ids, values, counts = (
                group_ids[is_active],
                values[is_active],
                counts[is_active],
            )
    result_arrays = [
        n_readings.astype(np.int64),
        n_kept.astype(np.int64),
        iterations,
        raw_mean,
        clipped_mean,
    ]
    return pa.StructArray.from_arrays(result_arrays, list(_RESULT_FIELDS))


def _clip_locally(histogram_df: DataFrame) -> DataFrame:
    clip_udf = F.arrow_udf(
        _clip_histograms, ", ".join(map(" ".join, _RESULT_FIELDS.items()))
    )
    bins = F.collect_list(F.struct("value", "count"))
    grouped_df = histogram_df.groupBy(*_GROUP_KEYS).agg(bins.alias("bins"))
    return grouped_df.select(*_GROUP_KEYS, clip_udf("bins").alias("outcome")).select(
        *_GROUP_KEYS, "outcome.*"
    )


def _clip_distributed(histogram_df: DataFrame) -> DataFrame:
    value, count = F.col("value"), F.col("count")

    def count_and_mean(df: DataFrame, count_col: str, mean_col: str) -> DataFrame:
        return df.groupBy(*_GROUP_KEYS).agg(
            F.sum(count).alias(count_col),
            (F.sum(count * value) / F.sum(count)).alias(mean_col),
        )

    # Clipped bins are not dropped, only tagged with the iteration that removed them.
    bins_df = histogram_df.withColumn("removed_in", F.lit(0))
    iteration = 0
    is_retained = F.col("removed_in") == 0
    while not bins_df.filter(F.col("removed_in") == iteration).isEmpty():
        iteration += 1
        with_mean_df = join_null_safe(
            bins_df,
            count_and_mean(bins_df.filter(is_retained), "total", "mean"),
            _GROUP_KEYS,
        )
        deviation = F.abs(value - F.col("mean"))
        variance = F.sum(count * deviation * deviation) / F.sum(count)
        stddev_df = (
            with_mean_df.filter(is_retained)
            .groupBy(*_GROUP_KEYS)
            .agg(F.sqrt(variance).alias("spread"))
        )
        is_outlier = is_retained & (
            deviation > CLIP_SIGMAS * F.col("spread") + CLIP_TOLERANCE
        )
        removed_in = (
            F.when(is_outlier, iteration)
            .otherwise(F.col("removed_in"))
            .alias("removed_in")
        )
        tagged_df = join_null_safe(with_mean_df, stddev_df, _GROUP_KEYS).select(
            *_GROUP_KEYS, value, count, removed_in
        )
        bins_df = materialise(tagged_df)
    return (
        count_and_mean(bins_df, "readings", "avg_temperature_c")
        .join(
            count_and_mean(
                bins_df.filter(is_retained), "kept", "clipped_temperature_c"
            ),
            _GROUP_KEYS,
        )
        .join(
            bins_df.groupBy(*_GROUP_KEYS).agg(F.max("removed_in").alias("rounds")),
            _GROUP_KEYS,
        )
        .select(*_GROUP_KEYS, *_RESULT_FIELDS)
    )


def compute_sigma_clipped_means(
    readings: DataFrame, max_in_task_values: int = MAX_IN_TASK_VALUES
) -> DataFrame:
    """Compute the mean temperature per station and month, before and after 3-sigma clipping.

    `rounds` counts the iterations that removed at least one value. Months with at most
    `max_in_task_values` distinct temperatures are clipped in a single task.
    """
    values_df = readings.select(
        STATION_ID, month_start(), F.col("temperature_c").alias("value")
    )
    histogram_df = materialise(values_df.groupBy(*_GROUP_KEYS, "value").count())
    group_sizes_df = histogram_df.groupBy(*_GROUP_KEYS).count()
    large_groups_df = materialise(
        group_sizes_df.filter(F.col("count") > max_in_task_values).drop("count")
    )
    if large_groups_df.isEmpty():
        return _clip_locally(histogram_df)
    small_results_df = _clip_locally(
        join_null_safe(histogram_df, large_groups_df, _GROUP_KEYS, "left_anti")
    )
    return small_results_df.union(
        _clip_distributed(join_null_safe(histogram_df, large_groups_df, _GROUP_KEYS))
    )
