"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import clamp
from skyledger.operators.joins import join_null_safe
from skyledger.workspace import materialise


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact median of each key's non-null `value_col` values as `output_col`.

    Spark's built-in `median` holds all of a group's values in one task's memory. This function
    first uses approximate percentiles to find bounds that are guaranteed to contain the median.
    Clamping to those bounds preserves the median and collapses most values into two counts before
    the shuffle. `accuracy` affects only how tight the bounds are. `df` is read twice.
    """
    values_df = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    margin = min(0.5, 4 / accuracy)
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    # Approximate percentiles depend on input order, so materialise them to keep retries consistent.
    bounds_df = materialise(values_df.groupBy(*keys).agg(bounds.alias("bracket")))
    counts_df = (
        join_null_safe(values_df, bounds_df, keys)
        .groupBy(
            *keys,
            clamp(value_col, F.col("bracket")[0], F.col("bracket")[1]).alias(value_col),
        )
        .count()
    )
    key_window = Window.partitionBy(*keys)
    cumulative_df = counts_df.withColumns(
        {
            "upto": F.sum("count").over(key_window.orderBy(value_col)),
            "total": F.sum("count").over(key_window),
        }
    )
    is_middle_value = F.col("total").between(
        2 * (F.col("upto") - F.col("count")), 2 * F.col("upto")
    )
    return (
        cumulative_df.filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
