"""Window functions for series that are too large for a single task.

A window partitioned by station would send all rows of the largest station to one task. These
operators instead range-partition on the key and ordering columns, which gives blocks of similar
size regardless of skew. Each block is processed independently, and only one or two rows per block
and key are compared across blocks. Keys must be non-null, and `order_by` must uniquely identify
the rows within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.tasks import spread
from skyledger.workspace import materialise

_BLOCK_COLUMN = "_block"
_SLICE_LENGTH = 4096


def _assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_expr: Column | None = None,
) -> DataFrame:
    """Add a block id. Range boundaries are sampled, so materialise the result before reusing it.

    Passing `block_expr` skips the sampling and its shuffle. It must be non-decreasing in
    `order_by` order, and the rows for each key and block must fit in one task.
    """
    if block_expr is not None:
        return df.withColumn(_BLOCK_COLUMN, block_expr)
    return df.repartitionByRange(*keys, *order_by).withColumn(
        _BLOCK_COLUMN, F.spark_partition_id()
    )


def materialise_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sort `df` into a scratch table, adding a `place` struct of each row's block and position."""
    sort_position = F.struct(
        F.col(_BLOCK_COLUMN), F.monotonically_increasing_id().alias("position")
    )
    sorted_df = _assign_blocks(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialise(sorted_df.withColumn("place", sort_position).drop(_BLOCK_COLUMN))


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_blocks(
    df: DataFrame, block_stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-block statistics. Without keys, broadcast them: at most one row per partition."""
    return df.join(
        block_stats_df if keys else F.broadcast(block_stats_df), [*keys, _BLOCK_COLUMN]
    )


def with_row_numbers(
    sorted_df: DataFrame, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Replace `place` from `materialise_sorted` with a 1-based row number per key, `output_col`.

    Rows may have been filtered out since materialisation, but not from between two remaining rows
    of the same key.
    """
    positioned_df = sorted_df.select("*", "place.*")
    block_sizes_df = positioned_df.groupBy(*keys, _BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.min("position").alias("start")
    )
    rows_before = F.coalesce(
        F.sum("size").over(_preceding_blocks_window(keys)), F.lit(0)
    )
    offsets_df = block_sizes_df.select(
        *keys, _BLOCK_COLUMN, (rows_before + 1 - F.col("start")).alias("shift")
    )
    value_cols = [
        column for column in sorted_df.columns if column not in (*keys, "place")
    ]
    row_number_expr = f"position + shift AS {output_col}"
    return _join_blocks(positioned_df, offsets_df, keys).selectExpr(
        *keys, row_number_expr, *value_cols
    )


def with_preceding_max(
    sorted_df: DataFrame, output_col: str, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add the maximum `value_col` over each key's preceding rows, or null for its first row.

    `sorted_df` must come from `materialise_sorted`.
    """
    positioned_df = sorted_df.select("*", "place.*")
    block_max_df = positioned_df.groupBy(*keys, _BLOCK_COLUMN).agg(
        F.max(value_col).alias("peak")
    )
    prior_max_df = block_max_df.select(
        *keys,
        _BLOCK_COLUMN,
        F.max("peak").over(_preceding_blocks_window(keys)).alias("peak"),
    )
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy("position")
    max_in_block = F.max(value_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest("peak", max_in_block).alias(output_col)
    return _join_blocks(positioned_df, prior_max_df, keys).select(
        *sorted_df.columns, preceding_max
    )


def filter_by_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    condition: Column,
    block_expr: Column | None = None,
) -> DataFrame:
    """Filter rows by `condition`, which may reference the previous and next rows.

    The adjacent rows' `columns` are exposed as the structs `previous` and `next`, which are null
    at the start and end of a key's series. See `_assign_blocks` for `block_expr`.
    """
    row_struct = F.struct(*columns)
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    adjacent_df = _assign_blocks(df, keys, order_by, block_expr).withColumns(
        {
            "previous": F.lag(row_struct).over(block_window),
            "next": F.lead(row_struct).over(block_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    # A key's boundary rows share one window partition; all other rows stay partitioned by block.
    cross_block_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col(_BLOCK_COLUMN))
    ).orderBy(*order_by)
    candidates_df = adjacent_df.filter(is_boundary | condition).withColumns(
        {
            "previous": F.coalesce(
                "previous", F.lag(row_struct).over(cross_block_window)
            ),
            "next": F.coalesce("next", F.lead(row_struct).over(cross_block_window)),
        }
    )
    return candidates_df.filter(condition).drop(_BLOCK_COLUMN)


def find_equal_value_runs(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_expr: Column | None = None,
) -> DataFrame:
    """Return each maximal run of two or more consecutive rows with the same non-null `value_col`.

    `length` is the run's row count, and the structs `first` and `last` hold the `order_by` values
    of its first and last rows. See `_assign_blocks` for `block_expr`.
    """
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    flagged_df = _assign_blocks(df, keys, order_by, block_expr).withColumns(
        {
            "continues": F.lag(value_col).over(block_window) == F.col(value_col),
            "continued": F.lead(value_col).over(block_window) == F.col(value_col),
        }
    )
    # A flag is null at a block boundary, where the run may continue into the adjacent block.
    is_boundary = F.col("continues").isNull() | F.col("continued").isNull()
    starts_segment = ~F.coalesce("continues", F.lit(False))
    segments_df = (
        flagged_df.filter(is_boundary | F.col("continues") | F.col("continued"))
        .withColumn(
            "piece",
            F.count_if(starts_segment).over(block_window.rowsBetween(*running_frame)),
        )
        .groupBy(*keys, _BLOCK_COLUMN, "piece", value_col)
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.max(F.struct(*order_by)).alias("last"),
            F.count("*").alias("length"),
            F.when(~F.bool_or(is_boundary), F.col(_BLOCK_COLUMN)).alias("inside"),
        )
    )
    cross_block_window = Window.partitionBy(*keys, "inside").orderBy(
        _BLOCK_COLUMN, "piece"
    )
    continues_run = (F.col("piece") == 1) & F.lag(value_col).over(
        cross_block_window
    ).eqNullSafe(F.col(value_col))
    return (
        segments_df.withColumn("starts_run", ~continues_run)
        .withColumn(
            "run",
            F.count_if("starts_run").over(
                cross_block_window.rowsBetween(*running_frame)
            ),
        )
        .groupBy(*keys, "inside", "run", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(F.col("length") > 1)
        .drop("inside", "run")
    )


def streak_id(keys: Sequence[str], day_col: str = "utc_day") -> Column:
    """Return a gaps-and-islands id for consecutive days. Requires one row per key and day."""
    return F.unix_date(day_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(day_col)
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per integer `output_col` from `start` to `end`, inclusive.

    Ranges are split into slices and repartitioned first, so long ranges expand in parallel.
    """
    sliced_df = df.withColumn(
        "_slice", F.explode(F.sequence(start, end, F.lit(_SLICE_LENGTH)))
    )
    slice_values = F.sequence(
        "_slice", F.least(F.col("_slice") + _SLICE_LENGTH - 1, end)
    )
    return (
        spread(sliced_df, *keys, "_slice")
        .withColumn(output_col, F.explode(slice_values))
        .drop("_slice")
    )
