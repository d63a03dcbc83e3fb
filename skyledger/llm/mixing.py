"""Resample sources to target mixture weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document gets two guaranteed copies. To fill the
remainder, documents are ranked by random odds divided by their inclusion odds and selected in that
order until the sample reaches its fixed size. Sample size is measured in words rather than
documents so that a few long texts cannot skew the mix. The final slot goes to whichever of the
next documents best fits the remaining gap. Uses only built-in Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small, join_null_safe
from skyledger.operators.ordering import materialise_sorted, with_row_numbers
from skyledger.workspace import materialise, materialise_result

_MIN_PREFERENCE = 1e-9
_NUM_SORTED_BUCKETS = 8


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("last", F.col("source").isNull())
    )
    ranked = with_row_numbers(
        materialise_sorted(sources, [], ["last", "source"]), "rank", []
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([*map(float, cycle)]), cycle_index).alias("weight")
    )


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the total size by weight, redistributing any excess until no source exceeds its cap."""
    weight = F.col("weight")
    max_size = F.col("source_size") * max_copies
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > max_size
        num_capped, remaining_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, max_size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, max_size)
            )
        size_per_weight = remaining_size / uncapped_weight
        prev_num_capped = num_capped


def _add_pareto_ranks(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add each document's guaranteed copy count (`certain`), Pareto `rank` and rank `bucket`.

    A source with n documents has about sqrt(n) buckets of about sqrt(n) documents, ordered by rank.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    sample_size = fraction * F.col("source_size")
    inclusion_prob = F.least(
        F.try_divide(sample_size * F.col("preference"), "preferred_size"), F.lit(1.0)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    rank = F.col("rank")
    rank_quantile = rank * fraction / (rank * fraction + 1 - fraction)
    return (
        join_null_safe(docs, broadcast_if_small(plan), ["source"])
        .withColumns({"certain": F.floor(rate), "wanted": sample_size})
        .withColumn(
            "rank",
            uniform / (1 - uniform) * F.try_divide(1 - inclusion_prob, inclusion_prob),
        )
        .withColumn("bucket", F.floor(rank_quantile * F.sqrt("documents")))
    )


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the sample cutoffs for each source.

    `last_bucket` and `last_rank` mark the last bucket and rank that fit in the sample, and
    `closing_rank` identifies the document that best fills the remaining gap. Only a few buckets,
    starting at `last_bucket`, are sorted.
    """
    total_size = F.sum("size").alias("size")
    sample_size = F.col("wanted")
    eligible = ranked.filter((F.col("size") > 0) & (sample_size > 0))

    def cumulative_size_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    buckets = eligible.groupBy("source", "wanted", "bucket").agg(total_size)
    last_buckets = materialise(
        buckets.withColumn("missing", sample_size - cumulative_size_before("bucket"))
        .filter((F.col("missing") > 0) & (F.col("missing") <= F.col("size")))
        .select("source", F.col("bucket").alias("last_bucket"), "missing")
    )
    is_near_cutoff = (F.col("bucket") - F.col("last_bucket")).between(
        0, _NUM_SORTED_BUCKETS - 1
    )
    fits = F.col("fits")
    rank = F.col("rank")
    gap = F.col("gap")
    selected_size = F.sum(F.when(fits, F.col("size")).otherwise(0)).over(
        Window.partitionBy("source")
    )
    size_error = F.abs(F.col("size") - gap)
    return (
        join_null_safe(eligible, broadcast_if_small(last_buckets), ["source"])
        .filter(is_near_cutoff)
        .groupBy("source", "last_bucket", "missing", rank)
        .agg(total_size)
        .withColumn(
            "fits", cumulative_size_before("rank") + F.col("size") <= F.col("missing")
        )
        .withColumn("gap", F.col("missing") - selected_size)
        .groupBy("source", "last_bucket")
        .agg(
            F.max(F.when(fits, rank)).alias("last_rank"),
            F.min_by(
                rank, F.when(~fits & (size_error < gap), F.array(size_error, rank))
            ).alias("closing_rank"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    preference: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns each `row` of `docs` with its `size`, `source_size`, source `target` and `copies`.

    The total budget is `share` times the size of all documents. It is split between sources by
    their `weight` in `weights`, and each source is capped at `max_copies` times its own size. A
    source deviates from its target by at most half a document. A document's probability of being
    sampled for an extra copy is proportional to its `preference`, which is uniform by default.
    Null, non-positive and non-finite preferences are replaced with the minimum.

    The result depends on `seed` and the document ids, not on partitioning. A null source forms its
    own group, and a source without a weight is not sampled. Null sizes count as 0, and empty
    documents get no copies. Rows with tied ranks, such as duplicates, are sampled together or not
    at all.
    """
    raw_preference = (F.lit(1.0) if preference is None else preference).cast("double")
    is_valid_preference = (raw_preference > _MIN_PREFERENCE) & (
        raw_preference < float("inf")
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.when(is_valid_preference, raw_preference)
        .otherwise(_MIN_PREFERENCE)
        .alias("preference"),
    )

    def build_sampling_plan() -> DataFrame:
        sizes = materialise(rows.drop("row"))
        totals = sizes.groupBy("source").agg(
            F.count("*").alias("documents"),
            F.sum("size").alias("source_size"),
            F.sum(F.col("size") * F.col("preference")).alias("preferred_size"),
        )
        source_weights = weights.groupBy("source").agg(
            F.max(F.col("weight").cast("double")).alias("weight")
        )
        weighted = join_null_safe(totals, source_weights, ["source"], "left").fillna(
            0.0, ["weight"]
        )
        sources = materialise(
            weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        targets = _allocate_targets(sources, share, max_copies)
        return join_null_safe(
            targets,
            _find_sample_cutoffs(_add_pareto_ranks(sizes, targets, seed)),
            ["source"],
            "left",
        )

    plan = materialise_result(docs.sparkSession, build_sampling_plan)
    is_sampled = F.expr(
        "bucket < last_bucket OR rank <= last_rank OR rank = closing_rank"
    )
    copies = F.col("certain") + F.when(is_sampled, 1).otherwise(0)
    copies = F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies")
    return _add_pareto_ranks(rows, plan, seed).select(
        "row", "size", "source_size", "target", copies
    )


def explode_copies(mix: DataFrame) -> DataFrame:
    """Expand the output of `mix_sources` into the original rows, each repeated `copies` times."""
    return mix.select(F.inline(F.array_repeat("row", F.col("copies"))))
