"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

The root of each tree samples `1 / threshold` MinHash tokens on average and sends each document to
one child per sampled token value, so a similar pair shares one child on average. Small nodes are
compared exhaustively. Large nodes are split again unless they are dense, meaning their documents
are too similar for a split to separate them. Below the root, nodes sample as many tokens as
possible without increasing the total work. A similar pair then survives to any depth with a fixed
probability, so the number of trees depends only on the target recall.

All trees are built together. Large nodes are summarised with map-side partial aggregation, so
their documents are never collected in a single task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.forests import find_component_roots
from skyledger.llm.shingles import SHORT_SKETCH_SIZE, SKETCH_SIZE
from skyledger.operators.joins import join_broadcast_or_salted
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise

register_pickle_by_value(__name__)

# A node is dense if its mean pairwise similarity is at least this fraction of the threshold.
_DENSE_NODE_THRESHOLD = 0.75
_LEVELS_PER_PASS = 2
_MAX_TREES = 200
# Fraction of the false-negative budget (1 - recall) allocated to the sketch comparison.
_SKETCH_MISS_RATE = 0.01
_SHINGLES_PER_WEIGHT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of `words`-word shingles at a Jaccard threshold of `percent`%.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. A node is small if it has at most `node_limit` documents, with long
    documents counting as several.
    """

    percent: int = 80
    words: int = 5
    recall: float = 0.9999
    node_limit: int = 512

    def __post_init__(self):
        if not (
            30 <= self.percent <= 100 and 0 < self.recall < 1 and self.node_limit >= 8
        ):
            raise ValueError(
                "percent must be 30 to 100, recall below 1 and node_limit at least 8"
            )


class CandidateGroups(NamedTuple):
    """Groups of candidate documents, as (`node`, `doc_id`) rows.

    Nodes in `small` have bounded size and must be compared exhaustively. Nodes in `dense` may have
    any size; `centrality` measures how representative a member is of its node.
    """

    small: DataFrame
    dense: DataFrame


def weight(config: SimilarityConfig) -> Column:
    """Return a document's contribution to its node's size, based on `n_shingles`."""
    uncapped_weight = F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT) + 1
    return F.least(uncapped_weight, F.lit(config.node_limit // 8))


def _agreement_distribution(config: SimilarityConfig, num_tokens: int) -> np.ndarray:
    """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
    p, n = config.percent / 100, num_tokens
    return np.array([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def _min_agreement(config: SimilarityConfig) -> int:
    """Return the minimum number of matching sketch digits for a pair to remain a candidate."""
    cdf = np.cumsum(_agreement_distribution(config, SHORT_SKETCH_SIZE))
    return int(cdf.searchsorted((1 - config.recall) * _SKETCH_MISS_RATE))


def _compute_fan_outs(config: SimilarityConfig) -> tuple[float, float]:
    """Return the expected number of tokens sampled at a root and at any other node."""
    return 100 / config.percent, 100 / (_DENSE_NODE_THRESHOLD * config.percent)


def count_required_trees(config: SimilarityConfig) -> int:
    """Return the number of trees needed for the recall, from a pair's path survival probability."""
    agreement = np.linspace(0, 1, SKETCH_SIZE + 1)
    root_fan_out, inner_fan_out = _compute_fan_outs(config)
    survival_prob = 1.0
    for fan_out in [*[inner_fan_out] * 1000, root_fan_out]:
        (frac_part, int_part), branch_prob = (
            math.modf(fan_out),
            agreement * survival_prob,
        )
        survival_prob = 1 - (1 - branch_prob) ** int_part * (
            1 - frac_part * branch_prob
        )
    pmf = _agreement_distribution(config, SKETCH_SIZE)
    for num_trees in range(1, _MAX_TREES):
        if pmf @ (1 - survival_prob) ** num_trees <= (1 - config.recall) * (
            1 - _SKETCH_MISS_RATE
        ):
            return num_trees
    raise ValueError(f"The sketches are too short for this recall at {config.percent}%")


def _split_nodes(members: DataFrame, fan_out: float) -> DataFrame:
    """Assign each node's documents to its children. The node id seeds the token sampling."""
    sample_hash = F.xxhash64("node", "selection")
    is_selected = F.shiftrightunsigned(sample_hash, 32) / 2**32 < fan_out - F.col(
        "selection"
    )
    token = F.substring(
        "sketch", (F.pmod(sample_hash, F.lit(SKETCH_SIZE)) * 4 + 1).cast("int"), 4
    )
    return (
        members.withColumn(
            "selection", F.explode(F.lit(list(range(math.ceil(fan_out)))))
        )
        .filter(is_selected)
        .withColumn("node", F.xxhash64(sample_hash, token))
        .drop("selection")
    )


def _profile_nodes(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each node's `dense` flag and `consensus`, the bitwise majority of its `signs`.

    Two documents agree on a sign bit above chance in proportion to their similarity. With bits
    mapped to 1 or -1, a bit's squared mean therefore estimates the mean pairwise similarity.
    """
    bit_means_sql = ", ".join(
        f"avg(getbit(signs, {bit}))" for bit in reversed(range(SHORT_SKETCH_SIZE))
    )
    sum_squares_sql = (
        "aggregate(shares, 0D, (total, share) -> total + pow(2 * share - 1, 2))"
    )
    majority_sql = "aggregate(shares, 0L, (bits, share) -> shiftleft(bits, 1) | bigint(share > 0.5))"
    return (
        members.groupBy("node")
        .agg(F.expr(f"array({bit_means_sql}) AS shares"))
        .selectExpr(
            "node",
            f"{sum_squares_sql} / {SHORT_SKETCH_SIZE} >= {_DENSE_NODE_THRESHOLD * config.percent / 100} AS dense",
            f"{majority_sql} AS consensus",
        )
    )


def _grow_trees(
    sketches: DataFrame, config: SimilarityConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the members of the small nodes and of the dense nodes for each pass over the trees."""
    root_fan_out, inner_fan_out = _compute_fan_outs(config)
    roots = F.explode(F.sequence(F.lit(1), F.lit(count_required_trees(config))))
    members = _split_nodes(sketches.withColumn("node", roots), root_fan_out)
    centrality = (-F.bit_count(F.col("signs").bitwiseXOR(F.col("consensus")))).alias(
        "centrality"
    )
    while True:
        node_sizes = members.groupBy("node").agg(F.sum(weight(config)).alias("size"))
        large_nodes = materialise(
            node_sizes.filter(F.col("size") > config.node_limit).select("node")
        )
        if large_nodes.isEmpty():
            yield members, members.limit(0).selectExpr(
                "node", "doc_id", "0 AS centrality"
            )
            return
        large_members = join_broadcast_or_salted(
            members, large_nodes, ["node"], "doc_id", "semi"
        )
        profiles = materialise(_profile_nodes(large_members, config))
        profiled_members = materialise(
            join_broadcast_or_salted(members, profiles, ["node"], "doc_id")
        )
        small_members = join_broadcast_or_salted(
            members, large_nodes, ["node"], "doc_id", "anti"
        )
        yield small_members, profiled_members.filter("dense").select(
            "node", "doc_id", centrality
        )
        if profiles.filter("NOT dense").isEmpty():
            return
        members_to_split = profiled_members.filter("NOT dense").select(members.columns)
        members = reduce(
            _split_nodes, [inner_fan_out] * _LEVELS_PER_PASS, members_to_split
        )


def _compare_sketches(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split each small node into candidate groups by comparing its sketches pairwise.

    Each group is keyed by its smallest id. Groups that different trees find for the same cluster
    therefore merge, and the cluster is verified only once.
    """
    min_agreement = _min_agreement(config)

    def compare_nodes(
        batch: pa.RecordBatch, node_slices: list[slice]
    ) -> batches.OutputBatches:
        packed = batches.to_matrix(batch["digits"], np.uint8)
        ids = batch["doc_id"].to_numpy()
        digits = np.hstack([packed >> 4, packed & 15])
        for rows in (rows for rows in node_slices if rows.stop - rows.start > 1):
            agreement = (digits[rows, None] == digits[None, rows]).sum(
                axis=2, dtype=np.uint8
            )
            is_similar = agreement >= min_agreement
            if np.count_nonzero(is_similar) > len(is_similar):
                has_match = is_similar.sum(axis=1) > 1
                yield find_component_roots(ids[rows], *np.nonzero(is_similar))[
                    has_match
                ], ids[rows][has_match]

    return batches.map_groups(
        members, "node", compare_nodes, "node long, doc_id long"
    ).distinct()


def find_candidates(sketches: DataFrame, config: SimilarityConfig) -> CandidateGroups:
    """Find candidate groups at the target recall from materialised `sketch_documents` output."""
    small, dense = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in zip(*_grow_trees(sketches, config))
    )
    groups = _compare_sketches(small.select("node", "doc_id", "digits"), config)
    return CandidateGroups(materialise(groups), materialise(dense))
