"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

Identical sets are deduplicated first. Chosen-path trees then generate candidate groups from
sketches alone, and only the candidates are shingled again to verify each edge on the full sets.
Each task emits a spanning forest of its verified edges rather than the full edge list.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.chosen_path import SimilarityConfig, find_candidates, weight
from skyledger.llm.forests import find_components, find_component_roots
from skyledger.llm.shingles import shingle_documents, sketch_documents
from skyledger.operators.joins import (
    broadcast_if_small,
    join_salted,
    join_broadcast_or_salted,
)
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise, materialise_result

register_pickle_by_value(__name__)

_MAX_MATRIX_CELLS = 1 << 22


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute pairwise set intersection sizes as a product of incidence matrices.

    Only the off-diagonal entries are meaningful.
    """
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = batches.segment_ids(offsets)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    num_sets = len(offsets) - 1
    num_shared = np.count_nonzero(counts > 1)
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // num_sets
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (num_sets, min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verify_candidates(
    groups: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return a spanning forest of the verified edges within each size-bounded `node` of `groups`."""

    def verify_batch(
        batch: pa.RecordBatch, node_slices: list[slice]
    ) -> batches.OutputBatches:
        shingles = batch["shingles"].flatten().to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        batch_offsets = batches.sizes_to_offsets(
            batch["shingles"].value_lengths().to_numpy()
        )
        for rows in node_slices:
            offsets = batch_offsets[rows.start : rows.stop + 1]
            sizes = np.diff(offsets)
            overlaps = _compute_intersection_sizes(
                shingles[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            is_similar = 100 * overlaps >= threshold_pct * (
                sizes[:, None] + sizes - overlaps
            )
            roots = find_component_roots(doc_ids[rows], *np.nonzero(is_similar))
            is_non_root = roots != doc_ids[rows]
            yield doc_ids[rows][is_non_root], roots[is_non_root]

    members = shingle_sets.join(broadcast_if_small(groups), "doc_id")
    return batches.map_groups(members, "node", verify_batch, "doc_id long, other long")


def _compare_with_pivots(
    dense_nodes: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Flag whether each member of a dense node is `linked` to its most central document, the `pivot`.

    Every tree rediscovers the same large clusters, so nodes that share a pivot are merged into one
    group.
    """
    pivot = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("pivot")
    pivots = materialise(dense_nodes.groupBy("node").agg(pivot))
    pivot_groups = join_broadcast_or_salted(
        dense_nodes, pivots, ["node"], "doc_id"
    ).select("pivot", "doc_id")
    members = shingle_sets.join(
        broadcast_if_small(pivot_groups.distinct(), made_of=dense_nodes), "doc_id"
    )
    pivot_sets = shingle_sets.toDF("pivot", "pivot_shingles").join(
        broadcast_if_small(pivots), "pivot", "semi"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("pivot_shingles")
    return join_salted(members, pivot_sets, ["pivot"], "doc_id").select(
        "pivot",
        "doc_id",
        F.size("shingles").alias("n_shingles"),
        ((100 + threshold_pct) * overlap >= threshold_pct * total_size).alias("linked"),
    )


def _build_tiles(
    pivot_comparisons: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build size-bounded tiles that pair each unlinked member with the rest of its pivot group.

    Members linked to the pivot are already in the same component and need not be compared with each
    other. Unlinked members fill the group's first blocks, and each tile pairs one of those blocks
    with itself or a later block.
    """

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, weight(similarity)).otherwise(0))
        return F.ceil(total_weight / similarity.node_limit)

    is_linked = F.col("linked")
    block = F.col("block")
    other_block = F.col("other")
    count_exprs = count_blocks(~is_linked).alias("open"), count_blocks(is_linked).alias(
        "done"
    )
    doc_hash = F.xxhash64("doc_id")
    unlinked_blocks = F.col("open")
    linked_blocks = F.col("done")
    block_counts = materialise(
        pivot_comparisons.groupBy("pivot").agg(*count_exprs).filter(unlinked_blocks > 0)
    )
    num_paired_blocks = unlinked_blocks + F.when(is_linked, 0).otherwise(linked_blocks)
    members = join_broadcast_or_salted(
        pivot_comparisons, block_counts, ["pivot"], "doc_id"
    ).select(
        "pivot",
        "doc_id",
        F.when(is_linked, unlinked_blocks + F.pmod(doc_hash, linked_blocks))
        .otherwise(F.pmod(doc_hash, unlinked_blocks))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("other"),
    )
    tile_id = F.xxhash64(
        "pivot", F.least(block, other_block), F.greatest(block, other_block)
    )
    return members.select(tile_id.alias("node"), "doc_id")


def _find_similar_pairs(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return document pairs from `sketches` with the same connected components as the verified edges."""
    groups, dense_nodes = find_candidates(sketches, similarity)
    candidate_ids = broadcast_if_small(
        groups.select("doc_id").union(dense_nodes.select("doc_id"))
    )
    texts = batches.select_id_and_text(docs).join(candidate_ids, "doc_id", "semi")
    shingle_sets = materialise(
        shingle_documents(texts, similarity.words).dropDuplicates(["doc_id"])
    )
    if dense_nodes.isEmpty():
        return _verify_candidates(groups, shingle_sets, similarity.percent)
    pivot_comparisons = materialise(
        _compare_with_pivots(dense_nodes, shingle_sets, similarity.percent)
    )
    forests = _verify_candidates(
        groups.union(_build_tiles(pivot_comparisons, similarity)),
        shingle_sets,
        similarity.percent,
    )
    return forests.union(pivot_comparisons.filter("linked").select("doc_id", "pivot"))


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Each document is represented by the distinct shingles of its full text, with ASCII letters
    lowercased. A text shorter than one shingle counts as a single shingle. Shingles are compared by
    64-bit hash, and the similarity threshold is inclusive.

    `component_id` is the smallest id in the connected component, and only that document is `kept`.
    Rows with a null text, no words or a null id match nothing and are always kept. Rows with the
    same id are treated as one document and get the same result.
    """

    def assign_clusters() -> DataFrame:
        sketches = materialise(sketch_documents(docs, similarity.words))
        is_comparable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        min_exprs = [
            F.min(name).alias(name) for name in sketches.drop("digest").columns
        ]
        unique_sketches = materialise(
            sketches.filter(is_comparable).groupBy("digest").agg(*min_exprs)
        )
        components = find_components(
            materialise(_find_similar_pairs(docs, unique_sketches, similarity))
        )
        clusters = unique_sketches.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select("digest", F.coalesce("component", "doc_id").alias("component"))
        component = F.when(is_comparable, F.col("component")).otherwise(F.col("doc_id"))
        return join_salted(
            sketches.drop("sketch"), clusters, ["digest"], "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    with batches.bounded(docs.sparkSession):
        return materialise_result(docs.sparkSession, assign_clusters)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_classes` marks as `kept`, with all columns."""
    duplicate_ids = (
        near_duplicate_classes(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti").select(
        "row.*"
    )
