"""Near-duplicate vector detection with a cosine self-join over an IVF-PQ index.

Identical vectors are deduplicated first. Each distinct vector is a member of one inverted list and
a query in every list it probes. Lookup tables over the PQ codes prune nearly all pairs, using each
member's quantisation error as a margin so that pruning drops no true match. The remaining pairs are
reranked by exact cosine similarity. Long lists are split into tiles of bounded size, and each tile
emits link counts and a spanning forest instead of its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.forests import find_components, find_component_roots
from skyledger.llm.quantisation import (
    IvfPqIndex,
    fit_index,
    rescale_vectors,
    l2_normalise,
)
from skyledger.operators.joins import join_salted
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise, materialise_result

register_pickle_by_value(__name__)

_SAMPLES_PER_LIST = 8
_QUERY_BLOCKS_PER_TILE = 8
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least `cosine`.

    A pair exactly at the threshold is found with probability `recall`. The index is trained on at
    most `sample_size` vectors, and its probe count is tuned on a held-out sample of the same size.
    The number of inverted lists is the square root of the vector count, capped so that each list
    has eight training samples. Members and queries are compared in blocks of `block` vectors each.
    """

    cosine: float = 0.95
    recall: float = 0.995
    sample_size: int = 32768
    block: int = 1024


def _to_vector_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch["embedding"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _train_index(
    vectors: DataFrame, num_vectors: int, config: VectorSearchConfig
) -> IvfPqIndex:
    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(num_vectors))
    num_samples = 2 * config.sample_size
    sampled_df = vectors.filter(sample_key < num_samples).orderBy(sample_key, "vec_id")
    samples = _to_vector_matrix(
        sampled_df.limit(num_samples).select("embedding").toArrow()
    )
    train_sample, held_out = np.array_split(samples, 2)
    num_lists = max(
        min(math.isqrt(num_vectors), len(train_sample) // _SAMPLES_PER_LIST), 1
    )
    return fit_index(train_sample, held_out, num_lists, config.cosine, config.recall)


def _assign_to_lists(vectors: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    """Add each vector's probed `lists`, its PQ `codes` in the first, and quantisation `error`."""

    def assign_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> batches.OutputBatches:
        index = IvfPqIndex(*broadcast_index.value)
        for batch in record_batches:
            unit_vectors = l2_normalise(_to_vector_matrix(batch))
            list_ids = index.lists(unit_vectors)
            codes, errors = index.encode(unit_vectors - index.centres[list_ids[:, 0]])
            probed_lists = pa.FixedSizeListArray.from_arrays(
                list_ids.reshape(-1), index.probes
            )
            yield *batch.columns, probed_lists, batches.to_binary_column(codes), errors

    input_df = vectors.select("vec_id", "copies", "embedding")
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in input_df.dtypes)
    return batches.map_partitions(
        input_df,
        assign_partition,
        f"{input_schema}, lists array<int>, codes binary, error float",
    )


def _build_tiles(assigned_df: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Within each list, replicate members to every query block and queries to every member block."""
    entries = assigned_df.select(
        "*", F.posexplode(F.array_prepend("lists", F.col("lists")[0]))
    )
    entries = entries.withColumns({"member": F.col("pos") == 0, "list": F.col("col")})
    is_member = F.col("member")
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    block_counts = entries.groupBy("list").agg(
        F.ceil(F.count_if(is_member) / config.block).alias("member_blocks"),
        F.ceil(F.count_if(~is_member) / config.block / _QUERY_BLOCKS_PER_TILE).alias(
            "query_blocks"
        ),
    )
    num_own_blocks = F.when(is_member, F.col("member_blocks")).otherwise(
        F.col("query_blocks")
    )
    num_other_blocks = F.col("member_blocks") + F.col("query_blocks") - num_own_blocks
    own_block = F.pmod(F.xxhash64("vec_id", "list"), num_own_blocks)
    other_block = F.col("other")
    tile_id = F.when(is_member, F.xxhash64("list", own_block, other_block)).otherwise(
        F.xxhash64("list", other_block, own_block)
    )
    return (
        entries.join(
            F.broadcast(block_counts.filter(F.col("member_blocks") > 0)), "list"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_other_blocks - 1)))
        .withColumns({"tile": tile_id, "codes": F.when(is_member, F.col("codes"))})
        .select(
            "tile", "list", "member", "vec_id", "copies", "embedding", "codes", "error"
        )
    )


def _rerank(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray, min_cosine: float
):
    """Return the `left` and `right` indices of the `candidates` that pass the exact cosine test."""
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    left = rescale_vectors(left[rows])
    right = rescale_vectors(right[columns])
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    matches = np.nonzero(
        (left @ right.T / norm_products >= min_cosine)
        & candidates[np.ix_(rows, columns)]
    )
    return rows[matches[0]], columns[matches[1]]


def _search_neighbours(
    vectors: DataFrame, num_vectors: int, config: VectorSearchConfig
) -> DataFrame:
    """Return partial `n_links` counts and local component `root` ids for same-dimension vectors."""
    broadcast_index = vectors.sparkSession.sparkContext.broadcast(
        tuple(_train_index(vectors, num_vectors, config))
    )

    def scan_tiles(
        batch: pa.RecordBatch, tile_slices: list[slice]
    ) -> batches.OutputBatches:
        index = IvfPqIndex(*broadcast_index.value)
        embeddings = _to_vector_matrix(batch)
        ids, copies, list_ids, errors, is_member = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("vec_id", "copies", "list", "error", "member")
        )
        max_sq_distance = (
            np.square(math.sqrt(2 - 2 * config.cosine) + errors) + _ROUNDING_TOLERANCE
        )
        for tile in tile_slices:
            rows = np.arange(tile.start, tile.stop)
            members = rows[is_member[tile]]
            all_queries = rows[~is_member[tile]]
            if not len(members):
                continue
            codes = batches.to_matrix(batch["codes"].take(members), np.uint8)
            for start in range(0, len(all_queries), config.block):
                queries = all_queries[start : start + config.block]
                residuals = (
                    l2_normalise(embeddings[queries])
                    - index.centres[list_ids[tile.start]]
                )
                candidates = (
                    index.squared_distances(codes, residuals)
                    <= max_sq_distance[members, None]
                )
                # The smaller id is always the query, so each pair is compared in only one tile.
                candidates &= ids[members, None] > ids[queries]
                left, right = _rerank(
                    embeddings[members], embeddings[queries], candidates, config.cosine
                )
                block_rows = np.concatenate([members, queries])
                right = right + len(members)
                src = np.concatenate([left, right])
                dst = np.concatenate([right, left])
                n_links = np.bincount(
                    src, copies[block_rows[dst]], len(block_rows)
                ).astype(np.int64)
                output_columns = (
                    ids[block_rows],
                    n_links,
                    find_component_roots(ids[block_rows], left, right),
                )
                yield [column[n_links > 0] for column in output_columns]

    tiles = _build_tiles(
        materialise(_assign_to_lists(vectors, broadcast_index)), config
    )
    return batches.map_groups(
        tiles, "tile", scan_tiles, "vec_id long, n_links long, root long"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows whose cosine similarity to this one, in double precision, is at
    or above the threshold. `component_id` is the smallest id in the connected component, and only
    that vector is marked `kept`. Vectors of different dimensions are never linked, and each
    dimension gets its own index. A vector that is null, empty or zero, has a null or non-finite
    element, or has a null id gets no links and is kept. Duplicate rows are linked to each other.
    Other columns are ignored.
    """
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    )
    digest = F.when(
        is_valid, F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    )
    hashed_df = vectors.select(
        F.col("vec_id").cast("long"), vector.alias("embedding"), digest.alias("digest")
    )

    def cluster_vectors() -> DataFrame:
        distinct_df = materialise(
            hashed_df.dropna(subset="digest")
            .groupBy("digest", F.size("embedding").alias("length"))
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        link_dfs = [
            distinct_df.selectExpr("vec_id", "copies - 1 AS n_links", "vec_id AS root")
        ]
        for dim, num_vectors in (
            distinct_df.groupBy("length").count().filter("count > 1").collect()
        ):
            link_dfs.append(
                _search_neighbours(
                    distinct_df.filter(F.col("length") == dim), num_vectors, config
                )
            )
        links = materialise(reduce(DataFrame.union, link_dfs))
        components = find_components(links.select("vec_id", "root"))
        results_by_digest = (
            distinct_df.join(
                links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id"
            )
            .join(components, F.col("vec_id") == F.col("node"), "left")
            .select(
                "digest",
                "n_links",
                F.coalesce("component", "vec_id").alias("component"),
            )
        )
        component_id = F.coalesce("component", "vec_id")
        row_digests = materialise(hashed_df.drop("embedding"))
        return join_salted(
            row_digests, results_by_digest, ["digest"], "vec_id", "left"
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return materialise_result(vectors.sparkSession, cluster_vectors)
