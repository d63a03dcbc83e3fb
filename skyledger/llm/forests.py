"""Reduce edges to spanning forests within each task, so that no group emits all of its pairs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.operators.components import connected_components
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise

register_pickle_by_value(__name__)

LINKS_PER_PART = 1 << 20


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each id's component, given edges as index pairs into `ids`."""
    roots = np.arange(len(ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def find_components(links: DataFrame) -> DataFrame:
    """Compute `connected_components` of materialised `links` between integer ids in fewer passes.

    The edges are first hash-partitioned into groups of bounded size, and each partition is
    contracted to star graphs. Passes over the whole graph are only needed to merge the partitions.
    """

    def contract_to_stars(
        batch: pa.RecordBatch, partition_slices: list[slice]
    ) -> batches.OutputBatches:
        endpoints = np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for rows in partition_slices:
            ids, edge_indices = np.unique(endpoints[:, rows], return_inverse=True)
            roots = find_component_roots(ids, *edge_indices)
            yield ids[roots != ids], roots[roots != ids]

    edges = links.toDF("one", "other").filter("one != other")
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_PART), 1)
    partitioned_edges = edges.withColumn(
        "part", F.pmod(F.xxhash64("one", "other"), F.lit(num_partitions))
    )
    stars = batches.map_groups(
        partitioned_edges, "part", contract_to_stars, "node long, component long"
    )
    return materialise(stars) if num_partitions == 1 else connected_components(stars)
