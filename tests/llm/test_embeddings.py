"""Test near-duplicate vector search against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.embeddings import VectorSearchConfig, find_near_duplicate_vectors
from tests.building import INF, NAN, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import connected_components


def table(spark, vectors, ids=None, kind=pa.float64()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    df = make_df(spark, vec_id=ids, embedding=pa.array(list(vectors), pa.list_(kind)))
    return df.withColumns(
        dict.fromkeys(["digest", "copies", "kept", "n_links"], F.lit("mine"))
    )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    doubles = vectors.astype(np.float64)
    return doubles / np.linalg.norm(doubles, axis=1, keepdims=True)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (
        normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)


def test_links_only_pairs_above_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    bases = normalise_vectors(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalise_vectors(
        noise - bases * (noise * bases).sum(axis=1, keepdims=True)
    )
    cosines = np.tile([[0.9501], [0.9499]], (1000, 1))
    vectors = np.vstack(
        [bases, 7 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonal)]
    ).astype(np.float32)
    actual = find_near_duplicate_vectors(
        table(spark, vectors, kind=pa.float32()), VectorSearchConfig(sample_size=1500)
    )
    n_links = actual.toPandas().sort_values("vec_id").n_links
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (n_links <= expected).all() and n_links.sum() >= 0.98 * expected.sum() > 0


def test_recall_holds_on_table_much_larger_than_sample(spark):
    rng = np.random.default_rng(3)
    n_pairs = 5000
    cosine = 0.9501
    bases = normalise_vectors(rng.normal(size=(n_pairs, 256)))
    noise = rng.normal(size=(n_pairs, 256))
    orthogonal = normalise_vectors(
        noise - bases * (noise * bases).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack([bases, cosine * bases + np.sqrt(1 - cosine**2) * orthogonal])
    # The index has 100 inverted lists, with eight sample vectors per list.
    actual = find_near_duplicate_vectors(
        table(spark, vectors), VectorSearchConfig(sample_size=800)
    )
    assert actual.where("n_links = 1").count() / len(vectors) >= 0.985


def test_skewed_cluster_is_tiled_with_exact_link_counts(spark, as_at_scale):
    rng = np.random.default_rng(2)
    cluster = 1 + 0.12 * rng.normal(size=(400, 21))
    vectors = np.vstack(
        [rng.normal(size=(300, 21)), cluster, cluster[:5].repeat(40, axis=0)]
    )
    vectors = rng.permutation(vectors)
    adjacency = brute_force_adjacency(vectors)
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    actual = find_near_duplicate_vectors(
        table(spark, vectors), VectorSearchConfig(block=8, recall=1)
    )
    assert_same_rows(
        actual,
        [(n, int(adjacency[n].sum()), root, root == n) for n, root in roots.items()],
    )


def test_invalid_vectors_have_no_links(spark):
    isolated = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2 + [
        [-1.0, 0.0],
        [1.0],
    ]
    linked = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e298], [1e-300, 0.0], [1e-300, 0.0]]
    ids = [*range(len(isolated)), 50, 40, -30, 20, 20, None, 60, 61]
    actual = find_near_duplicate_vectors(
        table(spark, [*isolated, *linked, [1.0, 0.0], [1, 0, 0], [2, 0, 0]], ids)
    )
    expected = [(n, 0, n, True) for n in [*range(len(isolated)), None]]
    expected += [(n, 4, -30, n == -30) for n in (50, 40, -30, 20, 20)]
    assert_same_rows(actual, [*expected, (60, 1, 60, True), (61, 1, 60, False)])


@pytest.mark.parametrize("count", [0, 1])
def test_handles_too_few_vectors_to_build_index(spark, count):
    actual = find_near_duplicate_vectors(table(spark, [[1.0, 2.0]] * count))
    assert_same_rows(actual, [(0, 0, 0, True)] * count)
