"""IVF-PQ index of unit vectors, with product-quantised residuals (Jégou et al., 2011)."""

import math
from typing import NamedTuple

import numpy as np

from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SUBSPACE_DIMENSIONS = 8
CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8
_BATCH_ROWS = 1024
_ROWS_PER_CODE = 24


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each point against each centroid. Within a row, a nearer centroid scores higher."""
    return points @ centroids.T - np.square(centroids).sum(axis=1) / 2


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _centroid_scores(batch, centroids).argmax(axis=1)
            for batch in _split_into_batches(points)
        ]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first `k` points. `points` must be shuffled."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(residuals: np.ndarray) -> np.ndarray:
    """Reshape `residuals` to (subspace, row, dimension), zero-padding the last subspace."""
    padded = np.pad(residuals, [(0, 0), (0, -residuals.shape[1] % SUBSPACE_DIMENSIONS)])
    return padded.reshape(len(padded), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale as float64 so that squares stay in range. Scaling by a power of two is exact."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-30)).astype(
        np.float32
    )


class IvfPqIndex(NamedTuple):
    """Inverted-list centroids, per-subspace codebooks and the number of lists to probe."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    def lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each vector, with its assigned list first."""
        nearest = []
        for batch in _split_into_batches(unit_vectors):
            distance = -_centroid_scores(batch, self.centres)
            nearest.append(
                distance.argpartition([0, self.probes - 1])[:, : self.probes].copy()
            )
        return np.concatenate(nearest)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes and the L2 reconstruction error of each residual."""
        codes = []
        squared_errors = np.zeros(len(residuals), np.float32)
        for subvectors, codebook in zip(_split_subspaces(residuals), self.codebooks):
            codes.append(_find_nearest_centroids(subvectors, codebook).astype(np.uint8))
            squared_errors += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.stack(codes, axis=1), np.sqrt(squared_errors)

    def squared_distances(self, codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Return the squared distance from each encoded row to each exact residual.

        Uses asymmetric distance computation, with one table lookup per subspace.
        """
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            distances += lookup_table.take(code, axis=0)
        return distances


def _estimate_num_probes(
    unit_vectors: np.ndarray, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate the number of probes needed to reach `recall` for pairs at similarity `cosine`.

    Rotates each vector towards another to create a synthetic neighbour exactly at the threshold,
    then counts the probes needed to reach that neighbour's list.
    """
    others = np.roll(unit_vectors, 1, axis=0)
    orthogonal = l2_normalise(
        others - unit_vectors * (others * unit_vectors).sum(axis=1, keepdims=True)
    )
    neighbours = cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
    probe_counts = []
    for batch, list_ids in zip(
        _split_into_batches(unit_vectors),
        _split_into_batches(_find_nearest_centroids(neighbours, centroids)),
    ):
        scores = _centroid_scores(batch, centroids)
        probe_counts.append(
            (scores >= scores[np.arange(len(batch)), list_ids, None]).sum(axis=1)
        )
    return int(np.quantile(np.concatenate(probe_counts), recall, method="higher"))


def fit_index(
    sample: np.ndarray,
    held_out: np.ndarray,
    num_lists: int,
    cosine: float,
    recall: float,
) -> IvfPqIndex:
    """Fit an index on a random sample, tuning the probe count for `recall` of pairs at `cosine`.

    The probe count is estimated on `held_out`, which is excluded from training. Training vectors
    bias their centroids towards themselves, so they need fewer probes than the rest of the table.
    """
    unit_vectors = l2_normalise(sample)
    centroids = _k_means(unit_vectors, num_lists)
    codebook_sample = unit_vectors[-CODEBOOK_SIZE * _ROWS_PER_CODE :]
    residuals = (
        codebook_sample - centroids[_find_nearest_centroids(codebook_sample, centroids)]
    )
    codebooks = np.stack(
        [
            _k_means(subvectors, CODEBOOK_SIZE)
            for subvectors in _split_subspaces(residuals)
        ]
    )
    return IvfPqIndex(
        centroids,
        codebooks,
        _estimate_num_probes(l2_normalise(held_out), centroids, cosine, recall),
    )
