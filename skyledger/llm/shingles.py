"""Word shingle sets and MinHash sketches for documents."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm import batches
from skyledger.llm.words import GOLDEN_RATIO_64, hash_windows, hash_words, mix64
from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SIZE = 128
# Number of leading MinHash values also stored in b-bit form, which is cheap to shuffle and compare.
SHORT_SKETCH_SIZE = 64
_BIN_SHIFT = 64 - (SKETCH_SIZE.bit_length() - 1)
_BINS = np.arange(SKETCH_SIZE, dtype=np.uint64)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than `width` words yields a single shingle.
    """
    words = hash_words(texts, lower=True)
    window_hashes = hash_windows(words.hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            shingle_sets.append(
                hash_windows(words.hashes[start:stop], max(stop - start, 1))
            )
        else:
            shingles = np.sort(window_hashes[start : stop - width + 1])
            shingle_sets.append(shingles[batches.find_run_offsets(shingles)[:-1]])
    return shingle_sets


def _compute_minhash(shingles: np.ndarray) -> np.ndarray:
    """Compute MinHash values, each matching between sets with probability equal to their Jaccard.

    Each value is the minimum hash in one bin of the hash range. An empty bin takes the minimum
    under a bin-specific hash function (Dahlgaard et al., "Fast Similarity Sketching", 2017).
    """
    if not len(shingles):
        return np.zeros(SKETCH_SIZE, np.uint32)
    min_hashes = shingles.take(shingles.searchsorted(_BINS << _BIN_SHIFT), mode="clip")
    empty_bins = min_hashes >> _BIN_SHIFT != _BINS
    if empty_bins.any():
        min_hashes[empty_bins] = mix64(
            shingles + _BINS[empty_bins, None] * GOLDEN_RATIO_64
        ).min(axis=1)
    return min_hashes.astype(np.uint32)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Compute `n_shingles`, a 128-bit `digest` and a MinHash `sketch` of each document's shingles.

    The sketch stores four bytes per MinHash value. Its b-bit forms are `digits` (four bits per
    value) and `signs` (one bit per value).
    """

    def sketch_batch(batch: pa.RecordBatch):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        sketches = np.stack([_compute_minhash(shingles) for shingles in shingle_sets])
        short_sketches = sketches[:, :SHORT_SKETCH_SIZE].astype(np.uint8)
        return (
            batch["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            batches.to_binary_column(sketches),
            batches.to_binary_column(
                short_sketches[:, ::2] << 4 | short_sketches[:, 1::2] & 15
            ),
            np.packbits(short_sketches & 1).view(np.int64),
        )

    schema = "doc_id long, n_shingles long, digest binary, sketch binary, digits binary, signs long"
    return batches.map_text_batches(
        batches.select_id_and_text(docs), sketch_batch, schema
    )


def shingle_documents(docs: DataFrame, width: int) -> DataFrame:
    """Return the full set of hashed `shingles` for each document."""

    def shingle_batch(batch: pa.RecordBatch):
        return batch["doc_id"], [
            shingles.view(np.int64)
            for shingles in _build_shingle_sets(batch["text"], width)
        ]

    return batches.map_text_batches(
        batches.select_id_and_text(docs),
        shingle_batch,
        "doc_id long, shingles array<long>",
    )
