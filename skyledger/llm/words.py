"""Split text into words on ASCII whitespace, as Spark columns or as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    sizes_to_offsets,
    flatten_column,
    segment_ids,
    segment_positions,
)
from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split a text into an array of words. Null yields an empty array."""
    normalised = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalised, " "), "")


class HashedWords(NamedTuple):
    """Hashed words for a batch of texts. The words of text i are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes at each offset of `data` as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all the bytes of each span. Spans must be non-empty."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    sums = (chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    tail_offsets = sizes_to_offsets((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[segment_ids(tail_offsets)]
    byte_offsets = 8 * segment_positions(tail_offsets) + 8
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    sums[long_spans] += np.add.reduceat(
        mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        tail_offsets[:-1],
    )
    return mix64(sums)


def hash_words(texts: pa.Array, lower: bool = False) -> HashedWords:
    """Split `texts` into words and hash them. If `lower` is set, lowercase ASCII letters first."""
    data, offsets = flatten_column(texts)
    starts, ends = find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    text_bytes = data.tobytes().lower() if lower else data.tobytes()
    return HashedWords(
        hash_spans(text_bytes, starts, ends),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive `hashes`."""
    count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(count, np.uint64)
    for shift in range(width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[shift : shift + count]
    return mix64(windows)


def hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each non-empty range of `hashes` in constant time, using polynomial prefix sums."""
    count = stops.max(initial=0)
    inverse = pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
    powers, inverse_powers = (
        np.full(count, base, np.uint64).cumprod() for base in (GOLDEN_RATIO_64, inverse)
    )
    prefix_sums = np.append(np.uint64(0), (hashes[:count] * powers).cumsum())
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])
