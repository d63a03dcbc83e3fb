"""Helpers for running NumPy code over a DataFrame's Arrow batches in bounded-size chunks."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.tasks import register_pickle_by_value, spread

register_pickle_by_value(__name__)

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Limit the batch size: every running task makes several off-heap copies of a batch sent to Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

OutputBatches = Iterable[Sequence]


def select_id_and_text(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the tasks expect, plus any `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise retain their peak allocation."""
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def bounded(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `BATCH_SIZE`, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], OutputBatches],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches. It must yield columns matching `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        outputs = func(batch for batch in batches if batch.num_rows)
        yield from (
            pa.record_batch(list(columns), schema=arrow_schema) for columns in outputs
        )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def slice_batch(
    batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batch` at row boundaries into slices holding about `size` bytes of `column` each."""
    _, offsets = flatten_column(batch[column])
    for start, stop in pairwise(find_run_offsets(offsets[:-1] // size)):
        yield batch.slice(start, stop - start)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split or concatenate text `batches` into batches of up to about `size` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in slice_batch(batch, size=size)
    ):
        if buffer and buffered_bytes + chunk.nbytes > size:
            buffer = [pa.concat_batches(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer.pop()


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to each slice of complete texts. It must return columns matching `schema`."""
    return map_partitions(
        df,
        lambda batches: (func(chunk) for b in batches for chunk in slice_batch(b)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[slice]], OutputBatches],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing each group's row range as a slice.

    `func` must yield NumPy columns matching `schema`. When most groups are small, converting many at
    once is far cheaper than one call per group. `key` must be a non-null integer column, and group
    sizes must be bounded.
    """

    def process_groups(chunks: list[pa.RecordBatch]) -> OutputBatches:
        batch = pa.concat_batches(chunks)
        group_slices = [
            slice(*bounds)
            for bounds in pairwise(find_run_offsets(batch[key].to_numpy()).tolist())
        ]
        if group_slices and (outputs := list(func(batch, group_slices))):
            yield [np.concatenate(column) for column in zip(*outputs)]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> OutputBatches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            if last_group_start or (buffer and buffer[0][key][0] != batch[key][0]):
                yield from process_groups([*buffer, batch.slice(0, last_group_start)])
                buffer = []
            buffer.append(batch.slice(last_group_start))
        if buffer:
            yield from process_groups(buffer)

    return map_partitions(
        spread(df, key).sortWithinPartitions(key), process_partition, schema
    )


def flatten_column(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into values and row offsets. Nulls are treated as empty."""
    binary_column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_column) + 1, binary_column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Invert `flatten_column`. Without `offsets`, each row of the matrix `values` becomes one value."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_matrix(column: pa.Array, dtype) -> np.ndarray:
    """Convert a binary column of equal-length values to a matrix with one row per value."""
    return flatten_column(column, dtype)[0].reshape(len(column), -1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment `sizes` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal `values`, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def count_keys(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across one or more `chunks`, and the count of each."""
    partial_counts = [np.unique(chunk, return_counts=True) for chunk in chunks]
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys)
    run_starts = find_run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)
