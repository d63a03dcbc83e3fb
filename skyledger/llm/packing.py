"""Pack tokenised documents into training sequences using hierarchical best-fit bin packing.

Each batch is tokenised and packed in the same task. Nearly full bins are final, so very few tokens
are shuffled. Underfilled bins are promoted as single items up a merge tree over the partitions, and
are repacked at each node together with the bins from sibling partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import batches, tokens
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise

register_pickle_by_value(__name__)

# A bin id is the partition id followed by this many bits identifying the bin within the partition.
_BIN_BITS = 36
# Bytes of text tokenised and packed per batch. Peak memory usage is a few times this size.
_PACKED_BYTES = 16 << 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BIN_SCHEMA = "bin long, offset long, filled long, climbs boolean"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Sequences hold up to `capacity` tokens, and every document is terminated with `end_id`.

    A bin is final once its fill ratio reaches `nearly_full`. Of the other bins in each batch or
    node, the `carried` least full are promoted to the parent node, which has `fan_in` children.
    This bounds the work per node. The rest are written unchanged, since no two of them fit in one
    bin.
    """

    capacity: int = 2048
    end_id: int = 0
    nearly_full: float = 0.99
    fan_in: int = 16
    carried: int = 1024

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1, and fan_in at least 2")


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first in the fullest bin that fits."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def _assign_bins(lengths: np.ndarray, config: PackingConfig) -> tuple[np.ndarray, ...]:
    """Pack the items and return their `_BIN_SCHEMA` columns, with bins numbered from 0."""
    bins, offsets = best_fit_decreasing(lengths, config.capacity)
    bin_sizes = np.bincount(bins, lengths).astype(np.int64)
    is_promoted = bin_sizes < config.nearly_full * config.capacity
    is_promoted[np.argsort(bin_sizes, kind="stable")[config.carried :]] = False
    return bins, offsets, bin_sizes[bins], is_promoted[bins]


def _tokenise_and_pack(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    config: PackingConfig,
    first_bin_id: int,
) -> list:
    """Tokenise and pack a batch, returning the `_PIECE_SCHEMA` and `_BIN_SCHEMA` columns of its pieces."""
    token_ids, doc_offsets = tokens.encode(tokenizer, batch["text"])
    batches.release_memory()
    token_ids = np.insert(token_ids, doc_offsets[1:], config.end_id)
    doc_lengths = np.diff(doc_offsets) + 1
    piece_offsets = batches.sizes_to_offsets(-(-doc_lengths // config.capacity))
    doc_indices = batches.segment_ids(piece_offsets)
    piece_indices = batches.segment_positions(piece_offsets)
    starts = piece_indices * config.capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, config.capacity)
    token_bytes = batches.to_binary_column(token_ids, batches.sizes_to_offsets(lengths))
    bins, *bin_columns = _assign_bins(lengths, config)
    return [
        batch["doc_id"].take(doc_indices),
        piece_indices,
        starts,
        lengths,
        token_bytes,
        first_bin_id + bins,
        *bin_columns,
    ]


def _pack_locally(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> batches.OutputBatches:
        tokenizer = None
        next_bin_id = TaskContext.get().partitionId() << _BIN_BITS
        for batch in batches.rebatch_by_size(record_batches, _PACKED_BYTES):
            tokenizer = tokenizer or Tokenizer.from_buffer(broadcast_tokenizer.value)
            columns = _tokenise_and_pack(batch, tokenizer, config, next_bin_id)
            next_bin_id += len(columns[0])
            cumulative_bytes = np.cumsum(columns[3]) * tokens.TOKEN_ID_DTYPE.itemsize
            for start, stop in pairwise(
                batches.find_run_offsets(cumulative_bytes // batches.SLICE_BYTES)
            ):
                yield [column.take(np.arange(start, stop)) for column in columns]
            del batch, columns

    return batches.map_partitions(
        batches.select_id_and_text(docs),
        pack_partition,
        f"{_PIECE_SCHEMA}, {_BIN_SCHEMA}",
    )


def _merge_bins_hierarchically(
    assignments: DataFrame, config: PackingConfig, partitions_per_node: int
) -> DataFrame:
    """Recursively merge promoted bins and update their rows with the final `bin` and `offset`.

    `assignments` must be materialised. Bins flagged `climbs` become the items of the next tree
    level, where each node covers `partitions_per_node` partitions.
    """

    def merge_bins(
        batch: pa.RecordBatch, node_slices: list[slice]
    ) -> batches.OutputBatches:
        all_items = batch["bin"].to_numpy()
        all_lengths = batch["filled"].to_numpy()
        for rows in node_slices:
            order = np.argsort(all_items[rows])
            items = all_items[rows][order]
            bins, *bin_columns = _assign_bins(all_lengths[rows][order], config)
            merged_bin_ids = items[np.unique(bins, return_index=True)[1]]
            yield items, merged_bin_ids[bins], *bin_columns

    promoted = assignments.filter("climbs")
    node = F.expr(f"shiftright(bin, {_BIN_BITS}) div {partitions_per_node}").alias(
        "node"
    )
    items = promoted.filter(F.col("offset") == 0).select(node, "bin", "filled")
    bin_mapping = materialise(
        batches.map_groups(items, "node", merge_bins, f"item long, {_BIN_SCHEMA}")
    )
    if bin_mapping.agg(F.max(node)).first()[0]:
        bin_mapping = _merge_bins_hierarchically(
            bin_mapping, config, partitions_per_node * config.fan_in
        )
    bin_mapping = bin_mapping.selectExpr(
        "item AS bin", "bin AS final_bin", "offset AS shift"
    )
    reassigned = promoted.join(bin_mapping, "bin").withColumns(
        {"bin": F.col("final_bin"), "offset": F.col("offset") + F.col("shift")}
    )
    return assignments.filter(~F.col("climbs")).unionByName(
        reassigned.select(assignments.columns)
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise `docs` and assign each piece a `sequence_id` and an `offset` within that sequence.

    Only documents longer than a sequence are split, into full-length pieces plus a remainder.
    `piece` is the zero-based piece index, `start` is the piece's token offset in the document, and
    `ids` holds its `length` token ids as little-endian unsigned 32-bit integers. Pieces within a
    sequence are contiguous.

    A null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null `doc_id`. Pieces of equal length are placed in input order. Empty input
    produces an empty result.
    """
    with batches.bounded(docs.sparkSession):
        pieces = materialise(_pack_locally(docs, tokenizer_file, config))
    assignments = _merge_bins_hierarchically(pieces, config, config.fan_in)
    return assignments.withColumnRenamed("bin", "sequence_id").drop("filled", "climbs")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with token `ids` and piece `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )
