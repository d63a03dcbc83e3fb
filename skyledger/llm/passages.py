"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. Use every word k-mer as a seed, with k small enough that some seeds survive a repeat's edits.
2. Match each seed to its first occurrence in the corpus, so a passage in n documents produces
   O(n) matches rather than O(n^2).
3. Chain the matches for each (document, source) pair.
4. Fetch and align source words only for chains that may be long enough.
5. If a long stretch of matched seeds is not yet covered by a passage, match its seeds to their
   next occurrences in growing batches, until it is covered or no long stretch has an earlier
   occurrence left. Its `min_words` windows are also matched to their first occurrence, so no
   exact repeat is missed.
6. A source that shares a long stretch also contains its rarest seed, so only the rarest seeds (the
   guides) are matched to all their occurrences. Common seeds, such as boilerplate, are looked up
   only in the sources that the guides match.
7. Prune most candidates by counting. Occurrences with too few query seeds nearby are not ranked,
   and two occurrences match only if their contexts can share enough word bigrams.
8. Deduplicate occurrences with identical surrounding words, as in copied documents or repeated
   refrains. They would all align the same way, so only the first is ranked.

For any seed, a task holds at most one occurrence per input slice. Seed and word tables use
sort-merge joins: they compress so well that Spark would otherwise broadcast oversized tables.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.chaining import SeedMatch, Passage, align_chain, chain_matches
from skyledger.llm.words import HashedWords, hash_ranges, hash_windows, hash_words
from skyledger.operators.joins import broadcast_if_small, join_salted
from skyledger.tasks import register_pickle_by_value, spread
from skyledger.workspace import materialise, materialise_result

register_pickle_by_value(__name__)

# Number of words per block when fetching source text.
_BLOCK_WORDS = 128
# Bytes of text per input slice. Seeds are hash-partitioned into as many buckets as there are slices.
_BUCKET_BYTES = 4 << 20
# Hash bits used as the seed key within a bucket. Collisions are rejected during alignment.
_KEY_BITS = 40
# Maximum number of consecutive edits that a stretch of matched seeds can bridge.
_MAX_STRETCH_EDITS = 3
# Each pass multiplies the maximum occurrence rank searched for an unresolved seed by this factor.
_PARTNER_GROWTH_FACTOR = 32
# Number of occurrences tried for every unresolved seed before the rarest seeds guide the search.
_UNGUIDED_RANKS = 2 * _PARTNER_GROWTH_FACTOR
# Maximum size, in 64-bit words, of the Bloom filter that prefilters the occurrence search, and the
# number of bits set per seed. All of a seed's bits fall in the same word.
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_BITS = 3
# Size of a context bitset in 64-bit words, and the number of contexts computed per batch.
_CONTEXT_WORDS = 16
_CONTEXT_BATCH_SIZE = 512
_KMER_SCHEMA = (
    "seed long, doc_id long, at int, width int, leads boolean, before int, around long, "
    "context array<long>"
)
_PASSAGE_SCHEMA = (
    "doc_id long, first_byte int, end_byte int, first_word int, end_word int, "
    "source_id long, identity double"
)


@dataclass(frozen=True)
class RepeatConfig:
    """Thresholds for a repeat: at least `min_words` words and at most `max_edit_rate` edits per word.

    A repeat ends where extending it would add too few words per edit; see `chaining.EDIT_COST`.
    """

    min_words: int = 50
    max_edit_rate: float = 0.15

    def __post_init__(self):
        if not 0 <= self.max_edit_rate < 0.5 or self._whole_kmers(1) < 2:
            raise ValueError(
                "min_words is too small, or max_edit_rate is not from 0 to below 0.5"
            )

    def _whole_kmers(self, width: int) -> int:
        """Return the minimum k-mers a repeat shares with its source. An edit breaks up to `width`."""
        if width * self.max_edit_rate >= 1:
            return 0
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return min(
            n - width + 1 - width * int(self.max_edit_rate * n + 1e-9) for n in lengths
        )

    @cached_property
    def seed_words(self) -> int:
        """Largest k for which every repeat shares multiple k-mers, so single matches are noise."""
        return max(k for k in range(1, self.min_words + 1) if self._whole_kmers(k) > 1)

    @cached_property
    def least_reach(self) -> int:
        """Minimum distance between the first and last shared seeds of a repeat."""
        return self._whole_kmers(self.seed_words) - 1

    @cached_property
    def least_pairs(self) -> int:
        """Minimum number of word bigrams that a repeat shares with its source."""
        return self._whole_kmers(2)

    @cached_property
    def widest_gap(self) -> int:
        """Maximum distance between consecutive seeds in a stretch."""
        return _MAX_STRETCH_EDITS * self.seed_words + 1

    @cached_property
    def vicinity(self) -> int:
        """Radius around any seed of a long stretch that is guaranteed to contain a long sub-stretch."""
        return self.min_words - self.seed_words + self.widest_gap

    @cached_property
    def margin(self) -> int:
        """Number of words on each side of the seeds guaranteed to be available for alignment."""
        return 2 * self.min_words


def _hash_kmers(words: HashedWords, width: int) -> np.ndarray:
    """Return a 3 x n array of the hash, text index and position of each k-mer of `width` words."""
    hashes = hash_windows(words.hashes, width).view(np.int64)
    offsets = batches.sizes_to_offsets((np.diff(words.bounds) - width + 1).clip(0))
    rows = batches.segment_ids(offsets)
    positions = batches.segment_positions(offsets)
    return np.stack([hashes[words.bounds[rows] + positions], rows, positions])


def _extract_seeds(part: pa.RecordBatch, repeats: RepeatConfig) -> np.ndarray:
    """Return a 3 x n array of the hash, document id and position of each seed."""
    seeds = _hash_kmers(hash_words(part["text"]), repeats.seed_words)
    seeds[1] = part["doc_id"].to_numpy()[seeds[1]]
    return seeds


def _serialise_seeds(seeds: np.ndarray) -> bytes:
    """Compress seeds with zstd, byte-shuffling them first to improve the compression ratio."""
    byte_planes = (
        np.ascontiguousarray(seeds).view(np.uint8).reshape(3, -1, 8).swapaxes(1, 2)
    )
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _deserialise_seeds(row: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(row["seeds"], 24 * row["size"], "zstd"), np.uint8
    )
    return byte_planes.reshape(3, 8, -1).swapaxes(1, 2).copy().view(np.int64)[..., 0]


def _concat_seed_batches(seed_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive batches up to the slice size. More buckets mean smaller batches."""
    buffered, buffered_bytes = [], 0
    for seed_batch in seed_batches:
        buffered.append(seed_batch)
        buffered_bytes += seed_batch.nbytes
        if buffered_bytes >= batches.SLICE_BYTES:
            yield np.hstack(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield np.hstack(buffered)


def _match_seeds(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return each seed that first occurs in another document, with that `source` and `source_at`.

    Seeds are shuffled by bucket in compressed batches. Only the first occurrence from each slice is
    held in memory while a bucket is matched. The rest are streamed a few batches at a time.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_buckets = math.ceil(total_bytes / _BUCKET_BYTES)

    def bucket_seeds(partition: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        for part in (
            part
            for batch in partition
            for part in batches.slice_batch(batch, size=_BUCKET_BYTES)
        ):
            unique_docs = part.take(
                np.unique(part["doc_id"].to_numpy(), return_index=True)[1]
            )
            seeds = np.hstack(
                [
                    _extract_seeds(chunk, repeats)
                    for chunk in batches.slice_batch(unique_docs)
                ]
            )
            group_ids = 2 * (seeds[0] % num_buckets)
            group_ids += pd.Index(seeds[0]).duplicated()
            seeds[0] = seeds[0].view(np.uint64) >> (64 - _KEY_BITS)
            order = np.argsort(
                group_ids.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
            )
            if len(order):
                seeds, offsets = seeds.take(order, axis=1), batches.find_run_offsets(
                    group_ids[order]
                )
                serialised = [
                    _serialise_seeds(seeds[:, start:stop])
                    for start, stop in pairwise(offsets)
                ]
                yield *np.divmod(group_ids[order[offsets[:-1]]], 2), np.diff(
                    offsets
                ), serialised

    def match_buckets(partition: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        chunks = (
            chunk
            for batch in partition
            for chunk in batches.slice_batch(batch, "seeds")
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for (_, is_duplicate), group in groupby(
            rows, lambda row: (row["bucket"], row["follows"])
        ):
            seed_batches = map(_deserialise_seeds, group)
            for keys, doc_ids, positions in (
                _concat_seed_batches(seed_batches)
                if is_duplicate
                else [np.hstack(list(seed_batches))]
            ):
                if not is_duplicate:
                    codes, unique_keys = pd.Index(keys).factorize()
                    source_ids, source_positions = np.full(
                        (2, len(unique_keys)), np.iinfo(np.int64).max
                    )
                    np.minimum.at(source_ids, codes, doc_ids)
                    in_source = source_ids[codes] == doc_ids
                    np.minimum.at(
                        source_positions, codes[in_source], positions[in_source]
                    )
                else:
                    codes = unique_keys.get_indexer(keys)
                is_later = source_ids[codes] != doc_ids
                yield doc_ids[is_later], positions[is_later], source_ids[
                    codes[is_later]
                ], source_positions[codes[is_later]]

    bucketed_df = batches.map_partitions(
        texts, bucket_seeds, "bucket int, follows int, size int, seeds binary"
    )
    sorted_df = spread(bucketed_df, "bucket").sortWithinPartitions("bucket", "follows")
    schema = "doc_id long, at int, source long, source_at int"
    return batches.map_partitions(sorted_df, match_buckets, schema)


def _build_chains(
    positions: np.ndarray,
    sources: np.ndarray,
    source_positions: np.ndarray,
    width: int,
    min_span: int,
):
    """Yield (source, chain) pairs spanning at least `min_span` for one document's `width`-word seeds."""
    order = np.lexsort([positions, source_positions - positions, sources])
    positions = positions[order]
    sources = sources[order]
    source_positions = source_positions[order]
    is_break = (
        (sources[1:] != sources[:-1])
        | (np.diff(source_positions - positions) != 0)
        | (np.diff(positions) > 1)
    )
    run_starts = np.flatnonzero(np.append(True, is_break))
    spans = (
        positions[np.append(run_starts[1:], len(positions)) - 1] - positions[run_starts]
    )
    fields = (
        sources[run_starts],
        positions[run_starts],
        source_positions[run_starts],
        spans,
    )
    matches_by_source = defaultdict(list)
    for source, *values in sorted(np.column_stack(fields).tolist()):
        matches = matches_by_source[source]
        match = SeedMatch(*values)
        if not matches or match.at > matches[-1].at + matches[-1].reach:
            matches.append(match)
        elif match.reach >= min_span:
            yield source, [match]
    for source, matches in matches_by_source.items():
        for chain in chain_matches(matches, width) if len(matches) > 1 else [matches]:
            if chain[-1].at + chain[-1].reach - chain[0].at >= min_span:
                yield source, chain


def _find_stretches(
    positions: np.ndarray, repeats: RepeatConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted `positions` at large gaps; return stretch offsets and which span `min_words`."""
    offsets = batches.find_run_offsets(
        np.cumsum(np.diff(positions, prepend=positions[:1]) > repeats.widest_gap)
    )
    return (
        offsets,
        positions[offsets[1:] - 1] - positions[offsets[:-1]] + repeats.seed_words
        >= repeats.min_words,
    )


def _filter_to_long_stretches(
    positions: np.ndarray, repeats: RepeatConfig
) -> np.ndarray:
    """Keep the sorted seed `positions` that belong to a stretch of at least `min_words`."""
    offsets, is_long = _find_stretches(positions, repeats)
    return positions[is_long[batches.segment_ids(offsets)]]


def _chain_seeds(matches: DataFrame, repeats: RepeatConfig, min_span: int) -> DataFrame:
    """Return one row per chain, with the range of source blocks covering it plus a margin.

    A row with a null `source` holds a bitmap of the document's seed positions in long stretches.
    """
    margin = repeats.margin

    def chain_documents(
        batch: pa.RecordBatch, docs: list[slice]
    ) -> batches.OutputBatches:
        doc_ids, positions, sources, source_positions = (
            column.to_numpy().astype(np.int64) for column in batch.columns
        )
        records = []
        for rows in docs:
            if rows.stop - rows.start <= min_span:
                continue
            doc_matches = positions[rows], sources[rows], source_positions[rows]
            for source, chain in _build_chains(
                *doc_matches, repeats.seed_words, min_span
            ):
                first_block = max(chain[0].source_at - margin, 0) // _BLOCK_WORDS
                last_block = (
                    chain[-1].source_at + chain[-1].reach + margin
                ) // _BLOCK_WORDS
                serialised = np.array(chain, np.int32).tobytes()
                records.append(
                    (
                        int(doc_ids[rows.start]),
                        source,
                        first_block,
                        last_block,
                        serialised,
                    )
                )
            if len(
                stretch_positions := _filter_to_long_stretches(
                    np.sort(positions[rows]), repeats
                )
            ):
                bitmap = np.packbits(np.bincount(stretch_positions) > 0).tobytes()
                records.append((int(doc_ids[rows.start]), None, None, None, bitmap))
        if records:
            yield np.array(records, object).T

    schema = "doc_id long, source long, first_block int, last_block int, matches binary"
    return batches.map_groups(matches, "doc_id", chain_documents, schema)


def _filter_by_doc_ids(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(doc_ids.toDF("doc_id").distinct()), "doc_id", "semi"
    )


def _fetch_source_blocks(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """For each document, collect the `blocks` of hashed source words needed to align its chains."""

    def split_into_blocks(part: pa.RecordBatch):
        words = hash_words(part["text"])
        offsets = batches.sizes_to_offsets(-(-np.diff(words.bounds) // _BLOCK_WORDS))
        rows = batches.segment_ids(offsets)
        block_ids = batches.segment_positions(offsets)
        word_offsets = np.append(
            words.bounds[rows] + block_ids * _BLOCK_WORDS, words.bounds[-1]
        )
        content = batches.to_binary_column(words.hashes.astype(np.uint32), word_offsets)
        return part["doc_id"].take(rows), block_ids, content

    sources = _filter_by_doc_ids(texts, chains.select("source"))
    blocks = batches.map_text_batches(
        sources, split_into_blocks, "source long, block int, words binary"
    )
    block = F.explode(F.sequence("first_block", "last_block")).alias("block")
    required_df = chains.select("doc_id", "source", block).distinct()
    join_keys = ["source", "block"]
    fetched_df = join_salted(
        required_df.hint("merge"), blocks.dropDuplicates(join_keys), join_keys, "doc_id"
    )
    return fetched_df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*join_keys, "words")).alias("blocks")
    )


def _align_passages(
    words: memoryview, chains: list[dict], blocks: list[dict], repeats: RepeatConfig
):
    """Yield one document's non-nested repeats in text order, with their source and identity."""
    words_by_block = {
        (block["source"], block["block"]): block["words"] for block in blocks
    }
    passages: list[tuple[Passage, int]] = []
    for chain in sorted(chains, key=lambda chain: (chain["source"], chain["matches"])):
        raw_matches = np.frombuffer(chain["matches"], np.int32).reshape(-1, 3)
        source_offset = chain["first_block"] * _BLOCK_WORDS
        matches = [
            SeedMatch(pos, source_pos - source_offset, span)
            for pos, source_pos, span in raw_matches.tolist()
        ]
        block_ids = range(chain["first_block"], chain["last_block"] + 1)
        source = memoryview(
            b"".join(words_by_block.get((chain["source"], n), b"") for n in block_ids)
        )
        thresholds = repeats.min_words, repeats.max_edit_rate
        for passage in align_chain(matches, words, source.cast("I"), *thresholds):
            passages.append((passage, chain["source"]))
    covered_end = 0
    for (start, stop, edits), source in sorted(
        passages, key=lambda p: (p[0].first, -p[0].stop)
    ):
        if stop > covered_end:
            yield start, stop, source, 1 - edits / (stop - start)
            covered_end = stop


def _align(texts: DataFrame, chains: DataFrame, repeats: RepeatConfig) -> DataFrame:
    def align_batch(part: pa.RecordBatch):
        words = hash_words(part["text"])
        text_offsets = batches.flatten_column(part["text"])[1]
        hashes = memoryview(words.hashes.astype(np.uint32))
        records = []
        for row, doc in enumerate(part.drop_columns("text").to_pylist()):
            doc_slice = slice(words.bounds[row], words.bounds[row + 1])
            byte_offsets = (
                np.append(words.starts[doc_slice], text_offsets[row + 1])
                - text_offsets[row]
            )
            passages = _align_passages(
                hashes[doc_slice], doc["chains"], doc["blocks"], repeats
            )
            for start, stop, *source_fields in passages:
                records.append(
                    (
                        doc["doc_id"],
                        *byte_offsets[[start, stop]].tolist(),
                        start,
                        stop,
                        *source_fields,
                    )
                )
        return np.array(records, object).reshape(-1, _PASSAGE_SCHEMA.count(",") + 1).T

    chains = chains.where(F.col("source").isNotNull())
    chains_by_doc = chains.groupBy("doc_id").agg(
        F.collect_list(F.struct(*chains.columns[1:])).alias("chains")
    )
    inputs_df = chains_by_doc.join(
        _fetch_source_blocks(texts, chains).hint("merge"), "doc_id"
    ).hint("merge")
    targets_df = spread(
        _filter_by_doc_ids(texts, chains.select("doc_id")), "doc_id"
    ).dropDuplicates(["doc_id"])
    return batches.map_text_batches(
        targets_df.join(inputs_df, "doc_id"), align_batch, _PASSAGE_SCHEMA
    )


def _rarest_seed_mask(
    positions: np.ndarray,
    earlier: np.ndarray,
    is_open: np.ndarray,
    repeats: RepeatConfig,
):
    """Flag the rarest seeds, within a factor of two, of each long stretch that has an open seed."""
    levels = np.frexp(earlier)[1]
    is_rarest = np.zeros(len(positions), bool)
    for level in np.unique(levels):
        indices = np.flatnonzero(levels >= level)
        offsets, is_long = _find_stretches(positions[indices], repeats)
        is_relevant = is_long & np.logical_or.reduceat(is_open[indices], offsets[:-1])
        is_rarest[indices] |= is_relevant[batches.segment_ids(offsets)] & (
            levels[indices] == level
        )
    return is_rarest


def _find_unresolved_seeds(
    doc: dict, searched_rank: int, repeats: RepeatConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return one document's `open` and `guides` positions; see `_find_unresolved_documents`."""
    active = np.unpackbits(np.frombuffer(doc["matches"], np.uint8))
    matched = np.flatnonzero(active)
    earlier = np.zeros(len(active), np.int64)
    if searched_rank:
        earlier[doc["counted"]] = doc["earlier"]
        active[doc["searched"]] = earlier[doc["searched"]] > searched_rank
    uncovered = np.ones(len(active) + repeats.seed_words, bool)
    for start, stop in doc["cuts"] or ():
        uncovered[start:stop] = False
    positions = _filter_to_long_stretches(np.flatnonzero(active), repeats)
    prefix_sums = batches.sizes_to_offsets(uncovered)
    positions = positions[
        prefix_sums[positions + repeats.seed_words] > prefix_sums[positions]
    ]
    bounds = np.searchsorted(
        positions, [matched - repeats.vicinity, matched + repeats.vicinity + 1]
    )
    guides = matched[bounds[0] < bounds[1]]
    if searched_rank >= _UNGUIDED_RANKS:
        guides = guides[
            _rarest_seed_mask(
                guides, earlier[guides], np.isin(guides, positions), repeats
            )
        ]
    if searched_rank > _UNGUIDED_RANKS:
        guides = guides[earlier[guides] > searched_rank]
    return positions, guides


def _find_unresolved_documents(
    stretches: DataFrame, passages: DataFrame, searched_rank: int, repeats: RepeatConfig
) -> DataFrame:
    """Return the documents still unresolved after `searched_rank`, with two arrays of seed positions.

    `open` seeds have a word not covered by `passages`, and belong to a stretch that is still long
    after dropping the seeds whose earlier occurrences have all been tried. `guides` are the seeds
    within `vicinity` of an open seed, restricted to the rarest from `_UNGUIDED_RANKS` onwards.
    """

    def select_unresolved(partition: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        slice_bytes = batches.SLICE_BYTES // 64
        for part in (
            part
            for batch in partition
            for part in batches.slice_batch(batch, "matches", slice_bytes)
        ):
            docs = [
                (doc["doc_id"], *_find_unresolved_seeds(doc, searched_rank, repeats))
                for doc in part.to_pylist()
            ]
            if unresolved := [
                (doc_id, positions.tolist(), guides.tolist())
                for doc_id, positions, guides in docs
                if len(guides)
            ]:
                yield [list(column) for column in zip(*unresolved)]

    spans = F.collect_list(F.array("first_word", "end_word")).alias("cuts")
    spans_by_doc = passages.groupBy("doc_id").agg(spans).hint("merge")
    joined_df = spread(stretches, "doc_id").join(spans_by_doc, "doc_id", "left")
    return batches.map_partitions(
        joined_df, select_unresolved, "doc_id long, open array<int>, guides array<int>"
    )


def _encode_context_bits(bigrams: np.ndarray) -> np.ndarray:
    """Encode each zero-padded row of odd hashes as a bitset followed by its collision count.

    Duplicate hashes are numbered so that each sets a separate bit.
    """
    bigrams, columns, num_bits = (
        np.sort(bigrams),
        np.arange(bigrams.shape[1]),
        64 * _CONTEXT_WORDS,
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(bigrams, prepend=0), columns, 0), axis=1
    )
    bit_indices = ((bigrams >> 20) + (columns - run_starts) * bigrams) & (num_bits - 1)
    bitmap = np.zeros((len(bigrams), num_bits + 1), bool)
    np.put_along_axis(bitmap, np.where(bigrams, bit_indices, num_bits), True, axis=1)
    packed = np.packbits(bitmap[:, :num_bits], axis=1).view(np.uint64)
    collisions = np.count_nonzero(bigrams, axis=1) - np.bitwise_count(packed).sum(
        axis=1, dtype=np.int64
    )
    return np.column_stack([packed.view(np.int64), collisions])


def _build_context_signatures(
    words: HashedWords, kmers: np.ndarray, mask: np.ndarray, repeats: RepeatConfig
) -> pa.Array:
    """Encode the bigrams within `min_words` of each seed selected by `mask`; other seeds get null."""
    _, rows, positions = kmers[:, mask, None]
    contexts = np.zeros((len(positions), _CONTEXT_WORDS + 1), np.int64)
    deltas = np.arange(-repeats.min_words, repeats.seed_words + repeats.min_words - 1)
    bigrams = (
        hash_windows(words.hashes, 2).astype(np.uint32) | 1 if len(positions) else None
    )
    for chunk_start in range(0, len(positions), _CONTEXT_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _CONTEXT_BATCH_SIZE)
        start = words.bounds[rows[chunk]]
        stop = words.bounds[rows[chunk] + 1]
        indices = start + positions[chunk] + deltas
        in_bounds = (indices >= start) & (indices < stop - 1)
        contexts[chunk] = _encode_context_bits(
            bigrams.take(indices, mode="clip") * in_bounds
        )
    offsets = batches.sizes_to_offsets(mask * contexts.shape[1])
    return pa.ListArray.from_arrays(offsets, contexts.ravel(), mask=pa.array(~mask))


def _contexts_may_match(repeats: RepeatConfig) -> Column:
    """Test whether two contexts can share enough bigrams for a repeat. Null contexts always pass."""
    shared_bits = (
        f"bit_count(context[{n}] & source_context[{n}])" for n in range(_CONTEXT_WORDS)
    )
    collisions = f"least(context[{_CONTEXT_WORDS}], source_context[{_CONTEXT_WORDS}])"
    return F.expr(
        f"coalesce({' + '.join(shared_bits)} + {collisions} >= {repeats.least_pairs}, true)"
    )


def _hash_surrounding_words(
    words: HashedWords, kmers: np.ndarray, width: int, repeats: RepeatConfig
) -> np.ndarray:
    """Hash the words within `margin` of each k-mer, together with the k-mer's offset among them."""
    _, rows, positions = kmers
    start = words.bounds[rows] + positions
    left_margin = np.minimum(positions, repeats.margin)
    stop = np.minimum(start + width + repeats.margin, words.bounds[rows + 1])
    return (
        hash_ranges(words.hashes, start - left_margin, stop).view(np.int64)
        + left_margin
    )


def _build_kmer_columns(
    part: pa.RecordBatch,
    words: HashedWords,
    kmers: np.ndarray,
    width: int,
    repeats: RepeatConfig,
    context_indexer: np.ndarray | None = None,
):
    """Build the `_KMER_SCHEMA` columns, with a `context` for the k-mers in `context_indexer`.

    `before` is the hash of the preceding word, and `around` comes from `_hash_surrounding_words`.
    In periodic text a k-mer recurs, and `leads` flags the first of each run. Such seeds are not
    selective, so they always get a context when `context_indexer` is given.
    """
    needs_context = np.zeros(kmers.shape[1], bool)
    order = np.lexsort(kmers[::-1])
    seeds, rows, positions = kmers = kmers[:, order]
    is_run_start = np.ones(len(positions) + 1, bool)
    is_run_start[1:-1] = (
        (np.diff(seeds) != 0)
        | (np.diff(rows) != 0)
        | (np.diff(positions) > repeats.seed_words)
    )
    if context_indexer is not None:
        needs_context[context_indexer] = True
        needs_context = is_run_start[:-1] & (needs_context[order] | ~is_run_start[1:])
    doc_ids = part["doc_id"].to_numpy()[rows]
    widths = np.full(len(positions), width)
    previous_words = words.hashes[words.bounds[rows] + positions - 1].astype(
        np.int32
    ) * (positions > 0)
    surrounding_hashes = _hash_surrounding_words(words, kmers, width, repeats)
    contexts = _build_context_signatures(words, kmers, needs_context, repeats)
    return (
        seeds,
        doc_ids,
        positions,
        widths,
        is_run_start[:-1],
        previous_words,
        surrounding_hashes,
        contexts,
    )


def _extract_query_kmers(
    texts: DataFrame, unresolved_df: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return the guide seeds of `unresolved_df` and the `min_words` windows with an open seed.

    Windows that contain an unmatched seed have no earlier occurrence and are excluded.
    """
    seeds_per_window = repeats.min_words - repeats.seed_words + 1

    def count_in_span(
        positions: pa.Array, words: HashedWords, kmers: np.ndarray, span: int
    ) -> np.ndarray:
        doc_starts = np.repeat(words.bounds[:-1], positions.value_lengths().to_numpy())
        counts = np.bincount(
            doc_starts + positions.flatten().to_numpy(), minlength=len(words.hashes)
        )
        prefix_sums = batches.sizes_to_offsets(counts)
        kmer_starts = words.bounds[kmers[1]] + kmers[2]
        return prefix_sums[kmer_starts + span] - prefix_sums[kmer_starts]

    def select_kmers(partition: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        for part in (
            part for batch in partition for part in batches.slice_batch(batch)
        ):
            words = hash_words(part["text"])
            seeds = _hash_kmers(words, repeats.seed_words)
            windows = _hash_kmers(words, repeats.min_words)
            seeds = seeds[:, count_in_span(part["guides"], words, seeds, 1) > 0]
            windows = windows[
                :,
                count_in_span(part["guides"], words, windows, seeds_per_window)
                == seeds_per_window,
            ]
            windows = windows[
                :, count_in_span(part["open"], words, windows, seeds_per_window) > 0
            ]
            is_open = count_in_span(part["open"], words, seeds, 1) > 0
            yield _build_kmer_columns(
                part, words, seeds, repeats.seed_words, repeats, is_open
            )
            yield _build_kmer_columns(part, words, windows, repeats.min_words, repeats)

    query_texts = spread(
        _filter_by_doc_ids(texts, unresolved_df.select("doc_id")), "doc_id"
    ).dropDuplicates(["doc_id"])
    kmers = batches.map_partitions(
        query_texts.join(unresolved_df.hint("merge"), "doc_id"),
        select_kmers,
        _KMER_SCHEMA,
    )
    return kmers.drop("around")


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the `seed` column, sized by its approximate distinct count."""
    (distinct_count,) = seeds.agg(F.approx_count_distinct("seed")).first()
    bloom = np.zeros(
        min(1 << (distinct_count // 4).bit_length(), _BLOOM_FILTER_WORDS), np.int64
    )
    word_index = (
        F.shiftright("seed", 6 * _BLOOM_FILTER_BITS)
        .bitwiseAND(len(bloom) - 1)
        .cast("int")
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))"
        for n in range(_BLOOM_FILTER_BITS)
    )
    word_masks = (
        seeds.groupBy(word_index)
        .agg(F.expr(f"bit_or({' | '.join(bit_exprs)})"))
        .toArrow()
    )
    for part in word_masks.to_batches():
        bloom[part[0].to_numpy()] = part[1].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the `seeds` that pass a filter built by `_build_bloom_filter`."""
    words = bloom[(seeds >> 6 * _BLOOM_FILTER_BITS) & (len(bloom) - 1)]
    indices = np.arange(len(seeds))
    for _ in range(_BLOOM_FILTER_BITS):
        hits = np.flatnonzero((words >> (seeds & 63)) & 1 > 0)
        words = words[hits]
        seeds = seeds[hits] >> 6
        indices = indices[hits]
    return indices


def _drop_isolated_seeds(
    seeds: np.ndarray, words: HashedWords, repeats: RepeatConfig
) -> np.ndarray:
    """Keep the runs of `seeds` with enough seeds nearby to form a repeat. Expects text order."""
    positions = words.bounds[seeds[1]] + seeds[1] * repeats.min_words + seeds[2]
    start, stop = np.searchsorted(
        positions, [positions - repeats.min_words, positions + repeats.min_words + 1]
    )
    run_offsets = batches.find_run_offsets(positions - np.arange(len(positions)))
    is_dense = np.logical_or.reduceat(
        stop - start > repeats.least_reach, run_offsets[:-1]
    )
    return seeds[:, is_dense[batches.segment_ids(run_offsets)]]


def _windows_at_seeds(seeds: np.ndarray, words: HashedWords, width: int) -> np.ndarray:
    """Return the k-mers of `width` words that start at the positions of `seeds`."""
    _, rows, positions = seeds[:, seeds[2] + width <= np.diff(words.bounds)[seeds[1]]]
    hashes = hash_windows(words.hashes, width).view(np.int64)
    return np.stack([hashes[words.bounds[rows] + positions], rows, positions])


def _find_occurrences(
    texts: DataFrame, wanted: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return each occurrence of the `wanted` k-mers with its rank in the corpus (`turn`).

    `earlier` counts the occurrences in earlier documents. Occurrences too far from other wanted
    seeds to be part of a repeat are dropped, as are those with the same surrounding words as an
    earlier one.
    """
    # The filter also holds the bitwise complement of each seed whose context will be compared.
    context_keys = wanted.where(F.col("context").isNotNull()).select(
        F.bitwise_not("seed")
    )
    keys = wanted.select("seed").where("leads").union(context_keys)
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(keys)
    )
    batches.release_memory()

    def extract_candidates(
        partition: Iterator[pa.RecordBatch],
    ) -> batches.OutputBatches:
        for part in (
            part for batch in partition for part in batches.slice_batch(batch)
        ):
            words = hash_words(part["text"])
            bloom = bloom_broadcast.value
            seeds = _hash_kmers(words, repeats.seed_words)
            seeds = _drop_isolated_seeds(
                seeds[:, _probe_bloom_filter(seeds[0], bloom)], words, repeats
            )
            context_indices = _probe_bloom_filter(~seeds[0], bloom)
            yield _build_kmer_columns(
                part, words, seeds, repeats.seed_words, repeats, context_indices
            )
            windows = _windows_at_seeds(seeds, words, repeats.min_words)
            windows = windows[:, _probe_bloom_filter(windows[0], bloom)]
            yield _build_kmer_columns(part, words, windows, repeats.min_words, repeats)

    seeds = batches.map_partitions(texts, extract_candidates, _KMER_SCHEMA).where(
        "leads"
    )
    seeds = seeds.join(wanted.select("seed").distinct().hint("merge"), "seed", "semi")
    seed_window = Window.partitionBy("seed")
    dedup_window = Window.partitionBy("seed", "around")
    numbered_df = seeds.withColumn(
        "copy", F.row_number().over(dedup_window.orderBy("doc_id", "at"))
    )
    deduplicated_df = numbered_df.where(F.col("copy") == 1).drop("around", "copy")
    return deduplicated_df.select(
        "*",
        F.row_number().over(seed_window.orderBy("doc_id", "at")).alias("turn"),
        (F.rank().over(seed_window.orderBy("doc_id")) - 1).alias("earlier"),
    )


def _find_exact_matches(
    windows: DataFrame, first_occurrences: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Match repeated `windows`, keeping the first and last of each nearby group, which cover the rest."""
    match = F.struct("at", "source", "source_at")
    return (
        windows.join(first_occurrences.hint("merge"), "seed")
        .where(F.col("source") < F.col("doc_id"))
        .groupBy("doc_id", F.floor(F.col("at") / repeats.min_words))
        .agg(F.array_distinct(F.array(F.min(match), F.max(match))).alias("outer"))
        .select("doc_id", F.inline("outer"))
    )


def _filter_seeds_by_position(
    seeds: DataFrame, unresolved_df: DataFrame, positions_col: Column | str
) -> DataFrame:
    positions_df = unresolved_df.select("doc_id", F.explode(positions_col).alias("at"))
    return seeds.join(positions_df.hint("merge"), ["doc_id", "at"], "semi")


def _meet(
    seeds: DataFrame,
    partners: DataFrame,
    repeats: RepeatConfig,
    *keys: str,
    where: str = "true",
) -> DataFrame:
    """Join `seeds` to `partners` from earlier documents on `seed` and any extra join `keys`."""
    return (
        seeds.join(partners.hint("merge"), ["seed", *keys])
        .where(
            (F.col("source") < F.col("doc_id"))
            & _contexts_may_match(repeats)
            & F.expr(where)
        )
        .select("doc_id", "at", "source", "source_at")
    )


def _find_initial_matches(
    guides: DataFrame, partners: DataFrame, zone: Column, repeats: RepeatConfig
) -> DataFrame:
    """Match `guides`, skipping matches that only extend the previous one in the same `zone`."""
    zone_window = Window.partitionBy("doc_id", zone).orderBy("at")
    # A guide with a context may reject a source, so its matches cannot replace the next guide's.
    previous_position = F.lag(F.when(F.col("context").isNull(), F.col("at"))).over(
        zone_window
    )
    flagged_df = guides.withColumn(
        "follows", previous_position.eqNullSafe(F.col("at") - 1)
    )
    return _meet(
        flagged_df, partners, repeats, where="NOT follows OR before != source_before"
    )


def _find_next_matches(
    seeds: DataFrame,
    unresolved_df: DataFrame,
    partners: DataFrame,
    searched_rank: int,
    max_rank: int,
    repeats: RepeatConfig,
) -> DataFrame:
    """Match the open seeds for the pass that extends the search from `searched_rank` to `max_rank`."""
    rank = F.col("turn")
    current_partners = partners.where(rank.between(searched_rank + 1, max_rank))
    if searched_rank < _UNGUIDED_RANKS:
        return _meet(
            _filter_seeds_by_position(seeds, unresolved_df, "open"),
            current_partners,
            repeats,
        )
    direct_matches = _meet(
        _filter_seeds_by_position(
            seeds, unresolved_df, F.array_intersect("open", "guides")
        ),
        current_partners,
        repeats,
    )

    non_guides = F.array_except("open", "guides")
    guides = _filter_seeds_by_position(
        seeds, unresolved_df.where(F.array_size(non_guides) > 0), "guides"
    )
    guide_partners = (
        current_partners
        if searched_rank > _UNGUIDED_RANKS
        else partners.where(rank <= max_rank)
    )
    zone = F.floor(F.col("at") / repeats.vicinity)
    grouped_matches = _find_initial_matches(
        guides, guide_partners, zone, repeats
    ).groupBy("doc_id", "source")
    nearby_zones = F.array_distinct(
        F.flatten(F.collect_set(F.sequence(zone - 1, zone + 1)))
    )
    sources = grouped_matches.agg(nearby_zones.alias("zone")).withColumn(
        "zone", F.explode("zone")
    )
    # Null out the context to avoid copying it for every source; the guides already checked theirs.
    guided_seeds = _filter_seeds_by_position(
        seeds, unresolved_df, non_guides
    ).withColumns({"zone": zone, "context": F.lit(None).cast("array<long>")})
    lookups_df = guided_seeds.join(sources.hint("merge"), ["doc_id", "zone"])
    return direct_matches.union(
        _meet(lookups_df, partners.where(rank > _UNGUIDED_RANKS), repeats, "source")
    )


def _add_occurrence_counts(
    unresolved_df: DataFrame, seeds: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return each document's `searched` positions and the `earlier` counts of its `counted` seeds."""
    join_keys = ["seed", "doc_id"]
    doc_occurrences = _filter_by_doc_ids(occurrences, unresolved_df.select("doc_id"))
    counts = (
        seeds.join(
            doc_occurrences.groupBy(*join_keys)
            .agg(F.min("earlier").alias("n"))
            .hint("merge"),
            join_keys,
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("at", "n")).alias("counts"))
    )
    return unresolved_df.join(counts.hint("merge"), "doc_id").selectExpr(
        "doc_id", "open AS searched", "counts.at AS counted", "counts.n AS earlier"
    )


def _find_remaining_repeats(
    texts: DataFrame, stretches: DataFrame, passages: DataFrame, repeats: RepeatConfig
):
    """Extend `passages` with repeats whose source is not the first document to contain their seeds."""
    unresolved_df = materialise(
        _find_unresolved_documents(stretches, passages, 0, repeats)
    )
    searched_rank = 0
    if unresolved_df.isEmpty():
        return passages
    query_kmers = materialise(_extract_query_kmers(texts, unresolved_df, repeats))
    occurrences = materialise(_find_occurrences(texts, query_kmers, repeats))
    is_window = F.col("width") == repeats.min_words
    counts = _add_occurrence_counts(
        unresolved_df, query_kmers.where(~is_window), occurrences.where(~is_window)
    )
    stretches = materialise(stretches.join(counts.hint("merge"), "doc_id"))
    seeds = query_kmers.where(F.col("leads") & ~is_window)
    partners = occurrences.selectExpr(
        "seed",
        "doc_id AS source",
        *(f"{name} AS source_{name}" for name in ("at", "before", "context")),
        "turn",
    )
    while not unresolved_df.isEmpty():
        max_rank = max(searched_rank * _PARTNER_GROWTH_FACTOR, 2)
        matches = _find_next_matches(
            seeds, unresolved_df, partners, searched_rank, max_rank, repeats
        )
        if not searched_rank:
            first_occurrences = partners.where(F.col("turn") == 1)
            matches = matches.union(
                _find_exact_matches(
                    query_kmers.where(is_window), first_occurrences, repeats
                )
            )
        chains = materialise(_chain_seeds(matches, repeats, 0))
        searched_rank = max_rank
        if not chains.isEmpty():
            passages = passages.union(materialise(_align(texts, chains, repeats)))
        unresolved_df = materialise(
            _find_unresolved_documents(stretches, passages, searched_rank, repeats)
        )
    return passages


def _resolve_overlaps(passages: DataFrame) -> DataFrame:
    """Reduce each document's passages to a minimal covering set, trimmed to remove overlaps."""

    def trim_overlaps(
        batch: pa.RecordBatch, docs: list[slice]
    ) -> batches.OutputBatches:
        rows, records = batch.to_pylist(), []
        for doc in docs:
            cover: list[dict] = []
            for row in sorted(
                rows[doc],
                key=lambda r: (
                    r["first_word"],
                    -r["end_word"],
                    r["source_id"],
                    -r["identity"],
                ),
            ):
                if cover and row["end_word"] <= cover[-1]["end_word"]:
                    continue
                if len(cover) > 1 and row["first_word"] <= cover[-2]["end_word"]:
                    cover.pop()
                if cover and row["first_word"] < cover[-1]["end_word"]:
                    row.update(
                        first_word=cover[-1]["end_word"],
                        first_byte=cover[-1]["end_byte"],
                    )
                cover.append(row)
            records += [tuple(row.values()) for row in cover]
        yield np.array(records, object).T

    return batches.map_groups(passages, "doc_id", trim_overlaps, _PASSAGE_SCHEMA)


def find_repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return one row per passage repeated from `source_id`, a document with a smaller id.

    Word and UTF-8 byte offsets are zero-based and end-exclusive; the byte range includes trailing
    whitespace. Words are compared without normalisation, and `identity` is 1 minus the edits per
    word. A document's passages do not overlap. First occurrences and repeats within a single
    document are not reported. Null texts, short texts and rows with a null id produce no passages.
    Rows that share an id must be exact duplicates and count as one document.
    """
    spark = docs.sparkSession
    texts = batches.select_id_and_text(docs).dropna()

    def find_passages() -> DataFrame:
        chains = materialise_result(
            spark,
            lambda: _chain_seeds(
                _match_seeds(texts, repeats), repeats, repeats.least_reach
            ),
        )
        stretches = chains.where(F.col("source").isNull()).select("doc_id", "matches")
        passages = materialise(_align(texts, chains, repeats))
        return _resolve_overlaps(
            _find_remaining_repeats(texts, stretches, passages, repeats)
        )

    with batches.bounded(spark):
        return materialise_result(spark, find_passages)


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end_byte"], 0)
        stops = F.array_append(spans["first_byte"], F.length(text_bytes))
        segments = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.concat_ws("", segments)

    return F.transform(F.array(text.cast("binary")), concat_remaining)[0]


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each `row` of `docs` with repeats removed from its text, plus a `passages` array.

    Documents made up entirely of repeats are kept, with no words left. All other text is unchanged.
    """
    spans = F.array_sort(F.collect_list(F.struct(*passages.columns[1:]))).alias(
        "passages"
    )
    spans_by_doc = broadcast_if_small(passages.groupBy("doc_id").agg(spans), passages)
    joined_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )
    text = F.col("row.text").cast("string")
    spans = F.col("passages")
    cleaned_text = F.when(spans.isNull() | text.isNull(), text).otherwise(
        _remove_spans(text, spans)
    )
    return joined_df.select(
        F.col("row").withField("text", cleaned_text).alias("row"),
        F.coalesce(spans, F.array()).alias("passages"),
    )
