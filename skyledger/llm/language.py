"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, with one bit per language in every slot, so a few lookups return all the languages
that contain an n-gram. Texts are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    mix64,
)
from skyledger.tasks import register_pickle_by_value
from skyledger.workspace import materialise, scratch_scope

register_pickle_by_value(__name__)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256
NGRAM_BYTES = (3, 5)
NUM_HASHES = 3

_NGRAM_BITS = 8 * max(NGRAM_BYTES)
_HASH_MULTIPLIERS = mix64(
    np.arange(1, NUM_HASHES + 1, dtype=np.uint64) * GOLDEN_RATIO_64
) | np.uint64(1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageBloomFilter:
    """Bit-sliced Bloom filters, with `languages` in descending order of training data size.

    Bit `i % 8` of `lanes[i // 8]` holds the filter for `languages[i]`.
    """

    languages: tuple[str, ...]
    lanes: np.ndarray
    false_positive_rates: np.ndarray


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all lower-cased, space-padded words and each n-gram's text index."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = batches.flatten_column(
        pc.binary_join_element_wise("", lowered, "", " ")
    )
    normalised = data.tobytes().translate(_LETTERS_ONLY_TABLE)
    is_letter = np.frombuffer(normalised + b" " * max(NGRAM_BYTES), np.uint8) != 0x20
    windows = sliding_uint64_view(normalised)
    ngrams, text_indices = [], []
    for size in NGRAM_BYTES:
        interior_masks = [
            is_letter[shift : shift + len(data)] for shift in range(1, size - 1)
        ]
        starts = np.flatnonzero(np.logical_and.reduce(interior_masks))
        ngrams.append(windows[starts] & LOW_BYTE_MASKS[size])
        text_indices.append(batches.segment_ids(np.searchsorted(starts, offsets)))
    return np.concatenate(ngrams), np.concatenate(text_indices)


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    for multiplier in _HASH_MULTIPLIERS:
        yield ((ngrams * multiplier) >> (64 - slot_bits)).view(np.int64)


def _count_ngrams(parts: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
    def pack_keys(chunk: pa.RecordBatch, languages: pa.Array) -> np.ndarray:
        ngrams, text_indices = _extract_ngrams(chunk["text"])
        lang_indices = pc.index_in(chunk["lang"], languages).to_numpy().astype(np.int64)
        return (lang_indices << _NGRAM_BITS)[text_indices] | ngrams.view(np.int64)

    for batch in parts:
        languages = batch["lang"].unique()
        keys, counts = batches.count_keys(
            pack_keys(chunk, languages) for chunk in batches.slice_batch(batch)
        )
        yield languages.take(keys >> _NGRAM_BITS), keys & (
            (1 << _NGRAM_BITS) - 1
        ), counts


def train_language_filter(
    examples: DataFrame,
    slot_bits: int = 22,
    min_rate: float = 1e-6,
    min_share: float = 0.25,
) -> LanguageBloomFilter:
    """Train on the `text` and `lang` columns of `examples`, ignoring rows where either is null.

    An n-gram is added to a language's filter if its relative frequency in that language is at
    least `min_rate`, and at least `min_share` of its relative frequency in any other language. The
    first condition caps a filter at `1 / min_rate` entries regardless of corpus size; the second
    excludes quoted foreign-language text. The model uses `2 ** slot_bits` bits per language and
    supports at most `MAX_LANGUAGES` languages.
    """

    def build_filter(lang_ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        for slots in _hash_to_slots(
            lang_ngrams["gram"].to_numpy().view(np.uint64), slot_bits
        ):
            bits[slots] = True
        return pa.table(
            {"lang": lang_ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    labelled_df = examples.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    partial_counts = batches.map_partitions(
        labelled_df, _count_ngrams, "lang string, gram long, n long"
    )
    with scratch_scope(examples.sparkSession):
        counts = materialise(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        sorted_totals = (
            totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(sorted_totals) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
        rate = F.col("n") / F.col("total")
        selected_ngrams = (
            counts.join(F.broadcast(totals), "lang")
            .filter(rate >= min_rate)
            .withColumn("top_rate", F.max(rate).over(Window.partitionBy("gram")))
            .filter(rate >= min_share * F.col("top_rate"))
            .select("lang", "gram")
        )
        filters = selected_ngrams.groupBy("lang").applyInArrow(
            build_filter, "lang string, bits binary"
        )
        packed_filters = dict(filters.collect())

    languages = tuple(row.lang for row in sorted_totals if row.lang in packed_filters)
    lanes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for i, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(packed_filters[language], np.uint8))
        lanes[i // 8] |= bits << (i % 8)
        false_positive_rates[i] = bits.mean() ** NUM_HASHES
    return LanguageBloomFilter(languages, lanes, false_positive_rates)


def count_corrected_hits(model: LanguageBloomFilter, texts: pa.Array) -> np.ndarray:
    """Count n-gram hits per text and language, corrected for expected false positives."""
    ngrams, text_indices = _extract_ngrams(texts)
    slots = list(_hash_to_slots(ngrams, model.lanes.shape[1].bit_length() - 1))
    popcounts = []
    for lane in model.lanes:
        masks = np.bitwise_and.reduce([lane.take(slot) for slot in slots])
        mask_counts = np.bincount(
            text_indices * 256 + masks, minlength=len(texts) * 256
        )
        popcounts.append(mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS)
    hits = np.hstack(popcounts)[:, : len(model.languages)]
    expected_false_positives = np.outer(
        np.bincount(text_indices, minlength=len(texts)), model.false_positive_rates
    )
    return np.maximum(hits - expected_false_positives, 0) / np.maximum(
        1 - model.false_positive_rates, 1e-9
    )


def identify_languages(docs: DataFrame, model: LanguageBloomFilter) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row of `docs`, including duplicates.

    The full text is used. The score is the predicted language's share of all corrected hits, and
    ties go to the language with the most training text. A text that is null or has no letters gets
    `und` with score 0, as does every text if the model has no languages.
    """
    if not model.languages:
        default_columns = F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(
            0.0
        ).alias("score")
        return batches.select_id_and_text(docs, *default_columns).drop("text")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(batch: pa.RecordBatch):
        local_model = LanguageBloomFilter(**broadcast_model.value)
        hits = count_corrected_hits(local_model, batch["text"]).round(6)
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
        predictions = pa.array(local_model.languages).take(hits.argmax(axis=1))
        scores = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        return (
            batch["doc_id"],
            pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE),
            pc.if_else(has_letter, scores, 0.0),
        )

    schema = "doc_id long, lang_pred string, score double"
    return batches.map_text_batches(
        batches.select_id_and_text(docs), predict_batch, schema
    )
