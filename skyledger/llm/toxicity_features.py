"""Dense toxicity features, based on a lexicon learned from labelled texts."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    find_runs,
    hash_spans,
)
from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Common English insults and profanity. Other words and languages are learned from the labels.
INSULTS = """
    asshole bastard bitch clown cretin crap dickhead disgusting dumb dumbass fool fuck fucking idiot
    idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit stupid
    trash vermin worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur du dich dir dein deine euch euer tu toi ton tes vous
    votre vos tú tus usted ustedes vosotros
""".split()
# Leetspeak characters used to obfuscate words, and the letters they replace.
DISGUISES = b"013457@$!*"
DISGUISED = b"oieastasiu"

NUM_FOLDS = 5
STEM_BYTES = (4, 5, 6, 7)
WEIGHT_TIERS = (0.3, 0.5, 0.7)
PROXIMITY_WINDOW_WORDS = 5
# Cap on the occurrences of a term counted per text. It is below the support needed for the lowest
# weight tier, so a single text cannot add a term to the lexicon.
FULL_SUPPORT = 4
# Smooths the weighted density by adding this many neutral words to every text's word count.
_PADDING_WORDS = 50
FEATURES = (
    "log_words",
    "insult_density",
    "weighted_density",
    "strongest_weight",
    "second_weight",
    "third_weight",
    *(f"hits_over_{tier}" for tier in WEIGHT_TIERS),
    *(f"density_over_{tier}" for tier in WEIGHT_TIERS),
    "second_person_density",
    "weight_near_second_person",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_HASH_FILTER_BITS = 22
_LETTER = 1
_DISGUISE = 2
_CAPITAL = 4
_PUNCTUATION = 8
_EXCLAMATION = 16
_COUNTED_CHAR_CLASSES = _CAPITAL, _PUNCTUATION, _EXCLAMATION
_CHAR_CLASS_TABLE = bytes(
    _LETTER * (byte > 0x7F or chr(byte).isalpha())
    + _DISGUISE * (byte in DISGUISES)
    + _CAPITAL * (byte < 0x80 and chr(byte).isupper())
    + _PUNCTUATION * (byte < 0x80 and unicodedata.category(chr(byte))[0] in "PS")
    + _EXCLAMATION * (byte in b"!?")
    for byte in range(256)
)


class Lexicon(NamedTuple):
    """Sorted hashes of words and stems, and `weights[term, fold]` between 0 and 1.

    The first `NUM_FOLDS` columns hold out-of-fold weights, so that features of training texts
    resemble those of unseen texts. The last column is learned from all folds.
    """

    terms: np.ndarray
    weights: np.ndarray


class _TokenizedWords(NamedTuple):
    terms: list[np.ndarray]
    bounds: np.ndarray
    disguised: np.ndarray


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)


def _words(texts: pa.Array) -> _TokenizedWords:
    """Hash each run of letters and its stems, after lowercasing and normalising leetspeak."""
    cleaned = pc.replace_substring_regex(
        texts.cast(pa.string()), r"[^\x00-\x7F\pL\pM]", " "
    )
    data, offsets = batches.flatten_column(
        pc.binary_join_element_wise(pc.utf8_lower(cleaned), "", " ")
    )
    char_classes = _classify_bytes(data)
    in_word = char_classes & _LETTER > 0
    is_leet_char = char_classes & _DISGUISE > 0
    for _ in range(2):
        in_word[:-1] |= is_leet_char[:-1] & in_word[1:]
    starts, ends = find_runs(in_word, offsets)
    normalised = data.tobytes().translate(bytes.maketrans(DISGUISES, DISGUISED))
    prefixes = (
        sliding_uint64_view(normalised)[starts]
        & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    )
    stems = [
        ((prefixes & LOW_BYTE_MASKS[size]) | (size << 56)) * GOLDEN_RATIO_64
        for size in STEM_BYTES
    ]
    leet_counts = np.diff(
        np.searchsorted(np.flatnonzero(in_word & is_leet_char), offsets)
    )
    return _TokenizedWords(
        [hash_spans(normalised, starts, ends), *stems],
        np.searchsorted(starts, offsets),
        leet_counts,
    )


def _count_terms(parts: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
    """Count each term's support by fold and label, which are packed into the hash's low bits."""

    def build_keys(chunk: pa.RecordBatch) -> np.ndarray:
        words, key_arrays = _words(chunk["text"]), []
        terms = np.stack(words.terms, axis=1) >> 4 << 4
        groups = chunk["fold"].to_numpy() * 2 + chunk["label"].to_numpy()
        for start, stop, group in zip(words.bounds, words.bounds[1:], groups.tolist()):
            doc_terms = np.sort(terms[start:stop], axis=None)
            shifted = doc_terms[FULL_SUPPORT:]
            key_arrays += [
                doc_terms[:FULL_SUPPORT] | group,
                shifted[shifted != doc_terms[: len(shifted)]] | group,
            ]
        return np.concatenate(key_arrays)

    for batch in parts:
        keys, counts = batches.count_keys(
            build_keys(chunk) for chunk in batches.slice_batch(batch, size=1 << 21)
        )
        offsets = batches.find_run_offsets(keys >> 4)
        count_matrix = np.zeros((2 * NUM_FOLDS, len(offsets) - 1), np.int32)
        count_matrix[keys & 15, batches.segment_ids(offsets)] = counts
        yield (keys[offsets[:-1]] >> 4).view(np.int64), *count_matrix


def learn_lexicon(
    examples: DataFrame, toxic_share: float, size: int, prior: float = 10.0
) -> Lexicon:
    """Learn the `size` terms most predictive of label 1 from `examples` (`text`, `label`, `fold`).

    A weight measures how far the term's toxic fraction rises from the base rate `toxic_share`
    towards 1, smoothed with `prior` pseudo-counts at the base rate.
    """
    count_cols = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]
    schema = "term long, " + ", ".join(f"{name} int" for name in count_cols)
    partial_counts = batches.map_partitions(
        examples.select("text", "label", "fold"), _count_terms, schema
    )
    counts = (
        partial_counts.repartition("term")
        .groupBy("term")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    weights = []
    for held_out_fold in range(NUM_FOLDS + 1):
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        toxic, clean = (
            sum(F.col(f"{label}_{fold}") for fold in train_folds)
            for label in ("toxic", "clean")
        )
        weight = (toxic - clean * (toxic_share / (1 - toxic_share))) / (
            toxic + clean + prior
        )
        weights.append(F.when(weight >= WEIGHT_TIERS[0], weight).otherwise(0.0))
    max_weight = F.array_max("weights")
    weighted = counts.select("term", F.array(*weights).alias("weights")).filter(
        max_weight > 0
    )
    top_terms = (
        weighted.orderBy(max_weight.desc(), "term")
        .limit(size)
        .toArrow()
        .sort_by("term")
    )
    weight_matrix = (
        pc.list_flatten(top_terms["weights"]).to_numpy().reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(
        top_terms["term"].to_numpy().view(np.uint64), weight_matrix.astype(np.float32)
    )


class FeatureExtractor:
    """Computes `FEATURES` for batches of texts using a fixed lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.insults, self.second_person = (
            _words(pa.array(words)).terms[0]
            for words in (INSULTS, SECOND_PERSON_PRONOUNS)
        )
        # Single-hash Bloom filter: most words are in no list and are rejected with one lookup.
        self.maybe_listed = np.zeros(1 << _HASH_FILTER_BITS, bool)
        for hashes in (lexicon.terms << 4, self.insults, self.second_person):
            self.maybe_listed[hashes >> (64 - _HASH_FILTER_BITS)] = True

    def _maybe_listed(self, terms: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            self.maybe_listed.take((terms >> (64 - _HASH_FILTER_BITS)).view(np.int64))
        )

    def _weights(self, words: _TokenizedWords, folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum lexicon weight over the word itself and its stems."""
        weights = np.zeros(words.bounds[-1])
        for terms in words.terms if len(self.lexicon.terms) else ():
            candidates = self._maybe_listed(terms)
            rows = self.lexicon.terms[:-1].searchsorted(terms[candidates] >> 4)
            in_lexicon = self.lexicon.terms[rows] == terms[candidates] >> 4
            weights[candidates] = np.maximum(
                weights[candidates],
                self.lexicon.weights[rows, folds[candidates]] * in_lexicon,
            )
        return weights

    def __call__(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        words = _words(texts)
        text_ids = batches.segment_ids(words.bounds)
        hashes = words.terms[0]
        n_words = np.maximum(np.diff(words.bounds), 1)

        def sum_by_text(
            indices: np.ndarray, values: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(text_ids[indices], values, len(texts))

        candidates = self._maybe_listed(hashes)
        insults, pronouns = (
            candidates[np.isin(hashes[candidates], vocab)]
            for vocab in (self.insults, self.second_person)
        )
        weights = self._weights(words, folds[text_ids])
        weights[insults] = 1
        hits = np.flatnonzero(weights)
        tier_counts = [
            sum_by_text(hits[weights[hits] >= tier]) for tier in WEIGHT_TIERS
        ]

        ranked = hits[np.lexsort([-weights[hits], text_ids[hits]])]
        ranks = batches.segment_positions(np.searchsorted(hits, words.bounds))
        top_weights = [
            sum_by_text(ranked[ranks == rank], weights[ranked[ranks == rank]])
            for rank in range(3)
        ]

        window_starts = np.maximum(
            hits - PROXIMITY_WINDOW_WORDS, words.bounds[text_ids[hits]]
        )
        window_ends = np.minimum(
            hits + PROXIMITY_WINDOW_WORDS + 1, words.bounds[text_ids[hits] + 1]
        )
        hits_near_pronoun = hits[
            pronouns.searchsorted(window_starts) < pronouns.searchsorted(window_ends)
        ]

        data, offsets = batches.flatten_column(texts)
        char_classes = _classify_bytes(data)
        class_positions = (
            np.flatnonzero(char_classes & flag > 0) for flag in _COUNTED_CHAR_CLASSES
        )
        rates = [
            np.diff(pos.searchsorted(offsets)) / np.diff(offsets).clip(1)
            for pos in class_positions
        ]
        return np.column_stack(
            [
                np.log(n_words),
                sum_by_text(insults) / n_words,
                sum_by_text(hits, weights[hits] ** 2) / (n_words + _PADDING_WORDS),
                *top_weights,
                *tier_counts,
                *(count / n_words for count in tier_counts),
                sum_by_text(pronouns) / n_words,
                sum_by_text(hits_near_pronoun, weights[hits_near_pronoun]),
                *rates,
                words.disguised / n_words,
            ]
        )


def with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace `text` with a `features` array, using the lexicon weights for the row's `fold`."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def extract_features(parts: Iterator[pa.RecordBatch]) -> batches.OutputBatches:
        extractor = FeatureExtractor(Lexicon(*broadcast_lexicon.value))
        for chunk in (chunk for batch in parts for chunk in batches.slice_batch(batch)):
            values = extractor(chunk["text"], chunk["fold"].to_numpy()).reshape(-1)
            features = pa.FixedSizeListArray.from_arrays(values, len(FEATURES))
            yield *chunk.drop_columns("text").columns, features

    passthrough_schema = "".join(
        f"{name} {dtype}, " for name, dtype in texts.drop("text").dtypes
    )
    return batches.map_partitions(
        texts, extract_features, f"{passthrough_schema}features array<double>"
    )
