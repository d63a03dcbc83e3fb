"""Test that sequence packing round-trips token IDs exactly."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME))


def expected_segments(docs, tokenizer_file: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    segments = []
    for doc in docs.collect():
        ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, start in enumerate(range(0, len(ids), capacity)):
            segment_tokens = ids[start : start + capacity]
            segments.append(
                (
                    doc.doc_id,
                    index,
                    start,
                    len(segment_tokens),
                    segment_tokens.tobytes(),
                )
            )
    return segments


def contiguous_sequence_lengths(segments) -> dict[int, int]:
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return lengths


def test_packs_corpus_with_high_utilisation(spark, medium_dir, tokenizer_file):
    segments = queries.packed_sequences(spark, medium_dir).collect()
    expected = expected_segments(
        queries.read_table(spark, medium_dir, "documents"), tokenizer_file, 2048
    )
    assert {segment[:5] for segment in segments} == {
        (*segment[:4], zlib.crc32(segment[4])) for segment in expected
    }
    lengths = contiguous_sequence_lengths(segments).values()
    assert max(lengths) <= 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)


def test_edge_cases_and_duplicates_round_trip_through_deep_merge_tree(
    spark, tokenizer_file, as_at_scale
):
    rng = random.Random(1)
    texts = [" ".join(prose(rng, rng.randrange(40))) for _ in range(400)]
    rows = [
        *EDGE_CASE_TEXTS,
        *texts,
        "a " * 63,
        "a " * 64,
        *[{"doc_id": None, "text": "twice"}] * 2,
    ]
    docs = documents(spark, rows, tasks=7)
    packed = pack_documents(
        docs, tokenizer_file, PackingConfig(capacity=64, fan_in=2, carried=3)
    )
    segments = packed.collect()
    assert Counter(segment[:5] for segment in segments) == Counter(
        expected_segments(docs, tokenizer_file, 64)
    )
    assert max(contiguous_sequence_lengths(segments).values()) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[s.sequence_id][4 * s.offset :].startswith(s.ids) for s in segments
    )


def test_merges_underfilled_sequences_across_partitions(spark, tokenizer_file):
    packed = pack_documents(
        documents(spark, ["a b"] * 9, 9), tokenizer_file, PackingConfig(fan_in=2)
    )
    assert list(contiguous_sequence_lengths(packed.collect()).values()) == [27]


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 14, 9, 9]), 20)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [18, 0, 0, 9])


def test_empty_input_returns_no_segments(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).isEmpty()
