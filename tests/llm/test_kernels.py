"""Test the NumPy kernels against pure Python reference implementations."""

import os
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import chaining, tokens
from skyledger.llm.forests import find_component_roots
from skyledger.llm.words import hash_ranges, hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, connected_components, split_words

many_examples = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85 \0'.,!?aAzéÉİΣ7́क़🌨",
    "'s",
    "<|endoftext|>",
    "<|EndOfText|>",
    "Longerword",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@many_examples
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = hash_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    words = [word.encode().lower() for text in texts for word in split_words(text)]
    assert np.diff(actual.bounds).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_tokenisation_matches_per_text_tokenisation(name):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))

    def assert_same_tokens(texts):
        ids, bounds = tokens.encode(tokenizer, pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(bounds)
        ] == expected

    assert_same_tokens(EDGE_CASE_TEXTS)
    many_examples(given(TEXTS)(assert_same_tokens))()


@many_examples
@given(
    st.permutations(range(12)),
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))),
)
def test_component_root_is_smallest_id(ids, edges):
    expected = connected_components(ids, [(ids[a], ids[b]) for a, b in edges])
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert find_component_roots(np.array(ids), left, right).tolist() == [
        expected[node] for node in ids
    ]


@many_examples
@given(st.lists(st.integers(0, 2), max_size=9), st.lists(st.integers(0, 2), max_size=9))
def test_wavefront_edit_distance_matches_levenshtein(words, source):
    row = list(range(len(source) + 1))
    for i, word in enumerate(words, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != source_word),
                )
            )
    assert chaining.edit_distance(words, source, row[-1]) == row[-1]
    assert chaining.edit_distance(words, source, row[-1] - 1) is None


@many_examples
@given(
    st.lists(st.tuples(st.integers(0, 400), st.integers(0, 40)), min_size=1, max_size=7)
)
def test_first_chain_has_best_score_of_all_subsets(source_spans):
    matches = [
        chaining.SeedMatch(50 * n, source_pos, span)
        for n, (source_pos, span) in enumerate(source_spans)
    ]

    def score_chain(chain) -> float:
        if any(a.source_at + a.reach >= b.source_at for a, b in pairwise(chain)):
            return 0
        gaps = sum(
            b.at - a.at + b.source_at - a.source_at - 2 * a.reach
            for a, b in pairwise(chain)
        )
        return sum(match.reach + 8 for match in chain) - chaining.GAP_COST * gaps

    chains = list(chaining.chain_matches(matches, 8))
    subsets = (
        subset
        for size in range(len(matches))
        for subset in combinations(matches, size + 1)
    )
    assert score_chain(chains[0]) == pytest.approx(max(map(score_chain, subsets)))
    assert sorted(match for chain in chains for match in chain) == matches


@many_examples
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=12), max_size=3))
def test_range_hashes_are_equal_iff_word_ranges_are_equal(texts):
    pairs = set()
    for words in texts:
        starts, stops = np.triu_indices(len(words) + 1, 1)
        hashes = hash_ranges(
            hash_words(pa.array([" ".join(words)])).hashes, starts, stops
        )
        pairs.update(
            zip((tuple(words[a:b]) for a, b in zip(starts, stops)), hashes.tolist())
        )
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({digest for _, digest in pairs})
    )
