"""Test detection and removal of repeated passages injected into synthetic documents."""

import random
from itertools import product

import numpy as np

from skyledger import workspace
from skyledger.llm import passages as search
from skyledger.llm import queries
from skyledger.llm.passages import (
    _build_bloom_filter,
    _probe_bloom_filter,
    remove_passages,
    find_repeated_passages,
)
from skyledger.operators.joins import BROADCAST_ROWS_SETTING
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_words,
)


def remaining_words(spark, texts: list[list[str]]) -> list[list[str]]:
    docs = documents(spark, map(" ".join, texts))
    trimmed = collect_by_id(
        remove_passages(docs, find_repeated_passages(docs)).select(
            "row.doc_id", "row.text"
        )
    )
    return [split_words(trimmed[doc_id].text) for doc_id in range(len(texts))]


def remove_repeated_windows(texts: list[list[str]]) -> list[list[str]]:
    seen, remaining = {}, []
    for doc_id, words in enumerate(texts):
        removed = set()
        for start in range(len(words) - 49):
            if seen.setdefault(tuple(words[start : start + 50]), doc_id) < doc_id:
                removed.update(range(start, start + 50))
        remaining.append([word for n, word in enumerate(words) if n not in removed])
    return remaining


def test_removes_exact_repeats_of_at_least_fifty_words_and_keeps_first(
    spark, as_at_scale
):
    rng = random.Random(1)
    long = prose(rng, 50)
    short = prose(rng, 49)
    greek = prose(rng, 700, "αβγδεζη")
    texts = [[*prose(rng, 30_000), *long, "between", *short, "and", *greek]]
    expected = [texts[0]]
    for _ in range(120):
        prefix, middle, suffix = (
            prose(rng, rng.randrange(20, 200), "qrstuvw") for _ in range(3)
        )
        start = rng.randrange(500)
        texts += [prefix + long + suffix, suffix[::-1] + short + prefix[::-1]]
        expected += [prefix + suffix, texts[-1]]
        texts.append(
            greek[start : start + 90] + middle + greek[start + 120 : start + 200]
        )
        expected.append(middle)
    reference = remove_repeated_windows(texts)
    # In three cases, `suffix` shares its first word with an earlier suffix, which extends both
    # passages by one word.
    extended_ids = [n for n, words in enumerate(reference) if words != expected[n]]
    assert extended_ids == [250, 251, 265, 266, 271, 272]
    assert remaining_words(spark, texts) == reference


def test_finds_edited_reordered_and_periodic_passages(spark):
    rng = random.Random(2)
    source = prose(rng, 400)
    unique_words = prose(rng, 60, "qrstuvw")
    edited = source[:]
    for i, pos in enumerate(range(380, 10, -15)):
        edited[pos : pos + 1] = [["changed"], [], [edited[pos], "added"]][i % 3]
    texts = [
        source,
        unique_words + edited,
        source[300:] + source[:100],
        ["la"] * 500,
        ["la"] * 300,
    ]
    assert remaining_words(spark, texts) == [source, unique_words, [], texts[3], []]


def test_finds_passage_when_fragments_occur_in_earlier_documents(spark):
    passage = prose(random.Random(3), 60)
    texts = [passage[:22], passage[40:], passage, passage]
    assert remaining_words(spark, texts) == [*texts[:3], []]


def test_matches_copies_despite_earlier_overlapping_fragments(spark, as_at_scale):
    rng = random.Random(7)
    passage, other, left, right = (prose(rng, 60) for _ in range(4))
    # Synthetic near-duplicate with every tenth word changed.
    edited = [
        "changed" if n % 10 == 5 and n < 50 else word for n, word in enumerate(other)
    ]
    earlier_docs = [passage[:45], passage[15:]] * 20
    earlier_docs += [
        other[:45],
        other[15:],
        left,
        right,
        passage,
        other,
        ["la"] * 9,
        ["la"] * 50,
    ]
    copies = [
        passage,
        passage,
        edited,
        left + right,
        left[30:] + right[:30],
        ["la"] * 333,
    ]
    assert remaining_words(spark, earlier_docs + copies) == earlier_docs + [[]] * len(
        copies
    )


def test_finds_exact_passage_within_loosely_similar_text(spark):
    source = prose(random.Random(5), 295)
    # Synthetic copy with every fifth word changed, except in words 120 to 174.
    edit_positions = {*range(4, 120, 5), *range(175, 295, 5)}
    edited = [
        "changed" if n in edit_positions else word for n, word in enumerate(source)
    ]
    actual = find_repeated_passages(
        documents(spark, map(" ".join, [source, edited]))
    ).collect()
    removed = {
        n for passage in actual for n in range(passage.first_word, passage.end_word)
    }
    assert removed.issuperset(range(120, 175))
    assert all(passage.doc_id == 1 and passage.identity >= 0.85 for passage in actual)


def test_finds_short_passages_up_to_max_edit_rate(spark):
    rng, texts = random.Random(6), []
    # Synthetic copies with evenly spaced, random or adjacent word substitutions.
    for length, percent, _ in product((50, 54, 60, 80, 100), (5, 10, 15), range(10)):
        n_edits = length * percent // 100
        evenly_spaced = [(n + 1) * length // (n_edits + 1) for n in range(n_edits)]
        for positions in (
            evenly_spaced,
            rng.sample(range(5, length - 5), n_edits),
            range(20, 20 + n_edits),
        ):
            source = prose(rng, length)
            texts += [
                source,
                ["changed" if n in positions else w for n, w in enumerate(source)],
            ]
    remaining = remaining_words(spark, texts)
    assert remaining[::2] == texts[::2]
    assert remaining[1::2].count([]) == len(texts) // 2


def test_preserves_edge_case_rows_and_trims_duplicate_rows_consistently(spark):
    passage = "\n".join(prose(random.Random(4), 80))
    unchanged_rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        {"doc_id": None, "text": passage},
    ]
    unchanged_rows += [{"doc_id": -5, "text": f"{passage} {passage}"}] * 2
    docs = documents(
        spark,
        [*unchanged_rows, *[{"doc_id": 1 << 60, "text": f"é  {passage}\t\tend "}] * 2],
    )
    expected = documents(
        spark, [*unchanged_rows, *[{"doc_id": 1 << 60, "text": "é  end "}] * 2]
    )
    passages = find_repeated_passages(docs)
    assert_same_rows(passages, [(1 << 60, 4, len(passage) + 6, 1, 81, -5, 1.0)])
    assert_same_rows(
        remove_passages(docs, passages).select("row.*").drop("n_chars"),
        expected.drop("n_chars"),
    )
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_removes_all_corpus_repeats_found_by_brute_force(spark, medium_dir):
    actual = collect_by_id(queries.repeated_passages(spark, medium_dir))
    seen = {}
    n_modified = 0
    for doc in (
        queries.read_table(spark, medium_dir, "documents").orderBy("doc_id").collect()
    ):
        words, trimmed = split_words(doc.text), actual[doc.doc_id]
        removed = {
            n
            for passage in trimmed.passages
            for n in range(passage.first_word, passage.end_word)
        }
        assert split_words(trimmed.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert trimmed.removed_words == len(removed)
        for start in range(len(words) - 49):
            if (
                seen.setdefault(hash(tuple(words[start : start + 50])), doc.doc_id)
                < doc.doc_id
            ):
                assert removed.issuperset(range(start, start + 50))
        n_modified += bool(removed)
    assert 0 < n_modified < len(actual) / 5


def test_common_line_matches_only_sources_of_rarer_neighbours(
    spark, settings, monkeypatch
):
    settings({BROADCAST_ROWS_SETTING: "-1"})
    rng = random.Random(8)
    plans = []
    chain_counts = []
    original_store = workspace._store

    def spy_store(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        stored = original_store(df, *args)
        if "first_block" in stored.columns:
            chain_counts.append(stored.dropna().count())
        return stored

    monkeypatch.setattr(workspace, "_store", spy_store)
    line, last_body = prose(rng, 13), prose(rng, 60)
    bodies = [prose(rng, 60) for _ in range(40)]
    earlier_docs = [line] * 400 + bodies + [last_body]
    copies = [body + line for body in bodies] + [
        [*last_body, word, *line] for word in ("one", "two")
    ]
    remaining = [line] * 40 + [["one", *line], []]
    assert remaining_words(spark, earlier_docs + copies) == earlier_docs + remaining
    assert sum(chain_counts) < 40 * 100
    broadcasts = [
        node
        for plan in plans
        for node in plan.splitlines()
        if "BroadcastHashJoin" in node
    ]
    assert not [
        node
        for node in broadcasts
        if "seed#" in node or "at#" in node or "Inner" in node
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(9).integers(
        -(1 << 63), 1 << 63, (2, 60_000)
    )
    bloom = _build_bloom_filter(make_df(spark, seed=members))
    assert bloom.nbytes < 5 * len(members)
    assert len(_probe_bloom_filter(members, bloom)) == len(members)
    assert len(_probe_bloom_filter(non_members, bloom)) < len(non_members) / 100


def test_skips_alignment_of_common_lines_in_different_contexts(spark, monkeypatch):
    rng, chain_counts = random.Random(10), []
    original_align = search._align

    def spy_align(texts, chains, repeats):
        chain_counts.append(chains.dropna().count())
        return original_align(texts, chains, repeats)

    monkeypatch.setattr(search, "_align", spy_align)
    lines = [prose(rng, 15) for _ in range(28)]
    earlier_docs = [[*line, *prose(rng, 40)] for line in lines for _ in range(10)]
    # No two of these documents share more than one line.
    mixed_docs = [
        [word for n in range(4) for word in lines[7 * n + (start + n * step) % 7]]
        for start, step in product(range(7), repeat=2)
    ]
    assert (
        remaining_words(spark, earlier_docs + mixed_docs) == earlier_docs + mixed_docs
    )
    assert sum(chain_counts[1:]) < len(mixed_docs)


def test_consecutive_anchor_seeds_match_each_source_once(spark, monkeypatch):
    rng, match_counts = random.Random(11), []
    original_meet = search._meet

    def spy_meet(*args, **kwargs):
        matches = original_meet(*args, **kwargs)
        match_counts.append(matches.count())
        return matches

    monkeypatch.setattr(search, "_meet", spy_meet)
    line, body = prose(rng, 15), prose(rng, 60)
    earlier_docs = [line] * 600 + [body]
    copies = [body] * 100 + [[*body, word, *line] for word in ("one", "two")]
    assert remaining_words(spark, earlier_docs + copies) == earlier_docs + [
        []
    ] * 100 + [["one", *line], []]
    assert sum(match_counts) < 5 * len(copies)


def count_seed_matches(
    spark, monkeypatch, texts: list[list[str]]
) -> tuple[int, list[list[str]]]:
    """Return the match count from searching later seed occurrences, and the remaining words."""
    match_counts, original_meet = [], search._meet

    def spy_meet(*args, **kwargs):
        matches = original_meet(*args, **kwargs)
        match_counts.append(matches.count())
        return matches

    with monkeypatch.context() as patch:
        patch.setattr(search, "_meet", spy_meet)
        remaining = remaining_words(spark, texts)
    return sum(match_counts), remaining


def test_duplicate_near_misses_do_not_add_matches_or_mask_source(spark, monkeypatch):
    rng = random.Random(12)
    passage, prefix = prose(rng, 60), prose(rng, 150)
    # Synthetic near-duplicate with every tenth word changed.
    edited = [
        "changed" if n % 10 == 5 and n < 50 else word for n, word in enumerate(passage)
    ]
    near_misses = [prefix + passage[:45], passage[15:]]
    counts = []
    for n_copies in 1, 100:
        texts = [*near_misses * n_copies, prefix + passage, edited]
        count, remaining = count_seed_matches(spark, monkeypatch, texts)
        assert remaining == [
            *near_misses,
            *[[], near_misses[1]] * (n_copies - 1),
            passage[45:],
            [],
        ]
        counts.append(count)
    assert 0 < counts[1] == counts[0]


def test_match_count_scales_linearly_with_phrase_repetitions(spark, monkeypatch):
    rng, counts = random.Random(13), []
    phrase = prose(rng, 30)
    suffix = prose(rng, 12)
    prefix = prose(rng, 12)
    for n_repeats in 10, 40:
        texts = [
            line * n_repeats
            for line in (phrase[:18] + suffix, prefix + phrase[12:], phrase)
        ]
        count, remaining = count_seed_matches(spark, monkeypatch, texts)
        assert remaining == texts
        counts.append(count)
    assert 0 < counts[1] < 5 * counts[0]


def test_finds_source_after_many_distinct_near_misses(spark):
    rng = random.Random(14)
    passage = prose(rng, 60)
    # Synthetic near-duplicate with every tenth word changed.
    edited = [
        "changed" if n % 10 == 5 and n < 50 else word for n, word in enumerate(passage)
    ]
    near_misses = [
        [*part, f"end{n}"] for n in range(100) for part in (passage[:45], passage[15:])
    ]
    assert remaining_words(spark, [*near_misses, passage, edited]) == [
        *near_misses,
        passage,
        [],
    ]
