"""Test near-duplicate classes against a brute-force pairwise comparison."""

import random

import pytest

from skyledger.llm import queries
from skyledger.llm.chosen_path import SimilarityConfig, count_required_trees
from skyledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from skyledger.llm.statements import NEAR_DUPLICATE_CLASSES_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, run_duckdb_query


def assert_matches_brute_force(spark, texts: list[str | None], **options) -> None:
    docs = documents(spark, texts)
    expected = run_duckdb_query(
        NEAR_DUPLICATE_CLASSES_SQL, docs.select("doc_id", "text").toArrow()
    )
    assert_same_rows(
        near_duplicate_classes(docs, SimilarityConfig(percent=85, **options)), expected
    )


def test_corpus_classes_match_reference_sql(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents").toArrow()
    expected = run_duckdb_query(NEAR_DUPLICATE_CLASSES_SQL, docs)
    assert_same_rows(queries.near_duplicate_documents(spark, medium_dir), expected)


def test_handles_threshold_pairs_transitive_chains_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a b c",
        "a b c d",
        "É",
        "é",
        "a " * 5,
        "a " * 900,
    ]
    for _ in range(100):
        words = prose(rng, 104)
        texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    chain_words = prose(rng, 600)
    long_doc = prose(rng, 6000)
    texts += [
        " ".join(chain_words[start : start + 150]) for start in range(450, 0, -10)
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            " ".join(long_doc),
            " ".join(long_doc[300:]),
            " ".join(long_doc[:3000]),
        ],
    )


def test_finds_all_links_in_large_clusters_and_templated_documents(spark, as_at_scale):
    rng = random.Random(2)
    original, template, texts = prose(rng, 120), prose(rng, 60), []
    for _ in range(150):
        variant = original[: rng.choice([120, 120, 110, 95, 85, 60])]
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            variant[rng.randrange(len(variant))] = prose(rng, 1, "qrstuvw")[0]
        page = template + prose(rng, 40)
        texts += [variant, page, *[variant[1:], page[:-3]] * (rng.random() < 0.2)]
    assert_matches_brute_force(
        spark, [" ".join(words) for words in texts], node_limit=24
    )


def test_deduplication_preserves_columns_and_treats_identical_rows_consistently(spark):
    original, duplicate = (
        {"doc_id": doc_id, "text": "the same few words"} for doc_id in (-7, 1 << 60)
    )
    retained_rows = [original, original, {**original, "doc_id": None}, None, None]
    actual = drop_near_duplicates(
        documents(spark, [*retained_rows, duplicate, duplicate])
    )
    assert_same_rows(actual, documents(spark, retained_rows))


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_lower_threshold_or_higher_recall_requires_more_trees():
    high_threshold = SimilarityConfig(percent=90)
    default = SimilarityConfig()
    high_recall = SimilarityConfig(recall=0.999999)
    assert (
        count_required_trees(high_threshold)
        < count_required_trees(default)
        < count_required_trees(high_recall)
    )
    assert count_required_trees(SimilarityConfig(percent=100)) == 1
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(recall=1)
