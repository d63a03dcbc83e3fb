"""Test language identification accuracy on held-out documents."""

import random

import pyarrow as pa

from skyledger.llm import queries
from skyledger.llm.language import (
    count_corrected_hits,
    identify_languages,
    train_language_filter,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

# Synthetic languages with overlapping alphabets, too many to fit in a one-byte bitmask.
ALPHABETS = {f"l{n}": "abcdefghijklmnopqrstuvwxyz"[2 * n : 2 * n + 6] for n in range(9)}
ALPHABETS |= {"greek": "αβγδεζ", "kana": "あいうえお"}


def make_examples(
    rng: random.Random, docs_per_language: int, n_words: int
) -> list[dict]:
    return [
        {"lang": lang, "text": " ".join(prose(rng, n_words, alphabet))}
        for lang, alphabet in ALPHABETS.items()
        for _ in range(docs_per_language)
    ]


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    predictions = (
        queries.document_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98


def test_handles_many_languages_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    invalid_rows = [{"lang": None, "text": "abc"}, {"lang": "none", "text": None}]
    model = train_language_filter(
        documents(spark, make_examples(rng, 5, 300) + invalid_rows)
    )
    assert set(model.languages) == set(ALPHABETS)

    rows = make_examples(rng, 3, 20)
    bilingual_words = prose(rng, 5000, ALPHABETS["l0"]) + prose(
        rng, 50_000, ALPHABETS["l8"]
    )
    rows += [
        {"lang": "l8", "text": " ".join(bilingual_words)},
        {"lang": "greek", "text": "ΑΒΓ ΔΕΖΑ!"},
    ]
    predictions = collect_by_id(identify_languages(documents(spark, rows), model))
    assert [predictions[n].lang_pred for n in range(len(rows))] == [
        row["lang"] for row in rows
    ]

    edge_cases = [*EDGE_CASE_TEXTS, "🌨 – …", *[{"doc_id": None, "text": "雪"}] * 2]
    predictions = identify_languages(documents(spark, edge_cases), model).collect()
    assert sorted(row.doc_id for row in predictions if row.lang_pred == "und") == [
        0,
        1,
        2,
        4,
        7,
    ]
    assert [row[1:] for row in predictions if row.doc_id is None] == [
        (model.languages[0], 0.0)
    ] * 2
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_hit_counts_correct_for_false_positives_in_overloaded_filter(spark):
    rng = random.Random(2)
    training_row = {"lang": "rich", "text": " ".join(prose(rng, 3000, "abcdefghijkl"))}
    model = train_language_filter(documents(spark, [training_row]), slot_bits=15)
    texts = pa.array(
        [" ".join(prose(rng, 2000, "mnopqrstuvwxyz")), training_row["text"][:13_000]]
    )
    false_hits, true_hits = count_corrected_hits(model, texts)[:, 0]
    assert model.false_positive_rates[0] > 0.2
    assert false_hits < 0.05 * true_hits


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_filter(documents(spark, []))
    assert identify_languages(documents(spark, ["some text"]), model).collect() == [
        (0, "und", 0.0)
    ]
