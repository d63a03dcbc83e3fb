"""Test language model counts against reference SQL, and model fit by held-out likelihood."""

import random

import numpy as np
import pytest

from skyledger.llm import maxent, queries
from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.statements import UNIGRAM_SCORES_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    run_duckdb_query,
)

FAST_TRAINING = maxent.TrainingConfig(row_bits=12, updates=2)


def test_context_improves_held_out_likelihood(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir)
    docs = queries.read_table(spark, medium_dir, "documents").join(scores, "doc_id")
    assert_same_rows(
        scores.drop("score"), run_duckdb_query(UNIGRAM_SCORES_SQL, docs.toArrow())
    )
    held_out = scores.where("held_out").toPandas()
    assert (held_out.score < 0).all() and (
        held_out.score > held_out.base_score
    ).mean() > 0.9


def test_tail_counts_are_exact_for_edge_case_rows(spark, as_at_scale):
    rng = random.Random(1)
    texts = [" ".join(prose(rng, rng.randrange(80), "abAÉé")) for _ in range(100)]
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts,
        " ".join(prose(rng, 100_000, "abc")),
    ]
    docs = documents(spark, rows).selectExpr("*", "doc_id % 3 = 0 AS held_out")
    model = train_language_model(
        docs.where("NOT held_out"), FAST_TRAINING, head_rate=0.01
    )
    assert 0 < len(model.head) <= 100 < model.counts.count()
    expected = run_duckdb_query(
        UNIGRAM_SCORES_SQL, docs.select("doc_id", "text", "held_out").toArrow()
    )
    assert_same_rows(
        score_documents(docs, model).drop("score"),
        [(row[0], *row[2:]) for row in expected],
    )

    first, second = score_documents(
        documents(spark, [{"doc_id": None, "text": "ab bé"}] * 2), model
    ).collect()
    assert first == second and first.n_tokens == 3
    assert score_documents(documents(spark, []), model).isEmpty()


def test_learns_word_order_and_skip_grams_and_probabilities_sum_to_one(spark):
    rng = random.Random(2)

    def make_text(matching: bool) -> str:
        pairs = [(rng.randrange(20), rng.randrange(20)) for _ in range(50)]
        return " ".join(
            f"open{a} {rng.choice('xyz')} close{a if matching else b}" for a, b in pairs
        )

    config = maxent.TrainingConfig(row_bits=12, updates=2, epochs=2)
    model = train_language_model(
        documents(spark, [make_text(True) for _ in range(200)]), config
    )
    scores = collect_by_id(
        score_documents(documents(spark, [make_text(True), make_text(False)]), model)
    )
    assert (
        scores[0].score > scores[1].score + 40
        and scores[0].score > scores[0].base_score + 80
    )

    trigrams = np.column_stack(
        [np.tile([5, 1], (maxent.NUM_SYMBOLS, 1)), np.arange(maxent.NUM_SYMBOLS)]
    )
    gains = maxent.compute_context_gains(
        model.context, trigrams.reshape(-1), np.arange(0, trigrams.size + 1, 3)
    )
    priors = np.zeros(maxent.NUM_SYMBOLS)
    priors[: len(model.head)], priors[-1] = model.head_counts + 1, 1
    assert priors @ 10 ** gains[2::3] / model.smoothed_total == pytest.approx(
        1, abs=1e-4
    )


def test_model_without_training_data_treats_all_tokens_as_unknown(spark):
    model = train_language_model(documents(spark, []), FAST_TRAINING)
    (row,) = score_documents(documents(spark, ["two words"]), model).collect()
    assert row == pytest.approx((0, 3, 0, 0, 0.0, 0.0), abs=1e-6)
