"""Test text statistics against reference SQL, and calibrated rule guarantees on unseen data."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import quality, queries
from skyledger.llm.statements import TEXT_STATISTICS_SQL
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    run_duckdb_query,
)


def calibrate(spark, rows: list[dict], **options) -> quality.QualityRules:
    ids = pa.array([*range(len(rows)), None], pa.int64())
    labels = make_df(
        spark,
        doc_id=ids,
        quality=pa.array([*(row["good"] for row in rows), 1], pa.int32()),
    )
    return quality.calibrate_quality_rules(
        documents(spark, rows), labels.union(labels), "lang", **options
    )


def make_example(
    rng: random.Random, lang: str | None, label: int, symbol_rate: float
) -> dict:
    """Build a labelled synthetic row, adding symbols to words with probability `symbol_rate`."""
    words = [word + "##" * (rng.random() < symbol_rate) for word in prose(rng, 40)]
    return {"text": " ".join(words), "lang": lang, "good": label}


def test_statistics_match_reference_sql_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b\n", "b\n", "é🌨#\t", "\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a b c d e f g h " * 2,
        " ".join(prose(rng, 2000) * 2),
    ]
    docs = documents(spark, texts)
    evaluated = quality.evaluate_quality(docs, calibrate(spark, []))
    assert evaluated.where("kept = base_failed").isEmpty()
    counts = evaluated.drop("n_lines", "n_capitals", "kept", "failed_rule")
    assert_same_rows(
        counts,
        run_duckdb_query(TEXT_STATISTICS_SQL, docs.select("doc_id", "text").toArrow()),
    )


def test_drops_low_quality_and_keeps_high_quality_documents(spark, medium_dir):
    evaluated = queries.quality_verdicts(spark, medium_dir)
    docs = queries.read_table(spark, medium_dir, "documents").toArrow()
    assert_same_rows(
        evaluated.drop("kept", "failed_rule"),
        run_duckdb_query(TEXT_STATISTICS_SQL, docs),
    )
    labelled = evaluated.where("NOT base_failed").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = labelled.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.25


def test_cutoff_applies_only_to_strata_with_low_false_rejection_rate(
    spark, as_at_scale
):
    rng = random.Random(2)
    rows = [
        make_example(rng, lang, 1, 0.02) for lang in ("prose", None) for _ in range(200)
    ]
    rows += [make_example(rng, "prose", 0, 0.9) for _ in range(600)]
    rows += [make_example(rng, "maths", 1, 0.9 * (i % 8 == 0)) for i in range(200)]
    rows += [make_example(rng, f"rare{i % 4}", 1, 0.02) for i in range(200)]
    rules = calibrate(spark, rows)

    strata = ["prose", None, "maths", "rare0", "unseen"]
    held_out = [
        make_example(rng, lang, 1, symbol_rate)
        for symbol_rate in (0.02, 0.9)
        for lang in strata
    ]
    docs = documents(spark, [*held_out, *[{**held_out[0], "doc_id": None}] * 2])
    filtered = quality.filter_by_quality(docs, rules)
    assert get_physical_plan(filtered).count(
        "Generate"
    ) == 1 and "Python" not in get_physical_plan(filtered)
    assert_same_rows(
        filtered, docs.where("doc_id IS NULL OR doc_id < 5 OR lang = 'maths'")
    )
    assert quality.filter_by_quality(documents(spark, []), rules).isEmpty()


def test_cutoffs_are_not_applied_with_too_few_labels(spark):
    rng = random.Random(3)
    rows = [
        make_example(rng, "prose", label, 0.9 - 0.9 * label) for label in [0, 1] * 30
    ]
    rules = calibrate(spark, rows)
    assert "symbols" in rules.cutoffs[0]
    assert quality.filter_by_quality(documents(spark, rows), rules).count() == len(rows)


@pytest.mark.parametrize(("failures", "trials"), [(0, 50), (3, 200), (950, 20_000)])
def test_binomial_tail_matches_exact_probability(spark, failures, trials):
    expected = (
        sum(math.comb(trials, n) * 19 ** (trials - n) for n in range(failures + 1))
        / 20**trials
    )
    tail = quality.binomial_tail(F.lit(failures), F.lit(trials), 0.05)
    assert spark.range(1).select(tail).first()[0] == pytest.approx(expected, rel=1e-9)
