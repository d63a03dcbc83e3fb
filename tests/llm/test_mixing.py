"""Test source mixing against a pure Python reference and expected sampling statistics."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import mixing, queries
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, sum(sizes.values())
    while capped := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 3 * sizes[s]
    ]:
        for source in capped:
            targets[source], budget = 3 * sizes[source], budget - 3 * sizes[source]
            del weights[source]
    return targets | {
        source: budget * weights[source] / sum(weights.values()) for source in weights
    }


def test_sources_meet_targets_regardless_of_partitioning(spark, as_at_scale):
    rng = random.Random(1)
    counts = {
        "a": 3,
        "B": 900,
        "b": 150,
        "é": 40,
        "Ａ": 70,
        "🌨": 200,
        "": 110,
        None: 60,
    }
    rows = [
        {"source": source, "text": "w " * rng.randrange(60)}
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [{"source": "B", "text": text} for text in EDGE_CASE_TEXTS] + [
        {"source": "void", "text": None}
    ]
    sizes = {row["source"]: 0 for row in rows}
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))

    mix = queries.apply_source_mix(documents(spark, rows))
    actual = mix.collect()
    assert len(actual) == len(rows) and all(
        row.size == len(split_words(row.row.text)) for row in actual
    )
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in actual if row.row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=30
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )
    exploded_rows = [row.row for row in actual for _ in range(row.copies)]
    assert_same_rows(
        mixing.explode_copies(
            queries.apply_source_mix(documents(spark, rows, tasks=5))
        ),
        exploded_rows,
    )


def test_sampling_probabilities_are_proportional_to_preferences(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'all' AS source", "id % 4 AS liking"
    )
    weights = make_df(spark, source=["all"], weight=[1])
    mix = mixing.mix_sources(docs, weights, F.lit(1), F.col("liking"), share=1.3)
    copies = mix.select("row.liking", "copies").toPandas().groupby("liking").copies
    assert copies.sum().sum() == 15_600
    assert np.allclose(copies.mean(), [1, 1.2, 1.4, 1.6], atol=0.03)


def test_samples_duplicate_rows_together_and_excludes_unweighted_sources(spark):
    rows = [{"doc_id": doc_id, "source": "a"} for doc_id in [None, *range(19)] * 2]
    docs = documents(spark, [*rows, {"source": "b"}])
    mix = mixing.mix_sources(
        docs, make_df(spark, source=["a"], weight=[1]), F.lit(1), share=20 / 41
    )
    sampled_counts = (
        mixing.explode_copies(mix).groupBy("source", "doc_id").count().drop("doc_id")
    )
    assert_same_rows(sampled_counts, [("a", 2)] * 10)


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    assert [
        row.copies for row in queries.apply_source_mix(documents(spark, rows)).collect()
    ] == [0] * len(rows)
