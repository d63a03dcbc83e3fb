"""Tests that Arrow batches passed between Spark and Python have a bounded size in bytes."""

import random

import pytest

from skyledger.llm import batches, queries
from skyledger.llm.near_duplicates import near_duplicate_classes
from skyledger.llm.passages import find_repeated_passages
from tests.llm.corpus import documents, prose


@pytest.mark.parametrize(
    "operator", [near_duplicate_classes, find_repeated_passages, queries.pack]
)
def test_limits_arrow_batch_size_for_long_texts(spark, monkeypatch, operator):
    rng = random.Random(1)
    docs_df = documents(
        spark, [" ".join(prose(rng, 20)).ljust(100_000) for _ in range(80)]
    )
    batch_count, oversized_count = (spark.sparkContext.accumulator(0) for _ in range(2))
    map_in_arrow = type(docs_df).mapInArrow

    def count_batch(batch):
        batch_count.add(1)
        oversized_count.add(batch.nbytes > 5 << 20)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batch_iter: func(map(count_batch, batch_iter)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    operator(docs_df.coalesce(1))
    assert batch_count.value > 0 and oversized_count.value == 0
    assert spark.conf.get(batches.BATCH_SETTING, None) is None
