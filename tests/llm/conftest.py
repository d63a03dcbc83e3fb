"""Fixtures for the corpus operators."""

import pytest

from skyledger.operators.joins import BROADCAST_ROWS_SETTING


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def as_at_scale(spark, settings, monkeypatch):
    """Simulate large inputs: no broadcasts, multiple partitions, groups spanning Arrow batches."""
    monkeypatch.setattr("skyledger.llm.forests.LINKS_PER_PART", 200)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
    spark.conf.set(BROADCAST_ROWS_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)
