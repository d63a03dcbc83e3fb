"""Tests for sketch and sample error bounds, and for sigma clipping against a Python reference."""

import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest

from skyledger.analysis.clipping import compute_sigma_clipped_means
from skyledger.analysis.estimates import estimate_frequent_notes
from skyledger.queries.sql import build_statement
from tests.building import at, make_clean_readings, feed, observation
from tests.comparing import assert_same_rows, database


def compute_exact_result(data_dir: str, query_name: str):
    return database(data_dir).sql(build_statement(query_name)).df()


def test_finds_frequent_notes_when_cardinality_exceeds_sketch_size(spark):
    counts = {"fog": 9000, "Fog ": 600, "": 700, "é" * 9000: 650, "rare": 299}
    notes = [note for note, count in counts.items() for _ in range(count)]
    notes += [f"entry {i}" for i in range(30_000 - len(notes))] + [None] * 50
    random.Random(1).shuffle(notes)
    df = feed(spark, (observation("2023-01-01", note=note) for note in notes))
    estimates = estimate_frequent_notes(df).collect()
    assert {row.note for row in estimates} == set(counts) - {"rare"}
    for row in estimates:
        assert row.noted_rows == 30_000
        assert row.estimated_rows == pytest.approx(counts[row.note], abs=150)


def clip(values: list[float]) -> tuple:
    remaining, passes = values, 0
    while True:
        mean, threshold = (
            statistics.fmean(remaining),
            3 * statistics.pstdev(remaining) + 1e-9,
        )
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), passes, statistics.fmean(values), mean
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("in_task", [1000, 2])
def test_sigma_clipping_matches_reference_within_and_across_tasks(spark, in_task):
    rng = random.Random(2)
    groups = [
        [5.0],
        [0.1] * 50,
        [1.0] * 30 + [90.0],
        [rng.gauss(0, 1) for _ in range(200)] + [-10.0, 100.0, 1000.0, 1000.0],
        [rng.uniform(0, 1) for _ in range(40)],
    ]
    rows = [
        observation(
            at("2023-01-01") + timedelta(hours=hour), station_id, temperature_c=value
        )
        for station_id, values in enumerate(groups)
        for hour, value in enumerate(values)
    ]
    expected = [(n, date(2023, 1, 1), *clip(values)) for n, values in enumerate(groups)]
    assert_same_rows(
        compute_sigma_clipped_means(make_clean_readings(spark, rows), in_task), expected
    )
