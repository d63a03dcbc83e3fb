"""Tests for skew-resistant operators against brute-force results, on data spanning many blocks."""

import math
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skyledger.operators import ordering
from skyledger.operators.components import connected_components
from skyledger.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_null_safe,
    join_broadcast_or_salted,
)
from skyledger.operators.medians import exact_median
from skyledger.operators.spatial import get_station_positions, find_nearest_neighbours
from tests.building import make_df, make_station, table
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS, ORDER = ["key"], ["step"]


@pytest.fixture(scope="module")
def series() -> dict[int, list[int]]:
    """Return skewed series whose hot key has a run of equal values spanning several blocks."""
    rng = random.Random(1)
    hot_key_values = (
        rng.choices(range(3), k=90) + [7] * 120 + rng.choices(range(9), k=40)
    )
    return {
        0: [5],
        1: hot_key_values,
        2: [5, 5],
        3: rng.choices(range(2), k=30),
        4: [1, 2],
    }


@pytest.fixture
def rows(spark, series):
    records = [
        (key, step, v)
        for key, values in series.items()
        for step, v in enumerate(values)
    ]
    random.Random(2).shuffle(records)
    return make_df(spark, **dict(zip(["key", "step", "value"], zip(*records))))


def test_blocks_are_balanced_despite_hot_key(rows):
    sizes_df = (
        ordering.materialise_sorted(rows, KEYS, ORDER).groupBy("place._block").count()
    )
    assert max(size for _, size in sizes_df.collect()) < rows.count() / 6


def test_row_numbers_are_consecutive_across_blocks(rows):
    numbered_df = ordering.with_row_numbers(
        ordering.materialise_sorted(rows, KEYS, ORDER), "n", KEYS
    )
    assert_same_rows(numbered_df, rows.selectExpr("key", "step + 1", "step", "value"))


def test_preceding_max_propagates_across_blocks(rows, series):
    sorted_df = ordering.materialise_sorted(rows, KEYS, ORDER)
    actual_df = ordering.with_preceding_max(sorted_df, "largest", "value", KEYS)
    expected = [
        (key, step, max(values[:step], default=None))
        for key, values in series.items()
        for step in range(len(values))
    ]
    assert_same_rows(actual_df.select("key", "step", "largest"), expected)


@pytest.mark.parametrize("blocks", [8, 300])
def test_adjacent_rows_are_found_across_blocks(rows, series, settings, blocks):
    settings({"spark.sql.shuffle.partitions": blocks})
    condition = F.col("previous.value") <= F.col("next.value")
    actual_df = ordering.filter_by_adjacent_rows(
        rows, KEYS, ORDER, ["value"], condition
    )
    expected = [
        (key, step, prev_value, next_value)
        for key, values in series.items()
        for step, (prev_value, next_value) in enumerate(zip(values, values[2:]), 1)
        if prev_value <= next_value
    ]
    assert_same_rows(
        actual_df.select("key", "step", "previous.value", "next.value"), expected
    )


@pytest.mark.parametrize("blocks", [8, 300])
def test_equal_value_runs_are_merged_across_blocks(rows, series, settings, blocks):
    settings({"spark.sql.shuffle.partitions": blocks})
    expected = []
    for key, values in series.items():
        for value, run in groupby(range(len(values)), values.__getitem__):
            if len(steps := list(run)) > 1:
                expected.append((key, value, steps[0], steps[-1], len(steps)))
    actual_df = ordering.find_equal_value_runs(rows, "value", KEYS, ORDER)
    assert_same_rows(
        actual_df.select("key", "value", "first.step", "last.step", "length"), expected
    )


@pytest.mark.parametrize("accuracy", [2, 20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(3)
    groups = {
        n: [rng.expovariate(1) for _ in range(n)] for n in [*range(1, 60), 5000, 5001]
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    rng.shuffle(pairs)
    df = make_df(spark, **dict(zip(["key", "value"], zip(*pairs))))
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_median(df, KEYS, "value", "median", accuracy), expected)


def test_skew_join_splits_hot_key_when_groups_cannot_be_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000).selectExpr("if(id % 4 > 0, 0, id % 1000) AS key", "id")
    with_counts_df = join_null_safe(df, df.groupBy("key").count(), KEYS)
    joined_df = (
        join_null_safe(with_counts_df, df.groupBy("key").max("id"), KEYS)
        .groupBy("key")
        .sum()
    )
    joined_df.collect()
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("skew=true")
        == 2
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_groups_are_broadcast_only_within_byte_limit(
    spark, settings, length, is_broadcast
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_SETTING: "2000"}
    )
    groups_df = spark.range(3).selectExpr(
        "id AS key", f"array(repeat('a', {length} + id)) AS names"
    )
    joined_df = join_broadcast_or_salted(
        spark.range(20).selectExpr("id % 4 AS key", "id"), groups_df, KEYS, "id"
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert_same_rows(
        joined_df.selectExpr("id", "length(names[0])"),
        [(row_id, length + row_id % 4) for row_id in range(20) if row_id % 4 < 3],
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    components_df = connected_components(make_df(spark, **dict(zip("ab", zip(*edges)))))
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_same_rows(components_df, expected)


def great_circle_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        to_unit_vector(*map(math.radians, a)), to_unit_vector(*map(math.radians, b))
    )
    return round(2 * 6371 * math.asin(min(1, chord / 2)), 3)


def make_random_positions() -> list[tuple]:
    rng = random.Random(5)
    sparse = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    dense = [(rng.gauss(48, 0.01), rng.gauss(11, 0.01)) for _ in range(150)]
    within_metres = [(rng.gauss(5, 1e-5), rng.gauss(5, 1e-5)) for _ in range(30)]
    edge_cases = [
        (90.0, 0.0),
        (90.0, 120.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (0.0, 0.0),
        (-0.0, 0.0),
    ]
    positions = sparse + dense + within_metres + edge_cases + [(48.0, 11.0)] * 120
    return rng.sample(positions, len(positions))


@pytest.mark.parametrize(
    "positions", [make_random_positions(), [(10.0, 20.0), (-10.0, -159.0)]]
)
def test_nearest_neighbours_match_brute_force(spark, positions):
    stations_df = table(
        spark,
        "stations",
        (make_station(n, *position) for n, position in enumerate(positions)),
    )
    expected = []
    for station_id, position in enumerate(positions):
        neighbours = sorted(
            (great_circle_km(position, p), n)
            for n, p in enumerate(positions)
            if n != station_id
        )
        expected += [
            (station_id, rank, n, km) for rank, (km, n) in enumerate(neighbours[:3], 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(get_station_positions(stations_df), 3), expected
    )
