"""Tests for quality gate and outlier report thresholds, and for per-station publishing."""

from datetime import date

import pyarrow as pa
import pytest

from skyledger.operators.gates import get_first_failure, build_gate_report
from skyledger.operators.outliers import build_outlier_report
from skyledger.plans.station_publish import StationPublisher
from skyledger.queries.stations import station_gated_publish
from skyledger.schema import DAILY_TABLE, MONTHLY_TABLE
from skyledger.sinks.partitioned import BUCKETS_SETTING
from tests.building import NAN, feed, make_df, observation
from tests.comparing import assert_same_rows, database

APPARENT_TEMPERATURE_COLUMN = "avg_apparent_temperature_c"
VALID_MEANS = {
    "avg_temperature_c": 0.0,
    APPARENT_TEMPERATURE_COLUMN: 0.0,
    "avg_humidity": 0.5,
    "avg_wind_speed_kmh": 1.0,
}


def means(spark, *overrides: dict):
    """Build a DataFrame with one row per override dict, using VALID_MEANS as defaults."""
    columns = {
        name: pa.array(
            [override.get(name, default) for override in overrides], pa.float64()
        )
        for name, default in VALID_MEANS.items()
    }
    dates = pa.array([date(2023, 1, 1)] * len(overrides), pa.date32())
    ids = pa.array(range(len(overrides)), pa.int64())
    return make_df(spark, id=ids, formatted_date=dates, month=dates, **columns)


@pytest.mark.parametrize(
    ("name", "column", "value", "failed", "message"),
    [
        (
            DAILY_TABLE,
            "avg_temperature_c",
            None,
            [1, 2],
            "Missing values in daily data!",
        ),
        (DAILY_TABLE, "avg_wind_speed_kmh", NAN, [1], "Missing values in daily data!"),
        (DAILY_TABLE, "avg_temperature_c", 50.01, [2], "Temperature out of range!"),
        (DAILY_TABLE, "avg_humidity", 1.01, [3], "Humidity out of range!"),
        (DAILY_TABLE, "avg_wind_speed_kmh", -0.01, [4], "Negative wind speed!"),
        (
            MONTHLY_TABLE,
            APPARENT_TEMPERATURE_COLUMN,
            NAN,
            [5, 7],
            "Missing values in monthly data!",
        ),
        (MONTHLY_TABLE, "avg_temperature_c", -50.01, [6], "Temperature out of range!"),
        (
            MONTHLY_TABLE,
            APPARENT_TEMPERATURE_COLUMN,
            55,
            [7],
            "Monthly apparent temperature out of range!",
        ),
        (MONTHLY_TABLE, "avg_humidity", -0.01, [8], "Humidity out of range!"),
    ],
)
def test_invalid_mean_fails_only_relevant_gates(
    spark, name, column, value, failed, message
):
    tables = {DAILY_TABLE: means(spark, {}), MONTHLY_TABLE: means(spark, {})}
    report = build_gate_report({**tables, name: means(spark, {}, {column: value})})
    assert_same_rows(report.filter("NOT passed").select("gate_no"), zip(failed))
    assert get_first_failure(report) == message


def test_gates_pass_for_boundary_values_and_empty_tables(spark):
    min_values = dict(zip(VALID_MEANS, [-50, -50, 0, 0]))
    max_values = dict(zip(VALID_MEANS, [50, 50, 1, 999]))
    for df, row_count in ((means(spark, min_values, max_values), 2), (means(spark), 0)):
        report = build_gate_report({DAILY_TABLE: df, MONTHLY_TABLE: df})
        expected = [(gate_no, row_count, True) for gate_no in range(1, 9)]
        assert_same_rows(report.select("gate_no", "rows_checked", "passed"), expected)


def test_outlier_report_excludes_boundary_values(spark):
    rows = ([-30, -30, 0, 0], [45, 45, 1, 150], [-30.5, 45.5, 1.5, 150.5])
    df = means(spark, *(dict(zip(VALID_MEANS, row)) for row in rows))
    assert_same_rows(
        build_outlier_report({DAILY_TABLE: df, MONTHLY_TABLE: df}).drop("period_start"),
        [
            ("daily_temperature", 2, -30.5),
            ("daily_humidity", 2, 1.5),
            ("daily_wind", 2, 150.5),
            ("monthly_temperature", 2, -30.5),
            ("monthly_apparent", 2, 45.5),
            ("monthly_humidity", 2, 1.5),
        ],
    )


def test_quarantined_station_retains_last_published_rows(spark, settings, tmp_path):
    settings({BUCKETS_SETTING: "1"})
    initial_rows = [observation("2023-01-01", station_id) for station_id in (1, 2)]
    new_rows = [
        observation("2023-02-01", 1),
        observation("2023-02-01", 2, humidity=1.5),
        observation("2023-02-01", 3, wind_speed_kmh=-1.0),
    ]
    publisher = StationPublisher(spark, str(tmp_path))
    publisher.publish_observations(feed(spark, initial_rows), run_no=1)
    publisher.publish_observations(feed(spark, initial_rows + new_rows), run_no=2)
    for name, published_table in publisher.published.items():
        runs_df = published_table.read().select("station_id", "id", "run_no")
        assert_same_rows(runs_df, [(1, 1, 2), (1, 2, 2), (2, 1, 1)])
        assert_same_rows(
            publisher.quarantined(name).select("station_id", "message"),
            [(2, "Humidity out of range!")] * 2 + [(3, "Negative wind speed!")],
        )


def test_publish_rejects_bucket_count_mismatch(spark, settings, tmp_path):
    df = feed(spark, [observation("2023-01-01", station_id) for station_id in range(6)])
    settings({BUCKETS_SETTING: "1"})
    StationPublisher(spark, str(tmp_path)).publish_observations(df, run_no=1)
    settings({BUCKETS_SETTING: "5"})
    publisher = StationPublisher(spark, str(tmp_path))
    with pytest.raises(ValueError, match=f"{BUCKETS_SETTING}=1"):
        publisher.publish_observations(df, run_no=2)
    settings({BUCKETS_SETTING: "1"})
    for published_table in publisher.published.values():
        runs_df = published_table.read().select("station_id", "run_no")
        assert_same_rows(runs_df, [(station_id, 1) for station_id in range(6)])
