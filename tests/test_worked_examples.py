"""Tests for reports on small synthetic datasets with hand-computed results or known ground truth."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.analysis import (
    geography,
    lateness,
    reconciling,
    regions,
    repairs,
    series,
    storms,
)
from skyledger.models.forecast import write_error_report
from skyledger.operators import corrections, rollups
from skyledger.plans.merging import merge_sources
from skyledger.plans.quality_control import publish_quality_controlled_history
from skyledger.plans.quarantine import quarantine_out_of_range
from tests.building import (
    at,
    make_clean_readings,
    correction,
    feed,
    make_df,
    observation,
    make_station,
    table,
)
from tests.comparing import assert_same_rows

START = at("2023-01-01")
# At the equator, 0.899 degrees of longitude is just under 100 km and 0.9 is just over.
NEAR, FAR = 0.899, 0.9


def make_reading(
    station_id: int = 1, days: float = 0, minutes: float = 0, **overrides
) -> dict:
    return observation(
        START + timedelta(days=days, minutes=minutes), station_id, **overrides
    )


def make_equator_stations(spark, *longitudes: float):
    return table(
        spark,
        "stations",
        [
            make_station(station_id, 0.0, lon)
            for station_id, lon in enumerate(longitudes, 1)
        ],
    )


def make_log_records(spark, id_column: str, rows: list[dict]):
    return feed(spark, rows).selectExpr(
        "*", f"station_id * 10 AS {id_column}", "row_id AS record_no"
    )


def test_storm_system_spans_date_line_but_splits_at_gaps(spark):
    stations_df = make_equator_stations(
        spark, 179.5, -180.5 + NEAR, -180.5 + 2 * NEAR, 179.5 - FAR
    )
    wind_samples = [
        (1, 0, 80.0),
        (2, 1, 99.0),
        (3, 2, 80.0),
        (3, 4, 75.0),
        (4, 0, 90.0),
        (3, 3, 74.5),
    ]
    rows = [
        make_reading(station_id, day, wind_speed_kmh=speed)
        for station_id, day, speed in wind_samples
    ]
    assert_same_rows(
        storms.find_storm_systems(make_clean_readings(spark, rows), stations_df),
        [
            (date(2023, 1, 1), 1, date(2023, 1, 3), 3, 3, 99.0),
            (date(2023, 1, 1), 4, date(2023, 1, 1), 1, 1, 90.0),
            (date(2023, 1, 5), 3, date(2023, 1, 5), 1, 1, 75.0),
        ],
    )


def test_spatial_outlier_requires_two_neighbours_and_deviation_over_five_degrees(spark):
    daily_means = {
        0: [20.0, 10.0, 14.0, -40.0],
        1: [17.0, 10.0, 14.0, -40.0],
        2: [40.0, 10.0],
    }
    rows = [
        make_reading(station_id, day, temperature_c=temp_c)
        for day in daily_means
        for station_id, temp_c in enumerate(daily_means[day], 1)
    ]
    outliers_df = geography.find_spatial_outliers(
        make_clean_readings(spark, rows),
        make_equator_stations(spark, 0.0, NEAR, -NEAR, 5.0),
    )
    assert_same_rows(outliers_df, [(1, date(2023, 1, 1), 20.0, 2, 12.0, 8.0)])


def test_gridded_means_use_inverse_square_distance_weighting(spark):
    rows = [make_reading(1, temperature_c=10.0), make_reading(2, temperature_c=20.0)]
    grid_df = geography.compute_gridded_monthly_means(
        make_clean_readings(spark, rows), make_equator_stations(spark, 179.8, -179.4)
    )
    equator_cells = {
        row.grid_lon: row[-2:] for row in grid_df.filter("grid_lat = 0").collect()
    }
    assert equator_cells == {
        179: (1, pytest.approx(10)),
        -180: (2, pytest.approx(11)),
        -179: (2, pytest.approx(19)),
    }


def test_gaps_of_up_to_six_hours_are_interpolated(spark):
    samples = [(-30, 0.0), (60, 2.0), (60, 4.0), (420, 9.0), (781, 0.0)]
    hourly_df = series.resample_hourly(
        make_clean_readings(
            spark,
            [
                make_reading(minutes=minute, temperature_c=temp_c)
                for minute, temp_c in samples
            ],
        )
    )
    expected = [(0, 1.0, "interpolated"), (1, 3.0, "observed"), (7, 9.0, "observed")]
    expected += [(hour, hour + 2.0, "interpolated") for hour in range(2, 7)]
    expected += [(hour, None, "missing") for hour in range(8, 14)]
    assert_same_rows(
        hourly_df.select(F.hour("hour_at"), "temperature_c", "fill_kind"), expected
    )


def test_century_long_gap_fill_is_distributed_across_partitions(spark):
    readings_df = make_clean_readings(
        spark, [make_reading(), make_reading(days=36_500)]
    )
    calendar_df = rollups.fill_calendar(rollups.day_means(readings_df))
    for filled_df, expected_count in (
        (calendar_df, 36_501),
        (series.resample_hourly(readings_df), 24 * 36_500 + 1),
    ):
        partition_sizes = [
            count
            for _, count in filled_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == expected_count
            and max(partition_sizes) < expected_count / 2
        )


def test_lateness_buckets_have_inclusive_upper_bounds(spark):
    delays = {0: 86_401, 1: 86_400, 2: 3600.5, 3: 3600, 600: 0, 601: -1}
    rows = [
        make_reading(
            minutes=minute, received_at=START + timedelta(minutes=minute, seconds=delay)
        )
        for minute, delay in delays.items()
    ]
    assert_same_rows(
        lateness.compute_arrival_lateness(feed(spark, rows)),
        [(1, 1, 2, 2, 1, 3600.25, 86_401.0, 2)],
    )


def test_first_wind_rose_sector_is_centred_on_north(spark):
    rows = [
        make_reading(wind_bearing_deg=bearing)
        for bearing in (348.75, 360.0, 11.25, 348.7, 361.0, None)
    ]
    assert_same_rows(
        regions.compute_wind_rose(
            make_clean_readings(spark, [*rows, make_reading(9)]),
            make_equator_stations(spark, 0.0),
        ).drop("wind_strength"),
        [
            ("north", 0, 2, 0.5),
            ("north", 1, 1, 0.25),
            ("north", 15, 1, 0.25),
            ("unknown", 8, 1, 1.0),
        ],
    )


def test_completeness_counts_time_slots_with_readings(spark):
    rows = [
        make_reading(1, minutes=10 * slot)
        for slot in range(600)
        if not 1 <= slot % 12 <= 5
    ]
    rows += [make_reading(2, minutes=360 * slot) for slot in range(40) if slot % 8 != 3]
    rows += [make_reading(2, minutes=360 * slot + 120) for slot in range(10)] + [
        make_reading(3)
    ]
    assert_same_rows(
        series.completeness(make_clean_readings(spark, rows)),
        [
            (1, 10.0, 350, 600, 350 / 600),
            (2, 360.0, 35, 40, 0.875),
            (3, None, 1, 1, 1.0),
        ],
    )


@pytest.fixture(scope="module")
def weather() -> list[float]:
    rng = random.Random(1)
    return [14 + 10 * math.sin(day / 58.1) + rng.gauss(0, 3) for day in range(1096)]


def test_fahrenheit_periods_are_detected_in_full(spark, weather):
    # Stations 1 and 2 are each other's only neighbour and their faults overlap; station 3 is isolated.
    fahrenheit_periods = {1: range(400, 495), 2: range(380, 470), 3: range(700, 790)}

    def get_reported_temperature(station_id: int, day: int) -> float:
        spike = 45.0 * (day in (100, 430, 750))
        return (
            weather[day] * 1.8 + 32
            if day in fahrenheit_periods[station_id]
            else weather[day]
        ) + spike

    days = [day for day in range(len(weather)) if not 440 <= day < 450]
    rows = [
        make_reading(
            station_id, day, temperature_c=get_reported_temperature(station_id, day)
        )
        for station_id in fahrenheit_periods
        for day in days
    ]
    detected_df = repairs.find_fahrenheit_periods(
        make_clean_readings(spark, rows), make_equator_stations(spark, 0.0, 0.1, 50.0)
    )
    day_offset_columns = (
        F.datediff(column, F.lit(START.date())) for column in ("first_day", "last_day")
    )
    assert_same_rows(
        detected_df.select("station_id", *day_offset_columns),
        [
            (station_id, period[0], period[-1])
            for station_id, period in fahrenheit_periods.items()
        ],
    )


def test_imputation_mae_on_held_out_days_is_below_half_a_degree(spark, weather):
    rng = random.Random(2)
    held_out_days = range(50, 90)
    rows = [
        make_reading(
            station_id,
            day,
            temperature_c=weather[day] + 3 * station_id + rng.gauss(0, 0.3),
        )
        for station_id in range(1, 5)
        for day in range(150)
        if station_id > 1 or day not in held_out_days
    ]
    imputed_df = repairs.impute_missing_days(
        make_clean_readings(spark, rows),
        make_equator_stations(spark, 0.0, 0.1, 0.2, 0.3),
    )
    estimates = [row.estimate_c for row in imputed_df.orderBy("utc_day").collect()]
    errors = [
        abs(estimate - weather[day] - 3)
        for day, estimate in zip(held_out_days, estimates, strict=True)
    ]
    assert sum(errors) / len(errors) < 0.5


def test_versions_with_same_issue_time_produce_empty_validity_intervals(spark):
    correction_rows = [
        correction(correction_id, "2023-01-01", issued_at)
        for correction_id, issued_at in [(3, "2023-02-01"), (2, "2023-02-01")]
    ]
    correction_rows += [correction(1, "2023-01-01", "2023-03-01", "delete")] * 2
    history_df = corrections.build_version_history(
        corrections.get_valid_corrections(table(spark, "corrections", correction_rows))
    )
    assert_same_rows(
        history_df.select("correction_id", "version_no", "valid_to", "temperature_c"),
        [
            (2, 1, at("2023-02-01"), 10.0),
            (3, 2, at("2023-03-01"), 10.0),
            (1, 3, None, None),
        ],
    )


def test_each_reading_is_either_accepted_or_quarantined(spark, tmp_path):
    rows = [
        make_reading(temperature_c=50.0),
        make_reading(humidity=1.01, wind_speed_kmh=-1.0),
        make_reading(humidity=0.0),
    ]
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "refused")
    quarantine_out_of_range(
        make_clean_readings(spark, rows), accepted_path, quarantine_path
    )
    assert_same_rows(spark.read.parquet(accepted_path).select("row_id"), [(1,), (3,)])
    assert spark.read.parquet(quarantine_path).select(
        "row_id", "failures.side"
    ).collect() == [(2, ["high", "low"])]


def test_forecast_report_includes_model_and_baseline_errors(spark, tmp_path):
    forecasts_df = make_df(
        spark, actual_c=[1.0, 5.0], predicted_c=[2.0, 3.0], previous_c=[1.0, 1.0]
    )
    write_error_report(forecasts_df, str(tmp_path / "errors"))
    assert spark.read.json(str(tmp_path / "errors")).collect() == [(2, 1.5, 2.0)]


def test_log_record_matches_nearest_reading_preferring_earlier_on_tie(spark):
    samples = [(-20, 1.0), (-20, 3.0), (20, 7.0), (300, 9.0)]
    readings_df = make_clean_readings(
        spark,
        [
            make_reading(minutes=minute, temperature_c=temp_c)
            for minute, temp_c in samples
        ],
    )
    archive_rows = [
        make_reading(minutes=minute) for minute in (-20, -20, 0, 1, 270, 330.001)
    ]
    csv_rows = [make_reading(2), make_reading(3, humidity=None)]
    log_dfs = make_log_records(spark, "archive_id", archive_rows), make_log_records(
        spark, "file_id", csv_rows
    )
    assert_same_rows(
        reconciling.reconcile_logs(readings_df, *log_dfs),
        [
            ("archive", 10, 1, 2, 3, 1, (8 + 8 + 8 + 3 + 1) / 5, 8.0),
            ("csv", 20, 2, 0, 0, 1, None, None),
        ],
    )
