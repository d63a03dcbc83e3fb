"""Tests for model accuracy on held-out data, label leakage and detection of injected faults."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.models.clusters import FEATURES, cluster_stations_by_climate
from skyledger.models.forecast import forecast_errors, forecast_next_day
from skyledger.models.homogenise import homogenise
from skyledger.models.sensor_faults import compute_fault_scores
from skyledger.queries import inputs, models
from tests import brute_force
from tests.building import (
    INF,
    at,
    make_clean_readings,
    assign_row_ids,
    observation,
    make_station,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, database

START = at("2022-01-01")


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_precip_type_classifier_beats_majority_class_baseline(spark, request, data):
    result = models.precip_type_classifier(
        spark, request.getfixturevalue(data)
    ).toPandas()
    test_set = result.query("row_use == 'test'")
    accuracy = (test_set["actual_type"] == test_set["predicted_type"]).mean()
    assert accuracy >= test_set["actual_type"].value_counts(normalize=True).max() + 0.10
    assert len(test_set) < len(result) and result["predicted_type"].notna().all()


@pytest.mark.parametrize(
    ("query", "label", "wrong"),
    [
        (models.apparent_temperature_model, "apparent_temperature_c", 33.0),
        (models.precip_type_classifier, "precip_type", "hail"),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, small_dir, tmp_path, query, label, wrong
):
    rows = brute_force.read_file_rows(small_dir, "observations")
    relabelled = [
        {**row, label: wrong} if (row["formatted_date"] or "") > "2024-01-02" else row
        for row in rows
    ]
    before, after = (
        {row[0]: row[-1] for row in query(spark, data_dir).collect()}
        for data_dir in (small_dir, write_tables(tmp_path, observations=relabelled))
    )
    common_ids = before.keys() & after.keys()
    assert len(common_ids) > 0.9 * len(before)
    assert_same_rows(
        [(n, before[n]) for n in common_ids], [(n, after[n]) for n in common_ids]
    )


@pytest.mark.parametrize(
    "query",
    [
        models.apparent_temperature_model,
        models.precip_type_classifier,
        models.next_day_temperature_forecast,
    ],
)
def test_predictions_are_null_without_training_data(spark, tmp_path, query):
    rows = assign_row_ids([observation("2024-03-01"), observation("2024-03-02")])
    result = query(spark, write_tables(tmp_path, observations=rows))
    assert {row[-1] for row in result.collect()} == {None}


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_forecast_error_is_comparable_to_persistence_baseline(spark, request, data):
    forecast_df = models.next_day_temperature_forecast(
        spark, request.getfixturevalue(data)
    )
    errors = forecast_errors(forecast_df).first()
    assert errors.model_error_c <= 1.1 * errors.persistence_error_c


def test_forecast_is_finite_and_has_no_lookahead_leakage(spark, small_dir):
    readings_df = inputs.readings(spark, small_dir)
    baseline_df = forecast_next_day(readings_df, date(2024, 1, 1))
    cutoff_day = baseline_df.agg(F.percentile_approx("utc_day", 0.5)).first()[0]
    on_or_after_cutoff = F.col("observed_at").cast("date") >= F.lit(cutoff_day)
    temperature = F.when(on_or_after_cutoff, INF).otherwise(F.col("temperature_c"))
    corrupted_df = readings_df.withColumn("temperature_c", temperature)
    forecast_df = forecast_next_day(corrupted_df, date(2024, 1, 1))
    up_to_cutoff = F.col("utc_day") <= F.lit(cutoff_day)
    assert_same_rows(
        *(df.where(up_to_cutoff).drop("actual_c") for df in (forecast_df, baseline_df))
    )
    assert np.isfinite(forecast_df.toPandas()["predicted_c"]).all()


def make_climate_readings(spark, temperatures, humidities):
    rows = [
        observation(
            START + timedelta(hours=hour),
            station_id,
            temperature_c=mean,
            humidity=humidity,
        )
        for station_id, (mean, humidity) in enumerate(zip(temperatures, humidities))
        for hour in range(30)
    ]
    return make_clean_readings(spark, [*rows, observation(START, station_id=-1)])


def test_clustering_converges_and_is_deterministic(spark):
    rng = np.random.default_rng(1)
    readings_df = make_climate_readings(
        spark, rng.normal(10, 8, 80), rng.uniform(0, 1, 80)
    )
    result = cluster_stations_by_climate(readings_df).toPandas()
    features = result[list(FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(result["cluster_no"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(result) == 80 and list(centroids.index) == [1, 2, 3, 4]
    assert np.array_equal(distances.argmin(axis=1) + 1, result["cluster_no"])
    assert np.allclose(distances.min(axis=1), result["distance"])
    assert result.groupby("cluster_no")["station_id"].min().is_monotonic_increasing
    assert_same_rows(
        cluster_stations_by_climate(readings_df.repartition(3)),
        result.itertuples(index=False),
    )


def test_cluster_count_does_not_exceed_distinct_climates(spark):
    clusters_df = cluster_stations_by_climate(
        make_climate_readings(spark, [0.1, 20.3, 0.1, 20.3, 0.1], [0.62] * 5)
    )
    assert_same_rows(
        clusters_df.select("station_id", "cluster_no"), enumerate([1, 2, 1, 2, 1])
    )


def test_homogenise_attributes_shifts_to_correct_station(spark):
    rng = random.Random(3)
    baseline = [10 * math.sin(day / 58) + rng.gauss(0, 4) for day in range(500)]
    injected_shifts = {(0, 150): 2.5, (0, 330): -1.5, (2, 240): -3.0}

    def simulate_temperature(station_id: int, day: int) -> float:
        offset = sum(
            shift
            for (n, start_day), shift in injected_shifts.items()
            if n == station_id and day >= start_day
        )
        transient_fault = 40.0 * (station_id == 1 and 200 <= day < 260)
        return (
            baseline[day]
            + 2 * station_id
            + offset
            + transient_fault
            + rng.gauss(0, 0.3)
        )

    # Station 3 starts reporting late and station 5 is isolated; neither should cause a shift.
    rows = [
        observation(
            START + timedelta(days=day),
            station_id,
            temperature_c=simulate_temperature(station_id, day),
        )
        for station_id in range(6)
        for day in range(280 if station_id == 3 else 0, 500)
    ]
    stations = [
        make_station(station_id, 50 + station_id / 10, 8.0) for station_id in range(5)
    ]
    stations.append(make_station(5, 0.0, 0.0))
    result = homogenise(
        make_clean_readings(spark, rows), table(spark, "stations", stations)
    ).toPandas()
    result["day"] = (pd.to_datetime(result["utc_day"]) - START).dt.days
    detected = result.dropna().sort_values(["station_id", "day"])
    assert len(result) == len(rows) and list(detected["station_id"]) == [0, 0, 2]
    assert list(detected["day"]) == pytest.approx(
        [day for _, day in injected_shifts], abs=2
    )
    assert list(detected["shift_c"]) == pytest.approx(
        list(injected_shifts.values()), abs=0.3
    )
    shifted_station = result.query("station_id == 0").sort_values("day")
    assert np.std(shifted_station["adjusted_temperature_c"] - baseline) < 0.4


def test_homogenise_detects_large_and_closely_spaced_shifts_and_ignores_seasonality(
    spark,
):
    rng = random.Random(5)
    baseline = [10 * math.sin(day / 58) + rng.gauss(0, 4) for day in range(1000)]
    injected_shifts = {(0, 500): 10.0, (1, 300): 3.0, (1, 360): 3.0}

    def simulate_temperature(station_id: int, day: int) -> float:
        offset = sum(
            shift
            for (n, start_day), shift in injected_shifts.items()
            if n == station_id and day >= start_day
        )
        seasonal_offset = 3 * math.cos(2 * math.pi * day / 365.25) * (station_id == 2)
        return baseline[day] + offset + seasonal_offset + rng.gauss(0, 0.3)

    rows = [
        observation(
            START + timedelta(days=day),
            station_id,
            temperature_c=simulate_temperature(station_id, day),
        )
        for station_id in range(4)
        for day in range(len(baseline))
    ]
    stations_df = table(
        spark,
        "stations",
        [
            make_station(station_id, 50 + station_id / 10, 8.0)
            for station_id in range(4)
        ],
    )
    detected = (
        homogenise(make_clean_readings(spark, rows), stations_df).dropna().collect()
    )
    shifts = {
        (row.station_id, (row.utc_day - START.date()).days): row.shift_c
        for row in detected
    }
    assert shifts == pytest.approx(injected_shifts, abs=0.3)


def test_fault_scores_rank_injected_faults_first_and_identify_sensor(spark):
    rng = random.Random(4)
    faults = dict.fromkeys(range(100, 150), "temperature_c")
    faults |= {20: "humidity", 200: "wind_speed_kmh", 250: "apparent_temperature_c"}
    faults |= {300: "pressure_millibars"}
    rows = [observation(START, station_id=2, temperature_c=INF)]
    for step in range(365 * 4):
        timestamp = START + timedelta(hours=6 * step)
        wind_speed = rng.uniform(5, 30)
        temperature = 10 + 12 * math.sin(step / 232) + rng.gauss(0, 2)
        values = {
            "temperature_c": (temperature, 1.8 * temperature + 32),
            "apparent_temperature_c": (temperature - wind_speed / 8, -99.0),
            "humidity": (rng.uniform(0.4, 0.9), 1.2),
            "wind_speed_kmh": (wind_speed, -1.0),
            "pressure_millibars": (rng.gauss(1010, 5), 0.0),
        }
        measurements = {
            name: pair[faults.get(step // 4) == name] for name, pair in values.items()
        }
        rows.append(observation(timestamp, visibility_km=None, **measurements))
    scores = compute_fault_scores(make_clean_readings(spark, rows)).toPandas()
    assert len(scores) == 366 and np.isfinite(scores["fault_score"]).all()
    top_ranked = scores.query(f"station_id == 1 and fault_rank <= {len(faults)}")
    detected = dict(
        zip(
            (pd.to_datetime(top_ranked["utc_day"]) - START).dt.days,
            top_ranked["suspect_measure"],
        )
    )
    assert detected.keys() == faults.keys()
    assert all(faults[day] in measure for day, measure in detected.items())
