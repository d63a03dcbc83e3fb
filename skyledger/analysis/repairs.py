"""Impute missing days and detect temperature unit errors using neighbouring stations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analysis.geography import add_neighbour_medians
from skyledger.functions.times import utc_day
from skyledger.functions.values import is_finite
from skyledger.operators.gates import is_temperature_out_of_range
from skyledger.operators.rollups import day_means, fill_calendar
from skyledger.operators.spatial import (
    get_station_positions,
    find_nearest_neighbours,
    find_locations_in_radius,
)
from skyledger.schema import STATION_ID
from skyledger.workspace import materialise


def impute_missing_days(
    readings: DataFrame,
    stations: DataFrame,
    num_neighbours: int = 3,
    min_shared_days: int = 10,
) -> DataFrame:
    """Estimate the mean temperature for each day without readings in a station's date range.

    Each nearest neighbour provides a candidate: its own mean for that day, adjusted by the median
    difference between the two stations on their shared days. The estimate is the median candidate,
    or null if there are none. Out-of-range means are excluded.
    """
    daily_means = materialise(
        fill_calendar(day_means(readings)).select(
            STATION_ID,
            "utc_day",
            "readings",
            F.when(~is_temperature_out_of_range(), F.col("avg_temperature_c")).alias(
                "mean"
            ),
        )
    )
    neighbour_means = daily_means.selectExpr(
        "station_id AS neighbour_id", "utc_day", "mean AS their_mean"
    )
    pair_window = Window.partitionBy(STATION_ID, "neighbour_id")
    difference = F.col("mean") - F.col("their_mean")
    has_enough_overlap = F.count(difference).over(pair_window) >= min_shared_days
    offset = F.when(has_enough_overlap, F.median(difference).over(pair_window))
    return (
        daily_means.join(
            find_nearest_neighbours(get_station_positions(stations), num_neighbours),
            STATION_ID,
            "left",
        )
        .join(neighbour_means, ["neighbour_id", "utc_day"], "left")
        .withColumn("offer", F.col("their_mean") + offset)
        .filter(F.col("readings") == 0)
        .groupBy(STATION_ID, "utc_day")
        .agg(F.count("offer").alias("stand_ins"), F.median("offer").alias("estimate_c"))
    )


def _to_celsius(fahrenheit: Column) -> Column:
    return (fahrenheit - 32) / 1.8


def _fahrenheit_vote(expected: Column, tolerance_c: float) -> Column:
    """Return 1 if the daily median matches `expected` only as Fahrenheit, -1 if only as Celsius, else 0."""
    celsius_error, fahrenheit_error = (
        F.abs(m - expected) for m in (F.col("median"), _to_celsius(F.col("median")))
    )
    min_error = F.least(celsius_error, fahrenheit_error)
    max_error = F.greatest(celsius_error, fahrenheit_error)
    is_conclusive = (min_error <= tolerance_c) & (max_error > min_error + tolerance_c)
    return F.when(is_conclusive, F.signum(celsius_error - fahrenheit_error)).otherwise(
        0
    )


def find_fahrenheit_periods(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = 100.0,
    tolerance_c: float = 10.0,
    min_days: int = 4,
) -> DataFrame:
    """Find periods in which a station's temperatures are plausible only as Fahrenheit.

    Each daily median, which is robust to spikes, is compared with two baselines: the station's own
    monthly normal, and its neighbours' median plus its typical offset from them. With three or more
    neighbours, a conclusive neighbour comparison takes precedence. Fewer neighbours may be faulty
    themselves, so either comparison can then flag the day. A rolling majority vote over classified
    days smooths out runs shorter than `min_days`. Unclassified days and days without readings do
    not split a period. `days` counts only days with a reading.
    """
    by_day = readings.filter(is_finite("temperature_c")).groupBy(STATION_ID, utc_day())
    median = F.percentile_approx("temperature_c", 0.5).alias("median")
    daily_stats = materialise(by_day.agg(F.avg("temperature_c").alias("mean"), median))
    neighbour_stats = add_neighbour_medians(
        daily_stats,
        find_locations_in_radius(get_station_positions(stations), radius_km),
        "median",
    ).drop("median")

    monthly_normal = F.median("median").over(
        Window.partitionBy(STATION_ID, F.month("utc_day"))
    )
    neighbour_median = F.col("neighbour_median_c")
    expected = neighbour_median + F.median(F.col("median") - neighbour_median).over(
        Window.partitionBy(STATION_ID)
    )
    own_vote, neighbour_vote = (
        _fahrenheit_vote(F.col(baseline), tolerance_c)
        for baseline in ("normal", "expected")
    )
    fallback_vote = F.when(F.greatest(own_vote, neighbour_vote) > 0, 1).otherwise(
        F.least(own_vote, neighbour_vote)
    )
    vote = F.col("verdict")
    is_fahrenheit = F.col("is_wrong")
    vote_window = Window.partitionBy(STATION_ID, vote != 0).orderBy("utc_day")
    majority_vote = (
        F.sum(vote).over(vote_window.rowsBetween(1 - min_days, min_days - 1)) > 0
    )
    station_window = Window.partitionBy(STATION_ID).orderBy("utc_day")
    period_window = Window.partitionBy(STATION_ID, "stretch")
    fahrenheit_day = F.when(is_fahrenheit, F.col("utc_day"))
    return (
        daily_stats.join(neighbour_stats, [STATION_ID, "utc_day"], "left")
        .withColumns({"normal": monthly_normal, "expected": expected})
        .withColumn(
            "verdict",
            F.when(
                (F.col("neighbours") >= 3) & (neighbour_vote != 0), neighbour_vote
            ).otherwise(fallback_vote),
        )
        .withColumn("is_wrong", F.when(vote != 0, majority_vote))
        .withColumn("stretch", F.count_if(~is_fahrenheit).over(station_window))
        .withColumn("first_day", F.min(fahrenheit_day).over(period_window))
        .withColumn("last_day", F.max(fahrenheit_day).over(period_window))
        .filter(F.col("utc_day").between(F.col("first_day"), F.col("last_day")))
        .groupBy(STATION_ID, "first_day", "last_day")
        .agg(F.count("*").alias("days"), F.avg("mean").alias("reported_mean"))
        .filter(F.col("days") >= min_days)
        .withColumn("converted_mean_c", _to_celsius(F.col("reported_mean")))
    )
