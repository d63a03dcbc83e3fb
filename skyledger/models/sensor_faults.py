"""Rank each station's days by how anomalous they are for that station.

Spark aggregates the readings to a dozen features per station and day. A separate model is then
fitted for each station: an annual cycle per feature, and the covariance of the residuals.
It is fitted on inlier days only, so that a fault lasting months is not learned as normal
behaviour. A task holds one row per station-day, regardless of how often the station reports.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.functions.values import clamp
from skyledger.models.seasonal import DAYS_PER_YEAR
from skyledger.schema import MEASURES, STATION_ID
from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

INLIER_FRACTION = 0.75
_NUM_REFITS = 4
_MIN_DAYS_FOR_CYCLE = 60

# Lower bound on the standard deviation of each measure's features, in that measure's unit.
_SENSOR_RESOLUTION = {
    "temperature_c": 0.2,
    "apparent_temperature_c": 0.5,
    "humidity": 0.02,
    "wind_speed_kmh": 0.2,
    "wind_bearing_deg": 0.1,
    "visibility_km": 1.0,
    "pressure_millibars": 1.0,
}


def _daily_feature_aggregates() -> dict[str, list[Column]]:
    """Return, for each measure, the daily aggregates that reveal its faults."""

    def log_range(name: str) -> Column:
        return F.when(F.count(name) > 2, F.log(F.max(name) - F.min(name) + 0.01))

    bearing = F.radians("wind_bearing_deg")
    # A pressure of 0 is a dropout. If averaged in, a single one would outrank every persistent fault.
    pressure = F.col("pressure_millibars")
    scaled_dropout_rate = 10 * F.avg((pressure == 0).cast("int"))
    return {
        "temperature_c": [F.avg("temperature_c"), log_range("temperature_c")],
        "apparent_temperature_c": [
            F.avg(F.col("apparent_temperature_c") - F.col("temperature_c"))
        ],
        "humidity": [F.avg("humidity"), F.greatest(F.max("humidity") - 1, F.lit(0.0))],
        "wind_speed_kmh": [
            F.avg(F.asinh("wind_speed_kmh")),
            log_range("wind_speed_kmh"),
        ],
        "wind_bearing_deg": [F.avg(F.sin(bearing)), F.avg(F.cos(bearing))],
        "visibility_km": [F.avg("visibility_km")],
        "pressure_millibars": [
            F.avg(F.when(pressure != 0, pressure)),
            scaled_dropout_rate,
        ],
    }


def _mahalanobis_contributions(
    features: np.ndarray, day_no: np.ndarray, min_stddevs: np.ndarray
) -> np.ndarray:
    """Return each feature's contribution to each day's squared Mahalanobis distance from the baseline."""
    angle = 2 * np.pi * day_no / DAYS_PER_YEAR
    design = np.column_stack([np.ones_like(angle), np.sin(angle), np.cos(angle)])
    if len(day_no) < _MIN_DAYS_FOR_CYCLE:
        design = design[:, :1]
    is_missing = np.isnan(features)
    centred = np.nan_to_num(features - pd.DataFrame(features).median().to_numpy())
    contributions = (
        centred / np.maximum(np.median(np.abs(centred), axis=0), min_stddevs)
    ) ** 2
    for _ in range(_NUM_REFITS):
        squared_distance = contributions.sum(axis=1)
        inlier_mask = squared_distance <= np.quantile(
            squared_distance, INLIER_FRACTION, method="higher"
        )
        baseline = (
            design @ np.linalg.lstsq(design[inlier_mask], centred[inlier_mask])[0]
        )
        residual = np.where(is_missing, 0.0, centred - baseline)
        covariance = residual[inlier_mask].T @ residual[inlier_mask] / inlier_mask.sum()
        # Shrink the covariance towards its diagonal, as correlations are less reliable with fewer days.
        shrinkage = len(min_stddevs) / (len(min_stddevs) + inlier_mask.sum())
        covariance = (1 - shrinkage) * covariance + np.diag(
            shrinkage * covariance.diagonal() + min_stddevs**2
        )
        contributions = residual * np.linalg.solve(covariance, residual.T).T
    return contributions


def compute_fault_scores(readings: DataFrame, max_abs_value: float = 1e6) -> DataFrame:
    """Return one row per station and day with its `fault_score`, rank, and top contributing measure.

    Normal days score about 1. `fault_rank` 1 is the station's most anomalous day.
    Readings are clamped to `max_abs_value` in magnitude, so infinite ones get an extreme but finite score.
    """
    aggregates_by_measure = _daily_feature_aggregates()
    feature_measures = np.array(
        [name for name, columns in aggregates_by_measure.items() for _ in columns]
    )
    min_stddevs = np.array([_SENSOR_RESOLUTION[name] for name in feature_measures])
    features = {
        f"feature_{i}": column
        for i, column in enumerate(sum(aggregates_by_measure.values(), []))
    }
    feature_names = list(features)

    def score_station(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_no")
        contributions = _mahalanobis_contributions(
            pdf[feature_names].to_numpy(float), pdf["day_no"].to_numpy(), min_stddevs
        )
        scored = pdf[[STATION_ID, "utc_day", "readings"]].assign(
            fault_score=np.sqrt(np.maximum(contributions.mean(axis=1), 0.0)),
            suspect_measure=feature_measures[contributions.argmax(axis=1)],
        )
        rank = scored["fault_score"].rank(method="first", ascending=False)
        return scored.assign(fault_rank=rank.astype("int64"))

    clamped_measures = {
        name: F.when(
            F.col(name).isNotNull(), clamp(name, -max_abs_value, max_abs_value)
        )
        for name in MEASURES
    }
    return (
        readings.withColumns(clamped_measures)
        .groupBy(STATION_ID, utc_day())
        .agg(
            F.count("*").alias("readings"),
            *(column.alias(name) for name, column in features.items()),
        )
        .withColumn("day_no", F.unix_date("utc_day"))
        .groupBy(STATION_ID)
        .applyInPandas(
            score_station,
            "station_id bigint, utc_day date, readings bigint, fault_score double, "
            "fault_rank bigint, suspect_measure string",
        )
    )
