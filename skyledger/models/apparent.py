"""Regression model that imputes missing apparent temperature from temperature, humidity and wind."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_literal
from skyledger.functions.values import is_finite
from skyledger.models.linear import Features, LinearModel
from skyledger.operators.cleaning import filter_valid_timestamps
from skyledger.operators.gates import HUMIDITY_RANGE, MIN_WIND_KMH, TEMPERATURE_RANGE

MAX_WIND_KMH = 300.0


def _build_features(max_wind_kmh: float) -> Features:
    """Build temperature, humidity and wind features, plus vapour pressure and wind chill terms."""
    temperature = F.col("temperature_c")
    humidity = F.col("humidity")
    wind = F.least("wind_speed_kmh", F.lit(max_wind_kmh))
    saturation_hpa = 6.105 * F.exp(17.27 * temperature / (237.7 + temperature))
    return {
        "temperature": temperature,
        "humidity": humidity,
        "wind": wind,
        "vapour_pressure": humidity * saturation_hpa,
        "ventilation": F.sqrt(wind),
        "wind_chill": temperature * F.sqrt(wind),
    }


def _filter_training_rows(observations: DataFrame) -> DataFrame:
    return filter_valid_timestamps(observations).filter(
        F.col("temperature_c").between(*TEMPERATURE_RANGE)
        & F.col("humidity").between(*HUMIDITY_RANGE)
        & (F.col("wind_speed_kmh") >= MIN_WIND_KMH)
        & is_finite("wind_speed_kmh")
    )


def train(
    observations: DataFrame,
    until: datetime,
    model_path: str,
    max_wind_kmh: float = MAX_WIND_KMH,
) -> None:
    """Fit the model on valid rows observed before `until` and save it to `model_path`.

    Wind speed is clipped to `max_wind_kmh` so that outliers cannot skew or overflow the fit.
    `predict` must be called with the same limit.
    """
    label = F.col("apparent_temperature_c")
    train_df = _filter_training_rows(observations).filter(
        (F.col("observed_at") < utc_literal(until)) & label.between(*TEMPERATURE_RANGE)
    )
    LinearModel.fit(train_df, _build_features(max_wind_kmh), label).save(
        observations.sparkSession, model_path
    )


def predict(
    observations: DataFrame,
    test_from: datetime,
    model_path: str,
    max_wind_kmh: float = MAX_WIND_KMH,
) -> DataFrame:
    """Apply the saved model to rows with a missing label ('fill') and held-out rows ('test')."""
    model = LinearModel.load(observations.sparkSession, model_path)
    label = F.col("apparent_temperature_c")
    is_test = (F.col("observed_at") >= utc_literal(test_from)) & label.between(
        *TEMPERATURE_RANGE
    )
    return (
        _filter_training_rows(observations)
        .filter(label.isNull() | is_test)
        .select(
            "row_id",
            F.when(label.isNull(), "fill").otherwise("test").alias("row_use"),
            label.alias("actual_c"),
            model.predict(_build_features(max_wind_kmh)).alias("predicted_c"),
        )
    )
