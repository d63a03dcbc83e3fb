"""Next-day mean temperature forecast: today's mean plus a learned mean-reversion term."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import clamp, is_finite
from skyledger.models.linear import LinearModel
from skyledger.operators.rollups import day_means
from skyledger.schema import STATION_ID
from skyledger.workspace import materialise

log = logging.getLogger(__name__)

# Window lengths, in days, of the trailing means that the latest day is compared with.
LOOKBACK_DAYS = (2, 7, 30)


def _clamp_change(change: Column, max_change_c: float) -> Column:
    return clamp(F.coalesce(change, F.lit(0.0)), -max_change_c, max_change_c)


def _build_examples(readings: DataFrame, max_change_c: float) -> DataFrame:
    """Build an example for each station-day whose previous day has a mean, using only past data as features."""
    station_window = Window.partitionBy(STATION_ID).orderBy("day_no")
    history_window = station_window.rangeBetween(Window.unboundedPreceding, -1)
    finite_temp = F.when(is_finite("avg_temperature_c"), F.col("avg_temperature_c"))
    latest_temp = F.coalesce(
        F.last(finite_temp, ignorenulls=True).over(history_window), F.lit(0.0)
    )
    deviations = [
        _clamp_change(
            latest_temp
            - F.avg(finite_temp).over(station_window.rangeBetween(-days, -1)),
            max_change_c,
        ).alias(f"over_{days}")
        for days in LOOKBACK_DAYS
    ]
    return (
        day_means(readings)
        .withColumn("day_no", F.unix_date("utc_day"))
        .select(
            STATION_ID,
            "utc_day",
            F.col("avg_temperature_c").alias("actual_c"),
            F.first("avg_temperature_c")
            .over(station_window.rangeBetween(-1, -1))
            .alias("previous_c"),
            latest_temp.alias("latest"),
            *deviations,
        )
        .filter(F.col("previous_c").isNotNull())
    )


def forecast_next_day(
    readings: DataFrame, test_from: date, max_change_c: float = 8.0
) -> DataFrame:
    """Train on the days before `test_from`, and forecast each remaining day from its own history.

    Differences beyond `max_change_c` indicate a fault rather than weather, and are clamped to it.
    """
    examples = materialise(_build_examples(readings, max_change_c))
    features = {f"over_{days}": F.col(f"over_{days}") for days in LOOKBACK_DAYS}
    is_test = F.col("utc_day") >= F.lit(test_from)
    change = _clamp_change(F.col("actual_c") - F.col("latest"), max_change_c)
    model = LinearModel.fit(examples.filter(~is_test), features, change)
    predicted = (F.col("latest") + model.predict(features)).alias("predicted_c")
    return examples.filter(is_test).select(
        STATION_ID, "utc_day", "actual_c", "previous_c", predicted
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the model and of the persistence (previous-day) baseline."""
    return forecasts.agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.col("predicted_c") - F.col("actual_c"))).alias("model_error_c"),
        F.avg(F.abs(F.col("previous_c") - F.col("actual_c"))).alias(
            "persistence_error_c"
        ),
    )


def write_error_report(forecasts: DataFrame, path: str) -> None:
    """Write `forecast_errors` to a new directory as JSON, and log them."""
    forecast_errors(forecasts).write.json(path)
    log.info("Wrote %s: %s", path, forecasts.sparkSession.read.text(path).first().value)
