"""Queries that train models on the readings and return their predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    apparent,
    clusters,
    forecast,
    homogenise,
    precipitation,
    seasonal,
    sensor_faults,
)
from skyledger.queries.inputs import TEST_SPLIT_START, readings
from skyledger.sources.tables import observations, stations
from skyledger.workspace import materialise, new_scratch_folder


def apparent_temperature_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Train and save an apparent temperature model, then predict missing and held-out values."""
    model_path = new_scratch_folder(spark, "apparent-model")
    apparent.train(observations(spark, data_dir), test_from, model_path)
    return apparent.predict(observations(spark, data_dir), test_from, model_path)


def precip_type_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Train and save a precipitation type classifier, then predict missing and held-out types."""
    clean_df = materialise(readings(spark, data_dir))
    model_path = new_scratch_folder(spark, "precip-model")
    is_trained = precipitation.train(clean_df, test_from, model_path)
    return precipitation.predict(
        clean_df, test_from, model_path if is_trained else None
    )


def next_day_temperature_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Forecast each held-out station-day and report the error against a persistence baseline."""
    forecasts = forecast.forecast_next_day(readings(spark, data_dir), test_from.date())
    forecast.write_error_report(forecasts, new_scratch_folder(spark, "forecast-errors"))
    return forecasts


def seasonal_trend_fit(
    spark: SparkSession, data_dir: str, origin: date = date(2022, 1, 1)
) -> DataFrame:
    """Fit the intercept at `origin`, trend and annual cycle of each station's daily temperature."""
    return seasonal.fit_seasonal_trend(readings(spark, data_dir), origin)


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four climate types."""
    return clusters.cluster_stations_by_climate(readings(spark, data_dir))


def homogenise_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's daily temperatures for level shifts relative to its neighbours."""
    return homogenise.homogenise(readings(spark, data_dir), stations(spark, data_dir))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's days by the likelihood of a sensor fault."""
    return sensor_faults.compute_fault_scores(readings(spark, data_dir))
