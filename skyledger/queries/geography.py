"""Geospatial queries based on station locations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import geography, regions, repairs, storms
from skyledger.operators.spatial import get_station_positions, find_nearest_neighbours
from skyledger.queries.inputs import readings
from skyledger.sources.tables import stations


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conditions by region and month, with year and region subtotals and a grand total."""
    return regions.compute_region_rollup(
        readings(spark, data_dir), stations(spark, data_dir)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's wind distribution by direction and class."""
    return regions.compute_wind_rose(
        readings(spark, data_dir), stations(spark, data_dir)
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours, for use as fallbacks during outages."""
    return find_nearest_neighbours(
        get_station_positions(stations(spark, data_dir)), count=3
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days more than five degrees from the median of the stations within 100 km."""
    return geography.find_spatial_outliers(
        readings(spark, data_dir), stations(spark, data_dir)
    )


def gridded_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly mean temperatures onto a one-degree latitude/longitude grid."""
    return geography.compute_gridded_monthly_means(
        readings(spark, data_dir), stations(spark, data_dir)
    )


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gale days that are adjacent in space and time into network-wide storm systems."""
    return storms.find_storm_systems(
        readings(spark, data_dir), stations(spark, data_dir)
    )


def outage_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing daily mean temperatures from its three nearest neighbours."""
    return repairs.impute_missing_days(
        readings(spark, data_dir), stations(spark, data_dir)
    )


def fahrenheit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station reported Fahrenheit, with the mean converted to Celsius."""
    return repairs.find_fahrenheit_periods(
        readings(spark, data_dir), stations(spark, data_dir)
    )
