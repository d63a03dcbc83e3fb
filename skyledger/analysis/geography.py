"""Spatial outlier detection and grid interpolation of station temperatures."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km
from skyledger.functions.times import month_start
from skyledger.functions.values import nan_to_null
from skyledger.operators.joins import join_null_safe
from skyledger.operators.rollups import day_means
from skyledger.operators.spatial import get_station_positions, find_locations_in_radius
from skyledger.schema import STATION_ID


def add_neighbour_medians(
    daily_df: DataFrame, neighbours_df: DataFrame, value_col: str
) -> DataFrame:
    """Add the median `value_col` of neighbouring stations to each station-day.

    `neighbours_df` is the output of `find_locations_in_radius`. Each neighbourhood is sorted once
    per location and day, including the stations at that location. Excluding one station shifts the
    median by at most one rank, so three middle values cover every leave-one-out median.
    """
    value = F.col(value_col)
    rank = F.col("rank")
    neighbour_count = F.col("neighbours")
    neighbours_df = neighbours_df.selectExpr("*", "spot = centre AS is_own")
    rank_window = Window.partitionBy("centre", "utc_day").orderBy(value)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_middle = F.floor((neighbour_count + 1) / 2)
    upper_middle = F.floor(neighbour_count / 2) + 1
    middle_values = F.array(
        *(
            F.max(F.when(rank == lower_middle + i, value)).over(full_window)
            for i in range(3)
        )
    )

    def get_neighbour_value(neighbour_rank: Column) -> Column:
        rank_including_self = neighbour_rank + (neighbour_rank >= rank).cast("int")
        return F.get("middle", (rank_including_self - lower_middle).cast("int"))

    median = (get_neighbour_value(lower_middle) + get_neighbour_value(upper_middle)) / 2
    return (
        daily_df.join(neighbours_df, STATION_ID)
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "neighbours": F.count("*").over(full_window) - 1,
            }
        )
        .withColumn("middle", middle_values)
        .filter("is_own")
        .select(
            STATION_ID,
            "utc_day",
            value,
            neighbour_count,
            median.alias("neighbour_median_c"),
        )
    )


def find_spatial_outliers(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = 100.0,
    tolerance_c: float = 5.0,
) -> DataFrame:
    """Find station-days whose mean temperature is over `tolerance_c` from the neighbour median.

    At least two neighbours are required.
    """
    neighbours_df = find_locations_in_radius(get_station_positions(stations), radius_km)
    differences_df = add_neighbour_medians(
        day_means(readings), neighbours_df, "avg_temperature_c"
    ).withColumn(
        "difference_c", F.col("avg_temperature_c") - F.col("neighbour_median_c")
    )
    is_outlier = F.round(F.abs(nan_to_null("difference_c")), 6) > tolerance_c
    return differences_df.filter((F.col("neighbours") >= 2) & is_outlier)


def _compute_grid_weights(locations_df: DataFrame, radius_km: float) -> DataFrame:
    """Return a weight for each `position` and each one-degree grid point within its radius."""
    lat = F.col("position.lat")
    lon = F.col("position.lon")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(lat))))
    reaches_pole = F.abs(lat) + lat_delta > 89.999
    longitudes = F.when(reaches_pole, F.sequence(F.lit(-180), F.lit(179))).otherwise(
        F.sequence(F.floor(lon - lon_delta), F.ceil(lon + lon_delta))
    )
    latitudes = F.sequence(F.floor(lat - lat_delta), F.ceil(lat + lat_delta))
    distance = distance_km(F.col("position"), F.struct("lat", "lon"))
    return (
        locations_df.withColumn("lat", F.explode(latitudes))
        .withColumn("lon", F.explode(longitudes))
        .filter(F.col("lat").between(-89, 89) & (distance <= radius_km))
        .select(
            "position",
            F.col("lat").cast("int").alias("grid_lat"),
            (F.pmod(F.col("lon") + 180, F.lit(360)) - 180)
            .cast("int")
            .alias("grid_lon"),
            F.pow(F.greatest(distance, F.lit(1.0)), -2).alias("weight"),
        )
    )


def compute_gridded_monthly_means(
    readings: DataFrame, stations: DataFrame, radius_km: float = 150.0
) -> DataFrame:
    """Interpolate monthly mean temperatures onto a one-degree grid by inverse squared distance."""
    positions_df = get_station_positions(stations)
    monthly_df = readings.groupBy(STATION_ID, month_start()).agg(
        F.avg("temperature_c").alias("mean")
    )
    location_monthly_df = (
        join_null_safe(monthly_df, positions_df, [STATION_ID])
        .groupBy("position", "month")
        .agg(F.count("*").alias("stations"), F.sum("mean").alias("sum_of_means"))
    )
    # Spark's size estimate ignores exploded rows, so force a sort-merge join to avoid a broadcast.
    weights_df = _compute_grid_weights(
        positions_df.select("position").distinct(), radius_km
    ).hint("merge")
    weight = F.col("weight")
    temperature = F.sum(weight * F.col("sum_of_means")) / F.sum(
        weight * F.col("stations")
    )
    return (
        location_monthly_df.join(weights_df, "position")
        .groupBy("grid_lat", "grid_lon", "month")
        .agg(F.sum("stations").alias("stations"), temperature.alias("temperature_c"))
    )
