"""Spatial joins implemented as equi-joins on the cells of a 3D grid.

Stations with identical coordinates are treated as one location, so they add no candidate pairs.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import to_cartesian_km, distance_km
from skyledger.operators.joins import join_null_safe
from skyledger.schema import STATION_ID
from skyledger.tasks import spread
from skyledger.workspace import materialise

_AXES = ("x", "y", "z")
# Cells are 2**level km wide, ranging from about a metre to more than the Earth's diameter.
_FINEST_LEVEL, _EARTH_LEVEL = -10, 14


def get_station_positions(stations_df: DataFrame) -> DataFrame:
    """Return `station_id` and `position` for stations with valid coordinates."""
    has_valid_coords = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    position = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return stations_df.filter(has_valid_coords).select(
        STATION_ID, position.alias("position")
    )


def grid_cell(cell_size_km: Column | float) -> Column:
    """Return the cubic grid cell of the given size that contains the row's `position`."""
    indices = (
        F.floor(coord / cell_size_km) for coord in to_cartesian_km(F.col("position"))
    )
    return F.struct(*(index.alias(axis) for index, axis in zip(indices, _AXES))).alias(
        "cell"
    )


def with_cells_in_reach(
    df: DataFrame, radius_km: Column | float, cell_size_km: Column | float
) -> DataFrame:
    """Explode each row over every `cell` that may have a point within `radius_km` of `position`."""
    df = spread(df, "position")
    for axis, coord in zip(_AXES, to_cartesian_km(F.col("position"))):
        index_bounds = (
            F.floor((coord - radius_km) / cell_size_km),
            F.floor((coord + radius_km) / cell_size_km),
        )
        df = df.withColumn(axis, F.explode(F.sequence(*index_bounds)))
    return df.withColumn("cell", F.struct(*_AXES)).drop(*_AXES)


def find_locations_in_radius(positions_df: DataFrame, radius_km: float) -> DataFrame:
    """Pair each station with every location within `radius_km`, including its own.

    `spot` is the station's own location and `centre` is the matched location. A location is
    identified by its smallest station id.
    """
    locations_df = positions_df.groupBy("position").agg(F.min(STATION_ID).alias("spot"))
    centres_df = locations_df.select(grid_cell(radius_km), "position", "spot").toDF(
        "cell", "other", "centre"
    )
    return (
        with_cells_in_reach(locations_df, radius_km, radius_km)
        .join(centres_df, "cell")
        .filter(distance_km(F.col("position"), F.col("other")) <= radius_km)
        .join(positions_df, "position")
        .select(STATION_ID, "spot", "centre")
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[str], count: int
) -> DataFrame:
    """Keep the top `count` rows per group, ranked in `place`. Spark prunes before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def find_nearest_neighbours(positions_df: DataFrame, count: int) -> DataFrame:
    """Find the exact `count` nearest neighbours of each station, with no distance limit.

    Distances are rounded to the metre, and ties are broken by the smaller id. For each location,
    the search radius is the diagonal of the smallest enclosing cell with enough stations, so it is
    small in dense areas and large only in sparse ones.
    """
    # Fetch one extra candidate per location, since a station is not its own neighbour.
    num_candidates = count + 1
    cell_size_km = F.pow(2.0, "level")
    grid_df = materialise(
        spread(
            _top_n_per_group(positions_df, "position", [STATION_ID], num_candidates),
            STATION_ID,
        )
        .withColumn(
            "level", F.explode(F.sequence(F.lit(_FINEST_LEVEL), F.lit(_EARTH_LEVEL)))
        )
        .select(STATION_ID, "position", "level", grid_cell(cell_size_km))
    )
    cell_counts_df = grid_df.groupBy("level", "cell").count()
    has_enough_stations = (F.col("count") >= num_candidates) | (
        F.col("level") == _EARTH_LEVEL
    )
    search_radii_df = (
        join_null_safe(
            grid_df,
            cell_counts_df.filter(has_enough_stations),
            ["level", "cell"],
            "left_semi",
        )
        .groupBy("position")
        .agg(F.min("level").alias("level"))
        .withColumn("reach", cell_size_km * math.sqrt(3) + 0.001)
        .withColumn("level", F.least(F.col("level") + 1, F.lit(_EARTH_LEVEL)))
    )
    neighbours_df = grid_df.withColumnsRenamed(
        {STATION_ID: "neighbour_id", "position": "other"}
    )
    distance = F.round(distance_km(F.col("position"), F.col("other")), 3).alias(
        "distance_km"
    )
    candidates_df = (
        with_cells_in_reach(search_radii_df, F.col("reach"), cell_size_km)
        .join(neighbours_df, ["level", "cell"])
        .select("position", "neighbour_id", distance)
    )
    order_by = ["distance_km", "neighbour_id"]
    pairs_df = positions_df.join(
        _top_n_per_group(candidates_df, "position", order_by, num_candidates),
        "position",
    )
    nearest_df = _top_n_per_group(
        pairs_df.filter("neighbour_id != station_id"), STATION_ID, order_by, count
    )
    return nearest_df.select(
        STATION_ID, F.col("place").alias("neighbour_no"), "neighbour_id", "distance_km"
    )
