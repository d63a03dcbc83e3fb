"""Detect storm systems as connected components of gale days adjacent in space and time.

Edges between individual gale days are never materialised. Space is divided into grid cells small
enough that all stations in a cell are within range of each other, so a cell's run of consecutive
gale days collapses into one node. Two nodes share an edge if any pair of their stations is in range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km
from skyledger.functions.wind import is_gale
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ordering import streak_id
from skyledger.operators.rollups import day_means
from skyledger.operators.spatial import (
    grid_cell,
    get_station_positions,
    with_cells_in_reach,
)
from skyledger.schema import STATION_ID
from skyledger.workspace import materialise


def _assign_node_ids(gales: DataFrame, cell_size_km: float) -> DataFrame:
    """Assign each gale day a node ID: the node's earliest day and that day's smallest station ID."""
    has_position = F.col("position").isNotNull()
    cell_keys = ["home", "lone_station"]
    gales_with_cell = gales.withColumns(
        {
            "home": F.when(has_position, grid_cell(cell_size_km)),
            "lone_station": F.when(~has_position, F.col(STATION_ID)),
        }
    )
    candidate_id = F.struct(F.col("utc_day").alias("first_day"), "first_station_id")
    nodes = (
        gales_with_cell.groupBy(*cell_keys, "utc_day")
        .agg(F.min(STATION_ID).alias("first_station_id"))
        .withColumn("streak", streak_id(cell_keys))
        .withColumn(
            "node", F.min(candidate_id).over(Window.partitionBy(*cell_keys, "streak"))
        )
        .select(*cell_keys, "utc_day", "node")
    )
    return join_null_safe(gales_with_cell, nodes, [*cell_keys, "utc_day"])


def _build_edges(
    node_members: DataFrame, radius_km: float, cell_size_km: float
) -> DataFrame:
    location_days = node_members.filter("position IS NOT NULL").select(
        "position", "home", "utc_day", "node"
    )
    locations = location_days.select("position", "home").distinct()
    candidate_cells = (
        with_cells_in_reach(locations, radius_km, cell_size_km)
        .filter(F.col("cell") > F.col("home"))
        .join(
            locations.select(F.col("home").alias("cell")).distinct(),
            "cell",
            "left_semi",
        )
    )
    adjacent_days = F.sequence(F.date_sub("utc_day", 1), F.date_add("utc_day", 1))
    probes = (
        location_days.distinct()
        .join(candidate_cells, ["position", "home"])
        .select("node", "position", "cell", F.explode(adjacent_days).alias("day"))
    )
    targets = location_days.distinct().toDF(
        "other", "other_cell", "other_day", "other_node"
    )
    same_cell_and_day = (F.col("cell") == F.col("other_cell")) & (
        F.col("day") == F.col("other_day")
    )
    in_range = distance_km(F.col("position"), F.col("other")) <= radius_km
    matched_probes = (
        probes.join(targets, same_cell_and_day & in_range, "left_semi")
        .drop("position")
        .distinct()
    )
    return matched_probes.join(
        targets.drop("other").distinct(), same_cell_and_day
    ).select("node", "other_node")


def find_storm_systems(
    readings: DataFrame, stations: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Return one row per storm system, linking gale days at most one day and `radius_km` apart.

    A station without a position links only to itself.
    """
    cell_size_km = radius_km / 2
    gales = materialise(
        day_means(readings)
        .filter(is_gale("avg_wind_speed_kmh"))
        .select(STATION_ID, "utc_day", "avg_wind_speed_kmh")
        .join(get_station_positions(stations), STATION_ID, "left")
    )
    node_members = materialise(_assign_node_ids(gales, cell_size_km))
    components = connected_components(
        _build_edges(node_members, radius_km, cell_size_km)
    )
    return (
        join_null_safe(node_members, components, ["node"], "left")
        .withColumn("system", F.coalesce("component", "node"))
        .groupBy("system.first_day", "system.first_station_id")
        .agg(
            F.max("utc_day").alias("last_day"),
            F.count_distinct(STATION_ID).alias("stations"),
            F.count("*").alias("gale_days"),
            F.max("avg_wind_speed_kmh").alias("peak_wind_kmh"),
        )
    )
