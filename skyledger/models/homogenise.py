"""Detect and remove persistent shifts in a station's temperature by comparison with its neighbours.

Nearby stations share the same weather, so a station differs from its reference series only by an
offset and an annual cycle, unless it was moved or recalibrated. The reference is the median of all
its neighbours, each with its own fitted differences subtracted. A shift also appears, more weakly,
in the references of those neighbours. Each iteration therefore accepts new steps only at the
stations where they are strongest in the neighbourhood, and iteration stops when none is found.

Each task processes a tile of nearby stations, and holds the daily series of those stations and
their neighbours. A series is therefore replicated once per tile within its radius, and an iteration
materialises only a few weights per station.
"""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import is_finite
from skyledger.models.steps import (
    ShiftCriteria,
    StepFit,
    is_inlier,
    fit_persistent_steps,
    detect_change_points,
    build_design_matrix,
)
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.rollups import day_means
from skyledger.operators.spatial import (
    grid_cell,
    get_station_positions,
    find_locations_in_radius,
)
from skyledger.schema import STATION_ID
from skyledger.tasks import register_pickle_by_value, spread
from skyledger.workspace import materialise

register_pickle_by_value(__name__)

_STATION_DAY_KEY = [STATION_ID, "utc_day"]
# A tile holds at most TILE_SPOTS locations, all from one grid cell with a side of _TILE_SIZE_IN_RADII radii.
TILE_SPOTS = 512
_TILE_SIZE_IN_RADII = 8
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()
_FIT_SCHEMA = "struct<starts: array<int>, weights: array<double>>"
_COMPARISON_COLUMN_TYPES = {
    STATION_ID: "bigint",
    "fit": _FIT_SCHEMA,
    "new_fit": _FIT_SCHEMA,
    "strength": "double",
    "shifts": "map<int, double>",
}


def _compute_anomalies(rows: pd.DataFrame) -> pd.DataFrame:
    """Pack a station's series into one row, removing its level and annual cycle as an initial alignment."""
    rows = rows.sort_values("utc_day")
    days = np.array([day.toordinal() for day in rows["utc_day"]])
    values = rows["value"].to_numpy()
    anomalies = values - np.median(values)
    for _ in range(3):
        inlier_mask = np.abs(anomalies) <= 3 * np.median(np.abs(anomalies))
        anomalies = values - StepFit(days[inlier_mask], values[inlier_mask], [])(days)
    day_deltas = np.diff(days, prepend=0).astype(np.int32)
    return (
        rows[[STATION_ID]]
        .head(1)
        .assign(gaps=[day_deltas.tobytes()], anomalies=[anomalies.tobytes()])
    )


def _assign_tiles(
    positions: DataFrame, neighbours: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per `tile` and station, with its location (`spot`) and the tile's `centres` in range."""
    locations = positions.groupBy("position").agg(F.min(STATION_ID).alias("centre"))
    cell = grid_cell(_TILE_SIZE_IN_RADII * radius_km)
    subcells = [
        grid_cell(_TILE_SIZE_IN_RADII * radius_km / 2**level) for level in range(1, 7)
    ]
    index_in_cell = (
        F.row_number().over(Window.partitionBy(cell).orderBy(*subcells, "centre")) - 1
    )
    tiles = locations.select(
        "centre", F.xxhash64(cell, F.floor(index_in_cell / TILE_SPOTS)).alias("tile")
    )
    return (
        neighbours.join(broadcast_if_small(tiles, positions), "centre")
        .groupBy("tile", STATION_ID, "spot")
        .agg(F.collect_set("centre").alias("centres"))
    )


def _leave_one_out_median(
    sorted_values: np.ndarray, other_counts: np.ndarray, excluded: np.ndarray
) -> np.ndarray:
    """Return each sorted column's median over the `other_counts` values left without its `excluded` value."""
    columns = np.arange(len(excluded))
    middle_values = []
    for index in (other_counts - 1) // 2, other_counts // 2:
        value, next_value = (
            sorted_values[(index + n).clip(0, len(sorted_values) - 1), columns]
            for n in (0, 1)
        )
        middle_values.append(np.where(value < excluded, value, next_value))
    return (middle_values[0] + middle_values[1]) / 2


def _refit_station(
    days: np.ndarray, differences: np.ndarray, fit: dict | None, criteria: ShiftCriteria
) -> tuple:
    """Return a station's fits without and with new steps, the new steps' strength, and its shifts."""
    days, differences = (
        days[~np.isnan(differences)],
        differences[~np.isnan(differences)],
    )
    if len(days) < 2 * criteria.min_level_days:
        return fit, fit, 0.0, {}
    inlier_mask = is_inlier(differences, criteria)
    days, values = days[inlier_mask], differences[inlier_mask]
    known_starts = np.unique(fit["starts"]).tolist() if fit else []
    detected_starts, strength = detect_change_points(
        days, values, known_starts, criteria
    )
    fits = (StepFit(days, values, starts) for starts in (known_starts, detected_starts))
    persistent_fit = fit_persistent_steps(days, values, known_starts, criteria)
    shifts = dict(zip(persistent_fit.starts, persistent_fit.sizes.tolist()))
    return (
        *({"starts": f.starts, "weights": f.weights.tolist()} for f in fits),
        strength,
        shifts,
    )


def _compare_with_neighbours(
    tile_members: DataFrame, criteria: ShiftCriteria
) -> DataFrame:
    """Refit each station against the median of its neighbours, each with its previous `fit` subtracted."""

    def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
        stations = tile.to_dict("records")
        days = [np.cumsum(np.frombuffer(row["gaps"], np.int32)) for row in stations]
        all_days = np.sort(pd.unique(np.concatenate(days)))
        aligned = np.full((len(stations), len(all_days)), np.nan)
        neighbours_by_centre = defaultdict(list)
        stations_by_location = defaultdict(list)
        for i, row in enumerate(stations):
            values = np.frombuffer(row["anomalies"])
            if fit := row["fit"]:
                values = (
                    values
                    - build_design_matrix(days[i], fit["starts"]) @ fit["weights"]
                )
            aligned[i, np.searchsorted(all_days, days[i])] = values
            stations_by_location[row["spot"]].append(i)
            for centre in row["centres"].tolist():
                neighbours_by_centre[centre].append(i)
        results = []
        for centre, neighbourhood in neighbours_by_centre.items():
            sorted_values = np.sort(aligned[neighbourhood], axis=0)
            neighbour_counts = np.count_nonzero(~np.isnan(sorted_values), axis=0) - 1
            for i in stations_by_location[centre]:
                reference = _leave_one_out_median(
                    sorted_values, neighbour_counts, aligned[i]
                )
                reference[neighbour_counts < max(criteria.min_neighbours, 1)] = np.nan
                row, day_indices = stations[i], np.searchsorted(all_days, days[i])
                differences = np.frombuffer(row["anomalies"]) - reference[day_indices]
                results.append(
                    (
                        row[STATION_ID],
                        *_refit_station(days[i], differences, row["fit"], criteria),
                    )
                )
        return pd.DataFrame(results, columns=list(_COMPARISON_COLUMN_TYPES))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COMPARISON_COLUMN_TYPES.items()
    )
    return (
        spread(tile_members, "tile").groupBy("tile").applyInPandas(compare_tile, schema)
    )


def _accept_local_maxima(comparisons: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the stations whose new steps are the strongest in their neighbourhood, marked `accepted`."""
    strengths = broadcast_if_small(
        comparisons.where("strength > 0").select(STATION_ID, "strength")
    )
    strongest = F.max(F.struct("strength", STATION_ID, "spot")).alias("best")
    strongest_per_centre = (
        strengths.join(neighbours, STATION_ID).groupBy("centre").agg(strongest)
    )
    return strongest_per_centre.where("best.spot = centre").select(
        "best.station_id", F.lit(True).alias("accepted")
    )


def homogenise(
    readings: DataFrame, stations: DataFrame, criteria: ShiftCriteria = ShiftCriteria()
) -> DataFrame:
    """Return each station's daily mean temperatures, both as measured and adjusted to its latest level.

    `shift_c` is set on the first day of each new level. Stations with too few neighbours have no shifts.
    The loop terminates because each iteration adds a step and none is removed until the end.
    """
    positions = get_station_positions(stations)
    neighbours = materialise(find_locations_in_radius(positions, criteria.radius_km))
    daily_means = materialise(
        day_means(readings).select(*_STATION_DAY_KEY, "avg_temperature_c")
    )
    finite_means = daily_means.where(is_finite("avg_temperature_c")).toDF(
        *_STATION_DAY_KEY, "value"
    )
    series_schema = "station_id bigint, gaps binary, anomalies binary"
    series = finite_means.groupBy(STATION_ID).applyInPandas(
        _compute_anomalies, series_schema
    )
    tiles = materialise(
        _assign_tiles(positions, neighbours, criteria.radius_km).join(
            series.hint("merge"), STATION_ID
        )
    )
    tile_members = tiles.withColumn("fit", F.lit(None).cast(_FIT_SCHEMA))
    while True:
        comparisons = materialise(_compare_with_neighbours(tile_members, criteria))
        accepted = materialise(_accept_local_maxima(comparisons, neighbours))
        if accepted.isEmpty():
            break
        fits = comparisons.join(accepted, STATION_ID, "left").selectExpr(
            STATION_ID, "if(accepted, new_fit, fit) AS fit"
        )
        tile_members = tiles.join(broadcast_if_small(fits, comparisons), STATION_ID)

    shifts = comparisons.select(
        STATION_ID, F.explode("shifts").alias("day", "shift_c")
    ).select(
        STATION_ID,
        F.date_from_unix_date(F.col("day") - _EPOCH_ORDINAL).alias("utc_day"),
        "shift_c",
    )
    newest_first = Window.partitionBy(STATION_ID).orderBy(F.desc("utc_day"))
    later_shift_total = F.sum("shift_c").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_means.join(broadcast_if_small(shifts.dropna()), _STATION_DAY_KEY, "left")
        .withColumn("adjustment_c", F.coalesce(later_shift_total, F.lit(0.0)))
        .withColumn(
            "adjusted_temperature_c", F.col("avg_temperature_c") + F.col("adjustment_c")
        )
    )
