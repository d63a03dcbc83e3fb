"""Gap detection, resampling and completeness metrics for station time series.

Per-station windows hold one row per day or hour, so their partition size is bounded by the time
span regardless of how frequently the station reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR_MS,
    epoch_hour,
    epoch_millis,
    from_epoch_hour,
    hours_interval,
    seconds_between,
    utc_day,
)
from skyledger.operators.joins import join_broadcast_or_salted
from skyledger.operators.ordering import explode_range, filter_by_adjacent_rows
from skyledger.schema import STATION_KEY, STATION_ID
from skyledger.workspace import materialise


def find_reporting_gaps(df: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a station's consecutive valid rows.

    Duplicates do not affect a day's first and last timestamps, so no deduplication is needed.
    """
    daily_bounds = df.groupBy(STATION_ID, utc_day()).agg(
        F.min("observed_at").alias("first"), F.max("observed_at").alias("gap_start")
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    station_window = Window.partitionBy(STATION_ID).orderBy("utc_day")
    return (
        daily_bounds.withColumn("gap_end", F.lead("first").over(station_window))
        .filter(end > start + hours_interval(24))
        .select(
            STATION_ID,
            start,
            end,
            (seconds_between(start, end) / 3600).alias("gap_hours"),
            (F.datediff(end.cast("date"), "utc_day") - 1)
            .cast("bigint")
            .alias("empty_days"),
        )
    )


def resample_hourly(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each station's temperature to whole hours between its first and last readings.

    `fill_kind` indicates whether the value is observed, interpolated across a short gap, or missing.
    """
    points = readings.groupBy(STATION_ID, "observed_at").agg(
        F.avg("temperature_c").alias("value")
    )
    hourly_bounds = points.groupBy(
        STATION_ID, epoch_hour(F.col("observed_at")).alias("hour")
    ).agg(
        epoch_millis(F.min("observed_at")).alias("end_ms"),
        F.min_by("value", "observed_at").alias("end_c"),
        epoch_millis(F.max("observed_at")).alias("last_ms"),
        F.max_by("value", "observed_at").alias("last_c"),
    )
    # Each hour with data generates the grid points for its own start and for the empty hours before
    # it. They all lie on the line segment from the preceding reading to this hour's first reading.
    station_window = Window.partitionBy(STATION_ID).orderBy("hour")
    segments = hourly_bounds.withColumns(
        {
            "start_ms": F.lag("last_ms").over(station_window),
            "start_c": F.lag("last_c").over(station_window),
            "first_hour": F.coalesce(F.lag("hour").over(station_window) + 1, "hour"),
        }
    )
    grid = explode_range(
        segments, F.col("first_hour"), F.col("hour"), "grid_hour", STATION_KEY
    )

    start = F.col("start_ms")
    end = F.col("end_ms")
    grid_ms = F.col("grid_hour").cast("long") * HOUR_MS
    is_observed = end == grid_ms
    is_short_gap = end - start <= max_gap_hours * HOUR_MS
    interpolated = F.col("start_c") + (F.col("end_c") - F.col("start_c")) * (
        grid_ms - start
    ) / (end - start)
    temperature = F.when(is_observed, F.col("end_c")).when(is_short_gap, interpolated)
    fill_kind = (
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return grid.filter(is_observed | start.isNotNull()).select(
        STATION_ID,
        from_epoch_hour(F.col("grid_hour")).alias("hour_at"),
        temperature.alias("temperature_c"),
        fill_kind.alias("fill_kind"),
    )


def completeness(df: DataFrame, tolerance: float = 0.125) -> DataFrame:
    """Infer each station's reporting interval and compute the fraction of expected slots filled.

    The interval is the most frequent step between consecutive timestamps (the shortest if tied), or
    null if there is only one timestamp. Slots are spaced by that interval, aligned to the most
    frequent phase of those steps, and span the first to the last timestamp. A row fills a slot if
    it is within `tolerance` intervals of it.
    """
    timestamp_ms = F.col("at")
    step = F.col("step")
    slot_position = F.col("place")
    timestamps = df.select(STATION_ID, epoch_millis(F.col("observed_at")).alias("at"))
    distinct_timestamps = materialise(timestamps.distinct())
    modal_phase = F.max_by("anchor", F.struct("times", -F.col("anchor"))).alias(
        "anchor"
    )
    step_counts = (
        filter_by_adjacent_rows(
            distinct_timestamps, STATION_KEY, ["at"], ["at"], F.lit(True)
        )
        .withColumn("step", F.col("next.at") - timestamp_ms)
        .groupBy(STATION_ID, step, F.pmod(timestamp_ms, step).alias("anchor"))
        .agg(F.count(step).alias("times"))
        .groupBy(STATION_ID, step)
        .agg(F.sum("times").alias("times"), modal_phase)
    )
    modal_schedule = F.max_by(F.struct(step, "anchor"), F.struct("times", -step)).alias(
        "usual"
    )
    schedules = materialise(
        step_counts.groupBy(STATION_ID)
        .agg(modal_schedule)
        .select(STATION_ID, "usual.*")
    )
    filled_slots = F.count_distinct(
        F.when(
            F.abs(slot_position - F.rint(slot_position)) <= tolerance,
            F.rint(slot_position),
        )
    )
    expected_slots = (
        F.floor(F.max(slot_position) + tolerance)
        - F.ceil(F.min(slot_position) - tolerance)
        + 1
    )
    return (
        join_broadcast_or_salted(distinct_timestamps, schedules, STATION_KEY, "at")
        .withColumn(
            "place", F.coalesce((timestamp_ms - F.col("anchor")) / step, F.lit(0.0))
        )
        .groupBy(STATION_ID, (step / 60_000).alias("interval_minutes"))
        .agg(
            filled_slots.alias("filled_slots"),
            expected_slots.alias("expected_slots"),
            (filled_slots / expected_slots).alias("completeness"),
        )
    )
