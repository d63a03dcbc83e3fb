"""Detection of temperature sensor faults that fixed range checks miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import hours_interval, utc_day
from skyledger.operators.joins import join_null_safe
from skyledger.operators.medians import exact_median
from skyledger.operators.ordering import find_equal_value_runs, filter_by_adjacent_rows
from skyledger.schema import STATION_KEY, STATION_ID
from skyledger.workspace import materialise

_TIME_ORDER = ("observed_at", "row_id")
_READING_COLUMNS = ("row_id", STATION_ID, "observed_at", "temperature_c")


def find_stuck_runs(
    readings: DataFrame,
    min_readings: int = 6,
    min_hours: int = 6,
    period: Column | None = None,
) -> DataFrame:
    """Find long runs of consecutive readings in which a station reports the same temperature.

    Passing a `period` in which a station's readings fit in one task saves a shuffle without
    changing the result.
    """
    temperatures_df = readings.select(*_READING_COLUMNS)
    runs_df = find_equal_value_runs(
        temperatures_df, "temperature_c", STATION_KEY, _TIME_ORDER, period
    )
    start = F.col("first.observed_at")
    end = F.col("last.observed_at")
    return runs_df.filter(
        (F.col("length") >= min_readings) & (end >= start + hours_interval(min_hours))
    ).select(
        STATION_ID,
        F.col("first.row_id").alias("first_row_id"),
        start.alias("run_start"),
        end.alias("run_end"),
        F.col("length").alias("readings"),
        "temperature_c",
    )


def spikes(
    readings: DataFrame,
    jump_c: float = 10.0,
    max_hours: int = 6,
    period: Column | None = None,
) -> DataFrame:
    """Find readings more than `jump_c` above, or below, both the previous and the next reading.

    See `find_stuck_runs` for `period`.
    """
    observed_at = F.col("observed_at")
    current_c = F.col("temperature_c")
    previous_c = F.col("previous.temperature_c")
    next_c = F.col("next.temperature_c")
    is_within_max_gap = (
        observed_at <= F.col("previous.observed_at") + hours_interval(max_hours)
    ) & (F.col("next.observed_at") <= observed_at + hours_interval(max_hours))
    is_up = (previous_c - current_c < -jump_c) & (next_c - current_c < -jump_c)
    is_down = (current_c - previous_c < -jump_c) & (current_c - next_c < -jump_c)
    spikes_df = filter_by_adjacent_rows(
        readings.select(*_READING_COLUMNS),
        STATION_KEY,
        _TIME_ORDER,
        ["observed_at", "temperature_c"],
        (is_up | is_down) & is_within_max_gap,
        period,
    )
    return spikes_df.select(
        *_READING_COLUMNS,
        previous_c.alias("previous_c"),
        next_c.alias("next_c"),
        F.when(is_up, "up").otherwise("down").alias("direction"),
    )


def find_mad_outliers(readings: DataFrame, mad_threshold: float = 5.0) -> DataFrame:
    """Find temperature outliers per station and calendar month by median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from the median. Both medians are exact.
    """
    group_keys = [STATION_ID, "month_of_year"]
    temperatures_df = materialise(
        readings.select(*_READING_COLUMNS, F.month(utc_day()).alias("month_of_year"))
    )
    medians_df = materialise(
        exact_median(temperatures_df, group_keys, "temperature_c", "median_c")
    )
    deviation = F.col("temperature_c") - F.col("median_c")
    deviations_df = join_null_safe(temperatures_df, medians_df, group_keys).withColumn(
        "distance", F.abs(deviation)
    )
    mad_df = exact_median(deviations_df, group_keys, "distance", "mad_c").filter(
        F.col("mad_c") > 0
    )
    return (
        join_null_safe(deviations_df, materialise(mad_df), group_keys)
        .filter(F.col("distance") > mad_threshold * F.col("mad_c"))
        .select(
            *_READING_COLUMNS,
            "median_c",
            "mad_c",
            (deviation / F.col("mad_c")).alias("score"),
        )
    )
