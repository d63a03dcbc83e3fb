"""Apply the quality gate ranges to individual readings, since averaging can hide bad values."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import all_of
from skyledger.operators.gates import HUMIDITY_RANGE, MIN_WIND_KMH, TEMPERATURE_RANGE
from skyledger.workspace import run_concurrently

READING_RANGES = {
    "temperature_c": TEMPERATURE_RANGE,
    "apparent_temperature_c": TEMPERATURE_RANGE,
    "humidity": HUMIDITY_RANGE,
    "wind_speed_kmh": (MIN_WIND_KMH, float("inf")),
}


def quarantine_out_of_range(
    readings: DataFrame, accepted_path: str, quarantine_path: str
) -> None:
    """Split clean readings into two new, disjoint tables: accepted and quarantined.

    Quarantined rows have a `failures` array with each failing measure, its value and the bound it
    violated (low or high). Both filters are pushed down to the scan, so each reading is shuffled
    only once across the two writes.
    """
    in_range = {
        name: F.col(name).between(*bounds) for name, bounds in READING_RANGES.items()
    }
    failures = [
        F.when(
            ~in_range[name],
            F.struct(
                F.lit(name).alias("measure"),
                F.col(name).alias("bad_value"),
                F.when(F.col(name) < lower_bound, "low")
                .otherwise("high")
                .alias("side"),
            ),
        )
        for name, (lower_bound, _) in READING_RANGES.items()
    ]
    is_valid = all_of(in_range.values())
    invalid_df = readings.filter(~is_valid).withColumn(
        "failures", F.array_compact(F.array(*failures))
    )
    run_concurrently(
        readings.sparkSession,
        partial(readings.filter(is_valid).write.parquet, accepted_path),
        partial(invalid_df.write.parquet, quarantine_path),
    )
