"""Reports on late-arriving data and its effect on previously computed daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import seconds_between, utc_day
from skyledger.functions.wind import wind_strength
from skyledger.operators.cleaning import (
    deduplicate,
    filter_valid_timestamps,
    filter_valid_rows,
)
from skyledger.operators.medians import exact_median
from skyledger.operators.ordering import materialise_sorted, with_preceding_max
from skyledger.schema import STATION_KEY, STATION_ID

HOUR_S, DAY_S = 3_600, 86_400


def compute_arrival_lateness(observations: DataFrame) -> DataFrame:
    """Compute the arrival delay distribution and out-of-order row count per station.

    A row is out of order if a row with a later event time was received strictly before it.
    """
    # Break ties by event time so that rows received together do not mark each other out of order.
    arrival_order = ["received_at", "observed_at", "row_id"]
    arrivals_df = materialise_sorted(
        filter_valid_timestamps(observations).select(STATION_ID, *arrival_order),
        STATION_KEY,
        arrival_order,
    )
    arrivals_df = arrivals_df.withColumn(
        "delay", seconds_between(F.col("observed_at"), F.col("received_at"))
    )
    delay = F.col("delay")
    delay_buckets = {
        "early": delay < 0,
        "within_hour": delay.between(0, HOUR_S),
        "within_day": (delay > HOUR_S) & (delay <= DAY_S),
        "later": delay > DAY_S,
    }
    counts_df = (
        with_preceding_max(arrivals_df, "newest_before", "observed_at", STATION_KEY)
        .groupBy(STATION_ID)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in delay_buckets.items()
            ),
            F.max(delay).alias("max_delay_s"),
            F.count_if(F.col("observed_at") < F.col("newest_before")).alias(
                "out_of_order"
            ),
        )
    )
    medians_df = exact_median(arrivals_df, STATION_KEY, "delay", "median_delay_s")
    return counts_df.join(medians_df, STATION_ID).select(
        STATION_ID, *delay_buckets, "median_delay_s", "max_delay_s", "out_of_order"
    )


def find_late_revisions(observations: DataFrame) -> DataFrame:
    """Find station-days that received new readings after their initial computation at midnight.

    `settled_at` is the latest first-arrival time among the day's distinct readings.
    """
    readings = deduplicate(filter_valid_rows(observations), first_by="received_at")
    is_on_time = utc_day("received_at") <= utc_day()
    daily_df = readings.groupBy(STATION_ID, utc_day()).agg(
        F.count_if(is_on_time).alias("first_readings"),
        F.count("*").alias("final_readings"),
        F.avg(F.when(is_on_time, F.col("temperature_c"))).alias(
            "first_avg_temperature_c"
        ),
        F.avg("temperature_c").alias("final_avg_temperature_c"),
        F.avg(F.when(is_on_time, F.col("wind_speed_kmh"))).alias("first_wind"),
        F.avg("wind_speed_kmh").alias("final_wind"),
        F.max("received_at").alias("settled_at"),
    )
    first_wind_strength = F.when(
        F.col("first_readings") > 0, wind_strength("first_wind")
    )
    return daily_df.filter(F.col("final_readings") > F.col("first_readings")).select(
        STATION_ID,
        "utc_day",
        "first_readings",
        "final_readings",
        "first_avg_temperature_c",
        "final_avg_temperature_c",
        first_wind_strength.alias("first_wind_strength"),
        wind_strength("final_wind").alias("final_wind_strength"),
        "settled_at",
    )
