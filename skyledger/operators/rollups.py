"""Aggregations of means and precipitation modes by day, month or any other grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import month_start, utc_day
from skyledger.operators.ordering import explode_range
from skyledger.schema import STATION_KEY, CORE_MEASURES

SUMMED_MEASURES = (*CORE_MEASURES, "visibility_km", "pressure_millibars")
DAILY_MEASURES = ("temperature_c", "humidity", "wind_speed_kmh")
DAILY_MEAN_COLUMNS = tuple(f"avg_{name}" for name in DAILY_MEASURES)
MONTHLY_MEAN_COLUMNS = tuple(
    f"avg_{name}" for name in SUMMED_MEASURES if name != "wind_speed_kmh"
)
MONTHLY_VALUE_COLUMNS = (*MONTHLY_MEAN_COLUMNS, "mode_precip_type")

_TOTAL_COLUMNS = (
    "readings",
    *(f"{prefix}_{name}" for name in SUMMED_MEASURES for prefix in ("sum", "n")),
)
TOTAL_FIELDS = "precip_type string, readings bigint, " + ", ".join(
    f"sum_{name} double, n_{name} bigint" for name in SUMMED_MEASURES
)


def day_means(
    readings_df: DataFrame,
    keys: Sequence[str] = STATION_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the reading count and mean temperature, humidity and wind per key and UTC day."""
    means = [F.avg(name).alias(f"avg_{name}") for name in DAILY_MEASURES]
    return readings_df.groupBy(*keys, utc_day()).agg(
        F.count("*").alias("readings"), *means, *also
    )


def fill_calendar(daily_df: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Fill in missing days within each key's date range, with 0 readings and null values."""
    epoch_day = F.unix_date("utc_day")
    fill_end = F.coalesce(
        F.lead(epoch_day).over(Window.partitionBy(*keys).orderBy("utc_day")) - 1,
        epoch_day,
    )
    exploded_df = explode_range(
        daily_df.withColumn("_last", fill_end), epoch_day, F.col("_last"), "_day", keys
    )
    is_observed_day = F.col("_day") == epoch_day
    filled_cols = {
        name: F.when(is_observed_day, F.col(name))
        for name in daily_df.columns
        if name not in keys
    }
    filled_cols["readings"] = filled_cols["readings"].otherwise(0)
    filled_cols["utc_day"] = F.date_from_unix_date("_day")
    return exploded_df.withColumns(filled_cols).select(daily_df.columns)


def aggregate_totals(
    readings_df: DataFrame, grain: Sequence[Column | str]
) -> DataFrame:
    """Compute the sum and count of each measure, grouped by `grain` and precipitation type.

    Unlike means and modes, these totals are additive and can be rolled up to a coarser grain.
    """
    return readings_df.groupBy(*grain, "precip_type").agg(
        F.count("*").alias("readings"),
        *(F.expr(f"sum({name}) AS sum_{name}") for name in SUMMED_MEASURES),
        *(F.expr(f"count({name}) AS n_{name}") for name in SUMMED_MEASURES),
    )


def roll_up_totals(totals_df: DataFrame, grain: Sequence[Column | str]) -> DataFrame:
    """Roll up the output of `aggregate_totals` to a coarser grain."""
    return totals_df.groupBy(*grain, "precip_type").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _TOTAL_COLUMNS)
    )


def means_from_totals(measures: Sequence[str] = SUMMED_MEASURES) -> list[Column]:
    """Return aggregates that derive unweighted means from totals, null if there are no values."""
    return [
        F.expr(f"try_divide(sum(sum_{m}), sum(n_{m})) AS avg_{m}") for m in measures
    ]


def summarise(totals_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Compute the count, means and precipitation mode from totals at exactly this `grain`.

    The mode ignores nulls and breaks ties by choosing the lexicographically smallest value.
    """
    mode_sort_key = F.struct((-F.col("readings")).alias("rarity"), "precip_type")
    mode = F.min(F.when(F.col("precip_type").isNotNull(), mode_sort_key))["precip_type"]
    return totals_df.groupBy(*grain).agg(
        F.sum("readings").alias("readings"),
        *means_from_totals(),
        mode.alias("mode_precip_type"),
    )


def summarise_months(
    readings_df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute the count, five monthly means and precipitation mode per key and UTC month."""
    monthly_df = summarise(
        aggregate_totals(readings_df, [*keys, month_start()]), [*keys, "month"]
    )
    return monthly_df.select(*keys, "month", "readings", *MONTHLY_VALUE_COLUMNS)
