"""Per-station climate statistics.

All window functions run over pre-aggregated days, months or hours, so window partition size is
bounded by the date range rather than by a station's reporting frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import month_start, utc_day, parse_local_date
from skyledger.functions.values import is_above, any_missing, below, normalise_label
from skyledger.functions.wind import (
    WIND_CLASSES,
    wind_class_label,
    classify_wind_speed,
    wind_strength,
)
from skyledger.operators.cleaning import is_complete, filter_valid_rows
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ordering import streak_id
from skyledger.operators.outliers import COLD_LIMIT_C, HEAT_LIMIT_C, WIND_LIMIT_KMH
from skyledger.operators.rollups import (
    DAILY_MEAN_COLUMNS,
    DAILY_MEASURES,
    day_means,
    fill_calendar,
)
from skyledger.schema import (
    PRECIP_TYPES,
    READING_DEDUP_KEY,
    STATION_ID,
    WET_PRECIP_TYPES,
)
from skyledger.workspace import materialise


def _extreme_struct(kind: str | Column, value_col: str, sign: int) -> Column:
    """Build a (kind, value, sign) struct, where a larger `value * sign` is more extreme."""
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col(value_col).alias("value"),
        F.lit(sign).alias("sign"),
    )


def add_daily_means(readings: DataFrame) -> DataFrame:
    """Join each complete reading to its station's full-day means and wind class."""
    reading_cols = ("row_id", STATION_ID, "observed_at", *DAILY_MEASURES)
    flagged_df = materialise(
        readings.select(*reading_cols, is_complete().alias("is_complete"))
    )
    means_df = day_means(flagged_df).select("*", wind_strength("avg_wind_speed_kmh"))
    complete_df = flagged_df.filter("is_complete").select(*reading_cols, utc_day())
    return join_null_safe(complete_df, means_df, [STATION_ID, "utc_day"]).select(
        *reading_cols, *DAILY_MEAN_COLUMNS, "wind_strength"
    )


def count_wind_classes(observations: DataFrame) -> DataFrame:
    """Count each station's raw wind speeds in each of the twelve classes, including empty classes.

    `filled` counts missing speeds, which default to Calm.
    """
    band_counts_df = observations.groupBy(
        STATION_ID, classify_wind_speed("wind_speed_kmh").alias("band")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(any_missing("wind_speed_kmh")).alias("filled"),
    )
    map_entry = F.struct("band", F.struct("readings", "filled"))
    station_counts_df = band_counts_df.groupBy(STATION_ID).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("bands"),
        F.sum("readings").alias("total"),
    )
    band = F.col("band_no")
    counts = {
        n: F.coalesce(F.col("bands")[band][n], F.lit(0)) for n in ("readings", "filled")
    }
    return (
        station_counts_df.withColumn(
            "band_no", F.explode(F.sequence(F.lit(1), F.lit(len(WIND_CLASSES))))
        )
        .withColumns(counts)
        .withColumn("share", F.col("readings") / F.col("total"))
        .select(STATION_ID, band, wind_class_label(band), *counts, "share")
    )


def summarise_local_days(observations: DataFrame) -> DataFrame:
    """Aggregate readings by station and local date, using the date of the first duplicate."""
    local_day = F.min_by(parse_local_date(F.col("formatted_date")), "row_id").alias(
        "local_day"
    )
    readings = (
        filter_valid_rows(observations).groupBy(*READING_DEDUP_KEY).agg(local_day)
    )
    # The UTC date is within one day of the local date, so a 3-bit mask tracks the distinct dates.
    utc_day_bit = F.expr("shiftleft(1, datediff(date(observed_at), local_day) + 1)")
    return readings.groupBy(STATION_ID, "local_day").agg(
        F.count("*").alias("readings"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        F.bit_count(F.bit_or(utc_day_bit)).cast("bigint").alias("utc_days"),
    )


def compute_rolling_daily_means(
    readings: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute trailing means of daily temperature on a dense calendar, weighting days equally."""
    rolling_cols = {}
    for size in window_sizes:
        window = (
            Window.partitionBy(STATION_ID).orderBy("utc_day").rowsBetween(1 - size, 0)
        )
        rolling_cols[f"days_{size}"] = F.count("avg_temperature_c").over(window)
        rolling_cols[f"mean_{size}_c"] = F.avg("avg_temperature_c").over(window)
    calendar_df = fill_calendar(day_means(readings))
    return calendar_df.select(STATION_ID, "utc_day", "avg_temperature_c").withColumns(
        rolling_cols
    )


def compute_monthly_anomalies(readings: DataFrame) -> DataFrame:
    """Compute each station's monthly anomaly from its climate normal, and year-over-year change."""
    mean = F.col("avg_temperature_c")
    monthly_df = readings.groupBy(STATION_ID, month_start()).agg(
        F.avg("temperature_c").alias("avg_temperature_c")
    )
    month_window = Window.partitionBy(STATION_ID, "month_of_year")
    prev_year_window = month_window.orderBy(F.year("month")).rangeBetween(-1, -1)
    normal = F.avg(mean).over(month_window)
    return monthly_df.withColumn("month_of_year", F.month("month")).select(
        STATION_ID,
        "month",
        mean,
        F.count("*").over(month_window).alias("years"),
        normal.alias("normal_c"),
        (mean - normal).alias("anomaly_c"),
        (mean - F.first(mean).over(prev_year_window)).alias("year_change_c"),
    )


def find_outlier_spells(readings: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive outlier days per station: cold spells, heat waves, wind storms."""
    temperature_col = "avg_temperature_c"
    wind_col = "avg_wind_speed_kmh"
    extremes = F.array(
        _extreme_struct(
            F.when(below(temperature_col, COLD_LIMIT_C), "cold"), temperature_col, -1
        ),
        _extreme_struct(
            F.when(is_above(temperature_col, HEAT_LIMIT_C), "heat"), temperature_col, 1
        ),
        _extreme_struct(
            F.when(is_above(wind_col, WIND_LIMIT_KMH), "wind"), wind_col, 1
        ),
    )
    return (
        day_means(readings)
        .select(STATION_ID, "utc_day", F.inline(extremes))
        .filter(F.col("kind").isNotNull())
        .withColumn("streak", streak_id([STATION_ID, "kind"]))
        .groupBy(STATION_ID, "kind", "sign", "streak")
        .agg(
            F.min("utc_day").alias("first_day"),
            F.max("utc_day").alias("last_day"),
            F.count("*").alias("days"),
            (F.max(F.col("value") * F.col("sign")) * F.col("sign")).alias("peak_value"),
        )
        .filter(F.col("days") >= min_days)
        .drop("sign", "streak")
    )


def find_extreme_days(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each station's hottest, coldest and windiest days, breaking ties by earliest date.

    Means are rounded to nine decimals so that floating-point summation order cannot affect ties.
    """
    extremes = F.array(
        _extreme_struct("hottest", "avg_temperature_c", 1),
        _extreme_struct("coldest", "avg_temperature_c", -1),
        _extreme_struct("windiest", "avg_wind_speed_kmh", 1),
    )
    rank_window = Window.partitionBy(STATION_ID, "kind").orderBy(
        F.desc("extremity"), "utc_day"
    )
    return (
        day_means(readings)
        .select(STATION_ID, "utc_day", "readings", F.inline(extremes))
        .withColumn("mean_value", F.round("value", 9))
        .withColumn("extremity", F.col("mean_value") * F.col("sign"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(STATION_ID, "kind", "place", "utc_day", "mean_value", "readings")
    )


def compute_degree_days(readings: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    excess = F.col("avg_temperature_c") - base_c
    ytd_window = Window.partitionBy(STATION_ID, "year").orderBy("month")
    return (
        day_means(readings)
        .groupBy(STATION_ID, month_start("utc_day"))
        .agg(
            F.count("*").alias("days"),
            F.sum(F.when(excess < 0, -excess).otherwise(0.0)).alias("heating"),
            F.sum(F.when(excess > 0, excess).otherwise(0.0)).alias("cooling"),
        )
        .withColumn("year", F.year("month"))
        .withColumns(
            {f"{n}_to_date": F.sum(n).over(ytd_window) for n in ("heating", "cooling")}
        )
        .drop("year")
    )


def count_precip_types(readings: DataFrame) -> DataFrame:
    """Count wet days and readings of each precipitation type per station and month."""
    label = F.col("label")
    conditions = {f"n_{name}": label == name for name in PRECIP_TYPES}
    conditions.update(n_other=~label.isin(*PRECIP_TYPES), n_missing=label.isNull())
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bit = F.expr("shiftleft(1L, day(date(observed_at)))")
    wet_day_mask = F.bit_or(
        F.when(label.isin(*WET_PRECIP_TYPES), F.col("days")).otherwise(0)
    )
    return (
        readings.groupBy(STATION_ID, month_start(), "precip_type")
        .agg(F.count("*").alias("readings"), F.bit_or(day_bit).alias("days"))
        .withColumn("label", normalise_label("precip_type"))
        .groupBy(STATION_ID, "month")
        .agg(
            *(
                F.sum(F.when(condition, F.col("readings")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.bit_count(wet_day_mask).cast("bigint").alias("wet_days"),
        )
    )


def compute_diurnal_cycle(readings: DataFrame) -> DataFrame:
    """Average the departure from the daily mean by UTC hour, over days with 2 or more readings."""
    departure_cols = {
        "temperature_c": "temperature_departure_c",
        "wind_speed_kmh": "wind_departure_kmh",
    }
    hourly_df = readings.groupBy(
        STATION_ID, utc_day(), F.hour("observed_at").alias("utc_hour")
    ).agg(
        F.count("*").alias("readings"),
        *(F.sum(name).alias(name) for name in departure_cols),
    )
    day_window = Window.partitionBy(STATION_ID, "utc_day")
    day_readings = F.sum("readings").over(day_window)
    summed_departures = {
        name: F.col(name)
        - F.col("readings") * (F.sum(name).over(day_window) / day_readings)
        for name in departure_cols
    }
    return (
        hourly_df.withColumns({"day_readings": day_readings, **summed_departures})
        .filter(F.col("day_readings") >= 2)
        .groupBy(STATION_ID, "utc_hour")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                (F.sum(name) / F.sum("readings")).alias(alias)
                for name, alias in departure_cols.items()
            ),
        )
    )


def compute_climate_indices(readings: DataFrame) -> DataFrame:
    """Compute standard extreme-day counts and the longest dry spell per station and year.

    A day is dry if every precipitation type reported on it is 'none'.
    """
    daily_min = F.col("lowest")
    daily_max = F.col("highest")
    daily_df = readings.groupBy(STATION_ID, utc_day()).agg(
        F.min("temperature_c").alias("lowest"),
        F.max("temperature_c").alias("highest"),
        F.bool_and(normalise_label("precip_type") == "none").alias("is_dry"),
    )
    streak_keys = [STATION_ID, "year", "is_dry"]
    return (
        daily_df.withColumn("year", F.year("utc_day"))
        .withColumn("streak", streak_id(streak_keys))
        .withColumn(
            "spell",
            F.count_if("is_dry").over(Window.partitionBy(*streak_keys, "streak")),
        )
        .groupBy(STATION_ID, "year")
        .agg(
            F.count("*").alias("days"),
            F.count_if(daily_min < 0).alias("frost_days"),
            F.count_if(daily_max < 0).alias("ice_days"),
            F.count_if(daily_max > 25).alias("summer_days"),
            F.count_if(daily_min > 20).alias("tropical_nights"),
            F.avg(daily_max - daily_min).alias("avg_daily_range_c"),
            F.max("spell").alias("longest_dry_spell"),
        )
    )
