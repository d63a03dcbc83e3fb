"""Regional summaries. Readings are aggregated per station before the join with the station registry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import month_start
from skyledger.functions.wind import wind_class_label, classify_wind_speed
from skyledger.operators import rollups
from skyledger.operators.joins import join_broadcast_or_salted
from skyledger.schema import STATION_ID
from skyledger.workspace import materialise

COMPASS_SECTORS = 16


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's `region_code`, which is 'unknown' if it has none or is not registered."""
    regions = stations.select(STATION_ID, "region_code")
    salt_col = "observed_at" if "observed_at" in df.columns else STATION_ID
    return join_broadcast_or_salted(df, regions, [STATION_ID], salt_col, "left").fillna(
        "unknown", ["region_code"]
    )


def period_labels(month: Column) -> dict[str, Column]:
    """Return the month and year labels for a date, such as 2023-05 and 2023."""
    return {
        "month": month.cast("string").substr(1, 7),
        "year": month.cast("string").substr(1, 4),
    }


def compute_region_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute means and precipitation mode by region and month, with subtotals up to network level."""
    region = F.col("region_code")
    all_label = F.lit("all")
    grains = {
        name: (region, period) for name, period in period_labels(F.col("month")).items()
    }
    grains.update(region=(region, all_label), network=(all_label, all_label))
    group_cols = ["grain", "region_code", "period"]
    grouping_sets = [
        F.struct(
            *(
                expr.alias(name)
                for name, expr in zip(group_cols, (F.lit(grain), *key_exprs))
            )
        )
        for grain, key_exprs in grains.items()
    ]
    station_months = materialise(
        with_region(
            rollups.aggregate_totals(readings, [STATION_ID, month_start()]), stations
        )
    )
    expanded = (
        station_months.withColumn("group", F.explode(F.array(*grouping_sets)))
        .drop("region_code")
        .select("*", "group.*")
    )
    summaries = rollups.summarise(
        rollups.roll_up_totals(expanded, group_cols), group_cols
    )
    station_counts = expanded.groupBy(*group_cols).agg(
        F.count_distinct(STATION_ID).alias("stations")
    )
    return summaries.join(station_counts, group_cols).select(
        *group_cols,
        "stations",
        "readings",
        *rollups.DAILY_MEAN_COLUMNS,
        "mode_precip_type"
    )


def compute_wind_rose(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each region's readings by compass sector and wind class. Sector 0 is centred on north."""
    bearing = F.col("wind_bearing_deg")
    half_sector = F.floor(bearing / (180 / COMPASS_SECTORS)).cast("int")
    sector = (F.shiftright(half_sector + 1, 1) % COMPASS_SECTORS).alias("sector")
    counts_by_station = (
        readings.filter(bearing.between(0, 360))
        .groupBy(
            STATION_ID, sector, classify_wind_speed("wind_speed_kmh").alias("band")
        )
        .count()
    )
    counts_by_region = (
        with_region(counts_by_station, stations)
        .groupBy("region_code", "sector", "band")
        .agg(F.sum("count").alias("readings"))
    )
    share = F.col("readings") / F.sum("readings").over(
        Window.partitionBy("region_code")
    )
    return counts_by_region.select(
        "region_code",
        "sector",
        wind_class_label(F.col("band")),
        "readings",
        share.alias("share"),
    )
