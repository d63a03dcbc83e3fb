"""Builders for the daily and monthly weather tables.

The daily table does not have one row per day. It contains the complete readings taken at exactly
midnight UTC, each joined with that day's means and the wind class of its mean wind speed. The
monthly table has one row per month. If `keys` is given, each key is a separate series with its own
id sequence.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import is_midnight, month_start, utc_day
from skyledger.functions.wind import wind_strength
from skyledger.operators import rollups
from skyledger.operators.cleaning import is_complete
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ordering import materialise_sorted, with_row_numbers
from skyledger.schema import STATION_KEY, DAILY_TABLE, MONTHLY_TABLE, STATION_ID
from skyledger.workspace import run_concurrently, materialise

Tables = Mapping[str, DataFrame]


def preaggregate_by_day(
    readings_df: DataFrame,
    keys: Sequence[str] = (),
    order_col: str = "row_id",
    complete_condition: Column | None = None,
) -> DataFrame:
    """Pre-aggregate clean readings in one pass. Both tables can be derived from the result.

    The result is `rollups.aggregate_totals` by day, except that each reading selected for the
    daily table forms its own group: its sums equal its values, and `source_order` holds its
    `order_col` value.
    """
    is_daily_row = is_midnight() & (
        is_complete() if complete_condition is None else complete_condition
    )
    source_order = F.when(is_daily_row, F.col(order_col)).alias("source_order")
    day_col = "utc_day" if "utc_day" in readings_df.columns else utc_day()
    return rollups.aggregate_totals(readings_df, [*keys, day_col, source_order])


def materialise_preaggregate(
    preagg_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Materialise the pre-aggregate in daily id order so that it is computed only once."""
    return materialise_sorted(preagg_df, keys, ["source_order", "utc_day"])


def _daily_columns() -> list[Column | str]:
    """Return the daily table's columns, selected from pre-aggregate rows with their daily means."""
    return [
        F.expr("CAST(utc_day AS TIMESTAMP_NTZ) AS formatted_date"),
        "precip_type",
        *(F.expr(f"sum_{name} AS {name}") for name in rollups.SUMMED_MEASURES),
        wind_strength("avg_wind_speed_kmh"),
        *rollups.DAILY_MEAN_COLUMNS,
    ]


def _build_daily_rows(
    preagg_df: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    day_keys = [*keys, "utc_day"]
    means_df = preagg_df.groupBy(*day_keys).agg(
        *rollups.means_from_totals(rollups.DAILY_MEASURES)
    )
    if not keys:
        # Safe to broadcast: one narrow row per day, under four million rows for all valid years.
        means_df = F.broadcast(means_df)
    daily_df = join_null_safe(
        preagg_df.filter("source_order IS NOT NULL"), means_df, day_keys
    )
    return daily_df.select(*keys, *passthrough_cols, *_daily_columns())


def _build_monthly_rows(preagg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    monthly_totals_df = rollups.roll_up_totals(
        preagg_df, [*keys, month_start("utc_day")]
    )
    monthly_df = rollups.summarise(monthly_totals_df, [*keys, "month"])
    return monthly_df.select(*keys, "month", *rollups.MONTHLY_VALUE_COLUMNS)


def with_monthly_ids(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add 1-based ids in month order. Each window partition has only twelve rows per year."""
    value_cols = [name for name in df.columns if name not in keys]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    return df.select(*keys, row_number.cast("bigint").alias("id"), *value_cols)


def build_tables_without_ids(preagg_df: DataFrame, keys: Sequence[str] = ()) -> Tables:
    """Build both tables, keyed by name, without ids. The quality gates do not need them."""
    return {
        DAILY_TABLE: _build_daily_rows(preagg_df, keys),
        MONTHLY_TABLE: _build_monthly_rows(preagg_df, keys),
    }


def build_tables_with_ids(
    sorted_preagg_df: DataFrame, keys: Sequence[str] = ()
) -> Tables:
    """Build both tables, keyed by name, from the output of `materialise_preaggregate`."""
    return {
        DAILY_TABLE: with_row_numbers(
            _build_daily_rows(sorted_preagg_df, keys, ["place"]), "id", keys
        ),
        MONTHLY_TABLE: with_monthly_ids(
            _build_monthly_rows(sorted_preagg_df, keys), keys
        ),
    }


def materialise_station_tables(preagg_df: DataFrame) -> Tables:
    """Materialise both per-station tables from one shuffle of the `preaggregate_by_day` output.

    Each station's entire pre-aggregate, a few rows per day, is processed in a single task.
    """
    day_window = Window.partitionBy(STATION_ID, "utc_day")
    means = {
        f"avg_{name}": F.try_divide(
            F.sum(f"sum_{name}").over(day_window), F.sum(f"n_{name}").over(day_window)
        )
        for name in rollups.DAILY_MEASURES
    }
    station_window = Window.partitionBy(STATION_ID).orderBy("source_order", "utc_day")
    daily_id = F.count("source_order").over(
        station_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    materialised_df = materialise(
        preagg_df.repartition(STATION_ID).withColumns(means).withColumn("id", daily_id)
    )
    daily_df = materialised_df.dropna(subset=[STATION_ID, "source_order"]).select(
        STATION_ID, "id", *_daily_columns()
    )
    monthly_df = with_monthly_ids(
        _build_monthly_rows(materialised_df, STATION_KEY), STATION_KEY
    )
    return {DAILY_TABLE: daily_df, MONTHLY_TABLE: materialise(monthly_df)}


def materialise_tables(tables: Tables) -> Tables:
    """Materialise both tables concurrently, for jobs that read them more than once."""
    writes = (partial(materialise, df) for df in tables.values())
    return dict(
        zip(tables, run_concurrently(tables[DAILY_TABLE].sparkSession, *writes))
    )


def build_tables(
    readings_df: DataFrame,
    keys: Sequence[str] = (),
    order_col: str = "row_id",
    complete_condition: Column | None = None,
) -> Tables:
    """Build both tables, keyed by name, in a single pass over the clean readings."""
    return build_tables_with_ids(
        materialise_preaggregate(
            preaggregate_by_day(readings_df, keys, order_col, complete_condition), keys
        ),
        keys,
    )


def build_daily_table(readings_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return build_tables(readings_df, keys)[DAILY_TABLE]


def monthly_table(readings_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return with_monthly_ids(
        rollups.summarise_months(readings_df, keys).drop("readings"), keys
    )


def period_start(table_name: str) -> Column:
    """Return the start date of the day or month that a row of the given table covers."""
    period_col = "formatted_date" if table_name == DAILY_TABLE else "month"
    return F.col(period_col).cast("date").alias("period_start")


def union_tables(tables: Tables) -> DataFrame:
    """Union the daily and monthly tables, filling missing columns with null."""
    daily_df, monthly_df = (
        tables[name].select("*", F.lit(name).alias("table_name"), period_start(name))
        for name in (DAILY_TABLE, MONTHLY_TABLE)
    )
    return daily_df.unionByName(monthly_df, allowMissingColumns=True).select(
        "table_name",
        "id",
        "period_start",
        "temperature_c",
        "wind_strength",
        "avg_wind_speed_kmh",
        *rollups.MONTHLY_VALUE_COLUMNS,
    )
