"""The six advisory outlier reports on mean values. Outliers never fail a run or remove rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_above, outside
from skyledger.operators.gates import HUMIDITY_RANGE
from skyledger.operators.weather_tables import Tables, period_start
from skyledger.schema import DAILY_TABLE, MONTHLY_TABLE

# Values strictly beyond these thresholds are plausible but reported as outliers.
COLD_LIMIT_C = -30.0
HEAT_LIMIT_C = 45.0
WIND_LIMIT_KMH = 150.0


def unusual_temperature(measure: str) -> Column:
    return outside(measure, COLD_LIMIT_C, HEAT_LIMIT_C)


def unusual_humidity(measure: str) -> Column:
    return outside(measure, *HUMIDITY_RANGE)


def unusual_wind(measure: str) -> Column:
    return is_above(measure, WIND_LIMIT_KMH)


@dataclass(frozen=True)
class OutlierRule:
    """A rule that flags rows of `table` whose `mean` column matches the `unusual` predicate."""

    table: str
    mean: str
    unusual: Callable[[str], Column]


OUTLIER_RULES = {
    "daily_temperature": OutlierRule(
        DAILY_TABLE, "avg_temperature_c", unusual_temperature
    ),
    "daily_humidity": OutlierRule(DAILY_TABLE, "avg_humidity", unusual_humidity),
    "daily_wind": OutlierRule(DAILY_TABLE, "avg_wind_speed_kmh", unusual_wind),
    "monthly_temperature": OutlierRule(
        MONTHLY_TABLE, "avg_temperature_c", unusual_temperature
    ),
    "monthly_apparent": OutlierRule(
        MONTHLY_TABLE, "avg_apparent_temperature_c", unusual_temperature
    ),
    "monthly_humidity": OutlierRule(MONTHLY_TABLE, "avg_humidity", unusual_humidity),
}


def build_outlier_report(
    tables: Tables,
    rule_names: Sequence[str] = tuple(OUTLIER_RULES),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per selected rule and flagged table row, scanning each table once."""

    def evaluate_rules(table_name: str) -> DataFrame:
        rule_results = [
            F.struct(
                F.when(rule.unusual(rule.mean), name).alias("report"),
                F.col(rule.mean).alias("mean_value"),
            )
            for name in rule_names
            if (rule := OUTLIER_RULES[name]).table == table_name
        ]
        return tables[table_name].select(
            *keys, "id", period_start(table_name), F.inline(F.array(*rule_results))
        )

    table_names = dict.fromkeys(OUTLIER_RULES[name].table for name in rule_names)
    return (
        reduce(DataFrame.union, map(evaluate_rules, table_names))
        .filter(F.col("report").isNotNull())
        .select("report", *keys, "id", "period_start", "mean_value")
    )
