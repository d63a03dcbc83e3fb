"""The eight quality gates that the weather tables must pass before they are published."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import any_missing, any_of, below, outside
from skyledger.operators.weather_tables import Tables
from skyledger.schema import DAILY_TABLE, MONTHLY_TABLE, STATION_ID

# Valid ranges for each measure (bounds are inclusive).
TEMPERATURE_RANGE = (-50.0, 50.0)
HUMIDITY_RANGE = (0.0, 1.0)
MIN_WIND_KMH = 0.0

has_missing_daily_mean = partial(
    any_missing, "avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh"
)
has_missing_monthly_mean = partial(
    any_missing, "avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity"
)
is_temperature_out_of_range = partial(outside, "avg_temperature_c", *TEMPERATURE_RANGE)
is_apparent_temperature_out_of_range = partial(
    outside, "avg_apparent_temperature_c", *TEMPERATURE_RANGE
)
is_humidity_out_of_range = partial(outside, "avg_humidity", *HUMIDITY_RANGE)
is_wind_negative = partial(below, "avg_wind_speed_kmh", MIN_WIND_KMH)


@dataclass(frozen=True)
class QualityGate:
    """A row-level check on `table`. If several gates fail, the lowest `number` is reported."""

    number: int
    table: str
    violated: Callable[[], Column]
    message: str


DAILY_NULLS = QualityGate(
    1, DAILY_TABLE, has_missing_daily_mean, "Missing values in daily data!"
)
DAILY_TEMPERATURE = QualityGate(
    2, DAILY_TABLE, is_temperature_out_of_range, "Temperature out of range!"
)
DAILY_HUMIDITY = QualityGate(
    3, DAILY_TABLE, is_humidity_out_of_range, "Humidity out of range!"
)
DAILY_WIND = QualityGate(4, DAILY_TABLE, is_wind_negative, "Negative wind speed!")
MONTHLY_NULLS = QualityGate(
    5, MONTHLY_TABLE, has_missing_monthly_mean, "Missing values in monthly data!"
)
MONTHLY_TEMPERATURE = QualityGate(
    6, MONTHLY_TABLE, is_temperature_out_of_range, "Temperature out of range!"
)
MONTHLY_APPARENT = QualityGate(
    7,
    MONTHLY_TABLE,
    is_apparent_temperature_out_of_range,
    "Monthly apparent temperature out of range!",
)
MONTHLY_HUMIDITY = QualityGate(
    8, MONTHLY_TABLE, is_humidity_out_of_range, "Humidity out of range!"
)

QUALITY_GATES = (
    DAILY_NULLS,
    DAILY_TEMPERATURE,
    DAILY_HUMIDITY,
    DAILY_WIND,
    MONTHLY_NULLS,
    MONTHLY_TEMPERATURE,
    MONTHLY_APPARENT,
    MONTHLY_HUMIDITY,
)


class QualityGateError(ValueError):
    """Raised when a table fails a quality gate, with the message of the first failed gate."""


def _flag_violations(
    tables: Tables, gates: Sequence[QualityGate], keys: Sequence[str]
) -> DataFrame:
    """Union the checked tables, selecting the keys, table name and one violation flag per gate."""

    def flag_table(table_name: str) -> DataFrame:
        flags = [
            (gate.violated() if gate.table == table_name else F.lit(False)).alias(
                f"gate_{gate.number}"
            )
            for gate in gates
        ]
        return tables[table_name].select(
            *keys, F.lit(table_name).alias("table_name"), *flags
        )

    return reduce(
        DataFrame.union, map(flag_table, dict.fromkeys(gate.table for gate in gates))
    )


def build_gate_report(
    tables: Tables,
    gates: Sequence[QualityGate] = QUALITY_GATES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the violation count for each key and gate, scanning each table once."""
    gate_results = [
        F.struct(
            F.lit(gate.number).alias("gate_no"),
            F.lit(gate.table).alias("table_name"),
            F.lit(gate.message).alias("message"),
            F.count_if(F.col("table_name") == gate.table).alias("rows_checked"),
            F.count_if(f"gate_{gate.number}").alias("violations"),
        )
        for gate in gates
    ]
    return (
        _flag_violations(tables, gates, keys)
        .groupBy(*keys)
        .agg(F.array(*gate_results).alias("outcomes"))
        .select(*keys, F.inline("outcomes"))
        .withColumn("passed", F.col("violations") == 0)
    )


def get_first_failure(report_df: DataFrame) -> str | None:
    """Return the message of the first failed gate in a `build_gate_report` result, or None."""
    failure = report_df.filter(~F.col("passed")).orderBy("gate_no").first()
    return None if failure is None else failure.message


def evaluate_station_gates(tables: Tables) -> DataFrame:
    """Return each station's failed gates and first failure message, given per-station tables."""
    is_daily = F.col("table_name") == DAILY_TABLE
    has_violation = any_of(F.col(f"gate_{gate.number}") for gate in QUALITY_GATES)
    gate_failed = {gate: F.bool_or(f"gate_{gate.number}") for gate in QUALITY_GATES}
    failed_numbers = [
        F.when(gate_failed[gate], str(gate.number)) for gate in QUALITY_GATES
    ]
    failure_messages = [
        F.when(gate_failed[gate], gate.message) for gate in QUALITY_GATES
    ]
    return (
        _flag_violations(tables, QUALITY_GATES, [STATION_ID])
        .groupBy(STATION_ID)
        .agg(
            F.count_if(is_daily).alias("daily_rows"),
            F.count_if(~is_daily).alias("monthly_rows"),
            F.count_if(is_daily & has_violation).alias("bad_daily_rows"),
            F.count_if(~is_daily & has_violation).alias("bad_monthly_rows"),
            F.concat_ws(",", *failed_numbers).alias("failed_gates"),
            F.coalesce(*failure_messages).alias("message"),
        )
        .withColumn("passed", F.col("message").isNull())
    )
