"""Weather tables, quality gates and outlier reports, computed per station."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import gates, weather_tables
from skyledger.operators.joins import join_null_safe
from skyledger.operators.outliers import OUTLIER_RULES, build_outlier_report
from skyledger.plans.station_publish import StationPublisher
from skyledger.queries.inputs import FIRST_RUN_CUTOFF, readings, received_before
from skyledger.schema import STATION_KEY, DAILY_TABLE, MONTHLY_TABLE, STATION_ID
from skyledger.sources import tables
from skyledger.workspace import materialise, new_scratch_folder


def _build_preaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_tables.preaggregate_by_day(readings(spark, data_dir), STATION_KEY)


def _build_candidate_tables(
    spark: SparkSession, data_dir: str
) -> weather_tables.Tables:
    return weather_tables.build_tables_without_ids(
        materialise(_build_preaggregate(spark, data_dir)), STATION_KEY
    )


def station_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-station daily table."""
    return weather_tables.build_daily_table(readings(spark, data_dir), STATION_KEY)


def station_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-station monthly table."""
    return weather_tables.monthly_table(readings(spark, data_dir), STATION_KEY)


def station_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality gates each station fails, with the first failure's message."""
    return gates.evaluate_station_gates(_build_candidate_tables(spark, data_dir))


def station_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers in the daily and monthly means of stations that pass every quality gate."""
    preaggregate = weather_tables.materialise_preaggregate(
        _build_preaggregate(spark, data_dir), STATION_KEY
    )
    station_tables = weather_tables.materialise_tables(
        weather_tables.build_tables_with_ids(preaggregate, STATION_KEY)
    )
    passed_stations = gates.evaluate_station_gates(station_tables).filter("passed")
    return join_null_safe(
        build_outlier_report(station_tables, keys=STATION_KEY),
        passed_stations,
        STATION_KEY,
        "left_semi",
    )


def station_gated_publish(
    spark: SparkSession, data_dir: str, first_run_cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Publish per station in two runs: rows received before `first_run_cutoff`, then all rows.

    Returns the published monthly table, with the run that wrote each row and the number of
    published daily rows for its station.
    """
    observations = tables.observations(spark, data_dir)
    publisher = StationPublisher(spark, new_scratch_folder(spark, "published"))
    publisher.publish_observations(
        observations.filter(received_before(first_run_cutoff)), run_no=1
    )
    publisher.publish_observations(observations, run_no=2)
    daily, monthly = (
        publisher.published[name].read() for name in (DAILY_TABLE, MONTHLY_TABLE)
    )
    daily_counts = daily.groupBy(STATION_ID).agg(F.count("*").alias("daily_rows"))
    monthly_with_counts = monthly.join(daily_counts, STATION_ID, "left").fillna(
        0, ["daily_rows"]
    )
    return monthly_with_counts.drop("station_bucket")


def _run_gates(
    spark: SparkSession, data_dir: str, *quality_gates: gates.QualityGate
) -> DataFrame:
    return gates.build_gate_report(
        _build_candidate_tables(spark, data_dir), quality_gates, STATION_KEY
    )


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows checked and the violations per station and quality gate."""
    return _run_gates(spark, data_dir, *gates.QUALITY_GATES)


def check_daily_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's daily rows with a null mean."""
    return _run_gates(spark, data_dir, gates.DAILY_NULLS)


def check_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's daily rows with an out-of-range mean temperature."""
    return _run_gates(spark, data_dir, gates.DAILY_TEMPERATURE)


def check_daily_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's daily rows with an out-of-range mean humidity."""
    return _run_gates(spark, data_dir, gates.DAILY_HUMIDITY)


def check_daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's daily rows with a negative mean wind speed."""
    return _run_gates(spark, data_dir, gates.DAILY_WIND)


def check_monthly_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's monthly rows in which a required mean is null."""
    return _run_gates(spark, data_dir, gates.MONTHLY_NULLS)


def check_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's monthly rows with an out-of-range mean temperature."""
    return _run_gates(spark, data_dir, gates.MONTHLY_TEMPERATURE)


def check_monthly_apparent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's monthly rows with an out-of-range mean apparent temperature."""
    return _run_gates(spark, data_dir, gates.MONTHLY_APPARENT)


def check_monthly_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's monthly rows with an out-of-range mean humidity."""
    return _run_gates(spark, data_dir, gates.MONTHLY_HUMIDITY)


def _find_outliers(spark: SparkSession, data_dir: str, rule_name: str) -> DataFrame:
    """Apply one outlier rule to all stations, including those that fail a quality gate."""
    table_name = OUTLIER_RULES[rule_name].table
    build_table = (
        station_daily_table if table_name == DAILY_TABLE else station_monthly_table
    )
    return build_outlier_report(
        {table_name: build_table(spark, data_dir)}, [rule_name], STATION_KEY
    )


def outliers_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rows with an unusually low or high mean temperature."""
    return _find_outliers(spark, data_dir, "daily_temperature")


def outliers_daily_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rows whose mean humidity is not between 0 and 1."""
    return _find_outliers(spark, data_dir, "daily_humidity")


def outliers_daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rows with an unusually high mean wind speed."""
    return _find_outliers(spark, data_dir, "daily_wind")


def outliers_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-months with an unusually low or high mean temperature."""
    return _find_outliers(spark, data_dir, "monthly_temperature")


def outliers_monthly_apparent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-months with an unusually low or high mean apparent temperature."""
    return _find_outliers(spark, data_dir, "monthly_apparent")


def outliers_monthly_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-months whose mean humidity is not between 0 and 1."""
    return _find_outliers(spark, data_dir, "monthly_humidity")
