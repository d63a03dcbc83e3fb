"""Queries that incrementally update stored tables from new deliveries and corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import filter_valid_rows
from skyledger.operators.corrections import get_valid_corrections, build_version_history
from skyledger.operators.rollups import DAILY_MEAN_COLUMNS, MONTHLY_VALUE_COLUMNS
from skyledger.plans.correcting import BackfilledMonths, CorrectedReadings
from skyledger.plans.incremental import (
    IncrementalSummary,
    TrackedDailyMeans,
    TrackedMonthlyTable,
    upsert_outcome,
)
from skyledger.queries.inputs import FIRST_RUN_CUTOFF, received_before
from skyledger.schema import STATION_ID
from skyledger.sources.tables import corrections, observations
from skyledger.workspace import new_scratch_folder


def _merge_two_batches(
    summary: IncrementalSummary, df: DataFrame, cutoff: datetime
) -> DataFrame:
    summary.merge(filter_valid_rows(df.filter(received_before(cutoff))), delivery_no=1)
    summary.merge(filter_valid_rows(df.filter(~received_before(cutoff))), delivery_no=2)
    return summary.read().select("*", upsert_outcome(delivery_no=2))


def incremental_daily_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Store daily means as of `cutoff`, upsert later data, and report each row's outcome."""
    summary = TrackedDailyMeans(spark, new_scratch_folder(spark, "day-means"))
    merged_df = _merge_two_batches(summary, observations(spark, data_dir), cutoff)
    return merged_df.select(
        STATION_ID, "utc_day", "readings", *DAILY_MEAN_COLUMNS, "outcome"
    )


def incremental_monthly_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Store monthly summaries as of `cutoff`, upsert later data, and report each row's outcome."""
    summary = TrackedMonthlyTable(spark, new_scratch_folder(spark, "months"))
    merged_df = _merge_two_batches(summary, observations(spark, data_dir), cutoff)
    return merged_df.select(
        STATION_ID, "id", "month", *MONTHLY_VALUE_COLUMNS, "readings", "outcome"
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean readings, merge the corrections into them, and return the stored table."""
    store = CorrectedReadings(spark, new_scratch_folder(spark, "corrected"))
    store.load(observations(spark, data_dir))
    store.apply(corrections(spark, data_dir))
    return store.readings.read().drop("utc_day", "month")


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid correction with its validity interval."""
    return build_version_history(get_valid_corrections(corrections(spark, data_dir)))


def backfill_corrected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly summaries per station, then recompute only those affected by corrections."""
    months = BackfilledMonths(spark, f"{new_scratch_folder(spark, 'backfill')}/months")
    months.load(observations(spark, data_dir))
    months.backfill(observations(spark, data_dir), corrections(spark, data_dir))
    return months.table.read()
