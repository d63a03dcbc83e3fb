"""Jobs that apply manual corrections to the stored readings and monthly table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import month_start, utc_day
from skyledger.operators.cleaning import clean_readings, deduplicate, filter_valid_rows
from skyledger.operators.corrections import (
    READING_KEY,
    apply_latest_corrections,
    get_feed_readings,
    get_invalid_corrections,
    get_upserted_readings,
    get_valid_corrections,
    get_latest_corrections,
)
from skyledger.operators.rollups import summarise_months
from skyledger.schema import STATION_KEY, MONTHLY_FIELDS, VALUE_FIELDS
from skyledger.sinks.partitioned import PartitionedTable, Scope
from skyledger.sources.tables import SCHEMAS
from skyledger.workspace import run_concurrently, scratch_scope

_READING_KEY_FIELDS = "station_id bigint, observed_at timestamp_ntz"
_CALENDAR_FIELDS = "utc_day date, month date"
CORRECTION_LOG_SCHEMA = (
    f"correction_id bigint, {_READING_KEY_FIELDS}, issued_at timestamp_ntz, change_kind string, "
    f"{VALUE_FIELDS}, {_CALENDAR_FIELDS}"
)


class CorrectedReadings:
    """Clean readings stored under `base_path`, into which corrections are merged.

    Every valid correction is kept in a log (`ledger`), so the most recently issued one takes
    precedence regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.readings = PartitionedTable(
            spark,
            f"{base_path}/readings",
            f"origin string, origin_id bigint, {_READING_KEY_FIELDS}, {VALUE_FIELDS}, "
            f"{_CALENDAR_FIELDS}",
            keys=READING_KEY,
        )
        self.ledger = PartitionedTable(
            spark, f"{base_path}/ledger", CORRECTION_LOG_SCHEMA
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{base_path}/quarantine",
            f"{SCHEMAS['corrections']}, defect string",
            "defect",
        )

    def load(self, observations: DataFrame) -> None:
        """Write the initial clean readings that corrections will be merged into."""
        readings_df = get_feed_readings(clean_readings(observations))
        self.readings.create(readings_df.select("*", utc_day(), month_start()))

    def apply(self, corrections_df: DataFrame) -> None:
        """Merge a batch of corrections and quarantine the invalid ones."""
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                partial(self._merge, get_valid_corrections(corrections_df)),
                partial(self._set_aside, get_invalid_corrections(corrections_df)),
            )

    def _merge(self, valid_df: DataFrame) -> None:
        output_cols = ("*", utc_day(), month_start())
        batch_df = valid_df.select(*output_cols)
        affected_scope = Scope.of(batch_df, READING_KEY, "utc_day", "month")
        self.ledger.append_new(batch_df, ["correction_id"], affected_scope)
        latest_df = get_latest_corrections(self.ledger.read_within(affected_scope))
        self.readings.replace(
            get_upserted_readings(latest_df).select(*output_cols), affected_scope
        )

    def _set_aside(self, invalid_df: DataFrame) -> None:
        affected_scope = Scope.of(invalid_df, ["correction_id"], "defect")
        self.quarantine.append_new(invalid_df, ["correction_id"], affected_scope)


class BackfilledMonths:
    """The per-station monthly table at `path`. Only months with corrections are recomputed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = f"station_id bigint, {MONTHLY_FIELDS}, rebuilt boolean"
        self.table = PartitionedTable(spark, path, schema, keys=(*STATION_KEY, "month"))

    def load(self, observations: DataFrame) -> None:
        """Write the initial monthly aggregates, before any corrections are applied."""
        monthly_df = summarise_months(clean_readings(observations))
        self.table.create(monthly_df.withColumn("rebuilt", F.lit(False)))

    def backfill(self, observations: DataFrame, corrections_df: DataFrame) -> None:
        """Recompute each station-month affected by a correction.

        `corrections_df` must contain all corrections issued so far. Rows from unaffected months
        are filtered out before the deduplication shuffle.
        """
        valid_df = get_valid_corrections(corrections_df)
        with scratch_scope(self.spark):
            affected_scope = Scope.of(
                valid_df.select("*", month_start()), STATION_KEY, "month"
            )
            affected_df = affected_scope.within(
                filter_valid_rows(observations).select("*", month_start())
            )
            corrected_df = apply_latest_corrections(
                deduplicate(affected_df), get_latest_corrections(valid_df)
            )
            monthly_df = summarise_months(corrected_df).withColumn(
                "rebuilt", F.lit(True)
            )
            self.table.replace(monthly_df, affected_scope)
