"""Join the stream of corrections to the stream of readings that they amend."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import hours_interval, month_start, utc_day
from skyledger.operators.cleaning import filter_valid_timestamps
from skyledger.operators.corrections import READING_KEY, get_valid_corrections
from skyledger.plans.incremental import STATION_DAY_KEY
from skyledger.sinks.partitioned import PartitionedTable, Scope
from skyledger.streaming.job import StreamJob
from skyledger.workspace import run_concurrently, materialise

# A correction applies to rows received within this many days before and after it was issued.
DAYS_BEFORE, DAYS_AFTER = 30, 1

_JOIN_KEY_FIELDS = "station_id bigint, observed_at timestamp_ntz"
_CALENDAR_FIELDS = "utc_day date, month date"


def match_corrections(corrections_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Left join valid corrections to the raw rows they amend. Unmatched corrections appear once."""
    issued_at = F.col("correction.issued_at")
    in_time_range = F.col("row.received_at").between(
        issued_at - hours_interval(24 * DAYS_BEFORE),
        issued_at + hours_interval(24 * DAYS_AFTER),
    )
    key_conditions = [
        F.col(f"correction.{name}") == F.col(f"row.{name}") for name in READING_KEY
    ]
    return (
        corrections_df.alias("correction")
        .join(readings_df.alias("row"), [*key_conditions, in_time_range], "left")
        .select(
            "correction_id",
            "row_id",
            *(f"correction.{name}" for name in READING_KEY),
            "change_kind",
            F.col("row_id").isNotNull().alias("matched"),
            F.col("row.temperature_c").alias("old_temperature_c"),
            F.col("correction.temperature_c").alias("new_temperature_c"),
        )
    )


class CorrectionMatchStream(StreamJob):
    """Keeps matches up to date regardless of how far either stream lags behind the other.

    A correction with no reading is reported as unmatched immediately, and that row is retracted if
    the reading arrives later. A watermarked outer join could only emit it once the watermark had
    passed, and would drop late files.
    """

    inputs = ("observations", "corrections")

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.rows = PartitionedTable(
            spark,
            f"{folder}/rows",
            f"row_id bigint, {_JOIN_KEY_FIELDS}, received_at timestamp_ntz, temperature_c double, "
            f"{_CALENDAR_FIELDS}",
        )
        self.corrections = PartitionedTable(
            spark,
            f"{folder}/corrections",
            f"correction_id bigint, {_JOIN_KEY_FIELDS}, issued_at timestamp_ntz, "
            f"change_kind string, temperature_c double, {_CALENDAR_FIELDS}",
        )
        self.matches = PartitionedTable(
            spark,
            f"{folder}/matches",
            f"correction_id bigint, row_id bigint, {_JOIN_KEY_FIELDS}, change_kind string, "
            "matched boolean, old_temperature_c double, new_temperature_c double, "
            f"{_CALENDAR_FIELDS}",
            keys=STATION_DAY_KEY,
        )

    def stream(self) -> DataFrame:
        observations_df = self.watch("observations")
        corrections_df = self.watch("corrections")
        return observations_df.unionByName(corrections_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        columns_with_dates = ("*", utc_day(), month_start())
        valid_readings_df = filter_valid_timestamps(
            batch_df.filter(F.col("row_id").isNotNull())
        ).select(*columns_with_dates)
        valid_corrections_df = get_valid_corrections(
            batch_df.filter(F.col("row_id").isNull())
        ).select(*columns_with_dates)
        projected_dfs = valid_readings_df.select(
            self.rows.columns
        ), valid_corrections_df.select(self.corrections.columns)
        parsed_df = materialise(
            DataFrame.unionByName(*projected_dfs, allowMissingColumns=True)
        )
        affected_days = Scope.of(parsed_df, STATION_DAY_KEY, "month")
        readings_df = parsed_df.filter("row_id IS NOT NULL")
        corrections_df = parsed_df.filter("row_id IS NULL")
        run_concurrently(
            self.spark,
            partial(self.rows.append_new, readings_df, ["row_id"], affected_days),
            partial(
                self.corrections.append_new,
                corrections_df,
                ["correction_id"],
                affected_days,
            ),
        )
        matches_df = match_corrections(
            self.corrections.read_within(affected_days),
            self.rows.read_within(affected_days),
        )
        self.matches.replace(matches_df.select(*columns_with_dates), affected_days)

    def result(self) -> DataFrame:
        return self.matches.read().drop("utc_day", "month")
