"""Publish each station independently, so that one faulty sensor does not block the network."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cleaning import deduplicate_by_day, filter_valid_rows
from skyledger.operators.gates import evaluate_station_gates
from skyledger.operators.joins import broadcast_if_small, join_null_safe
from skyledger.operators.weather_tables import (
    preaggregate_by_day,
    materialise_station_tables,
)
from skyledger.plans.incremental import open_station_table
from skyledger.schema import STATION_KEY, STATION_ID, TABLE_SCHEMAS
from skyledger.sinks.partitioned import PartitionedTable, Scope, station_bucket
from skyledger.workspace import run_concurrently, materialise, scratch_scope


class StationPublisher:
    """Manages per-station weather tables, station statuses and quarantined rows under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.published = {
            name: self._table(name, f"{schema}, run_no int")
            for name, schema in TABLE_SCHEMAS.items()
        }
        self.statuses = self._table("statuses", "status string, message string")

    def publish_observations(self, observations: DataFrame, run_no: int) -> None:
        with scratch_scope(self.spark):
            readings = deduplicate_by_day(filter_valid_rows(observations))
            self.publish(preaggregate_by_day(readings, STATION_KEY), run_no)

    def publish(self, preaggregate: DataFrame, run_no: int) -> None:
        """Build, validate and publish each station's tables from `preaggregate_by_day` output.

        A station that passes the quality gates has its rows replaced in both tables. One that
        fails keeps its existing rows, and its new rows are quarantined under this run with the
        first failed gate's message.
        """
        candidates = materialise_station_tables(preaggregate)

        bucket = station_bucket()
        status = F.when(F.col("passed"), "published").otherwise("held").alias("status")
        gate_results = materialise(
            evaluate_station_gates(candidates).select("*", status, bucket)
        )
        passed_scope = Scope.of_stored(
            gate_results.filter("passed"), STATION_KEY, "station_bucket"
        )
        failed_stations = broadcast_if_small(
            gate_results.filter("NOT passed").select(STATION_ID, "message")
        )

        def write_published(name: str) -> None:
            df = candidates[name].select("*", F.lit(run_no).alias("run_no"), bucket)
            self.published[name].replace(passed_scope.within(df), passed_scope)

        def write_quarantined(name: str) -> None:
            rejected_df = join_null_safe(candidates[name], failed_stations, STATION_KEY)
            rejected_df.write.parquet(
                f"{self._quarantine(name)}/run_no={run_no}", mode="overwrite"
            )

        def write_statuses() -> None:
            self.statuses.replace(
                gate_results,
                Scope.of_stored(gate_results, STATION_KEY, "station_bucket"),
            )

        tasks = (
            partial(write, name)
            for write in (write_published, write_quarantined)
            for name in candidates
        )
        run_concurrently(self.spark, write_statuses, *tasks)

    def quarantined(self, name: str) -> DataFrame:
        """Return a table's quarantined rows from all runs."""
        return self.spark.read.parquet(self._quarantine(name))

    def held_stations(self) -> DataFrame:
        """Return the stations that failed their latest validation, with the failure message."""
        return (
            self.statuses.read().filter("status = 'held'").select(STATION_ID, "message")
        )

    def _table(self, name: str, fields: str) -> PartitionedTable:
        path = f"{self.folder}/{name}"
        return open_station_table(
            self.spark, path, f"station_id bigint, {fields}", STATION_KEY
        )

    def _quarantine(self, name: str) -> str:
        return f"{self.folder}/quarantine/{name}"
