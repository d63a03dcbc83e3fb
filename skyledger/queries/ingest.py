"""Queries that ingest and audit the archives and CSV logs sent by stations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import landings, reconciling
from skyledger.plans import ingest, merging, quality_control
from skyledger.queries.inputs import stage_archive_folder, readings, stage_upload_folder
from skyledger.schema import SOURCE_COLUMNS, STATION_ID
from skyledger.sources import tables
from skyledger.sources.archives import parse_archives
from skyledger.sources.csv_logs import (
    REJECT_COLUMNS,
    is_accepted,
    is_rejected,
    parse_logs,
)
from skyledger.workspace import new_scratch_folder, scratch_scope

_RECORD_COLUMNS = ("record_no", STATION_ID, *SOURCE_COLUMNS)


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed archives table and return the accepted records, without writing output."""
    parsed = parse_archives(tables.landed_archives(spark, data_dir))
    return parsed.filter(is_accepted()).select("archive_id", *_RECORD_COLUMNS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV logs table and return the accepted records, without writing output."""
    parsed = parse_logs(tables.csv_files(spark, data_dir))
    return parsed.filter(is_accepted()).select("file_id", *_RECORD_COLUMNS)


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage on the download folder and return the accepted records."""
    output_path = new_scratch_folder(spark, "extracted")
    with scratch_scope(spark):
        extracted = ingest.extract_archives(
            spark, stage_archive_folder(spark, data_dir), output_path
        )
    return extracted.records().select("archive_id", *_RECORD_COLUMNS)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the folder of uploaded CSV logs and return the typed table."""
    output_path = new_scratch_folder(spark, "ingested")
    with scratch_scope(spark):
        ingested = ingest.ingest_csv(
            spark, stage_upload_folder(spark, data_dir), output_path
        )
    return ingested.records().select("file_id", *_RECORD_COLUMNS)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable CSV files and records, with their location and rejection reason."""
    parsed = parse_logs(tables.csv_files(spark, data_dir))
    rejects = parsed.filter(is_rejected()).select(
        "file_id", "record_no", *REJECT_COLUMNS
    )
    quarantine_path = new_scratch_folder(spark, "quarantine")
    rejects.write.parquet(quarantine_path)
    return spark.read.schema(rejects.schema).parquet(quarantine_path)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file can be ingested, why not, and whether it is a duplicate."""
    return landings.audit_archives(tables.landed_archives(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headers in uploaded files, when each first appeared, and which are unknown."""
    return landings.detect_header_drift(tables.csv_files(spark, data_dir))


def _load_merged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = archive_scan(spark, data_dir), csv_scan(spark, data_dir)
    return merging.merge_sources(tables.observations(spark, data_dir), *logs)


def merge_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged feed, archive and upload history, deduplicated by station and timestamp."""
    history = merging.write_history(
        spark,
        _load_merged_sources(spark, data_dir),
        new_scratch_folder(spark, "history"),
    )
    return history.read().drop("month")


def quality_controlled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and flag the merged history.

    Returns the flag counts and the means of good readings per station and month.
    """
    merged = _load_merged_sources(spark, data_dir)
    corrections = tables.corrections(spark, data_dir)
    output_path = new_scratch_folder(spark, "controlled")
    return quality_control.publish_quality_controlled_history(
        spark, merged, corrections, output_path
    )


def reconcile_logs_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landed log with the feed, reporting new readings and temperature differences."""
    logs = archive_scan(spark, data_dir), csv_scan(spark, data_dir)
    return reconciling.reconcile_logs(readings(spark, data_dir), *logs)
