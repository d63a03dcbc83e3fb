"""Inputs and default dates shared by several queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_literal
from skyledger.operators.cleaning import clean_readings
from skyledger.sources import tables
from skyledger.sources.folders import write_folder
from skyledger.workspace import new_scratch_folder

# Jobs with multiple runs process only the rows received before this cutoff in their first run.
FIRST_RUN_CUTOFF = datetime(2023, 5, 3)
# Train/test split: models train on observations before this timestamp and are tested on the rest.
TEST_SPLIT_START = datetime(2024, 1, 1)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned readings from the live feed."""
    return clean_readings(tables.observations(spark, data_dir))


def received_before(cutoff: datetime) -> Column:
    return F.col("received_at") < utc_literal(cutoff)


def stage_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the landed archives table as files in a scratch folder and return its path."""
    folder = new_scratch_folder(spark, "downloads")
    write_folder(
        tables.landed_archives(spark, data_dir),
        folder,
        "archive_id",
        F.col("file_bytes"),
    )
    return folder


def stage_upload_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded CSV logs table as files in a scratch folder and return its path."""
    folder = new_scratch_folder(spark, "uploads")
    write_folder(
        tables.csv_files(spark, data_dir), folder, "file_id", F.col("csv_text")
    )
    return folder
