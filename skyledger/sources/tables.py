"""The five input tables, each read from `<data_dir>/<name>.parquet` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import filesystem
from skyledger.schema import VALUE_FIELDS
from skyledger.session import configure_shuffle_partitions, configure_split_size

_ROW_GROUP_BYTES = 128 << 20
_SOURCE_FIELDS = f"formatted_date string, {VALUE_FIELDS}"
_LANDING_FIELDS = "station_id bigint, landed_at timestamp_ntz, file_name string"

SCHEMAS = {
    "observations": (
        f"row_id bigint, station_id bigint, received_at timestamp_ntz, {_SOURCE_FIELDS}"
    ),
    "stations": (
        "station_id bigint, station_name string, region_code string, "
        "latitude double, longitude double, elevation_m double"
    ),
    "corrections": (
        "correction_id bigint, station_id bigint, issued_at timestamp_ntz, "
        f"change_kind string, {_SOURCE_FIELDS}"
    ),
    "landed_archives": f"archive_id bigint, {_LANDING_FIELDS}, file_bytes binary",
    "csv_files": f"file_id bigint, {_LANDING_FIELDS}, csv_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, sizing input splits and shuffle partitions to fit a task at any table size."""
    path = f"{data_dir}/{name}.parquet"
    configure_split_size(spark)
    configure_shuffle_partitions(spark, filesystem.get_glob_size(spark, path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_file_table(
    spark: SparkSession, data_dir: str, name: str, content_column: str
) -> DataFrame:
    """Read a table that holds one file per row and add a `file_size` column.

    Parsing a row group of files costs far more than reading it, so a table that is too small to
    give every core a row group is first repartitioned by ID.
    """
    df = read_table(spark, data_dir, name).withColumn(
        "file_size", F.octet_length(content_column)
    )
    cores = spark.sparkContext.defaultParallelism
    _, size_bytes = filesystem.get_disk_usage(spark, f"{data_dir}/{name}.parquet")
    return (
        df.repartition(cores, df.columns[0])
        if size_bytes < cores * _ROW_GROUP_BYTES
        else df
    )


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw live feed: one row per reading received, before any cleaning."""
    return read_table(spark, data_dir, "observations")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station registry."""
    return read_table(spark, data_dir, "stations")


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual upserts and deletes of readings."""
    return read_table(spark, data_dir, "corrections")


def landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read downloaded files, one per row. Most are ZIP archives of a station's log."""
    return _read_file_table(spark, data_dir, "landed_archives", "file_bytes")


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded CSV logs, one per row."""
    return _read_file_table(spark, data_dir, "csv_files", "csv_text")
