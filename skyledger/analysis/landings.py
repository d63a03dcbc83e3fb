"""Audits of the files that stations send."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import csv_text
from skyledger.functions.values import evaluate_once
from skyledger.operators.joins import join_null_safe
from skyledger.schema import OPTIONAL_HEADERS, REQUIRED_HEADERS, STATION_ID
from skyledger.sources.archives import parse_archives
from skyledger.sources.csv_logs import is_accepted
from skyledger.workspace import materialise


def audit_archives(files: DataFrame) -> DataFrame:
    """Report each landed archive's ingestion status, contents, and the archive it duplicates."""
    parsed_df = parse_archives(
        files.withColumn("digest", F.unhex(F.sha2("file_bytes", 256)))
    )
    file_cols = [
        "archive_id",
        STATION_ID,
        "digest",
        "archive_status",
        "members",
        "csv_bytes",
    ]
    file_stats_df = materialise(
        parsed_df.groupBy(*file_cols).agg(F.count_if(is_accepted()).alias("records"))
    )
    originals_df = file_stats_df.groupBy("digest").agg(
        F.min("archive_id").alias("original")
    )
    has_log = F.col("archive_status") == "ok"
    status = F.when(has_log & (F.col("records") == 0), "no_records")
    return join_null_safe(file_stats_df, originals_df, ["digest"]).select(
        "archive_id",
        STATION_ID,
        status.otherwise(F.col("archive_status")).alias("status"),
        "members",
        "csv_bytes",
        F.when(has_log, F.col("records")).alias("records"),
        F.nullif("original", "archive_id").alias("copy_of"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report file, station and position counts and first/last landing times per CSV header name."""
    headers_df = materialise(
        files.withColumn(
            "header", evaluate_once(F.expr(csv_text.extract_header("csv_text")))
        )
        .filter(F.col("header") != "")
        .groupBy("header", STATION_ID)
        .agg(
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    header_names_df = headers_df.withColumn(
        "names", F.expr(csv_text.split_fields("header"))
    ).select("*", F.posexplode("names").alias("position", "header_name"))
    name = F.col("header_name")
    is_first_occurrence = F.array_position("names", name) == F.col("position") + 1
    usage_df = header_names_df.groupBy(name).agg(
        F.sum(F.when(is_first_occurrence, F.col("files"))).alias("files"),
        F.count_distinct(STATION_ID).alias("stations"),
        F.count_distinct("position").alias("positions"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    kind = (
        F.when(name.isin(*REQUIRED_HEADERS), "required")
        .when(name.isin(*OPTIONAL_HEADERS), "optional")
        .otherwise("unknown")
    )
    total_files = headers_df.select(F.sum("files")).scalar()
    return usage_df.select(
        name,
        kind.alias("kind"),
        "files",
        "stations",
        (total_files - F.col("files")).alias("files_without"),
        "positions",
        "first_landed",
        "last_landed",
    )
