"""Manual corrections, which upsert or delete all readings for a station and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cleaning import has_core_measures, parse_rows
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ordering import materialise_sorted, with_row_numbers
from skyledger.schema import STATION_ID, VALUE_COLUMNS

READING_KEY = (STATION_ID, "observed_at")
CORRECTION_COLUMNS = (
    "correction_id",
    *READING_KEY,
    "issued_at",
    "change_kind",
    *VALUE_COLUMNS,
)


def _validate_corrections(corrections: DataFrame) -> DataFrame:
    change_kind = F.col("change_kind")
    defect = (
        F.when(F.col("observed_at").isNull(), "bad_time")
        .when(
            change_kind.isNull() | ~change_kind.isin("upsert", "delete"), "unknown_kind"
        )
        .when((change_kind == "upsert") & ~has_core_measures(), "missing_measure")
    )
    return parse_rows(corrections).withColumn("defect", defect)


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct valid corrections. Value columns are set to null for deletes."""
    values = {
        name: F.when(F.col("change_kind") == "upsert", F.col(name))
        for name in VALUE_COLUMNS
    }
    valid_corrections = _validate_corrections(corrections).filter(
        F.col("defect").isNull()
    )
    return valid_corrections.withColumns(values).select(*CORRECTION_COLUMNS).distinct()


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct invalid corrections, with the rejection reason in `defect`."""
    invalid_corrections = _validate_corrections(corrections).filter(
        F.col("defect").isNotNull()
    )
    return invalid_corrections.drop("observed_at").distinct()


def get_latest_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Return the last issued correction for each station and timestamp, breaking ties by larger ID."""
    sort_key = F.struct("issued_at", "correction_id", "change_kind", *VALUE_COLUMNS)
    return (
        valid_corrections.groupBy(*READING_KEY)
        .agg(F.max(sort_key).alias("last"))
        .select(*READING_KEY, "last.*")
    )


def _with_origin(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    return df.select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("origin_id"),
        *READING_KEY,
        *VALUE_COLUMNS,
    )


def get_feed_readings(readings: DataFrame) -> DataFrame:
    """Return clean readings in the corrected-readings schema, marked as coming from the feed."""
    return _with_origin(readings, "observation", "row_id")


def get_upserted_readings(latest_corrections: DataFrame) -> DataFrame:
    """Return the readings produced by the upserts in `latest_corrections`."""
    upserts = latest_corrections.filter(F.col("change_kind") == "upsert")
    return _with_origin(upserts, "correction", "correction_id")


def apply_latest_corrections(
    readings: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Apply the latest upserts and deletes to clean readings."""
    unchanged = join_null_safe(
        readings, latest_corrections.select(*READING_KEY), READING_KEY, "left_anti"
    )
    return get_feed_readings(unchanged).unionByName(
        get_upserted_readings(latest_corrections)
    )


def build_version_history(valid_corrections: DataFrame) -> DataFrame:
    """Add a version number and validity interval to each reading's corrections (SCD Type 2)."""
    changes = valid_corrections.select(
        "correction_id", *READING_KEY, "issued_at", "change_kind", "temperature_c"
    )
    sorted_changes = materialise_sorted(
        changes, READING_KEY, ["issued_at", "correction_id"]
    )
    versions = with_row_numbers(sorted_changes, "version_no", READING_KEY)
    next_versions = versions.selectExpr(
        *READING_KEY, "version_no - 1 AS version_no", "issued_at AS valid_to"
    )
    return versions.join(next_versions, [*READING_KEY, "version_no"], "left").select(
        "correction_id",
        *READING_KEY,
        "version_no",
        "change_kind",
        "temperature_c",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
