"""Parse CSV station logs, each with its own header, into typed records."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import csv_text
from skyledger.functions.values import evaluate_once
from skyledger.schema import CSV_HEADERS, MEASURES, REQUIRED_HEADERS, SOURCE_COLUMNS
from skyledger.tasks import spread

# `other_columns` maps a file's unknown headers to their raw values. `is_complete` is true if the
# record has a value for every column in its file, including unknown ones.
RECORD_COLUMNS = (*SOURCE_COLUMNS, "other_columns", "is_complete")
REJECT_COLUMNS = ("reason", "header_name", "bad_value")

CHUNK_SIZE = 1 << 20
_TYPICAL_RECORD_SIZE = 100


def _reject_expr(
    reason: str, header_name: str | None = None, bad_value: str = "NULL"
) -> str:
    return f"array('{reason}', {repr(header_name) if header_name else 'NULL'}, {bad_value})"


def _parse_headers(chunks_df: DataFrame) -> DataFrame:
    """Split each file into records, and parse and validate its header once.

    `sources_at` holds the position of each source column, or -1 if the file lacks it.
    """
    missing_column_cases = " ".join(
        f"WHEN NOT array_contains(header, '{name}') THEN {_reject_expr('missing_column', name)}"
        for name in REQUIRED_HEADERS
    )
    known_headers = f"array{tuple(CSV_HEADERS.values())}"
    unknown_headers = f"array_except(header, {known_headers})"
    position_lambda = "name -> int(array_position(header, name)) - 1"
    return (
        chunks_df.withColumn(
            "records", evaluate_once(F.expr(csv_text.split_records("csv_text")))
        )
        .withColumn(
            "header", evaluate_once(F.expr(csv_text.split_fields("get(records, 0)")))
        )
        .selectExpr(
            "*",
            "size(header) AS width",
            "size(array_distinct(header)) AS names",
            f"transform({known_headers}, {position_lambda}) AS sources_at",
            f"{unknown_headers} AS other_names",
            f"transform({unknown_headers}, {position_lambda}) AS others_at",
            f"CASE WHEN header IS NULL THEN {_reject_expr('no_header')} {missing_column_cases} END AS file_defect",
        )
    )


def _explode_records(files_df: DataFrame) -> DataFrame:
    """Emit one row per file with `record_no` 0, plus one per record if its header is valid."""
    return (
        files_df.selectExpr(
            "*",
            "posexplode(if(file_defect IS NULL, records, array(''))) AS (position, record)",
        )
        .filter("position > 0 OR records_before = 0")
        .withColumn("record_no", F.expr("records_before + position"))
        .withColumn("fields", F.expr(csv_text.split_fields("record")))
    )


def _fields_at_sql(positions: str) -> str:
    """Build SQL that extracts the fields at `positions`.

    Uses `transform` because one expression per column generates code too large to JIT-compile.
    """
    return f"transform({positions}, place -> {csv_text.token_to_null('get(fields, place)')})"


def parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Like `parse_logs`, for file chunks with a repeated header and a `records_before` offset."""
    file_columns = [
        name for name in chunks_df.columns if name not in ("csv_text", "records_before")
    ]
    raw_exprs = {name: f"texts[{index}]" for index, name in enumerate(CSV_HEADERS)}
    non_numeric_cases = " ".join(
        f"WHEN NOT {csv_text.is_number(raw_exprs[name])} "
        f"THEN {_reject_expr('not_a_number', CSV_HEADERS[name], raw_exprs[name])}"
        for name in MEASURES
    )
    error_expr = f"""
        CASE WHEN record_no = 0 THEN file_defect
             WHEN size(fields) > width THEN {_reject_expr("too_many_fields")}
             {non_numeric_cases} END"""
    typed_exprs = {
        **raw_exprs,
        **{name: f"try_cast({raw_exprs[name]} AS DOUBLE)" for name in MEASURES},
    }
    other_fields = _fields_at_sql("others_at")
    return (
        _explode_records(_parse_headers(chunks_df))
        .withColumn("texts", evaluate_once(F.expr(_fields_at_sql("sources_at"))))
        .withColumn("defect", evaluate_once(F.expr(error_expr)))
        .selectExpr(
            *file_columns,
            "record_no",
            *(f"{expr} AS {name}" for name, expr in typed_exprs.items()),
            f"map_from_arrays(other_names, {other_fields}) AS other_columns",
            f"size(array_compact(texts || {other_fields})) = names AS is_complete",
            *(
                f"defect[{index}] AS {name}"
                for index, name in enumerate(REJECT_COLUMNS)
            ),
        )
    )


def _split_into_chunks(files_df: DataFrame, records_per_chunk: int) -> DataFrame:
    chunk_expr = f"array(get(records, 0)) || slice(records, int(records_before) + 2, {records_per_chunk})"
    offsets_expr = f"sequence(0L, greatest(size(records) - 2, 0), {records_per_chunk})"
    return (
        files_df.withColumn("records", F.expr(csv_text.split_records("csv_text")))
        .withColumn("records_before", F.explode(F.expr(offsets_expr)))
        .withColumn("csv_text", F.array_join(F.expr(chunk_expr), "\n"))
        .drop("records")
    )


def parse_logs(files_df: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Parse the `csv_text` of each file, copying the file's other columns onto every record.

    Each file yields one row with `record_no` 0, plus one per record, numbered from 1. `reason` says
    why a file or record was rejected, and is null otherwise. Only files with a `file_size` above
    `chunk_size` are chunked and shuffled, so that no single task parses a whole large file.
    """
    is_large = F.col("file_size") > chunk_size
    small_files_df = files_df.filter(~is_large).withColumn(
        "records_before", F.expr("0L")
    )
    chunks_df = _split_into_chunks(
        files_df.filter(is_large), math.ceil(chunk_size / _TYPICAL_RECORD_SIZE)
    )
    return parse_chunks(small_files_df.unionByName(spread(chunks_df)))


def is_accepted() -> Column:
    """Return a predicate matching the valid records in the output of `parse_logs`."""
    return (F.col("record_no") > 0) & F.col("reason").isNull()


def is_rejected() -> Column:
    """Return a predicate matching the rejected files and records in the output of `parse_logs`."""
    return F.col("reason").isNotNull()
