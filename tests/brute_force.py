"""Pure Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import re
import zipfile

import pyarrow.parquet as pq

from skyledger.functions.csv_text import NULL_TOKENS
from skyledger.schema import CSV_HEADERS, MEASURES, REQUIRED_HEADERS


def parse_csv_rows(text: str) -> list[list[str]]:
    return [
        row for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), "")) if row
    ]


def parse_log(text: str) -> tuple[list[dict], list[tuple]]:
    """Return a log's accepted records, and its rejects as (record_no, reason, header, value)."""
    if not parse_csv_rows(text):
        return [], [(0, "no_header", None, None)]
    header, *rows = parse_csv_rows(text)
    if missing_headers := [name for name in REQUIRED_HEADERS if name not in header]:
        return [], [(0, "missing_column", missing_headers[0], None)]
    records, rejects = [], []
    for record_no, row in enumerate(rows, 1):
        fields = {
            name: field for name, field in zip(header, row) if field not in NULL_TOKENS
        }
        record = {column: fields.get(name) for column, name in CSV_HEADERS.items()}
        measures = {name: record[name] for name in MEASURES if record[name] is not None}
        pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        non_numeric = [
            name for name, field in measures.items() if not re.fullmatch(pattern, field)
        ]
        if len(row) > len(header):
            rejects.append((record_no, "too_many_fields", None, None))
        elif non_numeric:
            rejects.append(
                (
                    record_no,
                    "not_a_number",
                    CSV_HEADERS[non_numeric[0]],
                    record[non_numeric[0]],
                )
            )
        else:
            parsed_measures = {name: float(field) for name, field in measures.items()}
            records.append({"record_no": record_no, **record, **parsed_measures})
    return records, rejects


def read_file_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _parse_file_records(file: dict, id_column: str, text: str) -> list[dict]:
    metadata = {
        id_column: file[id_column],
        "record_no": None,
        "station_id": file["station_id"],
    }
    return [{**metadata, **record} for record in parse_log(text)[0]]


def read_uploaded_records(data_dir: str) -> list[dict]:
    files = read_file_rows(data_dir, "csv_files")
    return [
        record
        for file in files
        for record in _parse_file_records(file, "file_id", file["csv_text"])
    ]
