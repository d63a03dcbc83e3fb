"""Builders for synthetic test rows, files and tables."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import clean_readings
from skyledger.schema import CSV_HEADERS
from skyledger.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(CSV_HEADERS.values())

DEFAULT_VALUES = {
    "note": "clear",
    "precip_type": "none",
    "temperature_c": 10.0,
    "apparent_temperature_c": 8.0,
    "humidity": 0.5,
    "wind_speed_kmh": 10.0,
    "wind_bearing_deg": 180.0,
    "visibility_km": 10.0,
    "pressure_millibars": 1010.0,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# A synthetic log whose eleven records each exercise one rule: out-of-order dates, duplicates that
# differ only in formatting, a local midnight that is not midnight in UTC, invalid timestamps and
# missing values.
SAMPLE_LOG = """\
Formatted Date,Sky,Precip Type,Temperature (C),Apparent Temperature (C),Humidity,\
Wind Speed (km/h),Visibility (km),Pressure (millibars)
2006-02-01 01:00:00.000 +0100,a,snow,-32,-36,0.5,160,2,1000
2006-02-01 13:00:00.000 +0100,a,rain,-34,-38,1,150,4,1002
2006-01-31 01:00:00.000 +0100,a,snow,2,0,0.5,4,10,1010
2006-01-31 02:00:00.000 +0200,a,snow,2.0,0,0.5,4,10,1010
2006-01-31 00:00:00.000 +0000,b,snow,2,0,0.5,4,10,1010
2006-02-01 00:00:00.000 +0100,a,rain,8,6,0.875,10,,1016
junk,a,rain,40,40,0.5,4,10,1010
2006-01-31 06:00:00.000 +0000,a,rain,40,NA,0.5,4,10,1010
2006-04-01 02:00:00.000 +0200,a,null,10,9,0.25,20,8,1020
2006-05-01 02:00:00.000 +0200,,rain,20,19,0.5,30,12,1008
2006-05-02 14:00:00.000 +0200,a,rain,22,21,0.75,40,14,1012
"""


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(" ", "milliseconds")


def observation(observed_at: datetime | str, station_id: int = 1, **overrides) -> dict:
    """Build a feed row with default values and `received_at` equal to its observation time."""
    observed_at = at(observed_at) if isinstance(observed_at, str) else observed_at
    row = {
        "station_id": station_id,
        "received_at": observed_at,
        "formatted_date": format_timestamp(observed_at),
    }
    return {**row, **DEFAULT_VALUES, **overrides}


def correction(
    correction_id: int, observed_at: str, issued_at: str, kind="upsert", **overrides
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "issued_at": at(issued_at),
        "change_kind": kind,
    }
    return {**observation(observed_at, **overrides), **metadata}


def make_station(
    station_id: int, latitude, longitude, region_code: str | None = "north"
) -> dict:
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {"station_id": station_id, "region_code": region_code, **coordinates}


def assign_row_ids(rows: Iterable[dict], start: int = 1) -> list[dict]:
    """Assign sequential row IDs, preserving any that are already set."""
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, start)]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((n, _ARROW_TYPES[t]) for n, t in fields)
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, "observations", assign_row_ids(rows))


def make_clean_readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_readings(feed(spark, rows))


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, bytes | str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)
