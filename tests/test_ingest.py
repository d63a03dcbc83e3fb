"""Tests for archive and CSV log ingestion, using Python's zipfile and csv modules as reference."""

import csv
import io
import random
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from skyledger.schema import CSV_HEADERS
from skyledger.sources.csv_logs import is_accepted, parse_logs
from skyledger.sources.folders import read_folder, write_folder
from skyledger.workspace import materialise
from tests.building import make_df
from tests.comparing import assert_same_rows, database


def to_csv(rows) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def make_upload(spark, text: str):
    return make_df(spark, csv_text=[text], file_size=[len(text)])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('ab ,"\r\n\\é🌨', min_size=1), min_size=20, max_size=60))
def test_notes_round_trip_through_csv_quoting(spark, notes):
    text = to_csv([CSV_HEADERS.values(), *(["t", note, note] for note in notes)])
    records_df = parse_logs(make_upload(spark, text)).filter(is_accepted())
    expected = [(record_no, note, note) for record_no, note in enumerate(notes, 1)]
    assert_same_rows(records_df.select("record_no", "note", "precip_type"), expected)


def test_file_names_round_trip_and_partitions_scale_with_size(
    spark, tmp_path, monkeypatch
):
    names = [
        "_log: a/b %20+é.zip",
        "_." * 300 + ".zip",
        "%%41",
        *(f"{n}.csv" for n in range(97)),
    ]
    files_df = make_df(spark, file_id=range(100), station_id=[7] * 100, file_name=names)
    write_folder(files_df, str(tmp_path), "file_id", F.lit("x" * 1000))
    assert_same_rows(
        read_folder(spark, str(tmp_path), "file_id").select(files_df.columns), files_df
    )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    baseline_partitions = read_folder(
        session, str(tmp_path), "file_id"
    ).rdd.getNumPartitions()
    monkeypatch.setattr("skyledger.sources.folders.TASK_BYTES", 1000)
    assert (
        baseline_partitions
        < 100
        <= read_folder(session, str(tmp_path), "file_id").rdd.getNumPartitions()
    )
