"""Test licence scanning on synthetic file trees."""

import textwrap

import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm.licence_templates import PROPRIETARY, LICENCE_TEMPLATES
from skyledger.llm.licences import UNKNOWN_LICENCE, scan_licences
from tests.comparing import assert_same_rows

SAMPLE_CODE = "def add(left, right):\n    return left + right\n"
COPYRIGHT_HEADER = "Copyright (c) 2020 Made-up Works. All rights reserved.\n\n"
FILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "repository": pa.string(),
        "path": pa.string(),
        "text": pa.string(),
    }
)


def make_licence_text(licence: str) -> str:
    return COPYRIGHT_HEADER + textwrap.fill(
        max(LICENCE_TEMPLATES[licence], key=len), 72
    )


def run_licence_scan(spark, files):
    rows = [dict(zip(FILE_SCHEMA.names, (files.index(file), *file))) for file in files]
    files_df = spark.createDataFrame(pa.Table.from_pylist(rows, FILE_SCHEMA))
    return scan_licences(
        files_df.withColumns(dict.fromkeys(["licence", "match", "directory"], F.lit(0)))
    )


def test_identifies_every_licence_from_header_comment(spark):
    files = [
        (
            "r",
            f"{name}.py",
            textwrap.indent(make_licence_text(name), "# ") + "\n" + SAMPLE_CODE,
        )
        for name in LICENCE_TEMPLATES
    ]
    actual = run_licence_scan(spark, files).select("path", "licence", "origin")
    assert_same_rows(
        actual, [(f"{name}.py", name, "notice") for name in LICENCE_TEMPLATES]
    )


def test_files_inherit_licence_from_nearest_ancestor_in_same_repository(spark):
    trailing_spdx_text = SAMPLE_CODE * 20_000 + "// SPDX-License-Identifier: MPL-2.0"
    unrelated_text = (
        "We asked for permission to renew the dog licence before the summer holidays."
    )
    expected = {
        ("a", "LICENSE", make_licence_text("MIT")): ("MIT", "licence_file", "LICENSE"),
        ("a", "src/deep/x.py", SAMPLE_CODE): ("MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", unrelated_text): ("MIT", "inherited", "LICENSE"),
        ("a", "src/own.py", trailing_spdx_text): ("MPL-2.0", "notice", "src/own.py"),
        ("a", "src/closed.py", COPYRIGHT_HEADER + SAMPLE_CODE): (
            PROPRIETARY,
            "notice",
            "src/closed.py",
        ),
        ("a", "lib/COPYING.txt", make_licence_text("GPL-2.0")): (
            "GPL-2.0",
            "licence_file",
            "lib/COPYING.txt",
        ),
        ("a", "./lib//a/b.c", None): ("GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("a", "library/c.c", ""): ("MIT", "inherited", "LICENSE"),
        ("a", "odd/Licence.md", None): (
            UNKNOWN_LICENCE,
            "licence_file",
            "odd/Licence.md",
        ),
        ("a", "odd/d.c", SAMPLE_CODE): (UNKNOWN_LICENCE, "inherited", "odd/Licence.md"),
        ("a", None, SAMPLE_CODE): ("MIT", "inherited", "LICENSE"),
        ("b", "src/deep/x.py", SAMPLE_CODE): (None, "none", None),
        (None, "LICENSE-A", "Released under the MIT licence"): (
            "MIT",
            "licence_file",
            "LICENSE-A",
        ),
        (None, "LICENSE-B", "Released under the ISC licence"): (
            "ISC",
            "licence_file",
            "LICENSE-B",
        ),
        (None, "tied.c", SAMPLE_CODE): ("MIT", "inherited", "LICENSE-A"),
    }
    actual = run_licence_scan(spark, [*expected] * 2).drop("doc_id", "similarity")
    assert_same_rows(
        actual, [(*file[:2], *result) for file, result in expected.items()]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_licence_scan(spark, []).isEmpty()
