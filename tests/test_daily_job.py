"""End-to-end tests for the daily job: worked examples, rejected input, retries and restarts."""

import re
from dataclasses import dataclass, field
from datetime import date

import pytest
from pyspark.errors import PySparkException
from skyledger.operators.weather_tables import build_tables
from skyledger.schema import DAILY_TABLE, MONTHLY_TABLE
from skyledger.sinks.targets import FolderTarget, JdbcTarget, get_jdbc_url
from tests.building import (
    SAMPLE_LOG,
    at,
    make_clean_readings,
    observation,
)
from tests.comparing import assert_same_rows

# Expected values, calculated by hand from SAMPLE_LOG.
STORM_VALUES = (
    "snow",
    -32.0,
    -36.0,
    0.5,
    160.0,
    2.0,
    1000.0,
    "Violent Storm",
    -33.0,
    0.75,
    155.0,
)
THAW_VALUES = ("snow", 2.0, 0.0, 0.5, 4.0, 10.0, 1010.0, "Light Air", 4.0, 0.625, 6.0)
SAMPLE_TABLES = {
    DAILY_TABLE: [
        (1, at("2006-02-01"), *STORM_VALUES),
        (2, at("2006-01-31"), *THAW_VALUES),
        (3, at("2006-01-31"), *THAW_VALUES),
    ],
    MONTHLY_TABLE: [
        (1, date(2006, 1, 1), 4.0, 2.0, 0.625, 10.0, 1012.0, "snow"),
        (2, date(2006, 2, 1), -33.0, -37.0, 0.75, 3.0, 1001.0, "rain"),
        (3, date(2006, 4, 1), 10.0, 9.0, 0.25, 8.0, 1020.0, None),
        (4, date(2006, 5, 1), 21.0, 20.0, 0.625, 13.0, 1010.0, "rain"),
    ],
}
# Synthetic precipitation types that a naive CSV or SQL writer would corrupt.
EDGE_CASE_TEXTS = [
    "",
    " rain ",
    "NA",
    "null",
    'a,"b"',
    '""',
    "x\r\ny\rz\n",
    "\\",
    "#",
    "ледянка 🌨",
]


@dataclass(frozen=True)
class FlakyTarget(FolderTarget):
    """Target that fails one write for each occurrence of the table name in `failures`."""

    failures: list = field(default_factory=list)

    def replace(self, name, df):
        if name in self.failures:
            self.failures.remove(name)
            raise OSError("connection lost")
        super().replace(name, df)


@pytest.fixture
def target(spark, tmp_path):
    return FlakyTarget(spark, str(tmp_path / "published"))


@pytest.fixture(scope="module")
def awkward_tables(spark):
    rows = [
        observation(
            f"2023-{month:02}-01",
            precip_type=text,
            humidity=1 / 3,
            visibility_km=1e-300,
        )
        for month, text in enumerate([*EDGE_CASE_TEXTS, None], 1)
    ]
    return build_tables(
        make_clean_readings(
            spark, [*rows, observation("2023-12-01", visibility_km=None)]
        )
    )


def assert_tables_equal(actual, expected):
    for name in (DAILY_TABLE, MONTHLY_TABLE):
        assert_same_rows(actual[name], expected[name])


ISO_LOG = re.sub(r" (\S+) ([+-]\d\d)(\d\d),", r"T\1\2:\3,", SAMPLE_LOG)


def test_partial_write_failure_preserves_existing_table(spark, target):
    target.replace(MONTHLY_TABLE, spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        target.replace(
            MONTHLY_TABLE,
            spark.range(100).filter("assert_true(id < 99, 'disk full') IS NULL"),
        )
    spark.range(5).write.parquet(f"{target.folder}/{MONTHLY_TABLE}/version-000009")
    assert target.read(MONTHLY_TABLE).count() == 3


def test_jdbc_target_round_trips_values_and_preserves_other_tables(
    spark, awkward_tables
):
    jdbc_target = JdbcTarget(spark, get_jdbc_url(spark))
    jdbc_target.replace("unrelated", spark.range(3))
    for name, df in [*awkward_tables.items()] * 2:
        jdbc_target.replace(name, df)
    assert_tables_equal(jdbc_target.tables(), awkward_tables)
    assert "precip type" in jdbc_target.read(DAILY_TABLE).columns
    assert jdbc_target.read("unrelated").count() == 3


def test_jdbc_target_deduplicates_rows_from_retried_tasks(spark, awkward_tables):
    class DuplicatingJdbcTarget(JdbcTarget):
        def _write(self, name, df, mode):
            retried_df = df.filter(
                "id IN (2, 3, 6)" if mode == "overwrite" else "false"
            )
            super()._write(name, df.union(retried_df), mode)

    jdbc_target = DuplicatingJdbcTarget(spark, get_jdbc_url(spark))
    jdbc_target.replace(DAILY_TABLE, awkward_tables[DAILY_TABLE])
    assert_same_rows(jdbc_target.read(DAILY_TABLE), awkward_tables[DAILY_TABLE])
