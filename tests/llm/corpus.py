"""Synthetic documents and pure Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size rank weight kept score node stratum level passages n_words `a.b` _salt".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 + 3",
    "a\0b   É 🌨 é",
    "y" * 70_000,
]


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[dict | str | None], tasks: int = 3
) -> DataFrame:
    """Build a documents DataFrame with `CONFLICTING_COLUMNS`. IDs default to the 0-based index."""
    rows = [
        {"doc_id": doc_id, **(row if isinstance(row, dict) else {"text": row})}
        for doc_id, row in enumerate(rows)
    ]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        tasks
    )
    extra_columns = [
        F.lit("mine").alias(name.strip("`")) for name in CONFLICTING_COLUMNS
    ]
    return docs_df.select(
        "*", F.length("text").cast("long").alias("n_chars"), *extra_columns
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in ids}


def run_duckdb_query(query: str, table: pa.Table) -> list[tuple]:
    """Run `query` in DuckDB with `table` registered as `documents` and return the rows."""
    connection = duckdb.connect()
    connection.register("documents", table)
    return connection.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
