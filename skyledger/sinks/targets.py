"""Publish targets for the weather tables: a folder, a Spark catalog or a SQL database."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import filesystem
from skyledger.operators.weather_tables import Tables
from skyledger.schema import TABLE_SCHEMAS
from skyledger.sinks.staging import as_computed, as_written, written_schema
from skyledger.sinks.versions import latest_version, new_version
from skyledger.workspace import is_local_mode

JDBC_URL_SETTING = "spark.skyledger.jdbc.url"
_LOAD_CHECKS = 10


@dataclass(frozen=True)
class Target(ABC):
    """A store of named tables. Replacing one table does not affect the others."""

    spark: SparkSession

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Create or fully overwrite the table."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table with its stored column names."""

    def tables(self) -> Tables:
        return {name: as_computed(self.read(name)) for name in TABLE_SCHEMAS}


@dataclass(frozen=True)
class FolderTarget(Target):
    """Parquet tables under one folder. A table that was never published reads as empty."""

    folder: str

    def replace(self, name: str, df: DataFrame) -> None:
        """Write a new version without moving files. Readers see the old one until it completes."""
        with new_version(self.spark, f"{self.folder}/{name}") as version_path:
            as_written(df).write.parquet(version_path)

    def read(self, name: str) -> DataFrame:
        version_path = latest_version(self.spark, f"{self.folder}/{name}")
        return filesystem.read_parquet_or_empty(
            self.spark, version_path, written_schema(name)
        )


@dataclass(frozen=True)
class CatalogTarget(Target):
    """Tables in a database of the session's catalog."""

    database: str

    def create_database(self, location: str) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {location}",
            name=self.database,
            location=location,
        )

    def replace(self, name: str, df: DataFrame) -> None:
        as_written(df).write.saveAsTable(f"{self.database}.{name}", mode="overwrite")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


@dataclass(frozen=True)
class JdbcTarget(Target):
    """Typed tables in a relational database, using at most `connections` JDBC connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop and recreate the table, ensuring that each row is loaded exactly once.

        If an executor is lost just after committing, the task retry inserts its rows again.
        The id range containing those duplicates is deleted and reloaded.
        """
        expected_count = df.count()
        self._write(name, df, "overwrite")
        for _ in range(_LOAD_CHECKS):
            if self._row_count(name) == expected_count:
                return
            duplicates_df = self.read(name).groupBy("id").count().filter("count > 1")
            min_id, max_id = duplicates_df.agg(F.min("id"), F.max("id")).first()
            if min_id is None:
                break
            self._delete_ids(name, min_id, max_id)
            self._write(name, df.filter(F.col("id").between(min_id, max_id)), "append")
        raise RuntimeError(f"{name} could not be brought to its {expected_count} rows")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format("jdbc").load(
            partitionColumn="id",
            lowerBound=1,
            upperBound=self._row_count(name) + 1,
            numPartitions=self.connections,
            fetchsize=10_000,
            **self._options(name),
        )

    def _options(self, table: str) -> dict:
        return {
            "url": self.url,
            "dbtable": table,
            "preferTimestampNTZ": True,
            **self.properties,
        }

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        writer = as_written(df).write.format("jdbc").mode(mode)
        writer.save(
            numPartitions=self.connections, batchsize=10_000, **self._options(name)
        )

    def _row_count(self, name: str, **options: str) -> int:
        count_options = self._options(
            f"(SELECT COUNT(*) AS row_count FROM {name}) counted"
        )
        return int(
            self.spark.read.format("jdbc").load(**count_options | options).first()[0]
        )

    def _delete_ids(self, name: str, min_id: int, max_id: int) -> None:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        id_col = dialect.quoteIdentifier("id")
        delete_sql = f"DELETE FROM {name} WHERE {id_col} BETWEEN {min_id} AND {max_id}"
        # Spark can only run a non-query statement as the session init statement of a read.
        self._row_count(name, sessionInitStatement=delete_sql)


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to a new in-memory database in local mode.

    The embedded database runs in Spark's JVM and needs no server, but no other process can see it.
    """
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    return f"jdbc:derby:memory:weather_{uuid.uuid4().hex};create=true"
