"""File helpers built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves identically on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under `path` and their total size in bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def get_glob_size(spark: SparkSession, pattern: str) -> int:
    """Return the total bytes at or under all paths matching `pattern`, a glob or a plain path."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if the path does not exist."""
    paths = [path] if exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly inside `folder`, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    fs, source_path = resolve_path(spark, source)
    if not fs.rename(source_path, resolve_path(spark, destination)[1]):
        raise OSError(f"Cannot rename {source} to {destination}")
