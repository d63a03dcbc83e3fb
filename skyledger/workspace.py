"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet rather than cached, so they survive the loss of
the executors that computed them.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger import filesystem

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path, registered with the active `scratch_scope` if any."""
    folder = f"{_get_scratch_root(spark)}/skyledger-{purpose}-{uuid.uuid4().hex}"
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, path = filesystem.resolve_path(spark, folder)
            fs.delete(path, True)


def _new_table_folder(spark: SparkSession) -> str:
    folder = new_scratch_folder(spark, "step")
    if _scoped_scratch_folders.get() is None:
        fs, path = filesystem.resolve_path(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return folder


def _store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialise(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table once and read it back, truncating the lineage.

    The table is deleted when the enclosing `scratch_scope` ends, or otherwise on application exit.
    """
    return _store(rows, _new_table_folder(rows.sparkSession), partition_by)


def materialise_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build` and delete its intermediate scratch tables."""
    folder = _new_table_folder(spark)
    with scratch_scope(spark):
        return _store(build(), folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    # Each thread needs its own wrapper, or they would share one mutable set of job properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
