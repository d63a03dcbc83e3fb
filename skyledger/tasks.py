"""Helpers for distributing rows across tasks and shipping Python code to executors."""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Serialise the module's functions with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured number of shuffle partitions.

    Spark sizes partitions by data volume rather than compute cost, and would otherwise use too few.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


register_pickle_by_value(__name__)
