"""SparkSession configuration tuned for these jobs. They also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from skyledger.tasks import get_shuffle_partitions

# A deduplication task holds its whole input split in memory, at about 12x its Parquet size.
# With Spark's default of 128 MB, that exceeds the memory available per task and causes spills.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_SIZE = "16m"
# The post-shuffle task also holds those readings in memory. Adaptive query execution coalesces
# small partitions, but never goes above the initial partition count.
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = 16 << 20

DEFAULT_SETTINGS = {
    SPLIT_SETTING: SPLIT_SIZE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Parsing costs far more per byte than reading, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A job generates more classes than the default codegen cache holds, and streaming queries
    # need them again in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Almost every grouping key is unique during deduplication, so the small first-level
    # aggregation hash map would only ever miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording the Python call site of every column costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure_split_size(spark: SparkSession) -> None:
    """Set the input split size to `SPLIT_SIZE`, unless the session already configures one."""
    if spark.conf.get(SPLIT_SETTING, None) is None:
        spark.conf.set(SPLIT_SETTING, SPLIT_SIZE)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Ensure at least one initial shuffle partition per `PARTITION_BYTES` of Parquet input."""
    current = spark.conf.get(PARTITIONS_SETTING, None) or get_shuffle_partitions(spark)
    if (required := -(-input_bytes // PARTITION_BYTES)) > int(current):
        spark.conf.set(PARTITIONS_SETTING, required)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master and sizing come from `settings` or from spark-submit."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("skyledger").config(map=merged).getOrCreate()
