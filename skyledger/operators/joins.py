"""Skew-tolerant many-to-one joins and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from skyledger.tasks import get_shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.skyledger.broadcastRows"
BROADCAST_BYTES_SETTING = "spark.skyledger.broadcastBytes"

_VARIABLE_LENGTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key. Null keys match each other.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits
    skewed partitions across tasks. Skew handling requires both sides to come directly from a
    shuffle, which is not the case when one side is aggregated on the join keys. Packing the keys
    into a struct forces that shuffle.
    """
    join_key = f"struct({', '.join(keys)})"
    packed_df = lookup_df.withColumn("_group", F.expr(join_key)).drop(*keys)
    return df.join(packed_df, F.expr(f"{join_key} = _group"), how).drop("_group")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like `join_null_safe`, salting by column `salt_by` to spread hot keys across tasks.

    Lookup rows are replicated only for the salt values their key uses, so rare keys add no
    overhead. `df` is read twice and should be cheap to scan.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    replicated_df = join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the broadcast row limit. The default is tens of megabytes of narrow numeric rows."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "500000"))


def get_broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit for variable-length columns, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 << 20)))


def broadcast_if_small(df: DataFrame, made_of: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow `df` if its row count is within the limit.

    If `df` is aggregated or filtered from another table, pass that table as `made_of` to count it
    instead. The counted DataFrame should be cheap to scan.
    """
    row_limit = get_broadcast_row_limit(df.sparkSession)
    return (
        F.broadcast(df)
        if (df if made_of is None else made_of).count() <= row_limit
        else df
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check that the row count and the JSON size of variable-length columns are within limits."""
    spark = df.sparkSession
    if df.count() > get_broadcast_row_limit(spark):
        return False
    var_length_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    if not var_length_cols:
        return True
    size_bytes = (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct(*var_length_cols))))).first()[0]
        or 0
    )
    return size_bytes <= get_broadcast_byte_limit(spark)


def broadcast_if_within_limits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised `df` if it is within both the row and byte limits."""
    return F.broadcast(df) if _fits_broadcast(df) else df


def join_broadcast_or_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast `lookup_df` if small, else use `join_salted`. It should be cheap to scan."""
    if _fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return join_salted(df, lookup_df, keys, salt_by, how)
