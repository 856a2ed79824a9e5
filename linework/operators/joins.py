"""Joins that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from linework.session import get_shuffle_partitions
from linework.storage.scratch import checkpoint_with

BROADCAST_LIMIT_SETTING = "spark.linework.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

HOT_GROUP_ROWS = 100_000
MAX_HOT_GROUPS = 10_000


def size_in_bytes(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate for the uncompressed size of all rows, or those matching a condition."""
    row_size = lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += coalesce(octet_length(to_json(field.name)), lit(0))
    return coalesce(
        F.sum(row_size if condition is None else when(condition, row_size)), lit(0)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of this measured size is within the broadcast limit."""
    return n_bytes <= broadcast_limit(spark)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its size in bytes."""
    df, metrics = checkpoint_with(df, n_bytes=size_in_bytes(df))
    return df, metrics["n_bytes"]


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the measured size allows it. Otherwise a join will shuffle."""
    if n_bytes is None:
        df, n_bytes = materialize_with_size(df)
    return broadcast(df) if fits_broadcast(df.sparkSession, n_bytes) else df


def skew_safe_left_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Left join a possibly skewed DataFrame to a lookup table with few rows per join key.

    A small lookup table is broadcast. Otherwise ``df`` is salted, its distinct (key, salt) pairs
    are joined to the lookup table, and the result is joined back on key and salt. A lookup row is
    thus replicated only for the salts that occur.

    Args:
        spread_by: Columns of ``df`` to hash into the salt. They should vary within a join key.
        table_bytes: The lookup table's size, if it has been measured already.
    """
    spark = df.sparkSession
    if table_bytes is None:
        lookup, table_bytes = materialize_with_size(lookup)
    if fits_broadcast(spark, table_bytes):
        return df.join(broadcast(lookup), list(on), "left")

    salt = pmod(xxhash64(*spread_by), lit(4 * get_shuffle_partitions(spark)))
    salted = df.withColumn("_salt", salt)
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], "left").drop("_salt")


def anti_join_existing(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` (unique by key) whose key is not in a much larger table.

    The batch's keys are broadcast if their measured size allows it. The keys of ``existing`` are
    then only scanned, never shuffled.
    """
    batch, metrics = checkpoint_with(batch, n_bytes=size_in_bytes(batch.select(key)))
    batch_keys = broadcast_if_small(batch.select(key), metrics["n_bytes"])
    matched_keys = existing.select(key).join(batch_keys, key, "semi").distinct()
    return batch.join(broadcast_if_small(matched_keys, metrics["n_bytes"]), key, "anti")


def with_group_total(
    df: DataFrame,
    key: str,
    amount: Column,
    output_col: str,
    spread_by: str,
    partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add a column with the sum of ``amount`` over all rows that share the row's ``key``.

    A plain window would process each group in one task. Here hot keys are summed by aggregation and
    their rows are split into shards. Only the other groups go through a window unsharded, and none
    of those has more than ``hot_rows`` rows or a ten-thousandth of all rows.

    Args:
        spread_by: The column to shard hot keys by. It should vary within a group.
        partitions: A fixed number of hash partitions for the result; adaptive by default.
    """
    hot_keys = (
        df.groupBy(col(key).alias("_hot_key"))
        .agg(
            ceil(count("*") / hot_rows).alias("_shards"),
            F.sum(amount).alias("_hot_total"),
        )
        .filter(col("_shards") > 1)
        .orderBy(desc("_shards"), "_hot_key")
        .limit(MAX_HOT_GROUPS)
    )
    shard = pmod(xxhash64(spread_by), col("_shards"))
    join_condition = col(key).eqNullSafe(col("_hot_key"))
    sharded = df.join(broadcast(hot_keys), join_condition, "left").withColumn(
        "_shard", shard
    )
    if partitions:
        sharded = sharded.repartition(partitions, key, "_shard")
    total = coalesce(
        "_hot_total", F.sum(amount).over(Window.partitionBy(key, "_shard"))
    )
    return sharded.select(*df.columns, total.alias(output_col))
