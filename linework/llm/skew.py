"""Helpers that mitigate data skew by salting hot keys and sharding oversized buckets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from linework.session import get_shuffle_partitions

# A key is hot when its row count exceeds this fraction of the average partition size.
_HOT_KEY_FRACTION = 0.25


def hot_keys(key_counts: DataFrame, n_rows: int) -> DataFrame:
    """Return the keys whose count ``n`` is a large fraction of ``n_rows``, with a ``salts`` count.

    There are at most four hot keys per shuffle partition, so the result can always be broadcast.
    """
    rows_per_salt = max(
        math.ceil(
            _HOT_KEY_FRACTION * n_rows / get_shuffle_partitions(key_counts.sparkSession)
        ),
        1,
    )
    return (
        key_counts.filter(col("n") > rows_per_salt)
        .withColumn("salts", ceil(col("n") / rows_per_salt))
        .drop("n")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_key_salts: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the :func:`hot_keys`.

    Args:
        spread_by: Columns of ``df`` hashed into the salt. They should vary within a join key.
    """
    join_keys = hot_key_salts.drop("salts").columns
    n_salts = coalesce("salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_key_salts), join_keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    df = with_salt(df, pmod(xxhash64(*spread_by), n_salts))
    return df.join(
        with_salt(lookup, explode_range(n_salts)), [*join_keys, "salt"], how
    ).drop("salt")


def explode_range(limit: Column) -> Column:
    """Generate one row per integer in ``[0, limit)``. The limit must be positive."""
    return explode(sequence(lit(0), limit - 1))


def bucket_count(spark: SparkSession, n_records: int, bucket_size: int) -> int:
    """Return the number of buckets needed for at most ``bucket_size`` records each on average.

    The count is rounded up to a multiple of the shuffle partition count to balance partitions.
    """
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(math.ceil(n_records / bucket_size / n_partitions), 1)


def find_skewed_buckets(df: DataFrame, bucket_size: int) -> DataFrame:
    """Return each ``bucket`` over twice the target size, with the number of ``shards`` it needs."""
    skewed_counts = df.groupBy("bucket").count().filter(col("count") > 2 * bucket_size)
    return skewed_counts.select(
        "bucket", ceil(col("count") / bucket_size).cast("int").alias("shards")
    )


def with_shard_counts(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Add the number of ``shards`` for each row's bucket, which is 1 unless it is skewed."""
    return df.join(skewed_buckets, "bucket", "left").fillna(1, "shards")
