"""Detect duplicate and missing file deliveries, both of which distort downstream counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lead

from linework.functions.times import MICROS_PER_SECOND, micros_between, period_number
from linework.sources.tables import POSITION_COLUMNS


def find_duplicate_reads(df: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_extra`` and ``most_reads`` for each file with duplicate rows."""
    return (
        df.groupBy(*POSITION_COLUMNS)
        .count()
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum(col("count") - 1).alias("n_extra"),
            F.max("count").alias("most_reads"),
        )
        .filter(col("n_extra") > 0)
    )


def find_delivery_gaps(df: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return each feed's delivery gaps over the threshold, as ``silent_from`` and ``silent_until``.

    A gap with no later delivery is ``ongoing`` and extends to the latest delivery from any sender.
    Rows from unknown senders are not reported as a feed. A gap over the threshold cannot fit inside
    a time bucket of that length, so only each bucket's first and last delivery are sorted.
    """
    buckets = df.groupBy(
        "feed", period_number("landed_at", max(threshold_seconds, 1))
    ).agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("silent_from"))
    next_delivery = lead("first").over(Window.partitionBy("feed").orderBy("first"))
    gap_end = coalesce("next", df.agg(F.max("landed_at")).scalar()).alias(
        "silent_until"
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        buckets.filter(isnotnull("feed"))
        .withColumn("next", next_delivery)
        .select("feed", "silent_from", gap_end, isnull("next").alias("ongoing"))
        .filter(gap_micros > threshold_seconds * MICROS_PER_SECOND)
    )
