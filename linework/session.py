"""Helpers for Spark session creation, configuration and partitioning.

Results do not depend on the session's time zone or ANSI mode, so any session can be used.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Below this row count, task startup overhead exceeds the processing cost.
MIN_ROWS_PER_TASK = 100_000


def build_session(
    app_name: str = "linework",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a non-interactive session. Set resources via ``settings`` or ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate a partition count for steps that adaptive query execution cannot size.

    Even small inputs get two partitions, so that test runs use the same plan as large datasets.
    """
    return min(
        get_shuffle_partitions(spark), max(2, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    )


def get_partition_count(rows: DataFrame) -> int:
    """Return a DataFrame's partition count. This triggers a job only if it needs a shuffle."""
    return rows.rdd.getNumPartitions()


def with_fixed_partitions(rows: DataFrame) -> DataFrame:
    """Pin the partitioning of a newly read DataFrame across actions, without persisting it.

    Spark otherwise recomputes file splits for each job, based on the cores available at the time.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if it would leave at least half of the cores idle.

    Gzip files and single row groups are not splittable. Input that already has enough partitions
    to keep the cluster busy is not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if 0 < 2 * get_partition_count(rows) <= n_cores
        else rows
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply runtime settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
