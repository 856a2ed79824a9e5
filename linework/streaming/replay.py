"""Replay a stored table through a streaming job, e.g. to backtest the job before deployment."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from linework.session import estimate_partition_count
from linework.sources.tables import read_line_table
from linework.storage.paths import escape_glob
from linework.streaming.base import StreamJob
from linework.streaming.sources import stream_stored_table


def _build_landed_at_filter(start: int | None, end: int | None) -> Column:
    """Build a filter that pushes down to Parquet. Bounds are microseconds, or None if unbounded."""
    landed_at = col("landed_at")
    unbounded = lit(True)
    start_filter = (
        unbounded if start is None else landed_at >= timestamp_micros(lit(start))
    )
    return start_filter & (
        unbounded if end is None else landed_at < timestamp_micros(lit(end))
    )


def replay(job: StreamJob, table_path: str, n_periods: int = 3) -> None:
    """Replay all rows of the line table at ``table_path`` through a job, in arrival order.

    The table's history is split into periods with roughly equal row counts. The job is restarted
    for each period, as it would be by a scheduler, and resumes from its checkpoint. The table is
    read in place, regardless of its file layout: each period is a separate stream over the whole
    table that sees no files until the replay reaches that period.
    """
    spark = job.spark
    quantiles = [index / n_periods for index in range(n_periods)]
    n_rows, period_starts = (
        read_line_table(spark, escape_glob(table_path), keep_unreadable=True)
        .agg(count("*"), approx_percentile(unix_micros("landed_at"), quantiles))
        .first()
    )
    period_filters = [
        _build_landed_at_filter(*bounds)
        for bounds in pairwise([None, *(period_starts or [])[1:], None])
    ]
    for current_period in range(len(period_filters)):
        streams = (
            stream_stored_table(
                spark, table_path, has_landed=index <= current_period
            ).filter(period_filter)
            for index, period_filter in enumerate(period_filters)
        )
        # Streaming queries do not adapt their partition count to the data, so set it explicitly.
        stream_df = reduce(DataFrame.unionByName, streams)
        partitions = estimate_partition_count(spark, n_rows)
        job.start(stream_df, partitions=partitions).awaitTermination()
