"""Compact stored summaries of an event log that can be queried without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linework.functions.events import event_key
from linework.operators.bloom import FILTER_SCHEMA, build_filter, probe_filter
from linework.operators.sketches import (
    build_daily_key_sketches,
    estimate_keys_to_date,
    merge_sketches,
)
from linework.sinks.tables import write_table
from linework.sources.outputs import read_table_output
from linework.storage.batch_table import BatchTable


def daily_summary_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of daily line counts and key sketches. Late batches update earlier days."""
    schema = "landed_day date, n long, sketch binary"
    return BatchTable(
        spark, folder, schema, lambda df: merge_sketches(df, "landed_day")
    )


def merge_daily_summaries(table: BatchTable, batch: int, lines: DataFrame) -> bool:
    """Merge a batch of event lines into a :func:`daily_summary_table`."""
    return table.merge(batch, build_daily_key_sketches(lines))


def read_daily_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts from a :func:`daily_summary_table` only."""
    return estimate_keys_to_date(daily_summary_table(spark, folder).read())


def write_seen_keys(
    lines: DataFrame, folder: str, expected_keys: int | None = None
) -> None:
    """Write a Bloom filter of the lines' event keys."""
    keys = lines.select(event_key("line").alias("event_key"))
    write_table(build_filter(keys, "event_key", expected_keys), folder)


def check_seen_keys(lines: DataFrame, folder: str) -> DataFrame:
    """Return each ``event_key``, its ``n_lines`` and whether the stored Bloom filter may contain it.

    There are no false negatives: a key whose ``maybe_seen`` is false is definitely new.
    """
    key_counts = lines.groupBy(event_key("line").alias("event_key")).agg(
        count("*").alias("n_lines")
    )
    return probe_filter(
        key_counts,
        "event_key",
        read_table_output(lines.sparkSession, folder, FILTER_SCHEMA),
    )
