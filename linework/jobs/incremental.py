"""Incremental batch updates to stored tables.

Merges are idempotent: each returns False and changes nothing if its batch number was already
applied. An interrupted merge leaves the table unchanged and can be retried.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from linework.functions.fields import last_field_matches
from linework.operators.dedup import latest_per_key
from linework.operators.events import deduplicate_lines_by_key
from linework.operators.joins import anti_join_existing
from linework.operators.records import (
    OLD_LAYOUT_MONTHS,
    backfill_with_passthrough,
    get_record_versions,
)
from linework.operators.words import count_words
from linework.sources.tables import ARRIVAL_COLUMNS, LINE_TABLE_SCHEMA
from linework.storage.batch_table import BatchTable


def word_count_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of word counts, with each word's minimum and maximum batch number."""

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )

    return BatchTable(
        spark,
        folder,
        "word string, n long, first_batch int, last_batch int",
        aggregate_counts,
    )


def merge_word_counts(table: BatchTable, batch: int, lines: DataFrame) -> bool:
    """Merge the word counts of a batch of lines into a :func:`word_count_table`."""
    batch_columns = {"first_batch": lit(batch), "last_batch": lit(batch)}
    return table.merge(batch, count_words(lines).withColumns(batch_columns))


def event_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the append-only event table: one line per event key, with its batch number."""
    return BatchTable(spark, folder, "event_key string, batch_no int, line string")


def merge_new_events(table: BatchTable, batch: int, lines: DataFrame) -> bool:
    """Insert one line per new key into an :func:`event_table`, reading only its key column."""
    if table.has_batch(batch):
        return False
    new_events = anti_join_existing(
        deduplicate_lines_by_key(lines), table.read(), "event_key"
    )
    return table.merge(batch, new_events.withColumn("batch_no", lit(batch)))


def record_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table holding the latest version of each record, by arrival order."""
    schema = "record_id long, landed_at timestamp, file_id long, byte_offset long, line string"
    keep_latest = partial(latest_per_key, key="record_id", order_by=ARRIVAL_COLUMNS)
    return BatchTable(spark, folder, schema, keep_latest)


def merge_record_versions(table: BatchTable, batch: int, lines: DataFrame) -> bool:
    """Upsert records into a :func:`record_table`. An older version never replaces a newer one."""
    return table.merge(batch, table.combine(get_record_versions(lines)))


def stored_line_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return a line table that supports in-place updates."""
    return BatchTable(spark, folder, LINE_TABLE_SCHEMA)


def backfill_table(
    table: BatchTable, suffix: str, pattern: str = OLD_LAYOUT_MONTHS
) -> bool:
    """Append the suffix to matching lines of a :func:`stored_line_table`; return False if none.

    Files with no matching line are not rewritten. A line must no longer match once the suffix is
    appended, or a rerun would append it again. If one does, the run fails and the table is unchanged.
    """
    matches_pattern = last_field_matches("line", pattern)

    def append_suffix(lines: DataFrame) -> DataFrame:
        error = raise_error(
            f"with the suffix '{suffix}', lines still match '{pattern}'"
        )
        validated_line = when(matches_pattern, error).otherwise(col("line"))
        return backfill_with_passthrough(lines, suffix, pattern).withColumn(
            "line", validated_line
        )

    return table.update(matches_pattern, append_suffix)
