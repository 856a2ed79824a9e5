"""Queries that build a stored table incrementally and return its final rows.

Some batches are submitted twice or out of order to simulate scheduler retries.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linework.jobs import incremental
from linework.operators.records import MISSING_FIELD
from linework.plans import sql
from linework.plans.inputs import split_by_arrival, read_non_null_lines
from linework.sources.tables import POSITION_COLUMNS
from linework.storage.scratch import new_scratch_path

_JUNE_CUTOFFS = [datetime(2016, 6, 6, tzinfo=UTC), datetime(2016, 6, 11, tzinfo=UTC)]
_JUNE_BATCH = f"1 + ({sql.LANDED_AT} >= '2016-06-06')::INT + ({sql.LANDED_AT} >= '2016-06-11')::INT"


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge word counts from three batches idempotently, so a replayed batch is counted once."""
    batches = split_by_arrival(
        read_non_null_lines(spark, data_dir, "text_lines"), _JUNE_CUTOFFS
    )
    table = incremental.word_count_table(spark, new_scratch_path(spark, "word-counts"))
    for batch_no in (1, 2, 2, 3):
        incremental.merge_word_counts(table, batch_no, batches[batch_no])
    return table.read()


MERGED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n, min({_JUNE_BATCH}) AS first_batch, max({_JUNE_BATCH}) AS last_batch
FROM {sql.WORDS} GROUP BY word
"""


def dedup_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches into a table deduplicated by event key, inserting only new keys."""
    batches = split_by_arrival(
        read_non_null_lines(spark, data_dir, "event_lines"), _JUNE_CUTOFFS
    )
    table = incremental.event_table(spark, new_scratch_path(spark, "events"))
    for batch_no in (1, 2, 2, 3):
        incremental.merge_new_events(table, batch_no, batches[batch_no])
    return table.read()


MERGED_EVENTS_SQL = f"""
SELECT {sql.key()} AS event_key, {_JUNE_BATCH} AS batch_no, line FROM {sql.EVENTS}
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY batch_no, line) = 1
"""


def upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches out of order and return the latest version of each record."""
    cutoffs = [datetime(2015, 4, 1, tzinfo=UTC), datetime(2015, 9, 1, tzinfo=UTC)]
    batches = split_by_arrival(
        read_non_null_lines(spark, data_dir, "record_lines"), cutoffs
    )
    table = incremental.record_table(spark, new_scratch_path(spark, "records"))
    for batch_no in (1, 3, 2, 2):
        incremental.merge_record_versions(table, batch_no, batches[batch_no])
    return table.read().select("record_id", "landed_at", "line")


LATEST_RECORDS_SQL = f"""
SELECT {sql.integer("f[1]")} AS record_id, {sql.LANDED_AT} AS landed_at, line
FROM {sql.COMPLETE_RECORDS} WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY landed_at DESC, file_id DESC, byte_offset DESC
) = 1
"""


def backfill_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored table twice and return all its records. The second run is a no-op."""
    table = incremental.stored_line_table(spark, new_scratch_path(spark, "lines"))
    table.merge(1, read_non_null_lines(spark, data_dir, "record_lines"))
    for _ in range(2):
        incremental.backfill_table(table, MISSING_FIELD)
    return table.read().select(*POSITION_COLUMNS, "line")


BACKFILLED_TABLE_SQL = rf"""
SELECT file_id, byte_offset, if({sql.IS_OLD_LAYOUT}, line || '|\N', line) AS line
FROM {sql.RECORDS}
"""
