"""Queries that replay a table through a streaming job and return its stored result."""

from pyspark.sql import DataFrame, SparkSession

from linework.operators.records import MISSING_FIELD
from linework.plans import sql
from linework.plans.inputs import table_location
from linework.storage.scratch import new_scratch_path
from linework.streaming.base import StreamJob
from linework.streaming.events import DedupStream, HourlyEventsStream, ResendAlertStream
from linework.streaming.records import BackfillStream
from linework.streaming.replay import replay
from linework.streaming.text import LineMeanStream, WordCountStream


def _replay_table(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    replay(job, table_location(data_dir, table))
    return job.result()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all text and return the final word counts."""
    job = WordCountStream(spark, new_scratch_path(spark, "stream"))
    return _replay_table(job, data_dir, "text_lines")


def stream_line_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all text and return line totals and mean line length by feed and day."""
    job = LineMeanStream(spark, new_scratch_path(spark, "stream"))
    return _replay_table(job, data_dir, "text_lines")


DAILY_LINE_MEANS_SQL = f"""
SELECT feed, {sql.LANDED_AT}::DATE AS landed_day, count(*) AS line_count,
       sum({sql.length()})::BIGINT AS total_length, total_length / line_count AS mean_length
FROM {sql.TEXT} GROUP BY 1, 2
"""


def stream_backfill_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return the old-layout ones with their missing field backfilled."""
    job = BackfillStream(spark, new_scratch_path(spark, "stream"), MISSING_FIELD)
    return _replay_table(job, data_dir, "record_lines")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream and return one line per event key."""
    job = DedupStream(spark, new_scratch_path(spark, "stream"))
    return _replay_table(job, data_dir, "event_lines")


def stream_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full event log and return distinct event counts by hour and type."""
    job = HourlyEventsStream(spark, new_scratch_path(spark, "stream"))
    return _replay_table(job, data_dir, "event_lines")


HOURLY_EVENTS_SQL = f"""
SELECT date_trunc('hour', {sql.EVENT_TIME}) AS hour_start, {sql.field("type")} AS event_type,
       count(DISTINCT event_id) AS n_events
FROM {sql.EVENTS_WITH_ID} WHERE hour_start IS NOT NULL GROUP BY ALL
"""


def stream_resend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs that reached the alert threshold of ten deliveries, with final counts."""
    job = ResendAlertStream(spark, new_scratch_path(spark, "stream"), threshold=10)
    return _replay_table(job, data_dir, "event_lines")


FREQUENT_DELIVERIES_SQL = f"""
SELECT event_id, count(*) AS n_deliveries, min({sql.LANDED_AT}) AS first_landed,
       max({sql.LANDED_AT}) AS last_landed
FROM {sql.EVENTS_WITH_ID} GROUP BY event_id HAVING n_deliveries >= 10
"""
