"""Queries that return approximate or predicted results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linework.jobs import summaries
from linework.jobs.prediction import write_predictions
from linework.operators import sketches
from linework.operators.prediction import guess_feeds, impute_channels
from linework.plans.inputs import (
    split_by_arrival,
    read_non_null_lines,
    create_table_job,
)
from linework.storage.scratch import new_scratch_path


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per feed and across all feeds."""
    return sketches.estimate_vocabulary(
        read_non_null_lines(spark, data_dir, "text_lines")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.1% of all tokens, with estimated counts."""
    return sketches.estimate_frequent_words(
        read_non_null_lines(spark, data_dir, "text_lines"), share=0.001
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deduplicated event count from stored daily summaries."""
    table = summaries.daily_summary_table(spark, new_scratch_path(spark, "summaries"))
    summaries.merge_daily_summaries(
        table, 1, read_non_null_lines(spark, data_dir, "event_lines")
    )
    return summaries.read_daily_estimates(spark, table.folder)


def seen_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which event keys that landed on or after 2016-06-11 may have been seen before then."""
    cutoff = datetime(2016, 6, 11, tzinfo=UTC)
    history_df, new_df = split_by_arrival(
        read_non_null_lines(spark, data_dir, "event_lines"), [cutoff]
    ).values()
    seen_keys_dir = new_scratch_path(spark, "seen-keys")
    summaries.write_seen_keys(history_df, seen_keys_dir)
    return summaries.check_seen_keys(new_df, seen_keys_dir)


def guess_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the source feed of unlabeled and held-out text lines."""
    return write_predictions(
        create_table_job(spark, data_dir, "text_lines"), guess_feeds
    )


def impute_missing_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the channel for records that are missing one and for held-out records."""
    return write_predictions(
        create_table_job(spark, data_dir, "record_lines"), impute_channels
    )
