"""Queries that use side files and the various text output layouts."""

from pyspark.sql import DataFrame, SparkSession

from linework.functions.events import event_key
from linework.jobs.words import MAIN_OUTPUT, NAMED_COPIES
from linework.operators.counters import parse_counters, sum_by_key
from linework.operators.events import with_event_id
from linework.operators.joins import broadcast_if_small
from linework.operators.lengths import length_counts
from linework.operators.records import filter_last_field
from linework.operators.words import count_words, words
from linework.plans import sql
from linework.plans.counters import COUNTER_TOTALS_SQL
from linework.plans.inputs import exported, read_non_null_lines, read_side_file
from linework.plans.words import STOP_WORDS_SQL, WORD_COUNTS_SQL
from linework.sinks.text import COPY_COLUMN, write_copies, write_lines
from linework.sources.outputs import (
    read_numbered_output,
    read_output,
    read_partitioned_output,
    split_columns,
)
from linework.sources.text import read_lines
from linework.storage.scratch import new_scratch_path


def _write_output(rows: DataFrame, single_file: bool = False) -> str:
    output_dir = new_scratch_path(rows.sparkSession, "output")
    write_lines(rows, output_dir, single_file)
    return output_dir


def stop_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stop word occurrences in the text, reading the stop word list from a side file."""
    with exported(
        read_side_file(spark, data_dir, "stop_words.txt").select("line")
    ) as path:
        stop_words = broadcast_if_small(words(read_lines(spark, path)).distinct())
    return count_words(read_non_null_lines(spark, data_dir, "text_lines")).join(
        stop_words, "word", "semi"
    )


STOP_WORD_COUNTS_SQL = (
    f"SELECT * FROM ({WORD_COUNTS_SQL}) WHERE word IN ({STOP_WORDS_SQL})"
)


def keyed_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each event line prefixed with its key and a tab, with quotes unescaped."""
    keyed_df = read_non_null_lines(spark, data_dir, "event_lines").select(
        event_key("line").alias("key"), "line"
    )
    return read_output(spark, _write_output(keyed_df))


KEYED_EVENT_LINES_SQL = (
    f"SELECT {sql.key()} || chr(9) || line AS line FROM {sql.EVENTS}"
)


def event_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct event IDs, one per line with no trailing delimiter."""
    event_ids = (
        with_event_id(read_non_null_lines(spark, data_dir, "event_lines"))
        .select("event_id")
        .distinct()
    )
    return read_output(spark, _write_output(event_ids))


EVENT_ID_LINES_SQL = f"SELECT DISTINCT event_id AS line FROM {sql.EVENTS_WITH_ID}"


def counts_replacing_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write line length counts, overwrite them with word counts and return the final output."""
    lines = read_non_null_lines(spark, data_dir, "text_lines")
    output_dir = _write_output(length_counts(lines))
    write_lines(count_words(lines), output_dir)
    return split_columns(read_output(spark, output_dir), word="string", n="long")


def copied_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counter totals written in a single pass to a main output and two named copies."""
    totals = sum_by_key(
        parse_counters(read_non_null_lines(spark, data_dir, "counter_lines"))
    )
    output_dir = new_scratch_path(spark, "output")
    write_copies(totals, output_dir, [MAIN_OUTPUT, *NAMED_COPIES])
    return read_partitioned_output(spark, output_dir, COPY_COLUMN).drop("file_name")


COPIED_COUNTER_TOTALS_SQL = f"""
SELECT unnest(['main', 'name111', 'name222']) AS output_name, counter_key || chr(9) || total AS line
FROM ({COUNTER_TOTALS_SQL})
"""


def old_layout_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the records that use the legacy layout. Empty partitions produce no file."""
    legacy_df = filter_last_field(
        read_non_null_lines(spark, data_dir, "record_lines")
    ).select("line")
    return read_output(spark, _write_output(legacy_df))


def length_counts_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write line counts by ascending length to a single file and return it with line numbers."""
    counts = length_counts(read_non_null_lines(spark, data_dir, "text_lines")).orderBy(
        "line_length"
    )
    return read_numbered_output(spark, _write_output(counts, single_file=True))


LENGTH_COUNT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY size) AS line_no, size || chr(9) || count(*) AS line
FROM (SELECT {sql.length()} AS size FROM {sql.TEXT}) GROUP BY size
"""
