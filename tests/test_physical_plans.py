"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from linework import session
from linework.jobs.words import read_word_index, write_word_index
from linework.plans import events, lengths, numbers, records, sorting, words
from linework.plans.inputs import create_table_job
from linework.session import ensure_parallelism, get_partition_count, session_settings
from linework.sources.text import read_lines
from tests.support import get_data_dir, get_physical_plan, collect_tuples, write_files


def get_query_plan(spark, query):
    return get_physical_plan(query(spark, get_data_dir("sf0.001")))


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(
    [
        words.tokenize,
        lengths.token_length,
        lengths.metric_rows,
        numbers.parse_long,
        records.split_fields,
        records.filter_last_field,
        events.extract_key,
    ]
)
def test_row_level_queries_use_no_shuffle_or_python_udf(spark, query):
    assert not re.search("Exchange|Python", get_query_plan(spark, query))


@parametrize_queries([words.word_count, lengths.line_length_totals, events.one_per_key])
def test_partial_aggregation_precedes_single_shuffle(spark, query):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        reduce_side, shuffle, map_side = get_query_plan(spark, query).partition(
            "Exchange"
        )
    assert shuffle and "Exchange" not in map_side
    assert "partial_" in map_side and "Window" not in reduce_side


def test_input_is_repartitioned_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        get_partition_count(ensure_parallelism(spark.range(99, numPartitions=1)))
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(99, numPartitions=cores))
    )


@parametrize_queries([sorting.side_line_copies, sorting.replicate_side_file])
def test_side_file_is_replicated_without_join(spark, query):
    assert not re.search("Join|Cartesian", get_query_plan(spark, query))


@parametrize_queries([sorting.sort_line_lengths, sorting.replicate_side_file])
def test_duplicates_are_expanded_after_sort(spark, query):
    plan = get_query_plan(spark, query)
    assert plan.index("explode(array_repeat") < plan.index("Exchange")


def test_unused_columns_are_pruned(spark):
    assert "ReadSchema: struct<line:string>" in get_query_plan(
        spark, events.conflicting_events
    )


def test_top_words_limit_is_pushed_below_shuffle(spark):
    plan = get_query_plan(spark, words.top_words_without_stop_words)
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_record_is_split_once_for_all_predicates(spark):
    assert get_query_plan(spark, records.area_totals_lookup).count("split(") == 1


def test_word_lookup_reads_single_index_file(spark):
    job = create_table_job(spark, get_data_dir("sf0.1"), "text_lines")
    write_word_index(job)
    index_df, word_df = (
        read_word_index(spark, job.output, word) for word in (None, "ta")
    )
    assert get_partition_count(word_df) == 1 < get_partition_count(index_df)
    assert (
        sorted(collect_tuples(word_df))
        == sorted(collect_tuples(index_df.filter("word = 'ta'")))
        != []
    )


def test_hot_words_add_at_most_one_index_file_per_task(spark, monkeypatch):
    monkeypatch.setattr(session, "MIN_ROWS_PER_TASK", 100)
    job = create_table_job(spark, get_data_dir("sf0.01"), "text_lines")
    write_word_index(job, hot_files=3)
    index_df, hot_df = (
        read_word_index(spark, job.output, word) for word in (None, "ta")
    )
    assert len(index_df.inputFiles()) == 2 * session.get_shuffle_partitions(spark)
    assert (
        sorted(collect_tuples(hot_df))
        == sorted(collect_tuples(index_df.filter("word = 'ta' AND n_files > 3")))
        != []
    )
    rare_df = read_word_index(
        spark, job.output, index_df.filter("n_files = 2").first().word
    )
    assert (get_partition_count(rare_df), rare_df.count()) == (1, 2)


def test_read_lines_avoids_unnecessary_per_row_path_filter(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt": "a\n", "_SUCCESS": ""})
    assert "Filter " not in get_physical_plan(read_lines(spark, input_dir))
