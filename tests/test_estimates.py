"""Tests that compare approximate aggregations with exact counts."""

import pytest
from pyspark.sql.functions import col, count_if, translate, when

from linework.jobs import summaries
from linework.operators import bloom, sketches
from linework.plans import estimates, sql
from linework.plans.inputs import read_non_null_lines
from linework.plans.words import WORD_COUNTS_SQL
from tests.support import get_data_dir, connect_duckdb, collect_tuples


@pytest.fixture(params=["odd", "shared", "empty"])
def data_dir(request):
    if request.param == "shared":
        return get_data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_data")


def run_reference_query(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_vocabulary_size(spark, data_dir):
    statement = f"""
        SELECT grouping(feed) = 1, feed, count(*), count(DISTINCT word)
        FROM {sql.WORDS} GROUP BY ROLLUP (feed)"""
    expected = {
        row[:2]: (row[2], approx_count(row[3]))
        for row in run_reference_query(data_dir, statement)
    }
    result = collect_tuples(estimates.approx_vocabulary_size(spark, data_dir))
    assert len(result) == len(expected)
    assert {row[:2]: row[2:] for row in result} == expected


def test_daily_and_cumulative_distinct_event_counts(spark, data_dir):
    statement = f"""
        SELECT {sql.LANDED_AT}::DATE, list({sql.key()}) FROM {sql.EVENTS} GROUP BY 1 ORDER BY 1"""
    expected, seen_keys = [], set()
    for day, keys in run_reference_query(data_dir, statement):
        seen_keys.update(keys)
        expected.append(
            (day, len(keys), approx_count(len(set(keys))), approx_count(len(seen_keys)))
        )
    assert (
        sorted(collect_tuples(estimates.approx_distinct_events(spark, data_dir)))
        == expected
    )


def test_late_batch_updates_daily_summaries(spark, odd_data, tmp_path):
    lines_df = read_non_null_lines(spark, odd_data, "event_lines")
    table = summaries.daily_summary_table(spark, str(tmp_path))
    summaries.merge_daily_summaries(table, 1, lines_df.filter(col("file_id") == 1))
    summaries.merge_daily_summaries(table, 2, lines_df.filter(col("file_id") != 1))
    single_batch_df = sketches.estimate_keys_to_date(
        sketches.build_daily_key_sketches(lines_df)
    )
    assert collect_tuples(
        sketches.estimate_keys_to_date(table.read())
    ) == collect_tuples(single_batch_df)


def assert_frequent_words_within_bounds(reported, exact_counts):
    n_tokens = sum(exact_counts.values())
    assert len(reported) == len(dict(reported))
    assert {word for word, n in exact_counts.items() if n >= 0.001 * n_tokens} <= dict(
        reported
    ).keys()
    for word, estimate in reported:
        assert exact_counts[word] >= 0.0005 * n_tokens
        assert abs(estimate - exact_counts[word]) <= 0.00025 * n_tokens


def test_approx_frequent_words(spark, data_dir):
    reported = collect_tuples(estimates.approx_frequent_words(spark, data_dir))
    assert_frequent_words_within_bounds(
        reported, dict(run_reference_query(data_dir, WORD_COUNTS_SQL))
    )


def test_frequent_words_at_thresholds_with_long_tail(spark):
    row_id = col("id")
    word = when(row_id % 1000 == 0, "just in").when(row_id % 2000 == 1, "half")
    word = word.when(row_id.between(2, 401), "in one burst").otherwise(
        row_id.cast("string")
    )
    line = translate(word, " ", "_").alias("line")
    lines_df = spark.range(0, 400_000, numPartitions=5).select(line)
    reported = collect_tuples(sketches.estimate_frequent_words(lines_df, 0.001))
    exact_counts = lines_df.groupBy("line").count().toArrow().to_pydict()
    assert_frequent_words_within_bounds(
        reported, dict(zip(exact_counts["line"], exact_counts["count"]))
    )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    statement = f"""
        SELECT {sql.key()}, count(*) FILTER ({sql.LANDED_AT} >= '2016-06-11') AS n, count(*) > n
        FROM {sql.EVENTS} GROUP BY 1 HAVING n > 0"""
    expected = run_reference_query(data_dir, statement)
    result = collect_tuples(estimates.seen_event_filter(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(row[:2] for row in expected)

    maybe_seen = {key: is_match for key, _, is_match in result}
    assert all(maybe_seen[key] is True for key, _, seen in expected if seen)
    new_key_flags = [maybe_seen[key] for key, _, seen in expected if not seen]
    assert sum(new_key_flags) <= 0.01 * len(new_key_flags) + 2


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    keys_df = spark.range(200_000).select(col("id").cast("string").alias("key"), "id")
    bloom_df = bloom.build_filter(
        keys_df.filter("id < 100000"), "key", expected_keys=100_000
    )
    assert bloom_df.count() * 32 < 2 * 100_000
    grouped_probes = bloom.probe_filter(keys_df, "key", bloom_df).groupBy(
        col("id") < 100_000
    )
    match_counts = dict(collect_tuples(grouped_probes.agg(count_if("maybe_seen"))))
    assert match_counts[True] == 100_000
    assert match_counts[False] < 100_000 / 200
