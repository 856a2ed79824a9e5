"""Property-based tests for invariants that hold for any input lines and any partitioning."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from linework.operators.counters import sum_by_key
from linework.operators.events import deduplicate_lines_by_key
from linework.operators.lengths import length_totals, emit_length_metrics
from linework.operators.records import MISSING_FIELD, backfill_with_passthrough
from linework.operators.sorting import replicate_side_lines, sort_lines
from linework.operators.words import count_words, tokenize
from tests.support import collect_tuples, values

FRAGMENTS = [
    "a",
    "B",
    "é",
    "～",
    "\U0001f600",
    " ",
    "\t",
    "\x0b",
    "|",
    "2015-03",
    '"eventId":"',
    '"',
]
lines_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join), max_size=40
)
partition_count_strategy = st.integers(1, 4)
hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def make_partitioned_df(spark, lines, n_partitions=1):
    return spark.createDataFrame(zip(lines), "line string").repartition(n_partitions)


@hypothesis_settings
@given(lines_strategy, partition_count_strategy)
def test_word_counts_equal_summed_token_counts(spark, lines, n_partitions):
    df = make_partitioned_df(spark, lines, n_partitions)
    expected = Counter(re.findall("[^ \t]+", " ".join(lines)))
    assert dict(collect_tuples(count_words(df))) == expected
    assert dict(collect_tuples(sum_by_key(tokenize(df), "word", "n"))) == expected


@hypothesis_settings
@given(lines_strategy, partition_count_strategy)
def test_length_totals_equal_summed_length_metrics(spark, lines, n_partitions):
    df = make_partitioned_df(spark, lines, n_partitions)
    summed_df = sum_by_key(emit_length_metrics(df), "metric")
    assert sorted(collect_tuples(summed_df)) == collect_tuples(length_totals(df))


@hypothesis_settings
@given(lines_strategy, partition_count_strategy)
def test_sort_returns_all_lines_in_byte_order(spark, lines, n_partitions):
    assert values(
        sort_lines(make_partitioned_df(spark, lines, n_partitions))
    ) == sorted(lines, key=str.encode)


@hypothesis_settings
@given(lines_strategy, partition_count_strategy)
def test_deduplication_returns_input_lines_and_is_idempotent(
    spark, lines, n_partitions
):
    deduplicated_df = deduplicate_lines_by_key(
        make_partitioned_df(spark, lines, n_partitions)
    )
    lines_by_key = dict(collect_tuples(deduplicated_df))
    assert set(lines_by_key.values()) <= set(lines)
    assert (
        dict(collect_tuples(deduplicate_lines_by_key(deduplicated_df))) == lines_by_key
    )


@hypothesis_settings
@given(lines_strategy)
def test_backfill_is_idempotent(spark, lines):
    backfilled_df = backfill_with_passthrough(
        make_partitioned_df(spark, lines), MISSING_FIELD
    )
    assert sorted(
        values(backfill_with_passthrough(backfilled_df, MISSING_FIELD))
    ) == sorted(values(backfilled_df))


@hypothesis_settings
@given(lines_strategy, lines_strategy)
def test_side_lines_are_replicated_once_per_input_line(spark, lines, side_lines):
    replicated_df = replicate_side_lines(
        make_partitioned_df(spark, lines), make_partitioned_df(spark, side_lines)
    )
    assert values(replicated_df) == sorted(side_lines * len(lines), key=str.encode)
