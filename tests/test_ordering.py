"""Tests for sorting, row numbering and running totals when a third or more of rows share a key."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, when

from linework.operators import ordering
from linework.operators.numbers import find_consecutive_runs, find_descents
from linework.session import session_settings
from tests.odd_tables import LONG_MAX, LONG_MIN
from tests.support import get_max_partition_fraction, collect_tuples, values

GROUPS = ["hot"] * 6 + [None] * 3 + ["", "a", "z"]


def make_skewed_data(spark, n_rows=900):
    rng = random.Random(1)
    rows = [
        (rng.choice(GROUPS), position, rng.randint(-50, 50))
        for position in range(n_rows)
    ]
    return rows, spark.createDataFrame(
        rng.sample(rows, n_rows), "g string, at long, amount long"
    )


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    value = when(col("id") % 3 > 0, 5).otherwise(col("id")).alias("value")
    sorted_df = ordering.sort_rows(
        spark.range(0, 24_000, numPartitions=32).select(value), "value"
    )
    assert values(sorted_df) == sorted(
        5 if number % 3 else number for number in range(24_000)
    )
    assert get_max_partition_fraction(sorted_df) < 0.2


def test_counting_sort_distributes_hot_value_across_partitions(spark):
    counts = {"b": 900_001, "a": 3, "": 1, "never": 0, "c": 77}
    counts_df = spark.createDataFrame(list(counts.items()), "value string, n long")
    expanded_df = ordering.expand_sorted_counts(counts_df, "value")
    assert expanded_df.toArrow()["value"].to_pylist() == sorted(
        Counter(counts).elements()
    )
    assert get_max_partition_fraction(expanded_df) < 0.2


@pytest.mark.parametrize("n_chunks", [1, 7, 40])
def test_running_totals_carry_across_chunks(spark, n_chunks):
    rows, df = make_skewed_data(spark)
    expected = set()
    for group in set(GROUPS):
        group_rows = [row for row in rows if row[0] == group]
        totals = accumulate(amount for *_, amount in group_rows)
        expected |= {
            (*row, n, total)
            for n, (row, total) in enumerate(zip(group_rows, totals), start=1)
        }

    sums = {"n": lit(1), "total": col("amount")}
    result = ordering.running_totals(df, "g", ["at"], sums, n_chunks)
    assert Counter(collect_tuples(result)) == Counter(expected)
    assert get_max_partition_fraction(result) < 1.5 / n_chunks


def test_running_totals_fail_only_if_a_prefix_sum_overflows(spark):
    def compute_totals(amounts):
        df = spark.createDataFrame(enumerate(amounts), "at long, amount long")
        sums = {"total": col("amount")}
        result = ordering.running_totals(
            df.withColumn("g", lit("a")), "g", ["at"], sums, 2
        )
        return values(result.orderBy("at").select("total"))

    extreme_amounts = [0, -LONG_MAX, LONG_MAX, LONG_MAX]
    assert compute_totals(extreme_amounts) == list(accumulate(extreme_amounts))
    with pytest.raises(Exception, match="beyond 64 bits"):
        compute_totals([LONG_MAX, 1, -5])


def test_percentiles_are_exact(spark):
    rows, df = make_skewed_data(spark)
    percentiles = [0, 1, 33, 50, 99, 100]
    expected = set()
    for group in set(GROUPS):
        group_amounts = sorted(amount for name, _, amount in rows if name == group)
        ranks = {
            pct: max(1, math.ceil(pct * len(group_amounts) / 100))
            for pct in percentiles
        }
        expected |= {
            (group, pct, group_amounts[rank - 1]) for pct, rank in ranks.items()
        }
    result = ordering.exact_percentiles(df, "g", "amount", percentiles)
    assert Counter(collect_tuples(result)) == Counter(expected)


@pytest.mark.parametrize("pushdown_threshold", ["1000", "1"])
def test_top_k_rows_per_group(spark, pushdown_threshold):
    rows, df = make_skewed_data(spark)
    expected = set()
    for group in set(GROUPS):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        expected |= {(*row, rank) for rank, row in enumerate(group_rows[:5], start=1)}
    conf = {"spark.sql.optimizer.windowGroupLimitThreshold": pushdown_threshold}
    with session_settings(spark, conf):
        top_df = ordering.top_per_group(df, "g", [desc("amount"), "at"], k=5)
        assert Counter(collect_tuples(top_df)) == Counter(expected)


def test_top_distinct_ignores_duplicates(spark):
    df = spark.createDataFrame(
        [(0,)] * 500 + [(number,) for number in range(9)], "x long"
    )
    assert collect_tuples(ordering.top_distinct(df, ["x"], k=3)) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_consecutive_runs_span_partitions_and_handle_int64_bounds(spark, as_if_large):
    numbers = [LONG_MIN, LONG_MIN + 1, *range(-400, 400), 7, 7, 401, LONG_MAX]
    runs_df = find_consecutive_runs(spark.createDataFrame(zip(numbers), "number long"))
    assert sorted(collect_tuples(runs_df)) == [
        (LONG_MIN, LONG_MIN + 1, 2),
        (-400, 399, 802),
        (401, 401, 1),
        (LONG_MAX, LONG_MAX, 1),
    ]


@pytest.mark.parametrize("block_bits", [(), (0,), (4, 5), (20, 42)])
def test_descents_are_found_within_and_across_blocks(spark, block_bits):
    files = {1: [1, 2, 1, 5, 5, 4], 2: [3, 3, 9], 3: [8]}
    rows = [
        (file_id, 10 * i, n)
        for file_id, numbers in files.items()
        for i, n in enumerate(numbers)
    ]
    df = spark.createDataFrame(rows * 2, "file_id long, byte_offset long, number long")
    expected = [(1, 6, 2, 20), (2, 3, 0, None), (3, 1, 0, None)]
    assert sorted(collect_tuples(find_descents(df, block_bits))) == expected
