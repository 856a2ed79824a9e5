"""Tests for joins and group totals on skewed data, where half of the rows share one key."""

from pyspark.sql.functions import col, lit, repeat

from linework.operators.joins import (
    skew_safe_left_join,
    materialize_with_size,
    with_group_total,
)
from linework.session import session_settings
from tests.support import get_max_partition_fraction, get_physical_plan, collect_tuples

N_ROWS = 4000


def get_skewed_key(row_id):
    return (
        None if row_id % 100 == 1 else "hot" if row_id % 2 == 0 else str(row_id % 500)
    )


def make_skewed_df(spark):
    return spark.createDataFrame(
        [(get_skewed_key(n), n) for n in range(N_ROWS)], "key string, id long"
    )


def join_name_lookup(spark):
    names = {key: f"name of {key}" for key in ["hot", "unused", *map(str, range(200))]}
    lookup_df = spark.createDataFrame(list(names.items()), "key string, name string")
    joined_df = skew_safe_left_join(
        make_skewed_df(spark), lookup_df, ["key"], spread_by=["id"]
    ).select("id", "key", "name")
    assert sorted(collect_tuples(joined_df)) == [
        (n, get_skewed_key(n), names.get(get_skewed_key(n))) for n in range(N_ROWS)
    ]
    return joined_df


def test_small_table_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(join_name_lookup(spark))


def test_large_table_join_distributes_hot_key_across_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = join_name_lookup(spark)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.25


def test_size_is_measured_on_uncompressed_values(spark):
    _, n_bytes = materialize_with_size(
        spark.range(100).select(repeat(lit("é"), 500).alias("text"))
    )
    assert 100_000 <= n_bytes < 110_000


def test_group_totals_avoid_partition_skew(spark):
    totals = {}
    for row_id in range(N_ROWS):
        totals[get_skewed_key(row_id)] = totals.get(get_skewed_key(row_id), 0) + row_id
    result = with_group_total(
        make_skewed_df(spark),
        "key",
        col("id"),
        "total",
        spread_by="id",
        partitions=8,
        hot_rows=30,
    )
    expected = [
        (get_skewed_key(row_id), row_id, totals[get_skewed_key(row_id)])
        for row_id in range(N_ROWS)
    ]
    assert sorted(collect_tuples(result), key=lambda row: row[1]) == expected
    assert get_max_partition_fraction(result) < 0.25
