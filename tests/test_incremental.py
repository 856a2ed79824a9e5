"""Tests for incremental tables with replayed, out-of-order and failed batches."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from linework.jobs import incremental
from linework.operators.joins import anti_join_existing
from linework.operators.records import MISSING_FIELD
from linework.storage import batch_table, filesystem
from tests.support import make_lines_df, get_physical_plan, collect_tuples, values


def inject_failure(lines_df):
    failure_expr = when(col("byte_offset") > 0, raise_error("stopped"))
    return lines_df.withColumn("line", failure_expr.otherwise(col("line")))


@pytest.fixture
def counts(spark, tmp_path):
    return incremental.word_count_table(spark, str(tmp_path / "counts"))


def test_unwritten_table_is_empty(counts):
    assert not counts.exists()
    assert collect_tuples(counts.read()) == []


def test_batch_is_applied_exactly_once(spark, counts):
    batches = {1: ["a b a"], 2: ["b c"], -3: ["c"]}
    applied = [
        incremental.merge_word_counts(
            counts, batch_id, make_lines_df(spark, batches[batch_id])
        )
        for batch_id in (1, 2, 2, -3, 1, -3)
    ]
    assert applied == [True, True, False, True, False, False]
    assert sorted(collect_tuples(counts.read())) == [
        ("a", 2, 1, 1),
        ("b", 2, 1, 2),
        ("c", 2, -3, 2),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, counts, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped")

    incremental.merge_word_counts(counts, 1, make_lines_df(spark, ["a"]))
    second_batch_df = make_lines_df(spark, ["a", "b"])
    with pytest.raises(Exception, match="stopped"):
        incremental.merge_word_counts(counts, 2, inject_failure(second_batch_df))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(filesystem, "create_marker", fail_commit)
        incremental.merge_word_counts(counts, 2, second_batch_df)
    assert collect_tuples(counts.read()) == [("a", 1, 1, 1)]

    assert incremental.merge_word_counts(counts, 2, second_batch_df)
    assert sorted(collect_tuples(counts.read())) == [("a", 2, 1, 2), ("b", 1, 2, 2)]
    active_dirs = {Path(file).parent.name for file in counts.read().inputFiles()}
    unused_dirs = {Path(folder).name for folder in values(counts.unused_paths())}
    assert (
        unused_dirs
        == {path.name for path in Path(counts.folder).glob("0*")} - active_dirs
    )


def test_small_batches_do_not_rewrite_large_table(spark, counts, monkeypatch):
    monkeypatch.setattr(batch_table, "MAX_ADDED_BATCHES", 2)
    counts = replace(counts, rewrite_below_bytes=0)
    words = [f"w{i}" for i in range(5000)]
    incremental.merge_word_counts(counts, 0, make_lines_df(spark, words))

    for batch_id, n_unused in [(1, 0), (2, 0), (3, 3)]:
        incremental.merge_word_counts(counts, batch_id, make_lines_df(spark, ["w1"]))
        assert counts.unused_paths().count() == n_unused
        assert dict(collect_tuples(counts.read().select("word", "n"))) == Counter(
            words + ["w1"] * batch_id
        )


def test_merge_fails_on_concurrent_write(spark, counts):
    def write_concurrently(df):
        incremental.merge_word_counts(counts, 2, make_lines_df(spark, ["b"]))
        return df

    incremental.merge_word_counts(counts, 1, make_lines_df(spark, ["a"]))
    with pytest.raises(RuntimeError, match="another writer"):
        conflicting_table = replace(counts, combine=write_concurrently)
        incremental.merge_word_counts(conflicting_table, 3, make_lines_df(spark, ["c"]))
    assert sorted(values(counts.read().select("word"))) == ["a", "b"]


def test_event_table_is_append_only(spark, tmp_path):
    table = incremental.event_table(spark, str(tmp_path))
    incremental.merge_new_events(table, 1, make_lines_df(spark, ['"eventId":"a" 2']))
    initial_files = set(table.read().inputFiles())
    next_batch_df = make_lines_df(spark, ['"eventId":"a" 1', "no id", "no id"])
    for batch_id in (2, 3):
        incremental.merge_new_events(table, batch_id, next_batch_df)
    assert sorted(collect_tuples(table.read())) == [
        ("NOMatch", 2, "no id"),
        ("a", 1, '"eventId":"a" 2'),
    ]
    assert initial_files < set(table.read().inputFiles())


def test_small_batch_does_not_shuffle_existing_keys(spark, as_if_large):
    batch_df = spark.range(99_999, 100_002)
    new_rows_df = anti_join_existing(batch_df, spark.range(100_000), "id")
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Range \(0, 100000",
        get_physical_plan(new_rows_df),
    )
    assert sorted(values(new_rows_df)) == [100_000, 100_001]


@pytest.fixture
def stored_lines(spark, tmp_path):
    table = incremental.stored_line_table(spark, str(tmp_path))
    table.merge(1, make_lines_df(spark, ["1|2015-03-09|", "2|2015-06-01", ""]))
    return table


def test_second_backfill_is_noop(stored_lines):
    assert incremental.backfill_table(stored_lines, MISSING_FIELD)
    assert not incremental.backfill_table(stored_lines, MISSING_FIELD)
    expected = ["", "1|2015-03-09||\\N", "2|2015-06-01"]
    assert sorted(values(stored_lines.read().select("line"))) == expected


def test_backfill_rewrites_only_affected_files(spark, stored_lines):
    initial_files = set(stored_lines.read().inputFiles())
    incremental.backfill_table(stored_lines, "|x")
    (replaced_file,) = map(Path, values(stored_lines.unused_paths()))
    assert len(initial_files) > 1 and replaced_file.name in {
        Path(file).name for file in initial_files
    }
    replaced_file.unlink()

    stored_lines.merge(2, make_lines_df(spark, ["3|2015-01"]))
    incremental.backfill_table(stored_lines, "|y")
    incremental.backfill_table(stored_lines, "|z", pattern="x")
    expected = ["", "1|2015-03-09||x|z", "2|2015-06-01", "3|2015-01|y"]
    assert sorted(values(stored_lines.read().select("line"))) == expected


def test_non_idempotent_backfill_is_rejected(stored_lines):
    initial_lines = sorted(values(stored_lines.read().select("line")))
    with pytest.raises(Exception, match="still match"):
        incremental.backfill_table(stored_lines, "|")
    assert sorted(values(stored_lines.read().select("line"))) == initial_lines
