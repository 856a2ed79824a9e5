"""Tests for task failure recovery and the storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count

from linework.operators.ordering import number_rows, sort_rows
from linework.plans import records, sorting, words
from linework.session import session_settings
from linework.sinks.text import write_lines
from linework.storage import scratch
from tests.support import fail_first_task_attempts, collect_tuples, read_output_lines


def test_task_retries_do_not_drop_or_duplicate_sorted_lines(spark, tmp_path):
    digits_df = fail_first_task_attempts(
        spark.range(0, 600, numPartitions=3).select(col("id") % 2)
    )
    write_lines(
        fail_first_task_attempts(sort_rows(digits_df.toDF("digit"), "digit")),
        str(tmp_path),
    )
    assert read_output_lines(tmp_path) == ["0"] * 300 + ["1"] * 300


def test_task_retries_preserve_row_numbers(spark, as_if_large):
    numbered_df = number_rows(
        fail_first_task_attempts(spark.range(0, 90, numPartitions=3)), ["id"], "no"
    )
    assert sorted(collect_tuples(fail_first_task_attempts(numbered_df))) == [
        (n + 1, n) for n in range(90)
    ]


@pytest.mark.parametrize("store", [scratch.checkpoint_with, scratch.save_with])
def test_task_retries_do_not_double_count_metrics(spark, store):
    df, metrics = store(
        fail_first_task_attempts(spark.range(0, 90, numPartitions=3)), n=count("*")
    )
    assert df.count() == metrics["n"] == 90


@pytest.mark.parametrize(
    "query", [sorting.uniq_line_counts, records.account_running_totals, words.word_rank]
)
def test_results_survive_executor_loss(spark, as_if_large, odd_data, query):
    result_df = query(spark, odd_data)
    expected = sorted(collect_tuples(result_df))

    sc = spark.sparkContext._jsc.sc()
    assert sc.getPersistentRDDs().isEmpty()
    sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
    assert sorted(collect_tuples(result_df)) == expected


def test_checkpoints_are_written_to_shared_directory(spark):
    scratch.checkpoint(spark.range(3))
    shared_dir = Path(urlparse(scratch.get_checkpoint_dir(spark)).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(shared_dir) and any(
        checkpoint_dir.glob("rdd-*/part-*")
    )


def test_cleanup_removes_only_files_from_current_run(spark, tmp_path):
    (tmp_path / "of someone else").touch()
    scratch.get_checkpoint_dir(spark)
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(
        spark, allow_core_confs | {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        write_lines(spark.range(3), scratch.new_scratch_path(spark, "lines"))
        assert len(list(tmp_path.iterdir())) == 2
        scratch.cleanup_scratch_dirs(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of someone else"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_directory(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
