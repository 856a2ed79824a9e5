"""Tests for cluster-scale behaviour: partition skew, deterministic retries and scratch cleanup."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, when

from linework.llm.language_model import score_documents
from linework.llm.line_dedup import remove_similar_lines
from linework.llm.mixing import round_robin_weights, mix_documents
from linework.llm.piece_codec import encode_documents
from linework.llm.simhash import drop_near_duplicates
from linework.llm.skew import hot_keys, salted_join
from linework.llm.substring_dedup import remove_repeats
from linework.llm.vocabulary import load_vocabulary
from linework.llm.workspace import Workspace
from linework.session import session_settings
from tests.llm.corpus import documents, apply_random_edits, sort_rows, generate_words
from tests.support import (
    get_max_partition_fraction,
    fail_first_task_attempts,
    get_physical_plan,
)

OPERATORS = {
    "substrings": remove_repeats,
    "lines": remove_similar_lines,
    "scores": lambda docs: score_documents(docs, col("doc_id") % 3 > 0).scores,
    "simhash": drop_near_duplicates,
    "mix": lambda docs: mix_documents(
        docs, round_robin_weights([3, 1]), block_words=50
    ),
    "tokens": lambda docs: encode_documents(docs, load_vocabulary(), chunk_chars=700),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_task_failures_and_shuffle_loss(
    spark, as_if_large, name
):
    rng = random.Random(1)
    originals = [generate_words(rng, 120) for _ in range(5)]
    rows = [
        (n, " ".join(apply_random_edits(rng, originals[n % 5], n % 4)), "ab"[n % 2])
        for n in range(40)
    ]
    expected = sort_rows(OPERATORS[name](documents(spark, rows)).collect())

    result = OPERATORS[name](fail_first_task_attempts(documents(spark, rows[::-1])))
    assert sort_rows(result.collect()) == expected
    jvm_sc = spark.sparkContext._jsc.sc()
    assert jvm_sc.getPersistentRDDs().isEmpty()
    jvm_sc.env().mapOutputTracker().removeOutputsOnExecutor(jvm_sc.env().executorId())
    assert sort_rows(result.collect()) == expected


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).withColumn(
        "anchor", when(col("id") % 3 > 0, col("id") % 999)
    )
    df = df.fillna(-1)
    counts_df = df.groupBy("anchor").agg(count("*").alias("n"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        hot_keys_df = hot_keys(counts_df, 30_000)
        assert [row.anchor for row in hot_keys_df.collect()] == [-1]
        joined_df = salted_join(df, counts_df, hot_keys_df, spread_by=["id"])
        assert (
            joined_df.count() == 30_000 and get_max_partition_fraction(joined_df) < 0.12
        )


def test_broadcasts_join_side_only_when_measured_size_is_small(spark, as_if_large):
    with Workspace() as workspace:
        small, large = (
            spark.range(9).join(workspace.join_side(spark.range(n)), "id")
            for n in (2, 99)
        )
        assert "Broadcast" in get_physical_plan(
            small
        ) and "Broadcast" not in get_physical_plan(large)


def test_failed_job_cleans_up_intermediate_tables_but_keeps_results(spark):
    with pytest.raises(RuntimeError, match="stopped"), Workspace() as workspace:
        tables = [
            workspace.store(spark.range(3), persistent).rows
            for persistent in (False, True)
        ]
        raise RuntimeError("stopped")
    exists = [Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables]
    assert exists == [False, True]
