"""Approximate aggregates using mergeable sketches, which shuffle kilobytes per task, not the keys.

Sketches are merged in two stages so that no single task has to merge those of all other tasks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from linework.functions.events import event_key
from linework.functions.times import utc_date
from linework.operators.ordering import up_to_current_row
from linework.operators.words import words

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
HLL_PRECISION = 14
_MERGE_BUCKETS = 256
# The error of a frequent-items sketch is at most this factor times n_items / n_counters.
_FREQUENT_ITEMS_ERROR = 3.5


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS))


def merge_sketches(sketches: DataFrame, group_col: str) -> DataFrame:
    """Merge results of :func:`build_hll_sketches` into one row per group."""
    agg_exprs = [F.sum("n").alias("n"), hll_union_agg("sketch").alias("sketch")]
    return sketches.groupBy(group_col).agg(*agg_exprs)


def build_hll_sketches(df: DataFrame, value: Column, group_col: str) -> DataFrame:
    """Compute the exact row count ``n`` and a HyperLogLog ``sketch`` of the values per group."""
    # Hash the values first because the sketch ignores empty strings.
    partial_sketches = (
        df.select(
            group_col, xxhash64(value).alias("hash"), _merge_bucket().alias("lane")
        )
        .groupBy(group_col, "lane")
        .agg(
            count("*").alias("n"), hll_sketch_agg("hash", HLL_PRECISION).alias("sketch")
        )
    )
    return merge_sketches(partial_sketches, group_col)


def estimate_vocabulary(lines: DataFrame, group_col: str = "feed") -> DataFrame:
    """Return ``n_tokens`` and estimated distinct words (``approx_words``) per group and overall."""
    group_sketches = build_hll_sketches(words(lines, group_col), col("word"), group_col)
    total_sketch = group_sketches.agg(
        coalesce(F.sum("n"), lit(0)).alias("n"), hll_union_agg("sketch").alias("sketch")
    )
    combined_df = group_sketches.withColumn("is_total", lit(False)).unionByName(
        total_sketch.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_words")
    return combined_df.select(
        "is_total", group_col, col("n").alias("n_tokens"), estimate
    )


def build_daily_key_sketches(lines: DataFrame) -> DataFrame:
    """Build one persistable sketch of the event keys per ``landed_day``."""
    dated_lines = lines.withColumn("landed_day", utc_date("landed_at"))
    return build_hll_sketches(dated_lines, event_key("line"), "landed_day")


def estimate_keys_to_date(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keys from :func:`build_daily_key_sketches` output."""
    cumulative_sketch = hll_union_agg("sketch").over(
        up_to_current_row(Window.orderBy("landed_day"))
    )
    return daily_sketches.select(
        "landed_day",
        col("n").alias("n_lines"),
        hll_sketch_estimate("sketch").alias("approx_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_keys_to_date"),
    )


def estimate_frequent_words(lines: DataFrame, share: float) -> DataFrame:
    """Find words that make up at least ``share`` of all tokens, with estimated counts ``approx_n``.

    All such words are returned, and none below half that share. The count error is at most
    ``share / 4`` times the number of tokens. Memory usage depends only on ``share``.
    """
    n_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    sketch = expr(f"approx_top_k_accumulate(word, {n_counters})")
    candidates = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {math.ceil(2 / share)})"
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    return (
        words(lines)
        .withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy(lit(True))
        .agg(F.sum("n").alias("n_tokens"), candidates.alias("candidates"))
        .select("n_tokens", inline("candidates").alias("word", "approx_n"))
        .filter(col("approx_n") >= 0.75 * share * col("n_tokens"))
        .drop("n_tokens")
    )
