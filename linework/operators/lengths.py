"""Totals, means and distributions of line and word lengths, in UTF-16 code units.

Distributions are computed from a count per length. Having d distinct lengths takes at least d^2/2
characters, so these histograms stay small for any input, and windows over them are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    shiftright,
    size,
    sqrt,
    try_divide,
    when,
)

from linework.functions.text import tokens, utf16_length
from linework.operators.ordering import (
    explode_percentiles,
    percentile_position,
    top_distinct,
    up_to_current_row,
)
from linework.operators.words import words
from linework.sources.tables import POSITION_COLUMNS

# Metric keys for the stored item count and total length.
COUNT, LENGTH = "count", "length"


def word_lengths(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per token occurrence, with ``word``, ``word_length`` and ``keep_cols``."""
    return words(lines, *keep_cols).withColumn("word_length", utf16_length("word"))


def emit_length_metrics(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Emit two rows of ``metric`` and ``amount`` per line: a count of 1, and its length."""
    metrics = [lit(1).cast("long").alias(COUNT), utf16_length("line").alias(LENGTH)]
    return lines.select(*keep_cols, *metrics).unpivot(
        list(keep_cols), [COUNT, LENGTH], "metric", "amount"
    )


def length_totals(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Return the row count and total length as ``metric`` and ``total``; no rows for empty input."""
    totals = df.agg(
        count("*").alias(COUNT), F.sum(utf16_length(text_col)).alias(LENGTH)
    )
    return totals.filter(col(COUNT) > 0).unpivot([], [COUNT, LENGTH], "metric", "total")


def mean_length(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Return one row with the ``mean_length`` of ``text_col``, which is null for empty input."""
    return df.agg(
        try_divide(F.sum(utf16_length(text_col)), count("*")).alias("mean_length")
    )


def length_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the line count ``n`` for each ``line_length``, grouped by ``group_cols``."""
    grouped = lines.groupBy(*group_cols, utf16_length("line").alias("line_length"))
    return grouped.agg(count("*").alias("n"))


def length_histogram(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return :func:`length_counts` plus ``n_up_to``, the number of lines of that length or less."""
    cumulative_window = up_to_current_row(
        Window.partitionBy(*group_cols).orderBy("line_length")
    )
    return length_counts(lines, *group_cols).withColumn(
        "n_up_to", F.sum("n").over(cumulative_window)
    )


def _contains_rank(rank: Column) -> Column:
    """Return whether a histogram row covers the given 1-based rank."""
    return rank.between(col("n_up_to") - col("n") + 1, col("n_up_to"))


def length_quantiles(
    lines: DataFrame, percentiles: Sequence[int], group_col: str = "feed"
) -> DataFrame:
    """Return line length percentiles as ``group_col``, ``pct``, ``n_lines`` and ``line_length``.

    The lines are not sorted. A count per length is smaller and faster to merge than a quantile
    sketch would be, and is exact.
    """
    return (
        length_histogram(lines, group_col)
        .withColumn("n_lines", F.sum("n").over(Window.partitionBy(group_col)))
        .withColumn("pct", explode_percentiles(percentiles))
        .filter(_contains_rank(percentile_position(col("pct"), col("n_lines"))))
        .select(group_col, "pct", "n_lines", "line_length")
    )


def describe_word_lengths(lines: DataFrame, group_col: str = "feed") -> DataFrame:
    """Return the count, mean, population stddev, exact median and max of word lengths per group."""
    length = col("word_length")
    n = col("n")
    n_tokens = col("n_tokens")
    group_window = Window.partitionBy(group_col)
    histogram = (
        word_lengths(lines, group_col)
        .groupBy(group_col, length)
        .agg(count("*").alias("n"))
        .withColumn(
            "n_up_to", F.sum(n).over(up_to_current_row(group_window.orderBy(length)))
        )
        .withColumn("n_tokens", F.sum(n).over(group_window))
        .withColumn("mean_length", F.sum(n * length).over(group_window) / n_tokens)
    )
    lower_median, upper_median = (
        F.max(when(_contains_rank(shiftright(n_tokens + offset, 1)), length))
        for offset in (1, 2)
    )
    sum_of_squares = F.sum(n * F.pow(length - col("mean_length"), 2))
    return histogram.groupBy(group_col, "n_tokens", "mean_length").agg(
        sqrt(sum_of_squares / F.sum(n)).alias("stddev_length"),
        ((lower_median + upper_median) / 2).alias("median_length"),
        F.max(length).alias("max_length"),
    )


def find_longest(lines: DataFrame, k: int) -> DataFrame:
    """Locate the ``k`` longest lines, breaking ties by position. Duplicate rows count once."""
    lengths = lines.select(*POSITION_COLUMNS, utf16_length("line").alias("line_length"))
    return top_distinct(lengths, [desc("line_length"), *POSITION_COLUMNS], k)


def describe_files(lines: DataFrame) -> DataFrame:
    """Compute ``wc``-style statistics for each file. Duplicate rows count once.

    Lines are measured before deduplication, so no text is shuffled.
    """
    line_metrics = lines.select(
        *POSITION_COLUMNS,
        size(tokens("line")).alias("n_tokens"),
        utf16_length("line").alias("length"),
        octet_length("line").alias("n_bytes"),
    )
    return (
        line_metrics.distinct()
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("n_tokens") == 0).alias("n_blank"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("length").alias("total_length"),
            F.max("length").alias("max_length"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
