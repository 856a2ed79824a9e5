"""Tokenizing and counting words."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    when,
)

from linework.functions.columns import with_pushdown_barrier
from linework.functions.text import tokens
from linework.operators.joins import broadcast_if_small, with_group_total
from linework.operators.ordering import top_per_group
from linework.sources.tables import POSITION_COLUMNS
from linework.storage.scratch import checkpoint_with


def words(lines: DataFrame, *keep_cols: str, text: str = "line") -> DataFrame:
    """Explode lines into one ``word`` row per token occurrence, preserving ``keep_cols``."""
    return lines.select(*keep_cols, explode(tokens(text)).alias("word"))


def tokenize(lines: DataFrame) -> DataFrame:
    """Emit ``word`` and ``n`` = 1 for every token occurrence, for a downstream sum by key."""
    return words(lines).withColumn("n", lit(1).cast("long"))


def count_words(lines: DataFrame, *group_cols: str, text: str = "line") -> DataFrame:
    """Count the occurrences ``n`` of each distinct ``word``, grouped by ``group_cols``."""
    return (
        words(lines, *group_cols, text=text)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("n"))
    )


def top_words(
    lines: DataFrame, stop_lines: DataFrame, k: int, group_col: str = "feed"
) -> DataFrame:
    """Return the ``k`` most frequent words per group, excluding the tokens in ``stop_lines``.

    Ties are broken by word. Stop words are removed after aggregation, so frequent words do not
    skew the anti join.
    """
    stop_words = broadcast_if_small(words(stop_lines).distinct())
    counts = count_words(lines, group_col).join(stop_words, "word", "left_anti")
    return top_per_group(counts, group_col, [desc("n"), "word"], k).select(
        group_col, "place", "word", "n"
    )


def build_word_postings(lines: DataFrame) -> DataFrame:
    """Build an inverted index with count ``n`` and ``first_offset`` per ``word`` and ``file_id``.

    Duplicate rows are counted once.
    """
    return (
        words(lines.select(*POSITION_COLUMNS, "line").distinct(), *POSITION_COLUMNS)
        .groupBy("word", "file_id")
        .agg(count("*").alias("n"), F.min("byte_offset").alias("first_offset"))
    )


def extract_bigrams(lines: DataFrame) -> DataFrame:
    """Pair each token (``first_word``) with the next (``second_word``, null at end of line)."""
    next_tokens = F.slice("tokens", 2, size("tokens"))
    bigrams = arrays_zip(
        col("tokens").alias("first_word"), next_tokens.alias("second_word")
    )
    return lines.select(with_pushdown_barrier(tokens("line")).alias("tokens")).select(
        inline(bigrams)
    )


def count_word_pairs(lines: DataFrame) -> DataFrame:
    """Return each bigram's count ``n`` and ``pair_share`` of bigrams with the same first word."""
    counts = (
        extract_bigrams(lines)
        .filter(col("second_word").isNotNull())
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("n"))
    )
    counts_with_total = with_group_total(
        counts, "first_word", col("n"), "total", spread_by="second_word"
    )
    return counts_with_total.withColumn("pair_share", col("n") / col("total")).drop(
        "total"
    )


def compare_periods(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare word counts between lines that landed before ``cutoff`` and those at or after it.

    ``status`` is ``new``, ``gone`` or ``kept``. For ``kept`` words, ``ratio`` is the relative
    frequency in the later period divided by that in the earlier period.
    """
    is_before = col("landed_at") < lit(cutoff)
    counts, totals = checkpoint_with(
        words(lines, "landed_at")
        .groupBy("word")
        .agg(
            count_if(is_before).alias("n_before"), count_if(~is_before).alias("n_after")
        ),
        before=F.sum("n_before"),
        after=F.sum("n_after"),
    )
    n_before = col("n_before")
    n_after = col("n_after")
    status = when(n_before == 0, "new").when(n_after == 0, "gone").otherwise("kept")
    ratio = (n_after / lit(totals["after"])) / (n_before / lit(totals["before"]))
    return counts.withColumns(
        {"status": status, "ratio": when(status == "kept", ratio)}
    )
