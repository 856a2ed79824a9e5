"""Regex and literal phrase search, like ``grep``."""

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from linework.functions.columns import with_pushdown_barrier
from linework.operators.joins import broadcast_limit, materialize_with_size
from linework.operators.ordering import number_rows
from linework.storage.scratch import checkpoint

# Every Python worker holds an Aho-Corasick automaton tens of times the size of its phrases.
MAX_PHRASE_BYTES = 8 << 20


def rank_matches(lines: DataFrame, pattern: str) -> DataFrame:
    """Count and rank regex matches, returning ``match_text``, ``n``, ``n_lines`` and ``place``.

    Matches are ranked by descending count, with ties broken by text.
    """
    # Append each line's distinct matches to its full match list to get both counts in one pass.
    exploded_matches = posexplode(concat("matches", array_distinct("matches")))
    is_occurrence = col("index") < col("n_matches")
    matches = regexp_extract_all("line", lit(pattern), 0)
    counts = (
        lines.select(with_pushdown_barrier(matches).alias("matches"))
        .withColumn("n_matches", size("matches"))
        .select("n_matches", exploded_matches.alias("index", "match_text"))
        .groupBy("match_text")
        .agg(
            count_if(is_occurrence).alias("n"),
            count_if(~is_occurrence).alias("n_lines"),
        )
    )
    ranked_df = number_rows(counts, [desc("n"), "match_text"], "place")
    return ranked_df.select(*counts.columns, "place")


def _find_phrases(line_col: str, phrases: list[str]) -> Column:
    """Find the distinct phrases in a line in a single pass, regardless of the number of phrases."""

    @pandas_udf(ArrayType(StringType()))
    def match_phrases(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in phrases:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        for batch in batches:
            yield batch.map(
                lambda text: list({match for _, match in automaton.iter(text)})
            )

    return match_phrases(line_col) if phrases else array().cast("array<string>")


def count_phrases(lines: DataFrame, phrase_lines: DataFrame) -> DataFrame:
    """Count the ``n_lines`` and ``n_files`` that contain each distinct non-empty ``phrase``.

    Phrases are matched literally and counted independently. Every task needs the full phrase list,
    so an oversized list is split into batches and the text is scanned once per batch.
    """
    phrases = phrase_lines.where(col("line") != "").select(col("line").alias("phrase"))
    phrases, n_bytes = materialize_with_size(phrases.distinct())
    batch_bytes = max(1, min(broadcast_limit(lines.sparkSession), MAX_PHRASE_BYTES))
    n_batches = max(1, math.ceil(n_bytes / batch_bytes))

    def count_batch_matches(batch_id: int) -> DataFrame:
        batch = phrases.where(pmod(xxhash64("phrase"), lit(n_batches)) == batch_id)
        matched_phrases = _find_phrases("line", [row.phrase for row in batch.collect()])
        matches = lines.select("file_id", explode(matched_phrases).alias("phrase"))
        # Union in the phrases with a null file_id so that unmatched phrases get a count of 0.
        return (
            matches.unionByName(batch, allowMissingColumns=True)
            .groupBy("phrase")
            .agg(
                count("file_id").alias("n_lines"),
                count_distinct("file_id").alias("n_files"),
            )
        )

    if n_batches == 1:
        return count_batch_matches(0)
    # Checkpoint each batch before starting the next to keep only one batch of phrases in memory.
    return reduce(
        DataFrame.unionByName,
        (checkpoint(count_batch_matches(i)) for i in range(n_batches)),
    )
