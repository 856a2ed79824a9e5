"""Parse, sort and analyze files with one integer per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    when,
)

from linework.functions.columns import with_pushdown_barrier
from linework.functions.numbers import parse_long, try_parse_long
from linework.operators.ordering import number_rows, sort_rows
from linework.sources.tables import POSITION_COLUMNS

# A file's sort order is checked in blocks of 2^20 bytes, then 2^42 bytes, then as a whole, so no
# step sorts more than 2^22 rows together, regardless of the offsets.
BLOCK_BITS = (20, 42)


def parse_numbers(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``line`` with its ``number``. Drop malformed lines, or fail on them if ``strict``."""
    if strict:
        return lines.withColumn("number", parse_long("line")).drop("line")
    numbers = lines.withColumn("number", with_pushdown_barrier(try_parse_long("line")))
    return numbers.filter(col("number").isNotNull()).drop("line")


def parse_numbers_with_rejects(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return each row's ``number``, or its raw ``line`` if malformed. The other column is null."""
    parsed = lines.select(
        (parse_long if strict else try_parse_long)("line").alias("number"), "line"
    )
    return parsed.withColumn("line", when(isnull("number"), col("line")))


def sort_numbers(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return every ``number`` in ascending order, keeping duplicates."""
    return sort_rows(parse_numbers(lines.select("line"), strict), "number")


def find_consecutive_runs(numbers: DataFrame) -> DataFrame:
    """Return maximal ranges of consecutive values as ``run_start``, ``run_end`` and ``n_lines``.

    This is a gaps-and-islands query: a value minus its rank among the distinct values is constant
    within a run. Grouping by that difference means no task has to hold a whole run.
    """
    counts = numbers.groupBy("number").agg(count("*").alias("n"))
    return (
        number_rows(counts, ["number"], "place")
        .groupBy((col("number") - (col("place") - 1)).alias("run"))
        .agg(
            F.min("number").alias("run_start"),
            F.max("number").alias("run_end"),
            F.sum("n").alias("n_lines"),
        )
        .drop("run")
    )


def _merge_segments(segments: DataFrame, *group_cols: str) -> DataFrame:
    """Merge a file's segments within each group, checking for descents at their boundaries."""
    previous_tail = lag("tail").over(Window.partitionBy(*group_cols).orderBy("start"))
    first_descent = when(col("descends"), col("start")).otherwise(col("first_descent"))
    return (
        segments.withColumn("descends", col("head") < previous_tail)
        .groupBy(*group_cols)
        .agg(
            F.min("start").alias("start"),
            min_by("head", "start").alias("head"),
            max_by("tail", "start").alias("tail"),
            F.sum("n_numbers").alias("n_numbers"),
            (F.sum("n_descents") + count_if("descends")).alias("n_descents"),
            F.min(first_descent).alias("first_descent"),
        )
    )


def find_descents(
    numbers: DataFrame, block_bits: Sequence[int] = BLOCK_BITS
) -> DataFrame:
    """Count the numbers smaller than their predecessor in each file, and locate the first one.

    Duplicate rows count once. Each number starts as its own segment, and segments are merged within
    progressively larger blocks, so a huge file is distributed across many tasks.
    """
    deduplicated = numbers.select(*POSITION_COLUMNS, "number").distinct()
    segments = deduplicated.select(
        "file_id",
        col("byte_offset").alias("start"),
        col("number").alias("head"),
        col("number").alias("tail"),
        lit(1).alias("n_numbers"),
        lit(0).alias("n_descents"),
        lit(None).cast("long").alias("first_descent"),
    )
    for bits in block_bits:
        blocks = segments.withColumn("block", shiftright("start", bits))
        segments = _merge_segments(blocks, "file_id", "block")
    return _merge_segments(segments, "file_id").select(
        "file_id",
        "n_numbers",
        "n_descents",
        col("first_descent").alias("first_descent_offset"),
    )
