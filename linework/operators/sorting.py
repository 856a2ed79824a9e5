"""Global sorting of lines, line lengths and side files. Text sorts in UTF-8 byte order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from linework.operators.lengths import length_counts
from linework.operators.ordering import number_rows, expand_sorted_counts, sort_rows


def sort_lines(lines: DataFrame) -> DataFrame:
    """Return every ``line`` in ascending order, keeping duplicates."""
    return sort_rows(lines.select("line"), "line")


def sort_line_lengths(lines: DataFrame) -> DataFrame:
    """Return every ``line_length`` in ascending order. Only per-length counts are shuffled."""
    return expand_sorted_counts(length_counts(lines), "line_length")


def distinct_line_counts(lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with ``line_no`` and count ``n``, like ``sort | uniq -c``."""
    return number_rows(
        lines.groupBy("line").agg(count("*").alias("n")), ["line"], "line_no"
    )


def diff_lines(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``line`` whose counts ``n_left`` and ``n_right`` differ, like ``comm``.

    An empty result means both inputs contain the same lines, regardless of order or file layout.
    """
    is_left = col("is_left")
    return (
        left.select("line", lit(True).alias("is_left"))
        .unionByName(right.select("line", lit(False).alias("is_left")))
        .groupBy("line")
        .agg(count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right"))
        .filter(col("n_left") != col("n_right"))
    )


def count_side_line_copies(lines: DataFrame, side_lines: DataFrame) -> DataFrame:
    """Count the occurrences ``n`` of each side ``line`` in a cross join with the input lines.

    The result does not depend on the input text, so a row count replaces the join.
    """
    n_inputs = lines.agg(count("*")).scalar()
    return (
        side_lines.groupBy("line")
        .count()
        .select("line", (col("count") * n_inputs).alias("n"))
    )


def replicate_side_lines(lines: DataFrame, side_lines: DataFrame) -> DataFrame:
    """Repeat every side ``line`` once per input line, in ascending order."""
    return expand_sorted_counts(count_side_line_copies(lines, side_lines), "line")
