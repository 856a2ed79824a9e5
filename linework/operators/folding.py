"""Merge multiline records into one line each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from linework.operators.ordering import get_range_partition_count, running_totals
from linework.sources.tables import POSITION_COLUMNS

BLANK_LINE = r"[ \t]*"


def merge_multiline_records(
    lines: DataFrame, separator: str = BLANK_LINE, joiner: str = " "
) -> DataFrame:
    """Concatenate each run of a file's lines between separators into one ``record_text``.

    A separator is a line that fully matches the regular expression. Records are numbered by a
    running count of separators, so a huge file is distributed across many tasks and only the lines
    of a single record are collected together. Duplicate rows count once.

    Returns:
        ``file_id``, the ``first_offset`` and ``n_lines`` of the record, and ``record_text``.
    """
    is_separator = col("line").rlike(rf"\A(?:{separator})\z")
    marked = lines.select(
        *POSITION_COLUMNS, when(~is_separator, col("line")).alias("line")
    ).distinct()
    increments = {"record": isnull("line").cast("int")}
    sorted_lines = sort_array(collect_list(struct("byte_offset", "line")))["line"]
    return (
        running_totals(
            marked,
            "file_id",
            ["byte_offset"],
            increments,
            get_range_partition_count(lines),
        )
        .filter(isnotnull("line"))
        .groupBy("file_id", "record")
        .agg(
            F.min("byte_offset").alias("first_offset"),
            count("*").alias("n_lines"),
            array_join(sorted_lines, joiner).alias("record_text"),
        )
        .drop("record")
    )
