"""Queries that sort text."""

from pyspark.sql import DataFrame, SparkSession

from linework.jobs.sorting import (
    write_replicated_side_file,
    write_sorted_lengths,
    write_sorted_lines,
)
from linework.operators import sorting
from linework.plans import sql
from linework.plans.inputs import (
    exported,
    read_non_null_lines,
    read_side_file,
    create_table_job,
    text_job,
)
from linework.sources.outputs import read_numbered_output

_NOTICE_FILE = "notice.txt"


def sort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all text lines in byte order and return them numbered across the output files."""
    files = create_table_job(spark, data_dir, "text_lines")
    write_sorted_lines(files)
    return read_numbered_output(spark, files.output)


NUMBERED_LINES_SQL = (
    f"SELECT row_number() OVER (ORDER BY line) AS line_no, line FROM {sql.TEXT}"
)


def sort_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line lengths in ascending order."""
    return sorting.sort_line_lengths(read_non_null_lines(spark, data_dir, "text_lines"))


SORTED_LENGTHS_SQL = (
    f"SELECT {sql.length()} AS line_length FROM {sql.TEXT} ORDER BY line_length"
)


def sort_line_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the length sorting job on text files and return its output with line numbers."""
    with text_job(spark, data_dir, "text_lines") as files:
        write_sorted_lengths(files)
    output_df = read_numbered_output(spark, files.output)
    return output_df.select("line_no", output_df.line.cast("long").alias("line_length"))


NUMBERED_LENGTHS_SQL = f"""
SELECT row_number() OVER (ORDER BY line_length) AS line_no, line_length FROM ({SORTED_LENGTHS_SQL})
"""


def uniq_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines in byte order with their occurrence counts."""
    return sorting.distinct_line_counts(
        read_non_null_lines(spark, data_dir, "text_lines")
    )


DISTINCT_LINE_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY line) AS line_no, line, count(*) AS n
FROM {sql.TEXT} GROUP BY line
"""


def side_line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each notice line needed to replicate the notice once per text line."""
    notice_df = read_side_file(spark, data_dir, _NOTICE_FILE)
    return sorting.count_side_line_copies(
        read_non_null_lines(spark, data_dir, "text_lines"), notice_df
    )


SIDE_LINE_COPIES_SQL = f"""
SELECT line, count(*) * (SELECT count(line) FROM text_lines) AS n
FROM side_lines WHERE file_name = '{_NOTICE_FILE}' GROUP BY line
"""


def replicate_side_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each notice line once per text line and sort ascending."""
    notice_df = read_side_file(spark, data_dir, _NOTICE_FILE)
    return sorting.replicate_side_lines(
        read_non_null_lines(spark, data_dir, "text_lines"), notice_df
    )


REPLICATED_LINES_SQL = f"""
SELECT unnest(repeat([line], n)) AS line FROM ({SIDE_LINE_COPIES_SQL}) ORDER BY 1
"""


def replicate_side_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the replication job on the text and notice files and return its numbered output."""
    notice_df = read_side_file(spark, data_dir, _NOTICE_FILE).select("line")
    with text_job(spark, data_dir, "text_lines") as files, exported(
        notice_df
    ) as notice_path:
        write_replicated_side_file(files, notice_path)
    return read_numbered_output(spark, files.output)


NUMBERED_REPLICATED_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY line) AS line_no, line FROM ({REPLICATED_LINES_SQL})
"""
