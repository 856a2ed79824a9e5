"""Helpers that prepare the tables in a data directory as operator and job inputs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from linework.jobs import JobFiles
from linework.sinks.text import write_lines
from linework.sources.tables import POSITION_COLUMNS, read_line_table, read_side_table
from linework.storage.paths import escape_glob
from linework.storage.scratch import new_scratch_path, temporary_path


def table_location(data_dir: str, table: str) -> str:
    """Return the location of a Parquet table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def table_path(data_dir: str, table: str) -> str:
    """Return a glob-escaped input path that matches only the given table."""
    return escape_glob(table_location(data_dir, table))


def read_all_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all rows of a line table, including unreadable (null) lines."""
    return read_line_table(spark, table_path(data_dir, table), keep_unreadable=True)


def read_non_null_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a line table, dropping unreadable (null) lines."""
    return read_line_table(spark, table_path(data_dir, table))


def read_side_file(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    """Read the lines of one file from the ``side_lines`` table."""
    return read_side_table(spark, table_path(data_dir, "side_lines"), file_name)


@contextmanager
def exported(rows: DataFrame) -> Iterator[str]:
    """Export rows unchanged to text files and yield their input path, deleting them on exit."""
    with temporary_path(rows.sparkSession, "text") as temp_dir:
        write_lines(rows, temp_dir)
        yield escape_glob(temp_dir)


@contextmanager
def text_job(spark: SparkSession, data_dir: str, table: str) -> Iterator[JobFiles]:
    """Yield ``JobFiles`` with the table's lines as plain text input and a new output directory."""
    with exported(
        read_non_null_lines(spark, data_dir, table).select("line")
    ) as input_path:
        yield JobFiles(spark, input_path, new_scratch_path(spark, "output"))


@contextmanager
def stamped_job(spark: SparkSession, data_dir: str, table: str) -> Iterator[JobFiles]:
    """Like :func:`text_job`, but use the ``stamped`` format to preserve arrival metadata."""
    lines = read_non_null_lines(spark, data_dir, table).select(
        unix_micros("landed_at"), *POSITION_COLUMNS, "line"
    )
    with exported(lines) as input_path:
        yield JobFiles(
            spark, input_path, new_scratch_path(spark, "output"), input_format="stamped"
        )


def create_table_job(
    spark: SparkSession, data_dir: str, table: str, single_file: bool = False
) -> JobFiles:
    """Return ``JobFiles`` with the table itself as input and a new output directory."""
    output_dir = new_scratch_path(spark, "output")
    return JobFiles(
        spark,
        table_path(data_dir, table),
        output_dir,
        single_file,
        input_format="table",
    )


def split_by_arrival(
    lines: DataFrame, cutoffs: Sequence[datetime]
) -> dict[int, DataFrame]:
    """Split rows by ``landed_at`` into batches numbered from 1. Each cutoff starts a new batch."""
    batches = {}
    for batch_no, cutoff in enumerate(cutoffs, start=1):
        batches[batch_no] = lines.filter(col("landed_at") < lit(cutoff))
        lines = lines.filter(col("landed_at") >= lit(cutoff))
    return {**batches, len(cutoffs) + 1: lines}
