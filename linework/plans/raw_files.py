"""Queries on a directory tree of raw text files stored as an archive table."""

from pyspark.sql import DataFrame, SparkSession

from linework.jobs import JobFiles
from linework.jobs.ingest import write_line_table
from linework.jobs.words import write_word_counts
from linework.operators.audit import audit_files
from linework.plans.inputs import table_path
from linework.sources.archive import ROOT, read_archived_lines, read_archive
from linework.sources.outputs import read_output, read_table_output, split_columns
from linework.sources.tables import LINE_TABLE_SCHEMA
from linework.storage.scratch import new_scratch_path


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, table_path(data_dir, "raw_files"))


def _create_recursive_job(spark: SparkSession, data_dir: str) -> JobFiles:
    archive_path = table_path(data_dir, "raw_files")
    output_dir = new_scratch_path(spark, "output")
    return JobFiles(spark, ROOT, output_dir, recursive=True, archive=archive_path)


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines recursively, handling mixed line endings, compression and encoding errors."""
    lines = read_archived_lines(_read_raw_files(spark, data_dir), ROOT, recursive=True)
    return lines.select("file_path", "line")


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lines of three overlapping input paths, reading a file once per matching path."""
    lines = read_archived_lines(
        _read_raw_files(spark, data_dir), ["in/*/*", "in/notes", "in/*/*.gz"]
    )
    return lines.select("file_path", "line")


def raw_files_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on the entire directory tree and return its output."""
    files = _create_recursive_job(spark, data_dir)
    write_word_counts(files)
    return split_columns(read_output(spark, files.output), word="string", n="long")


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire directory tree and return a line table for downstream queries."""
    files = _create_recursive_job(spark, data_dir)
    write_line_table(files)
    return read_table_output(spark, files.output, LINE_TABLE_SCHEMA)


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's encoding and line endings, and flag corrupt, hidden or empty files."""
    return audit_files(_read_raw_files(spark, data_dir))
