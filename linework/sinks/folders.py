"""Shared helpers for output folders: overwrites, success markers and partition value encoding."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_replace

from linework.functions.columns import ColumnOrName
from linework.storage import filesystem

SUCCESS_MARKER = "_SUCCESS"
# The leading underscore hides rejected lines from readers of the main output.
REJECTED_FOLDER = "_rejected"

_OVERWRITE_OPTIONS = {
    # Session-level dynamic partition overwrite would leave stale partitions from earlier runs.
    "partitionOverwriteMode": "static",
    # A session-level limit on records per file would split a single-file output.
    "maxRecordsPerFile": "0",
    # An output can take several writes, so defer the success marker until after the last.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def replacing_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that does not create a success marker."""
    return rows.write.mode("overwrite").options(**_OVERWRITE_OPTIONS)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the success marker to signal that the output is fully written."""
    filesystem.create_marker(spark, f"{folder}/{SUCCESS_MARKER}")


def encode_partition_value(column: ColumnOrName) -> Column:
    """Encode a string for use in a partition folder name.

    Spark writes null, the empty string and its own null placeholder, which starts with an
    underscore, to the same partition. Escaping with a leading tilde keeps them distinct.
    """
    return regexp_replace(column, r"\A(?=[_~]|\z)", "~")


def decode_partition_value(column: ColumnOrName) -> Column:
    """Decode a value produced by :func:`encode_partition_value`."""
    return regexp_replace(column, r"\A~", "")
