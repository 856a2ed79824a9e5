"""Parquet table writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linework.sinks.folders import REJECTED_FOLDER, mark_complete, replacing_writer
from linework.sinks.text import write_lines


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rejected: DataFrame | None = None,
) -> None:
    """Write a DataFrame as a Parquet table, overwriting the folder.

    Args:
        partition_by: Columns to partition the output by.
        rejected: Rejected rows to write as text to a hidden subfolder before the table is marked
            complete.
    """
    replacing_writer(df).partitionBy(*partition_by).parquet(folder)
    if rejected is not None:
        write_lines(rejected, f"{folder}/{REJECTED_FOLDER}")
    mark_complete(df.sparkSession, folder)
