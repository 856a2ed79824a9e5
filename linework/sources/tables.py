"""Line tables: Parquet tables with one row per line ingested from a text file.

``file_id`` and ``byte_offset`` locate the line, ``feed`` identifies the file's sender and
``landed_at`` is its arrival time. ``feed`` is null when unknown and ``line`` is null when
unreadable. A file that was ingested twice has all its rows duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linework.sources.text import Paths, to_path_list

LINE_TABLE_SCHEMA = (
    "file_id long, byte_offset long, feed string, landed_at timestamp, line string"
)
SIDE_TABLE_SCHEMA = "file_name string, line_no long, line string"

# Rows that match on these columns are duplicates of the same source line.
POSITION_COLUMNS = ("file_id", "byte_offset")
# Sort key for arrival order.
ARRIVAL_COLUMNS = ("landed_at", *POSITION_COLUMNS)


def read_line_table(
    spark: SparkSession, paths: Paths, keep_unreadable: bool = False
) -> DataFrame:
    """Read one or more line tables, dropping rows with a null ``line`` by default."""
    df = spark.read.schema(LINE_TABLE_SCHEMA).parquet(*to_path_list(paths))
    return df if keep_unreadable else df.filter(col("line").isNotNull())


def read_side_table(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read ``line_no`` and ``line`` for one small auxiliary file stored in a side table."""
    df = spark.read.schema(SIDE_TABLE_SCHEMA).parquet(path)
    return df.filter(col("file_name") == file_name).select("line_no", "line")
