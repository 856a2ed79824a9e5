"""Streaming sources that read lines from files as they arrive in a directory.

Each file is read once, so it must be complete when it appears: write it under a hidden name first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import DataStreamReader

from linework.functions.files import folder_name
from linework.sources.tables import LINE_TABLE_SCHEMA
from linework.storage.filesystem import is_file
from linework.storage.paths import escape_glob

MAX_BATCH_BYTES = 64 << 30


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int
) -> DataStreamReader:
    # By default, Spark ignores a file that is a week older than the newest one it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
    )


def stream_line_table(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream rows with a non-null ``line`` from all line table files under ``folder``."""
    df = (
        _create_stream_reader(spark, max_batch_bytes)
        .schema(LINE_TABLE_SCHEMA)
        .parquet(folder)
    )
    return df.filter(col("line").isNotNull())


def stream_stored_table(spark: SparkSession, path: str, has_landed: bool) -> DataFrame:
    """The rows with a readable line of a line table, be it one file, many or partition folders.

    Until it ``has_landed``, the stream sees no file. A restarted job then finds them all.
    """
    reader = _create_stream_reader(spark, MAX_BATCH_BYTES).schema(LINE_TABLE_SCHEMA)
    # File names cannot contain a slash, so the "/" filter matches nothing.
    reader = reader.options(
        recursiveFileLookup=False, pathGlobFilter="*" if has_landed else "/"
    )
    # File streams treat a plain path as a directory, so match a single file with a {name} glob.
    parent_dir, separator, name = escape_glob(path).rpartition("/")
    glob = (
        f"{parent_dir}{separator}{{{name}}}"
        if is_file(spark, path)
        else escape_glob(path)
    )
    return reader.parquet(glob).filter(col("line").isNotNull())


def stream_text_files(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream all text files under ``folder`` as rows of ``feed``, ``landed_at`` and ``line``.

    ``feed`` is the name of the file's parent directory and ``landed_at`` is its modification time.
    """
    raw_df = _create_stream_reader(spark, max_batch_bytes).text(folder)
    return raw_df.select(
        folder_name("_metadata.file_path").alias("feed"),
        col("_metadata.file_modification_time").alias("landed_at"),
        make_valid_utf8("value").alias("line"),
    )
