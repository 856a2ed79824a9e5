"""Readers for text files stored in an archive table, one row per file.

Millions of small files are slow to list and open, so they are often stored in a table with the
columns ``file_path`` (relative), ``landed_at`` and ``file_bytes``. Path and line semantics match
:mod:`linework.sources.text`, and ``.gz`` is the only supported compression format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    col,
    concat,
    count_if,
    explode,
    lit,
    size,
)

from linework.functions.files import is_hidden
from linework.sources.contents import explode_file_lines
from linework.sources.text import Paths, to_path_list
from linework.storage.paths import glob_regex, split_path

ARCHIVE_SCHEMA = "file_path string, landed_at timestamp, file_bytes binary"
# The archive's root folder, which exists even if the archive is empty.
ROOT = "."


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive table, with one row per file."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def _matches_path(path: str, recursive: bool) -> Column:
    pattern = "".join(
        f"/{glob_regex(segment)}" for segment in split_path(path) if segment != ROOT
    )
    depth_quantifier = "*" if recursive else "?"
    return concat(lit("/"), "file_path").rlike(
        rf"\A{pattern}(/[^/]+){depth_quantifier}\z"
    )


def _require_matches(archive_df: DataFrame, paths: list[str]) -> None:
    if not paths:
        return
    match_counts = archive_df.agg(
        *(count_if(_matches_path(path, recursive=True)) for path in paths)
    ).first()
    for path, n_files in zip(paths, match_counts):
        if not n_files:
            raise FileNotFoundError(
                f"the input path {path} matches nothing in the archive"
            )


def read_archived_lines(
    archive_df: DataFrame, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read the lines of the archived files that match the given paths.

    Each row has its file's ``landed_at`` and ``file_path``, a byte ``position`` and a ``line``.
    A file matching several paths is read and decoded once, and its lines are repeated per match.
    """
    paths = to_path_list(paths)
    _require_matches(archive_df, [path for path in paths if path != ROOT])
    path_matches = array(*(_matches_path(path, recursive) for path in paths))
    match_count = size(array_remove(path_matches, False))
    matched_df = archive_df.withColumn("readings", match_count)
    matched_df = matched_df.filter(~is_hidden("file_path") & (col("readings") > 0))
    return (
        explode_file_lines(matched_df)
        .withColumn("line", explode(array_repeat("line", "readings")))
        .select("landed_at", "file_path", "position", "line")
    )
