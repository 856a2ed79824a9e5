"""Read text files into DataFrames with one row per line.

An input path is a file, directory or glob, and must have at least one match. A directory expands to
the files directly in it, or to all files below it with ``recursive``. Files and directories whose
name starts with ``_`` or ``.`` are skipped, unless the path names such a directory explicitly. A
file is read once for every path that matches it.

Compression is detected from the file extension, and a corrupt file fails the job. LF, CR and CRLF
end a line. A leading byte-order mark is dropped and invalid UTF-8 is replaced with U+FFFD.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    split,
    struct,
    timestamp_micros,
)

from linework.functions.numbers import parse_long
from linework.session import get_partition_count
from linework.storage import filesystem
from linework.storage.paths import escape_glob, get_literal_prefix_depth, split_path

Paths = str | Sequence[str]

_FILE_PATH = "_metadata.file_path"


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more input paths to a list."""
    if not paths:
        raise ValueError("at least one input path is needed")
    return [paths] if isinstance(paths, str) else list(paths)


def _build_file_pattern(literal_depth: int, depth: int, recursive: bool) -> str:
    """Build a regex for the file URIs to read under a path of ``depth`` segments.

    Hidden names are excluded only after the first ``literal_depth`` segments.
    """
    min_segments = depth - literal_depth
    max_segments = "" if recursive else min_segments + 1
    return rf"\A[^/]*(//[^/]*)?+(/[^/]+){{{literal_depth}}}(/[^/_.][^/]*){{{min_segments},{max_segments}}}\z"


def _filter_files(df: DataFrame, pattern: str) -> DataFrame:
    # Spark prunes files by path at planning time, so excluded files are never opened. It also
    # re-evaluates the filter on every row, so only add it if there are files to exclude.
    path_matches = col("_metadata.file_path").rlike(pattern)
    return (
        df.filter(path_matches) if get_partition_count(df.filter(~path_matches)) else df
    )


def _exclude_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Expand a path to its files if it has subdirectories, so that Spark does not list them."""
    children = filesystem.glob_directory_flags(spark, f"{path}/*")
    if not any(children.values()):
        return [path]
    entries = filesystem.glob_directory_flags(spark, path) | children
    return [escape_glob(entry) for entry, is_dir in entries.items() if not is_dir]


def _scan(
    reader: DataFrameReader,
    spark: SparkSession,
    paths: Paths,
    recursive: bool,
    project: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the matching files. ``project`` selects columns while ``_metadata`` is available."""
    # A scan reads each file only once, so paths share a scan only if they cannot overlap: distinct
    # literal paths of equal depth.
    scan_groups = defaultdict(list)
    occurrences = Counter()
    for path in to_path_list(paths):
        location = filesystem.resolve_location(spark, path)
        literal_depth, depth = get_literal_prefix_depth(location.path), len(
            split_path(location.path)
        )
        occurrences[location] += 1
        scan_paths = scan_groups[
            literal_depth,
            depth,
            occurrences[location],
            location if literal_depth < depth else None,
        ]
        scan_paths += [path] if recursive else _exclude_subfolders(spark, path)

    # recursiveFileLookup also disables partition discovery.
    reader.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    dfs = [
        project(
            _filter_files(
                reader.load(group), _build_file_pattern(literal_depth, depth, recursive)
            )
        )
        for (literal_depth, depth, *_), group in scan_groups.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def _line_column() -> Column:
    return make_valid_utf8("value").alias("line")


def _source_metadata_columns() -> list[Column]:
    return [col("_metadata.file_modification_time").alias("landed_at"), col(_FILE_PATH)]


def _position_column() -> Column:
    block_start = col("_metadata.file_block_start")
    row_id = monotonically_increasing_id()
    return struct(block_start.alias("block"), row_id.alias("row")).alias("position")


def read_lines(spark: SparkSession, paths: Paths, recursive: bool = False) -> DataFrame:
    """Read text files as one row per ``line``."""
    reader = spark.read.format("text")
    return _scan(reader, spark, paths, recursive, lambda df: df.select(_line_column()))


def read_lines_with_metadata(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read each ``line`` with its ``landed_at``, ``file_path`` (a URI) and ``position``.

    ``landed_at`` is the file's modification time. ``position`` is an opaque sort key that orders
    the lines within a file.
    """
    reader = spark.read.format("text")
    columns = [*_source_metadata_columns(), _position_column(), _line_column()]
    return _scan(reader, spark, paths, recursive, lambda df: df.select(columns))


def read_raw_lines(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read non-gzip files as LF-delimited ``bytes``, with source metadata and ``file_size``."""
    raw_bytes = col("value").cast("binary").alias("bytes")

    def project(df: DataFrame) -> DataFrame:
        non_gzip_df = df.filter(~col(_FILE_PATH).endswith(".gz"))
        return non_gzip_df.select(
            *_source_metadata_columns(),
            "_metadata.file_size",
            _position_column(),
            raw_bytes,
        )

    return _scan(
        spark.read.format("text").option("lineSep", "\n"),
        spark,
        paths,
        recursive,
        project,
    )


def read_gzip_files(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read only gzip files, as ``landed_at``, ``file_path`` and compressed ``file_bytes``."""

    def project(df: DataFrame) -> DataFrame:
        gzip_df = df.filter(col(_FILE_PATH).endswith(".gz"))
        return gzip_df.select(
            *_source_metadata_columns(), col("content").alias("file_bytes")
        )

    return _scan(spark.read.format("binaryFile"), spark, paths, recursive, project)


def read_lines_with_embedded_metadata(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read lines prefixed with their source metadata, e.g. after small-file compaction.

    Each text line is ``landed_at`` (microseconds since the epoch), ``file_id``, ``byte_offset`` and
    the original ``line``, separated by tabs. A line without this prefix fails the job.
    """
    fields = split("line", "\t", 4)
    return read_lines(spark, paths, recursive).select(
        timestamp_micros(parse_long(get(fields, 0))).alias("landed_at"),
        parse_long(get(fields, 1)).alias("file_id"),
        parse_long(get(fields, 2)).alias("byte_offset"),
        coalesce(get(fields, 3), raise_error("a stamp is incomplete")).alias("line"),
    )
