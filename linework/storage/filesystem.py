"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any file system Spark supports.
"""

import os
from typing import NamedTuple

from pyspark.sql import SparkSession


class Location(NamedTuple):
    """An absolute path and its file system (scheme and authority)."""

    file_system: str
    path: str


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def resolve_location(spark: SparkSession, path: str) -> Location:
    """Resolve a path or glob against the default file system and working folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return Location(f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath())


def resolve_location_aliases(spark: SparkSession, path: str) -> set[Location]:
    """Return a path's location and, for ``file:`` paths, its location with symlinks resolved."""
    location = resolve_location(spark, path)
    if not location.file_system.startswith("file:"):
        return {location}
    return {location, location._replace(path=os.path.realpath(location.path))}


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def _to_string_list(spark: SparkSession, java_array) -> list[str]:
    # Join in the JVM to fetch all items in one Py4J call instead of several calls per item.
    sequence = _get_java_class(spark, "scala.collection.mutable.ArraySeq").make(
        java_array
    )
    return sequence.mkString("\0").split("\0")


def _get_status_paths(spark: SparkSession, statuses) -> list[str]:
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return _to_string_list(spark, paths)


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    """Return the sorted paths that match a glob."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, glob)
    statuses = file_system.globStatus(hadoop_path)
    return sorted(_get_status_paths(spark, statuses)) if statuses else []


def glob_directory_flags(spark: SparkSession, glob: str) -> dict[str, bool]:
    """Map each path that matches a glob to whether it is a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, glob)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return {}
    path_statuses = zip(
        _get_status_paths(spark, statuses), _to_string_list(spark, statuses)
    )
    return {
        path: f"{path}; isDirectory=true" in status for path, status in path_statuses
    }


def glob_names(spark: SparkSession, glob: str) -> list[str]:
    """Like :func:`glob_paths`, but return only the base names."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, glob)]


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory that the caller created earlier in this run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)
