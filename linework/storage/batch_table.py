"""A Parquet table with atomic, idempotent batch commits.

Each change is written to a new subdirectory and becomes visible when an empty marker with the same
name is created under ``_commits``. A run that fails before then leaves the table unchanged and is
safe to retry. Data files are immutable, so concurrent readers are unaffected. Only one writer at a
time is supported.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substring_index
from pyspark.sql.types import StructType

from linework.operators.joins import broadcast_if_small, materialize_with_size
from linework.storage import filesystem
from linework.storage.paths import escape_glob

# A merge compacts the table once this many appended batches have accumulated.
MAX_ADDED_BATCHES = 32

# Commit kinds: a full snapshot, appended rows, or replacements for some files.
_WHOLE, _ADDED, _PATCH = "whole", "added", "patch"
_REPLACED_FILES = "_replaced"
_FILE = "_file"


class _Commit(NamedTuple):
    sequence: str
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return "-".join(self)


def _next_commit(commits: list[_Commit], kind: str, batch: object) -> _Commit:
    return _Commit(f"{len(commits):010d}", kind, uuid.uuid4().hex[:8], str(batch))


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest full snapshot and all commits after it."""
    snapshot_indices = [
        index for index, commit in enumerate(commits) if commit.kind == _WHOLE
    ]
    return commits[max(snapshot_indices, default=0) :]


@dataclass(frozen=True)
class BatchTable:
    """A persistent table that is updated in numbered batches.

    Attributes:
        schema: The table schema as a DDL string.
        combine: Reduces rows to one per key, e.g. by summing counts or keeping the latest row. It
            must be associative and commutative. If omitted, batches are appended.
        rewrite_below_bytes: A table below this size is fully rewritten on every merge. A larger
            table stores batches separately and merges on read until enough have accumulated to
            justify compaction. This avoids scanning a huge table for each small batch.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    rewrite_below_bytes: int = 4 << 20

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def has_batch(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return any(commit.batch == str(batch) for commit in self._commits())

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. The result is empty if there are no commits."""
        active_commits = _get_active_commits(self._commits())
        df = self._scan(active_commits).drop(_FILE)
        return self.combine(df) if self.combine and len(active_commits) > 1 else df

    def merge(self, batch: int, rows: DataFrame) -> bool:
        """Merge a batch with at most one row per key. Return False if it was already committed."""
        commits = self._commits()
        if any(commit.batch == str(batch) for commit in commits):
            return False
        active_commits = _get_active_commits(commits)
        kind = _ADDED
        if self.combine and active_commits and self._worth_rewriting(active_commits):
            rows = self.combine(
                self._scan(active_commits).drop(_FILE).unionByName(rows)
            )
            kind = _WHOLE
        commit = _next_commit(commits, kind, batch)
        self._write(commit, rows)
        self._publish(commit, commits)
        return True

    def update(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Rewrite only the files with a row matching the condition. Return False if none match.

        Args:
            transform: Takes all rows of the affected files and returns their replacement rows.
        """
        if self.combine:
            raise ValueError(
                "a table whose rows are combined can be changed only by merging"
            )
        commits = self._commits()
        df = self._scan(_get_active_commits(commits))
        files_df, n_bytes = materialize_with_size(
            df.filter(condition).select(_FILE).distinct()
        )
        if not n_bytes:
            return False
        affected_df = df.join(broadcast_if_small(files_df, n_bytes), _FILE, "semi")
        commit = _next_commit(commits, _PATCH, "update")
        self._write(commit, transform(affected_df.drop(_FILE)))
        files_df.write.text(f"{self.folder}/{commit.name}/{_REPLACED_FILES}/list")
        self._publish(commit, commits)
        return True

    def unused_paths(self) -> DataFrame:
        """Return each ``path`` left by old versions or failed attempts, for retention cleanup."""
        active_commits = _get_active_commits(self._commits())
        names = filesystem.glob_names(self.spark, f"{escape_glob(self.folder)}/[0-9]*")
        # A directory numbered after the latest commit may belong to an in-progress write.
        last_sequence = active_commits[-1].sequence if active_commits else ""
        candidates = {name for name in names if name.partition("-")[0] <= last_sequence}
        unused_dirs = zip(candidates - {commit.name for commit in active_commits})
        unused_df = self.spark.createDataFrame(unused_dirs, f"{_FILE} string")
        path = concat(lit(f"{self.folder}/"), _FILE).alias("path")
        return unused_df.union(self._replaced_files(active_commits)).select(path)

    def _commits(self) -> list[_Commit]:
        marker_glob = f"{escape_glob(self.folder)}/_commits/[0-9]*"
        names = filesystem.glob_names(self.spark, marker_glob)
        return [_Commit(*name.split("-", 3)) for name in names]

    def _replaced_files(self, active_commits: list[_Commit]) -> DataFrame:
        manifests = [
            f"{commit.name}/{_REPLACED_FILES}/list"
            for commit in active_commits
            if commit.kind == _PATCH
        ]
        return self.spark.read.schema(f"{_FILE} string").text(self._globs(manifests))

    def _globs(self, paths: list[str]) -> list[str]:
        return [escape_glob(f"{self.folder}/{path}") for path in paths]

    def _scan(self, active_commits: list[_Commit]) -> DataFrame:
        """Read the files that have not been replaced, tagging each row with its source file."""
        commit_dirs = self._globs([commit.name for commit in active_commits])
        df = self.spark.read.schema(self.schema).parquet(*commit_dirs)
        df = df.withColumn(_FILE, substring_index("_metadata.file_path", "/", -2))
        if all(commit.kind != _PATCH for commit in active_commits):
            return df
        return df.join(
            broadcast_if_small(self._replaced_files(active_commits)), _FILE, "anti"
        )

    def _worth_rewriting(self, active_commits: list[_Commit]) -> bool:
        if len(active_commits) > MAX_ADDED_BATCHES:
            return True
        base_size, *delta_sizes = (
            filesystem.get_size_in_bytes(self.spark, f"{self.folder}/{commit.name}")
            for commit in active_commits
        )
        return base_size < self.rewrite_below_bytes or sum(delta_sizes) >= base_size

    def _write(self, commit: _Commit, rows: DataFrame) -> None:
        rows.to(StructType.fromDDL(self.schema)).write.parquet(
            f"{self.folder}/{commit.name}"
        )

    def _publish(self, commit: _Commit, expected_commits: list[_Commit]) -> None:
        if self._commits() != expected_commits:
            raise RuntimeError(
                f"another writer changed {self.folder}; run this change again"
            )
        filesystem.create_marker(self.spark, f"{self.folder}/_commits/{commit.name}")
