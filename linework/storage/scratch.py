"""Store intermediate results in the shared directory set by ``spark.checkpoint.dir``.

Nothing is stored on executor-local disk, so results survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linework.storage import filesystem
from linework.storage.paths import escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_NAME = f"linework-{uuid.uuid4().hex}"
_scratch_dirs: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linework-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_NAME}"
    _scratch_dirs.add(run_dir)
    return f"{run_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        filesystem.delete_owned_path(spark, path)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as Parquet for reuse within a ``with`` block."""
    with temporary_path(rows.sparkSession, "table") as path:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def cleanup_scratch_dirs(spark: SparkSession) -> None:
    """Delete this run's scratch directories. DataFrames that read from them become unusable."""
    while _scratch_dirs:
        filesystem.delete_owned_path(spark, _scratch_dirs.pop())


def _attach_observation(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also return global aggregates computed in the same pass."""
    rows, observation = _attach_observation(rows, aggregates)
    return checkpoint(rows), observation.get


def save_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_with`, but materialize the DataFrame as a Parquet table.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative
    self-joins. A table reports its actual size and allows column pruning downstream.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows, observation = _attach_observation(rows, aggregates)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path)), observation.get
