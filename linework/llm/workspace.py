"""Intermediate tables in shared storage, so that losing an executor reruns only its own tasks."""

from contextlib import ExitStack
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from linework.operators.joins import broadcast_if_small, size_in_bytes
from linework.session import session_settings
from linework.storage.paths import escape_glob
from linework.storage.scratch import new_scratch_path, temporary_path

_STEP_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}
# Some tables have multi-megabyte rows, and a reader holds an entire row group in memory.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


class MaterializedTable(NamedTuple):
    """A materialized DataFrame, its row count, and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    seen: dict[str, Any]


class Workspace(ExitStack):
    """Context manager that materializes a job's intermediate tables and deletes them on exit.

    Tables stored with ``lasting=True`` outlive the context because the job's result reads them.
    They are deleted by :func:`linework.storage.scratch.cleanup_scratch_dirs`.
    """

    def store(
        self, rows: DataFrame, /, lasting: bool = False, **aggregates: Column
    ) -> MaterializedTable:
        """Eagerly materialize ``rows`` to Parquet, truncating the lineage."""
        spark = rows.sparkSession
        if lasting:
            path = new_scratch_path(spark, "result")
        else:
            path = self.enter_context(temporary_path(spark, "step"))
        observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        observed = rows.observe(observation, count("*").alias("n_rows"), *metric_exprs)
        with session_settings(spark, _STEP_SETTINGS):
            observed.write.options(**_SMALL_ROW_GROUPS).parquet(path)
        materialized = spark.read.schema(rows.schema).parquet(escape_glob(path))
        metrics = observation.get
        return MaterializedTable(materialized, metrics["n_rows"], metrics)

    def join_side(self, rows: DataFrame, lasting: bool = False) -> DataFrame:
        """Materialize one side of a join, adding a broadcast hint if its measured size allows."""
        table = self.store(rows, lasting, n_bytes=size_in_bytes(rows))
        return broadcast_if_small(table.rows, table.seen["n_bytes"])
