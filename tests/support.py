"""Shared test helpers."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from linework.operators.joins import BROADCAST_LIMIT_SETTING
from linework.sources.tables import LINE_TABLE_SCHEMA

JUNE_1 = datetime(2016, 6, 1, tzinfo=UTC)

# Simulate large inputs by forcing many partitions and disabling almost all broadcasts.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16384",
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_LIMIT_SETTING: "100",
}


def get_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], feed: str = "feed"
) -> DataFrame:
    """Create a line table DataFrame representing a single file with the given lines."""
    rows = [(1, offset, feed, JUNE_1, line) for offset, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_TABLE_SCHEMA)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def values(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame, preserving row order."""
    return [value for (value,) in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("partition", spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


def count_shuffled_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the rows shuffled by all jobs in ``action``, using an event log written to ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def fail_first_task_attempts(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def list_data_files(output_dir: Path) -> list[Path]:
    """List the part files directly under ``output_dir``, sorted by name."""
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a text output directory without using Spark."""
    text = b"".join(path.read_bytes() for path in list_data_files(output_dir)).decode()
    return text.split("\n")[:-1]


def write_files(base_dir: Path, contents: dict[str, bytes | str]) -> str:
    """Create files under ``base_dir`` and return its path."""
    for name, content in contents.items():
        path = base_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(base_dir)


def _normalize_arrow_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us")
    return pa.list_(kind.value_type) if pa.types.is_list(kind) else kind


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(_normalize_arrow_type(column.type)).to_pylist()
        for column in table.columns
    ]
    non_float_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        zip(*columns),
        key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert [*map(_normalize_arrow_type, actual.schema.types)] == [
        *map(_normalize_arrow_type, expected.schema.types)
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            (
                math.isclose(actual_value, expected_value, rel_tol=1e-9)
                if isinstance(actual_value, float) and isinstance(expected_value, float)
                else actual_value == expected_value
            )
            for actual_value, expected_value in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the output of ``sql`` run in DuckDB on the same tables."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(result.toArrow(), pa.table(connection.sql(sql)))
