"""Readers for sink outputs. Missing or incomplete output directories are never read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split
from pyspark.sql.types import StructType

from linework.operators.ordering import number_segments
from linework.session import with_fixed_partitions
from linework.sinks.folders import (
    SUCCESS_MARKER,
    REJECTED_FOLDER,
    decode_partition_value,
)
from linework.storage import filesystem
from linework.storage.paths import escape_glob


def get_completed_output_path(spark: SparkSession, output_dir: str) -> str:
    """Return the glob-escaped path of an output, raising if it has no success marker."""
    if not filesystem.is_file(spark, f"{output_dir}/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"there is no finished output at {output_dir}")
    return escape_glob(output_dir)


def read_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``line`` rows of a text output, in no particular order."""
    return spark.read.schema("line string").text(
        get_completed_output_path(spark, output_dir)
    )


def read_completed_outputs(spark: SparkSession, parent_dir: str) -> DataFrame:
    """Read the ``line`` rows of all completed text outputs directly under ``parent_dir``."""
    markers = filesystem.glob_paths(
        spark, f"{escape_glob(parent_dir)}/*/{SUCCESS_MARKER}"
    )
    output_dirs = [escape_glob(marker.rpartition("/")[0]) for marker in markers]
    return spark.read.schema("line string").text(output_dirs)


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``line`` rows rejected by the job that wrote this output."""
    return read_output(spark, f"{output_dir}/{REJECTED_FOLDER}")


def read_numbered_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a text output as ``line_no`` and ``line``, numbered from 1 in file name order."""
    lines_df = read_output(spark, output_dir).select(
        "_metadata.file_name", "_metadata.file_block_start", "line"
    )
    segment_cols = ["file_name", "file_block_start"]
    return number_segments(lines_df, segment_cols, "line_no", pin=with_fixed_partitions)


def read_partitioned_output(
    spark: SparkSession, output_dir: str, partition_col: str
) -> DataFrame:
    """Read a partitioned text output as its partition column, ``file_name`` and ``line``."""
    path = get_completed_output_path(spark, output_dir)
    if filesystem.glob_names(spark, f"{path}/{partition_col}=*"):
        # An explicit schema stops Spark from inferring a partition value such as 007 as a number.
        df = spark.read.schema(f"line string, `{partition_col}` string").text(path)
        value = decode_partition_value(partition_col)
    else:
        df = read_output(spark, output_dir)
        value = lit(None).cast("string")
    return df.select(value.alias(partition_col), "_metadata.file_name", "line")


def read_table_output(
    spark: SparkSession, output_dir: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet output. The explicit schema allows empty outputs to be read too."""
    return spark.read.schema(schema).parquet(
        get_completed_output_path(spark, output_dir)
    )


def split_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Split a tab-separated ``line`` into typed columns. Only the last column may contain tabs."""
    fields = split("line", "\t", len(column_types))
    typed_cols = [
        fields[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(column_types.items())
    ]
    return df.select(*(name for name in df.columns if name != "line"), *typed_cols)
