"""Job that ingests text files into the line table used by the reports."""

import codecs

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    size,
    split,
    xxhash64,
)

from linework.functions.files import folder_name
from linework.jobs.files import JobFiles
from linework.operators.joins import skew_safe_left_join
from linework.operators.ordering import get_range_partition_count, running_totals
from linework.sinks.tables import write_table
from linework.sources.contents import explode_file_lines
from linework.sources.text import read_gzip_files, read_raw_lines

# Decodes any byte sequence to exactly one character per byte.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def _with_offsets(raw_lines: DataFrame) -> DataFrame:
    """Split raw lines on CR as well, and convert each ``position`` to a byte offset in the file."""
    # The empty segment after the CR of a CRLF accounts for one byte, but is not a line.
    is_line = (col("part") != "") | (col("number") == 0) | (col("number") < col("last"))
    segments = (
        raw_lines.withColumn(
            "parts", split(decode("bytes", _SINGLE_BYTE_ENCODING), "\r")
        )
        .withColumn("last", size("parts") - 1)
        .select("*", posexplode("parts").alias("number", "part"))
        .drop("bytes", "parts")
    )
    segment_size = length("part") + 1
    end_offsets = running_totals(
        segments,
        "file_path",
        ["position", "number"],
        {"end": segment_size},
        get_range_partition_count(raw_lines),
    )
    # The reader strips the BOM, but the file size includes it. The last line may have no trailing LF.
    unread_bytes = col("file_size") - F.sum(octet_length("bytes") + 1)
    bom_size = len(codecs.BOM_UTF8)
    bom_files = (
        raw_lines.groupBy("file_path", "file_size")
        .agg(unread_bytes.alias("unread"))
        .filter(col("unread").isin(bom_size - 1, bom_size))
        .select("file_path", lit(bom_size).alias("shift"))
    )
    return skew_safe_left_join(
        end_offsets.filter(is_line), bom_files, ["file_path"], spread_by=["end"]
    ).select(
        "landed_at",
        "file_path",
        (col("end") - segment_size + coalesce("shift", lit(0))).alias("position"),
        make_valid_utf8(encode("part", _SINGLE_BYTE_ENCODING).cast("string")).alias(
            "line"
        ),
    )


def write_line_table(files: JobFiles) -> None:
    """Write one row per line of the input text files. The input paths must not overlap.

    ``file_id`` is a hash of the file's path, ``feed`` the name of its folder and ``landed_at`` its
    modification time. ``byte_offset`` is the offset of the line's first byte in the file, or in the
    decompressed content of a gzip file. Uncompressed files of any size are read in parallel splits.
    """
    if files.input_format != "text":
        raise ValueError("only plain text files need ingesting")
    if files.archive:
        lines = files.read()
    else:
        read_args = (files.spark, files.inputs, files.recursive)
        lines = explode_file_lines(read_gzip_files(*read_args))
        lines = lines.unionByName(_with_offsets(read_raw_lines(*read_args)))
    table = lines.select(
        xxhash64("file_path").alias("file_id"),
        col("position").alias("byte_offset"),
        folder_name("file_path", is_uri=not files.archive).alias("feed"),
        "landed_at",
        "line",
    )
    write_table(table, files.output)
