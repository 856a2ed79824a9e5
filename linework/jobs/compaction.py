"""Compaction of small log files into larger compressed files, partitioned by feed and arrival date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
)

from linework.functions.times import utc_date
from linework.jobs.files import JobFiles
from linework.operators.joins import broadcast_if_small
from linework.operators.ordering import (
    MAX_SORTED_PARTITIONS,
    get_range_partition_count,
    running_totals,
    up_to_current_row,
)
from linework.session import with_fixed_partitions
from linework.sinks.folders import (
    encode_partition_value,
    decode_partition_value,
    mark_complete,
    replacing_writer,
)
from linework.sinks.text import escape_leading_bom
from linework.sources.outputs import get_completed_output_path
from linework.sources.tables import ARRIVAL_COLUMNS
from linework.storage import filesystem

TARGET_BYTES = 128 << 20

_ARCHIVE_COLUMNS = ("feed", "landed_day")
# File names contain the task number and only sort correctly up to a limited number of tasks.
_FILES_PER_VOLUME = MAX_SORTED_PARTITIONS // 2


def compact_logs(files: JobFiles, target_bytes: int = TARGET_BYTES) -> None:
    """Compact lines into evenly sized gzip files per feed and day, preserving arrival order.

    Each archive is a ``feed=<feed>/landed_day=<day>`` partition. Reading its files in path order
    yields the lines in order. Each file holds the lines that start within one ``target_bytes``
    range of uncompressed text. Duplicate rows are dropped.
    """
    if target_bytes < 1:
        raise ValueError(f"files cannot have a target size of {target_bytes} bytes")
    lines = files.read_table()
    n_tasks = min(get_range_partition_count(lines), _FILES_PER_VOLUME)
    landed_day = utc_date("landed_at").alias("landed_day")
    archive_key = struct(encode_partition_value("feed").alias("feed"), landed_day)
    lines = lines.select(archive_key.alias("archive"), *ARRIVAL_COLUMNS, "line")
    line_bytes = octet_length("line") + 1
    max_archive_bytes = (
        lines.groupBy("archive")
        .agg(F.sum(line_bytes).alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )
    n_files = min((max_archive_bytes or 0) // target_bytes + 1, _FILES_PER_VOLUME)

    # Assign a volume's files to consecutive tasks, starting at an offset hashed from the archive key.
    file_index = call_function("div", col("end") - line_bytes, lit(target_bytes))
    volume = format_string(
        "%05d", call_function("div", file_index, lit(_FILES_PER_VOLUME))
    )
    task_id = (
        pmod(F.hash("archive"), lit(n_tasks)) + file_index % _FILES_PER_VOLUME
    ).cast("int")
    partition_cols = [*_ARCHIVE_COLUMNS, "volume"]
    is_first_line = (
        row_number().over(Window.partitionBy(*partition_cols, "task").orderBy("end"))
        == 1
    )
    output_df = (
        running_totals(
            lines.distinct(), "archive", ARRIVAL_COLUMNS, {"end": line_bytes}, n_tasks
        )
        .select(
            "archive.*", volume.alias("volume"), task_id.alias("task"), "end", "line"
        )
        .repartitionById(n_tasks + n_files - 1, "task")
        .withColumn("line", escape_leading_bom(col("line"), is_first_line))
        .sortWithinPartitions(*partition_cols, "task", "end")
        .select(*partition_cols, "line")
    )
    replacing_writer(output_df).partitionBy(*partition_cols).text(
        files.output, compression="gzip"
    )
    mark_complete(files.spark, files.output)


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Read compacted lines with their feed, day, and 1-based ``line_no`` and ``part_no`` per archive."""
    schema = "line string, feed string, landed_day date, volume string"
    path = get_completed_output_path(spark, folder)
    if not filesystem.glob_names(spark, f"{path}/feed=*"):
        empty_df = spark.createDataFrame([], f"{schema}, line_no long, part_no int")
        return empty_df.select(*_ARCHIVE_COLUMNS, "line_no", "part_no", "line")
    lines = (
        spark.read.schema(schema)
        .text(path)
        .select(*_ARCHIVE_COLUMNS, "_metadata.file_path", "line")
    )
    lines = with_fixed_partitions(
        lines.withColumn("row", monotonically_increasing_id())
    )
    # This window runs after aggregation, so it processes only one row per file.
    file_window = Window.partitionBy(*_ARCHIVE_COLUMNS).orderBy("file_path")
    line_offset = F.sum("n_lines").over(up_to_current_row(file_window)) - col(
        "last_row"
    )
    file_offsets = (
        lines.groupBy(*_ARCHIVE_COLUMNS, "file_path")
        .agg(count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .select(
            "file_path",
            line_offset.alias("shift"),
            row_number().over(file_window).alias("part_no"),
        )
    )
    return lines.join(broadcast_if_small(file_offsets), "file_path").select(
        decode_partition_value("feed").alias("feed"),
        "landed_day",
        (col("row") + col("shift")).alias("line_no"),
        "part_no",
        "line",
    )
