"""Plain text writers. Output has no quoting, escaping, headers or empty data files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from linework.functions.text import BYTE_ORDER_MARK, tab_separated
from linework.sinks.folders import (
    REJECTED_FOLDER,
    encode_partition_value,
    mark_complete,
    replacing_writer,
)
from linework.storage import filesystem
from linework.storage.paths import escape_glob
from linework.storage.scratch import checkpoint

COPY_COLUMN = "output_name"

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Escape a leading byte-order mark (BOM) so that the line round-trips unchanged.

    Readers strip a BOM at the start of a file, so a first line that itself begins with that
    character needs an extra one prepended.
    """
    needs_escape = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)


def _to_ordered_lines(rows: DataFrame) -> DataFrame:
    """Format each row as a tab-separated ``line`` with a monotonically increasing ``order``."""
    line = tab_separated(*rows.columns).alias("line")
    return rows.select(monotonically_increasing_id().alias("order"), line)


def _is_first_in_partition() -> Column:
    return col("order") % (1 << _ROW_BITS) == 0


def _as_text(rows: DataFrame) -> DataFrame:
    """Apply :func:`_to_ordered_lines` and escape a leading BOM in each partition's first line."""
    line = escape_leading_bom(col("line"), _is_first_in_partition())
    return _to_ordered_lines(rows).withColumn("line", line)


def _drop_empty_first_file(spark: SparkSession, folder: str) -> None:
    """Delete the empty part file that Spark writes when the first task has no rows."""
    for name in filesystem.glob_names(spark, f"{escape_glob(folder)}/part-00000-*"):
        if filesystem.get_size_in_bytes(spark, f"{folder}/{name}") == 0:
            filesystem.delete_owned_path(spark, f"{folder}/{name}")


def _write_files(rows: DataFrame, folder: str) -> None:
    replacing_writer(_as_text(rows).select("line")).text(folder)
    _drop_empty_first_file(rows.sparkSession, folder)


def _write_single_files(ordered_df: DataFrame, folders: Sequence[str]) -> None:
    """Coalesce checkpointed :func:`_to_ordered_lines` output into one file in each folder."""
    for folder in folders:
        observation = Observation()
        partition_start = when(_is_first_in_partition(), col("order"))
        coalesced_df = ordered_df.coalesce(1).observe(
            observation, collect_list(partition_start).alias("parts")
        )
        _write_files(coalesced_df.select("line"), folder)
        # coalesce() preserves partition order in practice, but Spark does not guarantee it.
        if observation.get["parts"] != sorted(observation.get["parts"]):
            raise RuntimeError(
                f"the parts of {folder} were not appended in their order"
            )


def write_lines(
    rows: DataFrame,
    folder: str,
    single_file: bool = False,
    rejected: DataFrame | None = None,
) -> None:
    """Write each row as one line of tab-separated values, overwriting the folder.

    Sort order is preserved when the files are read in name order.

    Args:
        single_file: Write one file. The rows are computed, sorted and checkpointed in parallel,
            but a single task writes them all, so this suits results of modest size.
        rejected: Rejected rows to write to a hidden subfolder before the output is marked complete.
    """
    if single_file:
        _write_single_files(checkpoint(_to_ordered_lines(rows)), [folder])
    else:
        _write_files(rows, folder)
    if rejected is not None:
        write_lines(rejected, f"{folder}/{REJECTED_FOLDER}")
    mark_complete(rows.sparkSession, folder)


def write_copies(
    rows: DataFrame, folder: str, output_names: Sequence[str], single_file: bool = False
) -> None:
    """Like :func:`write_lines`, but every line goes to each subfolder ``output_name=<name>``.

    The rows are computed and shuffled once, and copied only in the tasks that write them.
    """
    if not output_names or len(set(output_names)) < len(output_names):
        raise ValueError(f"outputs need distinct names, not {list(output_names)}")
    spark = rows.sparkSession
    if single_file:
        # Writing one line is enough for Spark to clear the folder and create the partition folders.
        ordered_df = checkpoint(_to_ordered_lines(rows))
        rows = ordered_df.select("line").limit(1)
    replicated_df = (
        _as_text(rows)
        .withColumn(
            COPY_COLUMN,
            explode(
                array(*(encode_partition_value(lit(name)) for name in output_names))
            ),
        )
        .sortWithinPartitions(COPY_COLUMN, "order")
        .drop("order")
    )
    replacing_writer(replicated_df).partitionBy(COPY_COLUMN).text(folder)
    if single_file:
        subfolders = filesystem.glob_paths(
            spark, f"{escape_glob(folder)}/{COPY_COLUMN}=*"
        )
        _write_single_files(ordered_df, subfolders)
    mark_complete(spark, folder)


def write_partitioned_lines(rows: DataFrame, folder: str, by: str) -> None:
    """Write each row's non-partition columns to subfolder ``<by>=<value>``, without a shuffle."""
    line = tab_separated(*(name for name in rows.columns if name != by))
    output_df = rows.select(encode_partition_value(by).alias(by), line.alias("line"))
    replacing_writer(output_df).partitionBy(by).text(folder)
    mark_complete(rows.sparkSession, folder)
