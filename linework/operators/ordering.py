"""Skew-safe sorting, row numbering and running totals that split large groups across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from linework.functions.columns import ColumnOrName
from linework.functions.numbers import checked_long, widen_integer
from linework.operators.joins import broadcast_if_small
from linework.session import (
    get_partition_count,
    estimate_partition_count,
    get_shuffle_partitions,
)
from linework.storage.scratch import checkpoint, checkpoint_with

# Spark pads part file numbers to five digits, so beyond this, file names would sort out of order.
MAX_SORTED_PARTITIONS = 100_000
_MAX_PIECE_ROWS = 1 << 20
_CHUNK = "_chunk"


def up_to_current_row(window: WindowSpec) -> WindowSpec:
    """Apply a cumulative frame (unbounded preceding to current row) to the window."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort rows with unique keys, such as aggregates, for an ordered write."""
    if get_shuffle_partitions(df.sparkSession) <= MAX_SORTED_PARTITIONS:
        return df.orderBy(key)
    return df.repartitionByRange(MAX_SORTED_PARTITIONS, key).sortWithinPartitions(key)


def get_range_partition_count(df: DataFrame) -> int:
    """Return the range partition count for freshly read data: one per input partition or core.

    The count is fixed rather than adaptive. Rows with a hot key compress so well that adaptive
    query execution would underestimate them and coalesce their partitions back into one task.
    """
    spark = df.sparkSession
    target_count = max(get_partition_count(df), spark.sparkContext.defaultParallelism)
    return min(target_count, get_shuffle_partitions(spark), MAX_SORTED_PARTITIONS)


def sort_rows(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort freshly read data into evenly sized partitions, even with many duplicate rows.

    The source partition ID breaks ties. Unlike a random salt, it is deterministic across task
    retries.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(get_range_partition_count(df), *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def expand_sorted_counts(
    counts: DataFrame, value_col: str, count_col: str = "n"
) -> DataFrame:
    """Repeat each value ``count_col`` times, in order: a counting sort with no output shuffle.

    Counts are split into similarly sized batches. Only the batches are sorted. They are then
    exploded within their partitions, which spreads a very frequent value across many tasks.
    """
    counts, metrics = checkpoint_with(
        counts.filter(col(count_col) > 0), rows=F.sum(count_col), values=count("*")
    )
    n_rows = metrics["rows"] or 0
    n_partitions = min(
        estimate_partition_count(counts.sparkSession, n_rows), MAX_SORTED_PARTITIONS
    )
    # Full batches must outnumber partial ones for equal batch counts to give similar row counts.
    batch_size = min(
        max(n_rows // max(4 * metrics["values"], 16 * n_partitions), 1), _MAX_PIECE_ROWS
    )

    batch_starts = sequence(lit(0).cast("long"), col(count_col) - 1, lit(batch_size))
    n_copies = least(col(count_col) - col("_start"), lit(batch_size)).cast("int")
    return (
        counts.withColumn("_start", explode(batch_starts))
        .repartitionByRange(n_partitions, value_col, "_start")
        .sortWithinPartitions(value_col)
        .withColumn("_copy", explode(array_repeat(lit(True), n_copies)))
        .select(value_col)
    )


def number_segments(
    df: DataFrame,
    segment_cols: Sequence[str],
    output_col: str,
    pin: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Assign 1-based row numbers in the existing order, without shuffling the rows.

    Args:
        segment_cols: Columns that identify and order contiguous runs of rows within a partition,
            such as file blocks. The row number replaces them in the output.
        pin: Ensures that the counting pass and the numbering pass see the same partitions.
    """
    df = pin(df.withColumn("_row", monotonically_increasing_id()))
    # This unpartitioned window processes only one row per segment.
    cumulative_count = F.sum("_size").over(
        up_to_current_row(Window.orderBy(*segment_cols))
    )
    offsets = (
        df.groupBy(*segment_cols)
        .agg(count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(*segment_cols, (cumulative_count - col("_last")).alias("_shift"))
    )
    data_cols = df.drop(*segment_cols, "_row").columns
    return df.join(broadcast_if_small(offsets), list(segment_cols)).select(
        (col("_row") + col("_shift")).alias(output_col), *data_cols
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend a global ``row_number``, computed in parallel. ``order_by`` must have no ties."""
    chunks = df.orderBy(*order_by).withColumn(_CHUNK, spark_partition_id())
    return number_segments(chunks, [_CHUNK], output_col)


def _assign_range_chunks(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_chunks: int
) -> DataFrame:
    """Range-partition rows into evenly sized chunks and add a chunk ID column.

    Spark resamples the range boundaries for every job, so checkpoint the result if multiple passes
    must see the same chunks.
    """
    return df.repartitionByRange(n_chunks, *order_by).withColumn(
        _CHUNK, spark_partition_id()
    )


def _join_by_chunk(
    chunks: DataFrame, stats: DataFrame, group_col: str, how: str
) -> DataFrame:
    """Join statistics on group and chunk ID, using null-safe equality for the group."""
    stats = stats.withColumnsRenamed({group_col: "_of_group", _CHUNK: "_of_chunk"})
    condition = col(group_col).eqNullSafe(col("_of_group")) & (
        col(_CHUNK) == col("_of_chunk")
    )
    return chunks.join(stats, condition, how).drop("_of_group", "_of_chunk")


def running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    n_chunks: int | None = None,
) -> DataFrame:
    """Running sums within each group, however large a group is. One beyond 64 bits fails the run.

    The rows are cut into chunks of even size without regard to groups. Each chunk sums its own
    rows and adds what its first group has gathered in earlier chunks.

    Args:
        order_by: An order in which no two rows of a group tie.
        totals: For each column to add, the non-null integer that it sums.
        n_chunks: By default, the session's number of shuffle partitions.
    """
    n_chunks = n_chunks or get_shuffle_partitions(df.sparkSession)
    chunks, abs_sums = checkpoint_with(
        _assign_range_chunks(df, [group_col, *order_by], n_chunks),
        **{
            name: F.sum(F.abs(amount.cast("double"))) for name, amount in totals.items()
        },
    )
    # Summing a wider type is several times slower, so only widen amounts that could overflow.
    amounts = {
        name: widen_integer(amount) if (abs_sums[name] or 0) > 2.0**62 else amount
        for name, amount in totals.items()
    }

    preceding = (
        Window.partitionBy(group_col)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(*(F.sum(name).over(preceding).alias(name) for name in amounts))
    # Each chunk boundary splits at most one group, so there are fewer carry-over rows than chunks.
    carry_df = (
        chunks.groupBy(group_col, _CHUNK)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            group_col,
            _CHUNK,
            when(count("*").over(preceding) > 0, carry).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    chunk_window = up_to_current_row(
        Window.partitionBy(group_col, _CHUNK).orderBy(*order_by)
    )
    running_sums = {
        name: F.sum(amount).over(chunk_window) + coalesce(col("_carry")[name], lit(0))
        for name, amount in amounts.items()
    }
    repartitioned_df = chunks.repartitionById(n_chunks, _CHUNK)
    return (
        _join_by_chunk(repartitioned_df, broadcast(carry_df), group_col, "left")
        .withColumns(running_sums)
        .select(*df.columns, *(checked_long(name).alias(name) for name in running_sums))
    )


def percentile_position(pct: Column, n_values: Column) -> Column:
    """Return the 1-based nearest rank of an integer percentile: rounded up and at least 1."""
    return greatest(call_function("div", pct * n_values + 99, lit(100)), lit(1))


def explode_percentiles(percentiles: Sequence[int]) -> Column:
    """Return a generator column that emits one row per distinct percentile."""
    if not percentiles or not all(0 <= pct <= 100 for pct in percentiles):
        raise ValueError(f"percentiles lie between 0 and 100, not {list(percentiles)}")
    return explode(lit(sorted(set(percentiles))))


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute uninterpolated integer percentiles per group as ``group_col, pct, value_col``.

    Per-chunk row counts identify the few chunks that contain a target rank, and only those chunks
    are sorted.
    """
    counts = df.groupBy(group_col, value_col).agg(count("*").alias("_n"))
    chunks = checkpoint(
        _assign_range_chunks(
            counts, [group_col, value_col], get_range_partition_count(df)
        )
    )

    group_window = Window.partitionBy(group_col)
    target_ranks = (
        chunks.groupBy(group_col, _CHUNK)
        .agg(F.sum("_n").alias("_size"))
        .withColumn("_all", F.sum("_size").over(group_window))
        .withColumn(
            "_end", F.sum("_size").over(up_to_current_row(group_window.orderBy(_CHUNK)))
        )
        .withColumn("pct", explode_percentiles(percentiles))
        .withColumn("_before", col("_end") - col("_size"))
        .withColumn(
            "_place", percentile_position(col("pct"), col("_all")) - col("_before")
        )
        .filter(col("_place").between(1, col("_size")))
        .groupBy(group_col, _CHUNK)
        .agg(collect_list(struct("pct", "_place")).alias("_targets"))
    )
    chunk_window = up_to_current_row(
        Window.partitionBy(group_col, _CHUNK).orderBy(value_col)
    )
    return (
        _join_by_chunk(chunks, broadcast_if_small(target_ranks), group_col, "inner")
        .withColumn("_end", F.sum("_n").over(chunk_window))
        .select("*", inline("_targets"))
        .filter(col("_place").between(col("_end") - col("_n") + 1, col("_end")))
        .select(group_col, "pct", value_col)
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``."""
    # Up to this threshold, Spark applies the top-k limit within each partition before the shuffle.
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
        ranked_df = df.withColumn("place", rank)
    else:
        ranked_df = running_totals(df, group_col, order_by, {"place": lit(1)})
    return ranked_df.filter(col("place") <= k).withColumn(
        "place", col("place").cast("long")
    )


def top_distinct(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` distinct rows, ranked from 1 in ``place``. Only duplicates may tie.

    Deduplicating first would require a full shuffle. That is only needed when the top ``4 * k``
    rows, which can be found without a shuffle, contain fewer than ``k`` distinct rows.
    """
    candidates, metrics = checkpoint_with(
        df.orderBy(*order_by).limit(4 * k).distinct(), n=count("*")
    )
    if metrics["n"] < k:
        candidates = df.distinct()
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return candidates.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")
