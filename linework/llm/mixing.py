"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The mix is a sequence of slots, one per block. Slot ``i`` of ``n`` maps to the point
``i * g mod n``, where ``g / n`` approximates the inverse golden ratio, and is assigned to the
source whose cumulative weight interval contains that point. The points cover every residue once, so
each source gets exactly its block count, and any range of slots has nearly the same mixture as the
whole. Each source's blocks are assigned to its slots in order.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from linework.llm.documents import (
    with_document_key,
    deduplicate_by_key,
    restore_columns,
)
from linework.llm.skew import explode_range
from linework.llm.words import WORD
from linework.llm.workspace import MaterializedTable, Workspace
from linework.operators.joins import skew_safe_left_join, size_in_bytes
from linework.operators.ordering import running_totals
from linework.session import get_shuffle_partitions

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_N_STRIDE_CANDIDATES = 200
_BYTES_PER_INTERVAL = 96


class MixPlan(NamedTuple):
    """The document statistics and block schedule for a data mix.

    Attributes:
        documents: One row per document with ``key``, ``doc_id``, ``source``, ``size``,
            ``source_size``, the source's ``target`` and ``taken``, the number of words sampled from
            the document including repeats.
        schedule: The document segments in each ``slot``. A row covers words ``start`` to ``end``
            (exclusive) of the document identified by ``key`` and ``doc_id`` for one ``epoch``,
            at offset ``place`` within the block.
    """

    documents: DataFrame
    schedule: DataFrame
    n_slots: int


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return sources.withColumn(
            "weight", get(lit([*map(float, cycle)]), index % len(cycle))
        )

    return add_weights


def weights_from_table(weights: DataFrame) -> WeightFunction:
    """Look up weights in a table of ``source`` and ``weight``. Unlisted sources get no weight."""
    lookup = weights.groupBy(col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    join_condition = col("source").eqNullSafe(col("listed"))
    return lambda sources: sources.join(lookup, join_condition, "left").drop("listed")


def golden_stride(n_slots: int) -> int:
    """Return the stride near ``n_slots`` / golden ratio that covers all slots most evenly.

    The sum of the partial quotients of a continued fraction bounds the discrepancy of its
    multiples.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend, divisor = 0, n_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total if dividend == 1 else math.inf

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal - _N_STRIDE_CANDIDATES, 1), ideal + _N_STRIDE_CANDIDATES
    )
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _overlapping_units(start: Column, end: Column, unit_size: int) -> Column:
    return sequence(_int_div(start, unit_size), _int_div(end - 1, unit_size))


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float, block_words: int
) -> DataFrame:
    """Compute each source's ``target``, integer word ``quota`` and range of block numbers.

    Uses water-filling: once the excess over each cap is redistributed, all uncapped sources share
    one level (words per unit of weight). That level is the maximum obtained by capping each prefix
    of the sources in saturation order. The unpartitioned windows process only one row per source.
    """
    size = col("source_size")
    weight = col("weight")
    cap = col("cap")
    saturation_order = Window.orderBy(try_divide(cap, weight), "origin")
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: Column | str) -> Column:
        return coalesce(F.sum(column).over(preceding_rows), lit(0))

    remaining_budget = budget * F.sum(size).over(all_rows) - sum_preceding(cap)
    level = try_divide(
        remaining_budget, F.sum(weight).over(all_rows) - sum_preceding(weight)
    )
    return (
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", when(weight > 0, float(max_epochs) * size).otherwise(0.0))
        .withColumn("level", level)
        .withColumn("target", least(cap, weight * F.max("level").over(all_rows)))
        .withColumn("quota", least(F.round("target").cast("long"), floor(cap)))
        .withColumn("n_blocks", _int_div(col("quota") + block_words - 1, block_words))
        .withColumn("first_block", sum_preceding("n_blocks"))
        .select("origin", size, "target", "quota", "first_block", "n_blocks")
    )


def _assign_slots(sources: MaterializedTable, n_slots: int) -> DataFrame:
    """Assign a ``block`` to each ``slot``."""
    spark = sources.rows.sparkSession
    first_block = col("first_block")
    point = col("point")
    # Binned range join: with about one cell per source, each point checks only a few sources.
    cell_width = max(n_slots // max(sources.n_rows, 1), 1)
    overlapping_cells = _overlapping_units(
        first_block, first_block + col("n_blocks"), cell_width
    )
    cells = (
        sources.rows.filter(col("n_blocks") > 0)
        .select(explode(overlapping_cells).alias("cell"), first_block)
        .groupBy("cell")
        .agg(collect_list(first_block).alias("starts"))
    )
    permuted_slot = (
        col("slot").cast("decimal(19, 0)") * golden_stride(n_slots) % max(n_slots, 1)
    )
    points = (
        spark.range(0, n_slots, 1, get_shuffle_partitions(spark))
        .toDF("slot")
        .withColumn("point", permuted_slot.cast("long"))
        .withColumn("cell", _int_div(point, cell_width))
    )
    assigned = skew_safe_left_join(
        points, cells, ["cell"], ["slot"], _BYTES_PER_INTERVAL * sources.n_rows
    ).select(
        "slot",
        array_max(F.filter("starts", lambda start: start <= point)).alias(
            "first_block"
        ),
    )
    ranked = running_totals(assigned, "first_block", ["slot"], {"rank": lit(1)})
    return ranked.select("slot", (first_block + col("rank") - 1).alias("block"))


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments that make up each ``block``."""
    size = col("size")
    quota = col("quota")
    doc_start = col("begins")
    n_epochs = _int_div(quota + col("source_size") - 1, col("source_size"))
    doc_epochs = (
        documents.filter((size > 0) & (quota > 0))
        .select(
            "key",
            "doc_id",
            size,
            quota,
            "first_block",
            explode_range(n_epochs).alias("epoch"),
        )
        .withColumn("lot", xxhash64(lit(seed), "epoch", "key"))
    )
    overlapping_blocks = _overlapping_units(doc_start, col("ends"), block_words)
    block_start = col("number") * block_words
    return (
        running_totals(
            doc_epochs, "first_block", ["epoch", "lot", "key"], {"ends": size}
        )
        .withColumns({"begins": col("ends") - size, "ends": least("ends", quota)})
        .filter(doc_start < quota)
        .withColumn("number", explode(overlapping_blocks))
        .select(
            (col("first_block") + col("number")).alias("block"),
            (greatest(doc_start, block_start) - block_start).alias("place"),
            "key",
            "doc_id",
            "epoch",
            (greatest(doc_start, block_start) - doc_start).alias("start"),
            (least("ends", block_start + block_words) - doc_start).alias("end"),
        )
    )


def _build_plan(
    keyed_docs: DataFrame,
    weigh: WeightFunction,
    budget: float,
    max_epochs: float,
    block_words: int,
    seed: int,
) -> MixPlan:
    if budget < 0 or max_epochs < 0 or block_words < 1:
        raise ValueError(
            "budget and epochs cannot be negative, and a block holds a word or more"
        )
    source = col("row.source").cast("string")
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    # The source is nullable, so derive a non-null join key from it.
    source_key = coalesce(concat(lit("/"), "source"), lit(""))
    with Workspace() as workspace:
        doc_sizes = keyed_docs.select(
            "key", "row.doc_id", source.alias("source"), word_count.alias("size")
        )
        doc_sizes = workspace.store(doc_sizes, lasting=True).rows.withColumn(
            "origin", source_key
        )
        sources = weigh(
            doc_sizes.groupBy("origin", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        sources = _compute_source_targets(sources, budget, max_epochs, block_words)
        sources = workspace.store(
            sources,
            lasting=True,
            n_slots=F.sum("n_blocks"),
            n_bytes=size_in_bytes(sources),
        )
        n_slots = sources.seen["n_slots"] or 0
        documents = skew_safe_left_join(
            doc_sizes, sources.rows, ["origin"], ["key"], sources.seen["n_bytes"]
        )
        schedule = _assign_slots(sources, n_slots).join(
            _blocks(documents, block_words, seed), "block"
        )
        schedule = workspace.store(schedule.drop("block"), lasting=True).rows

    sampled_words = schedule.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("taken")
    )
    documents = documents.select(
        "key", "doc_id", "source", "size", "source_size", "target"
    )
    return MixPlan(
        documents.join(sampled_words, "key", "left").fillna(0, "taken"),
        schedule,
        n_slots,
    )


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the
    others. Targets are rounded to the nearest word, so a source's last block may be partial and end
    mid-document. The plan depends on the rows and the seed, not on partitioning.

    A null ``source`` is treated as its own source. A null or blank text has size 0 and is never
    sampled. Rows are deduplicated by id and text; ids may otherwise be null or non-unique. Empty
    input produces an empty plan.
    """
    return _build_plan(
        deduplicate_by_key(with_document_key(docs)),
        weigh,
        budget,
        max_epochs,
        block_words,
        seed,
    )


def mix_documents(
    docs: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix`, once per epoch, in schedule order.

    Texts are not truncated, so a source may exceed its target by part of one document.
    """
    keyed_docs = deduplicate_by_key(with_document_key(docs))
    plan = _build_plan(keyed_docs, weigh, budget, max_epochs, block_words, seed)
    with Workspace() as workspace:
        doc_starts = plan.schedule.filter(col("start") == 0).select(
            "key", "slot", "place"
        )
        keyed_docs = keyed_docs.join(
            workspace.join_side(doc_starts, lasting=True), "key"
        )
    # Slots are equal in size, so range partitioning needs no sampling pass over the texts.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = _int_div(col("slot"), plan.n_slots // n_partitions + 1).cast("int")
    sorted_docs = keyed_docs.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("slot", "place")
    return restore_columns(sorted_docs, docs.columns)
