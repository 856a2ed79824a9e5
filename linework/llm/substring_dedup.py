"""Exact substring deduplication across a corpus, using seed-and-extend matching.

1. Winnowing selects anchors: in every window of ``min_words`` words, the n-gram of ``anchor_words``
   words with the minimum hash. Identical windows select the same anchor at the same offset.
2. Documents are joined on their anchors. Each occurrence of a shared anchor is a seed, and carries
   the words of the windows that selected it as context.
3. One seed per anchor is chosen as the pivot. Every other seed is aligned with it and the match is
   extended word by word in both directions, so ``n`` occurrences cost ``n - 1`` comparisons.
4. Two seeds may share a longer match with each other than with the pivot. Windows that extend past
   a seed's match are therefore compared with each other by hash, so no duplicate is missed.
5. Matches of at least ``min_words`` words are merged into maximal repeated spans.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lit,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linework.llm.arrays import (
    to_struct_array,
    list_sizes,
    row_indices,
    concat_ranges,
    run_starts,
    window_hashes,
)
from linework.llm.documents import with_document_key, restore_columns
from linework.llm.skew import hot_keys, salted_join
from linework.llm.words import Words, text_batches, make_text_udf
from linework.llm.workspace import MaterializedTable, Workspace

_ANCHOR_SCHEMA = "anchor long, key long, at int"
_SEED_SCHEMA = f"{_ANCHOR_SCHEMA}, is_pivot boolean, lead int, tail int, context string"


class _Anchors(NamedTuple):
    """Each anchor's hash, text index and position, and the span of the windows that selected it."""

    hashes: np.ndarray
    text: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window, comparing only the upper 32 bits."""
    minima = (values >> 32 << 32) | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _winnow(words: Words, min_words: int, anchor_words: int) -> _Anchors:
    hashes = window_hashes(words.hashes(), anchor_words)
    n_windows = np.maximum(words.sizes - min_words + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    selected = _leftmost_minima(hashes, min_words - anchor_words + 1)[window_starts]
    is_first = run_starts(selected)
    positions = selected[is_first]
    ends = window_starts[np.roll(is_first, -1)] + min_words
    return _Anchors(
        hashes[positions].view(np.int64),
        row_indices(n_windows)[is_first],
        positions,
        window_starts[is_first],
        ends,
    )


def _anchor_columns(batch: pa.RecordBatch, words: Words, anchors: _Anchors) -> dict:
    positions = (anchors.at - words.offsets[anchors.text]).astype(np.int32)
    return {
        "anchor": anchors.hashes,
        "key": batch["key"].take(anchors.text),
        "at": positions,
    }


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = Words(batch["text"])
        anchors = _winnow(words, min_words, anchor_words)
        yield pa.record_batch(_anchor_columns(batch, words, anchors))


def _to_global_word_indices(
    words: Words, lists: pa.Array, positions: pa.Array
) -> np.ndarray:
    """Convert per-text word positions, flattened from ``lists``, to batch-wide word indices."""
    return np.repeat(words.offsets[:-1], list_sizes(lists)) + positions.to_numpy()


def _extract_seeds(
    batches: Iterable[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors at each text's ``shared`` positions, with their surrounding words.

    The ``context`` has ``lead`` words before the anchor and ``tail`` words from its start onward.
    """
    for batch in text_batches(batches):
        words = Words(batch["text"])
        shared_indices, pivot_indices = (
            _to_global_word_indices(words, batch[name], batch[name].flatten())
            for name in ("shared", "pivots")
        )
        anchors = _winnow(words, min_words, anchor_words)
        is_seed = np.isin(anchors.at, shared_indices)
        seeds = _Anchors(*(column[is_seed] for column in anchors))
        normalized, word_offsets = words.single_spaced()
        spans = zip(
            word_offsets[seeds.start].tolist(), word_offsets[seeds.end].tolist()
        )
        contexts = pa.array(
            [normalized[start : end - 1] for start, end in spans], pa.binary()
        )
        yield pa.record_batch(
            {
                **_anchor_columns(batch, words, seeds),
                "is_pivot": np.isin(seeds.at, pivot_indices),
                "lead": (seeds.at - seeds.start).astype(np.int32),
                "tail": (seeds.end - seeds.at).astype(np.int32),
                "context": contexts.view(pa.string()),
            }
        )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _extend_seeds(pairs: DataFrame, min_words: int) -> DataFrame:
    """Extend each seed's match with its pivot to the ``left`` and ``right`` of the anchor's start.

    ``beyond`` lists the seed's windows that the match does not cover.
    """
    words, lead = col("words"), col("lead")
    sides = [(words, lead), (col("pivot_words"), col("pivot.lead"))]
    left = _common_prefix_length(*(reverse(F.slice(side, 1, n)) for side, n in sides))
    right = _common_prefix_length(
        *(F.slice(side, n + 1, min_words) for side, n in sides)
    )

    def extends_past_match(start: Column) -> Column:
        return (start < lead - col("left")) | (start + min_words > lead + col("right"))

    def hash_window(start: Column) -> Column:
        digest = xxhash64(F.slice(words, start + 1, min_words))
        return struct(digest.alias("digest"), (col("at") - lead + start).alias("start"))

    starts = sequence(lit(0), array_size(words) - min_words)
    uncovered_windows = transform(
        F.filter(starts, extends_past_match), hash_window
    ).alias("beyond")
    pivot = col("pivot").dropFields("lead", "tail", "context")
    # Fast path: inside a long repeat the contexts are equal, so one comparison extends both ends.
    context_differs = (col("context") != col("pivot.context")) | (
        lead != col("pivot.lead")
    )
    return (
        pairs.withColumn("words", when(context_differs, split("context", " ")))
        .withColumn("pivot_words", when(context_differs, split("pivot.context", " ")))
        .withColumns({"left": coalesce(left, lead), "right": coalesce(right, "tail")})
        .select(
            "anchor",
            "key",
            "at",
            "left",
            "right",
            pivot.alias("pivot"),
            uncovered_windows,
        )
    )


def _span_columns(key: str, start: Column, end: Column) -> list[Column]:
    return [col(key).alias("key"), start.alias("start"), end.alias("end")]


def _repeats_beyond_pivots(
    workspace: Workspace, matches: MaterializedTable, min_words: int
) -> DataFrame:
    windows = matches.rows.select("anchor", "key", inline("beyond"))
    counts = windows.groupBy("anchor", "digest").agg(count("*").alias("n"))
    duplicate_digests = workspace.store(counts.filter(col("n") > 1)).rows
    skewed_keys = hot_keys(duplicate_digests, matches.seen["n_beyond"] or 0)
    duplicates = salted_join(
        windows, duplicate_digests, skewed_keys, spread_by=["key", "start"]
    )
    return duplicates.select(
        _span_columns("key", col("start"), col("start") + min_words)
    )


def _matched_spans(
    workspace: Workspace, texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the duplicated windows."""
    winnow_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    anchors = workspace.store(
        texts.mapInArrow(partial(_extract_anchors, **winnow_kwargs), _ANCHOR_SCHEMA)
    )

    occurrence_hash = xxhash64("key", "at")
    counts = anchors.rows.groupBy("anchor").agg(
        count("*").alias("n"), F.min(occurrence_hash).alias("drawn")
    )
    shared_anchors = workspace.store(counts.filter(col("n") > 1), n_seeds=F.sum("n"))
    skewed_keys = hot_keys(
        shared_anchors.rows.drop("drawn"), shared_anchors.seen["n_seeds"] or 0
    )
    seed_positions = (
        salted_join(
            anchors.rows,
            shared_anchors.rows.drop("n"),
            skewed_keys,
            spread_by=["key", "at"],
        )
        .groupBy("key")
        .agg(
            collect_set("at").alias("shared"),
            collect_set(when(occurrence_hash == col("drawn"), col("at"))).alias(
                "pivots"
            ),
        )
    )
    seed_texts = texts.join(workspace.join_side(seed_positions), "key")
    seeds = workspace.store(
        seed_texts.mapInArrow(partial(_extract_seeds, **winnow_kwargs), _SEED_SCHEMA)
    ).rows

    # An anchor has multiple pivots only if their row is duplicated, so they are all identical.
    pivot = first(struct("key", "at", "lead", "tail", "context")).alias("pivot")
    pivots = (
        seeds.filter("is_pivot").groupBy("anchor").agg(pivot, count("*").alias("n"))
    )
    duplicate_pivots = pivots.filter(col("n") > 1).select("anchor", "pivot.*")
    candidates = (
        seeds.filter(~col("is_pivot")).drop("is_pivot").unionByName(duplicate_pivots)
    )
    pairs = salted_join(candidates, pivots, skewed_keys, spread_by=["key", "at"])
    matches = workspace.store(
        _extend_seeds(pairs, min_words), n_beyond=F.sum(array_size("beyond"))
    )

    left, right = col("left"), col("right")
    long_matches = matches.rows.filter(left + right >= min_words)
    seed_spans, pivot_spans = (
        long_matches.select(
            _span_columns(key_col, col(pos_col) - left, col(pos_col) + right)
        )
        for key_col, pos_col in (("key", "at"), ("pivot.key", "pivot.at"))
    )
    return seed_spans.union(pivot_spans).union(
        _repeats_beyond_pivots(workspace, matches, min_words)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``repeats`` array."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_group = coalesce(col("start") > prev_max_end, lit(True))
    return (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", starts_new_group)
        .withColumn("repeat", count_if("opens").over(window_spec))
        .groupBy("key", "repeat")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("repeats"))
    )


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = Words(texts)
    starts, ends = (
        _to_global_word_indices(words, repeats, field)
        for field in repeats.flatten().flatten()
    )
    deduplicated = words.texts_without(words.starts[starts], words.ends[ends - 1])
    return to_struct_array(text=deduplicated, n_words=words.sizes)


def remove_repeats(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs at more than one position.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within a single document. Words must match exactly, but whitespace between them is ignored.
    Identical texts, including duplicate rows, lose all their words if they are long enough. A null
    text stays null and has no words. Null or duplicate ids do not affect the result. Empty input
    returns no rows.

    Args:
        anchor_words: Seed length in words. Affects performance only, never the result.

    Returns:
        Every input row, with the rest of its ``text`` unchanged, plus ``n_words`` (before removal),
        ``n_removed`` and ``repeats``: the removed spans as 0-based word indices, ``end`` exclusive.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("passages and anchors are at least one word long")
    keyed_docs = with_document_key(docs)
    with Workspace() as workspace:
        texts = keyed_docs.select("key", "text")
        spans = _matched_spans(
            workspace, texts, min_words, min(anchor_words, min_words)
        )
        repeats = workspace.join_side(_merge_spans(spans), lasting=True)

    remove_spans_udf = make_text_udf(
        _remove_repeated_spans, "text string, n_words long"
    )
    keyed_docs = (
        keyed_docs.join(repeats, "key", "left")
        .withColumn("repeats", coalesce("repeats", array()))
        .withColumn("cut", remove_spans_udf("text", "repeats"))
        .withColumn("text", when(isnotnull("text"), col("cut.text")))
    )
    n_removed = aggregate(
        "repeats", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return restore_columns(
        keyed_docs,
        docs.columns,
        n_words=col("cut.n_words"),
        n_removed=n_removed.cast("long"),
        repeats=col("repeats"),
    )
