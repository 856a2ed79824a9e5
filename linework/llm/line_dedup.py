"""Removal of duplicate and near-duplicate lines using an exact set-similarity join.

Each line is represented as a set of words. An aggregation deduplicates identical sets, keeping the
first line. Each remaining set is sorted by word rarity, lines are grouped by their prefix words,
and the filters in :mod:`linework.llm.set_filters` prune them to a few candidates. One verified
match is enough to mark a line as a duplicate, so candidates are processed in two passes:

1. One candidate is proposed per line, and that pair is verified against the actual words.
2. The few unresolved lines are checked against all their candidates. A line with few candidates
   relative to its length emits explicit pairs. For the rest, both sides' words are shuffled to the
   task that compares them, so those pairs are verified without being materialised as rows.

There are no false negatives, and a cluster of near-duplicates is never expanded into all its pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from linework.functions.columns import with_pushdown_barrier
from linework.llm.arrays import to_struct_array, list_sizes, sizes_to_offsets, row_sums
from linework.llm.documents import with_document_key, restore_columns
from linework.llm.line_sets import (
    PACK_SCHEMA,
    CANDIDATE_SCHEMA,
    SET_SCHEMA,
    VERIFICATION_SCHEMA,
    Lines,
    packs,
    prefix_words,
    propose_candidates,
    expand_candidates,
    verify_tile,
    word_sets,
)
from linework.llm.rarity import slot_frequencies, word_frequencies
from linework.llm.skew import (
    bucket_count,
    find_skewed_buckets,
    explode_range,
    hot_keys,
    salted_join,
    with_shard_counts,
)
from linework.llm.words import WORD, make_text_udf
from linework.llm.workspace import Workspace

_LINE_KEY_COLUMNS = ["key", "line"]
_MATCH_KEY_COLUMNS = ["partner_key", "partner_line"]
# Approximate number of words in a line per prefix entry.
_WORDS_PER_ENTRY = 5


class _SimilarityJoin:
    """Finds the lines in keyed ``texts`` that contain a word and match no earlier line."""

    def __init__(
        self,
        workspace: Workspace,
        texts: DataFrame,
        threshold: Fraction,
        n_slots: int,
        entries_per_bucket: int,
    ):
        self.work = workspace
        self.texts = texts
        self.threshold = threshold
        self.n_slots = n_slots
        self.tile_words = _WORDS_PER_ENTRY * entries_per_bucket
        frequencies = self._shared(word_frequencies(texts, n_slots))
        build_sets = partial(word_sets, frequencies=frequencies, threshold=threshold)
        self.sets, _, metrics = workspace.store(
            texts.mapInArrow(build_sets, SET_SCHEMA)
            .groupBy("digest", "size", "bitmap")
            .agg(F.min(struct(*_LINE_KEY_COLUMNS, "prefix")).alias("first"))
            .select("first.*", "size", "bitmap"),
            n_entries=F.sum(size("prefix")),
        )
        n_buckets = bucket_count(
            texts.sparkSession, metrics["n_entries"] or 0, entries_per_bucket
        )
        self.pack = partial(packs, n_buckets=n_buckets, at_once=entries_per_bucket)
        words = self.sets.select(explode("prefix").alias("word"))
        buckets = words.select(pmod("word", lit(n_buckets)).alias("bucket"))
        self.crowded = workspace.join_side(
            find_skewed_buckets(buckets, entries_per_bucket)
        )

    def original_lines(self) -> DataFrame:
        candidates = self.work.store(self._proposals(), n_pairs=count("partner_key"))
        pairs = candidates.rows.filter(isnotnull("partner_key"))
        contents = self._contents(
            pairs.select(_LINE_KEY_COLUMNS).union(pairs.select(_MATCH_KEY_COLUMNS))
        )
        matched = self.work.store(
            self._verified(pairs, candidates.seen["n_pairs"], contents)
        ).rows
        unresolved = self.work.join_side(
            candidates.rows.select(_LINE_KEY_COLUMNS).join(
                matched, _LINE_KEY_COLUMNS, "anti"
            )
        )
        probes = self.work.store(self.sets.join(unresolved, _LINE_KEY_COLUMNS, "semi"))
        if probes.n_rows:
            matched = matched.unionByName(self._settled(probes.rows))
        return self.sets.select(_LINE_KEY_COLUMNS).join(
            self.work.join_side(matched), _LINE_KEY_COLUMNS, "anti"
        )

    def _shared(self, lookup_table: np.ndarray) -> Broadcast:
        """Broadcast a lookup table of ``n_slots`` bytes and destroy it when the workspace closes."""
        broadcast = self.texts.sparkSession.sparkContext.broadcast(lookup_table)
        self.work.callback(broadcast.destroy)
        return broadcast

    def _packs(
        self, sets: DataFrame, indexed: bool, wanted: Broadcast | None = None
    ) -> DataFrame:
        """Pack entries, routing index entries to one shard of their bucket and probes to all."""
        packed = sets.mapInArrow(partial(self.pack, wanted=wanted), PACK_SCHEMA)
        n_shards = col("shards")
        shard = (
            pmod(F.hash("entries"), n_shards) if indexed else explode_range(n_shards)
        )
        packed = with_shard_counts(packed, self.crowded).withColumn("shard", shard)
        return packed.withColumn("indexed", lit(indexed))

    def _contents(self, line_keys: DataFrame) -> DataFrame:
        """Look up the ``content`` of each given line."""
        requested = line_keys.groupBy("key").agg(collect_set("line").alias("wanted"))
        selected_lines = transform(
            "wanted",
            lambda n: struct(n.alias("line"), get("lines", n).alias("content")),
        )
        return self.work.store(
            self.texts.join(self.work.join_side(requested), "key")
            .select(
                "key",
                "wanted",
                with_pushdown_barrier(split("text", "\n")).alias("lines"),
            )
            .select("key", inline(selected_lines))
            .dropDuplicates(_LINE_KEY_COLUMNS)
        ).rows

    def _proposals(self) -> DataFrame:
        """Return each line that may match an earlier one, with its earliest proposed candidate."""
        threshold = self.threshold
        candidate = when(isnotnull("partner_key"), struct(_MATCH_KEY_COLUMNS))
        return (
            self._packs(self.sets, indexed=True)
            .groupBy("bucket", "shard")
            .applyInArrow(
                lambda shard: propose_candidates(shard, threshold), CANDIDATE_SCHEMA
            )
            .groupBy(_LINE_KEY_COLUMNS)
            .agg(F.min(candidate).alias("partner"))
            .select(*_LINE_KEY_COLUMNS, "partner.*")
        )

    def _verified(
        self, pairs: DataFrame, n_pairs: int, contents: DataFrame
    ) -> DataFrame:
        """Return the lines whose exact Jaccard similarity to a candidate meets the threshold."""
        candidate_contents = contents.toDF(*_MATCH_KEY_COLUMNS, "partner_content")
        candidate_counts = pairs.groupBy(_MATCH_KEY_COLUMNS).agg(count("*").alias("n"))
        skewed_keys = hot_keys(candidate_counts, n_pairs)
        line_words, candidate_words = (
            array_distinct(regexp_extract_all(column, lit(WORD), 0))
            for column in ("content", "partner_content")
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = size(array_intersect("ours", "theirs")).cast("long")
        total_size = size("ours").cast("long") + size("theirs")
        return (
            salted_join(
                pairs, candidate_contents, skewed_keys, spread_by=_LINE_KEY_COLUMNS
            )
            .join(contents, _LINE_KEY_COLUMNS)
            .select(
                *_LINE_KEY_COLUMNS,
                inline(
                    array(
                        struct(
                            line_words.alias("ours"), candidate_words.alias("theirs")
                        )
                    )
                ),
            )
            .filter(overlap * (numerator + denominator) >= total_size * numerator)
            .select(_LINE_KEY_COLUMNS)
        )

    def _settled(self, probes: DataFrame) -> DataFrame:
        """Return the probe lines that match any earlier line, considering all their candidates."""
        threshold = self.threshold
        tile_words = self.tile_words

        def expand_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return expand_candidates(
                pa.Table.from_batches(shard), threshold, tile_words
            )

        probe_word_filter = self._shared(
            slot_frequencies(probes, prefix_words, self.n_slots)
        )
        candidates = self.work.store(
            self._packs(self.sets, indexed=True, wanted=probe_word_filter)
            .unionByName(self._packs(probes, indexed=False))
            .groupBy("bucket", "shard")
            .applyInArrow(expand_shard, VERIFICATION_SCHEMA)
        ).rows
        is_pair = isnotnull("partner_key")
        pairs = self.work.store(
            candidates.filter(is_pair)
            .select(*_LINE_KEY_COLUMNS, *_MATCH_KEY_COLUMNS)
            .distinct()
        )
        contents = self._contents(
            candidates.select(_LINE_KEY_COLUMNS).union(
                pairs.rows.select(_MATCH_KEY_COLUMNS)
            )
        )
        return (
            candidates.filter(~is_pair)
            .drop(*_MATCH_KEY_COLUMNS)
            .join(contents, _LINE_KEY_COLUMNS)
            .groupBy("bucket", "shard", "tile")
            .applyInArrow(
                lambda tile: verify_tile(tile, threshold), "key long, line int"
            )
            .unionByName(self._verified(pairs.rows, pairs.n_rows, contents))
        )


def _keep_lines(texts: pa.Array, kept: pa.Array) -> pa.Array:
    lines = Lines(texts)
    drop_mask = lines.n_words > 0
    n_lines = row_sums(drop_mask, lines.offsets)
    drop_mask[
        np.repeat(lines.offsets[:-1], list_sizes(kept)) + kept.flatten().to_numpy()
    ] = False

    # Drop each line with its trailing newline, or with the preceding one if no retained line follows.
    retained_offsets = sizes_to_offsets(~drop_mask)
    is_trailing = (
        retained_offsets[lines.offsets[1:]][lines.text] == retained_offsets[1:]
    )[drop_mask]
    text_starts = lines.words.text_bounds[lines.text[drop_mask]]
    starts = np.maximum(lines.bounds[:-1][drop_mask] - is_trailing, text_starts)
    deduplicated = lines.words.texts_without(
        starts, lines.bounds[1:][drop_mask] - is_trailing
    )
    return to_struct_array(
        text=deduplicated, n_lines=n_lines, n_removed=row_sums(drop_mask, lines.offsets)
    )


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    frequency_slots: int = 1 << 22,
    entries_per_bucket: int = 200_000,
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on LF and ordered by ``doc_id``, then by position; the earlier line may itself
    be removed. Words are compared exactly. Lines without words are always kept, and a null text
    stays null. Documents with a null id, or with the id of a different text, sort after all others.
    Rows with the same id and text are treated as one document and all get the same result. Empty
    input returns no rows.

    Args:
        frequency_slots: The size in bytes of the frequency table used to sort words by rarity.
        entries_per_bucket: The number of prefix words a task searches at a time. Like
            ``frequency_slots``, it affects performance but never the result.

    Returns:
        Every input row, with ``text`` reduced to the remaining lines, plus ``n_lines`` (the number
        of input lines containing a word) and ``n_removed``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not {threshold}"
        )
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    keyed_docs = with_document_key(docs)
    texts = keyed_docs.select("key", "text")
    with Workspace() as workspace:
        join = _SimilarityJoin(
            workspace, texts, threshold, frequency_slots, entries_per_bucket
        )
        retained_lines = (
            join.original_lines().groupBy("key").agg(collect_list("line").alias("kept"))
        )
        retained_lines = workspace.join_side(retained_lines, lasting=True)

    keep_lines_udf = make_text_udf(
        _keep_lines, "text string, n_lines long, n_removed long"
    )
    keyed_docs = (
        keyed_docs.join(retained_lines, "key", "left")
        .withColumn("rest", keep_lines_udf("text", "kept"))
        .withColumn("text", when(isnotnull("text"), col("rest.text")))
    )
    counts = {name: col("rest")[name] for name in ("n_lines", "n_removed")}
    return restore_columns(keyed_docs, docs.columns, **counts)
