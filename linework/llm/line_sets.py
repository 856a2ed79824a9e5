"""Executor-side steps of the line similarity join: build word sets, pack prefixes and find matches.

Entries are shuffled in *packs*: rows whose binary columns hold many entries for the same bucket.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from linework.llm.arrays import (
    to_list_array,
    slice_by_budget,
    list_sizes,
    sizes_to_offsets,
    row_indices,
    pack_records,
    concat_ranges,
    row_sums,
    run_lengths,
    run_starts,
    unpack_records,
)
from linework.llm.set_filters import (
    ENTRY_DTYPE,
    PrefixEntries,
    build_bitmaps,
    find_matches,
    prefix_sizes,
)
from linework.llm.words import Words, text_batches

SET_SCHEMA = (
    "key long, line int, digest long, size int, prefix array<int>, bitmap binary"
)
PACK_SCHEMA = "bucket int, entries binary, widths binary, bitmaps binary"
CANDIDATE_SCHEMA = "key long, line int, partner_key long, partner_line int"
VERIFICATION_SCHEMA = (
    f"{PACK_SCHEMA}, shard int, tile int, indexed boolean, {CANDIDATE_SCHEMA}"
)

_PAIR_DTYPE = np.dtype(
    [("key", "<i8"), ("line", "<i4"), ("partner_key", "<i8"), ("partner_line", "<i4")]
)
_VERIFICATION_ARROW_TYPES = {
    "bucket": pa.int32(),
    **dict.fromkeys(("entries", "widths", "bitmaps"), pa.binary()),
    **dict.fromkeys(("shard", "tile"), pa.int32()),
    "indexed": pa.bool_(),
    **{name: pa.from_numpy_dtype(_PAIR_DTYPE[name]) for name in _PAIR_DTYPE.names},
}
# Emitting one candidate pair per this many words of a line is cheaper than shuffling those words.
_WORDS_PER_PAIR = 32


class Lines:
    """The lines in a batch of texts, with each line's ``text`` index, ``number`` and ``n_words``."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.bounds = self.words.line_bounds()
        self.offsets = np.searchsorted(self.bounds, self.words.text_bounds)
        self.text, self.number = row_indices(np.diff(self.offsets)), concat_ranges(
            0, np.diff(self.offsets)
        )
        self.n_words = np.diff(np.searchsorted(self.words.starts, self.bounds))


def _distinct_line_words(n_words: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return the distinct words of each line as sorted ``line << 32 | word`` keys."""
    line_words = np.sort(row_indices(n_words) << 32 | word_ids)
    return line_words[run_starts(line_words)]


def word_sets(
    batches: Iterable[pa.RecordBatch], frequencies: Broadcast, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the word set's digest, size, prefix and bitmap for each line that contains a word."""
    freq_levels = frequencies.value
    for batch in text_batches(batches):
        lines = Lines(batch["text"])
        hashes, word_ids = lines.words.distinct_hashes()
        rarity_order = np.argsort(
            freq_levels[hashes % len(freq_levels)].astype(np.uint64) << 56 | hashes >> 8
        )
        rank = np.empty(len(hashes), np.int64)
        rank[rarity_order] = np.arange(len(hashes))

        line_words = _distinct_line_words(lines.n_words, rank[word_ids])
        sizes = run_lengths(line_words >> 32)
        hashes = hashes[rarity_order][line_words & 0xFFFFFFFF]
        offsets = sizes_to_offsets(sizes)
        prefix_lengths = prefix_sizes(sizes, threshold)
        prefixes = (hashes[concat_ranges(offsets[:-1], prefix_lengths)] >> 32).astype(
            np.int32
        )
        has_words = lines.n_words > 0
        yield pa.record_batch(
            {
                "key": batch["key"].take(lines.text[has_words]),
                "line": lines.number[has_words].astype(np.int32),
                "digest": row_sums(hashes.view(np.int64), offsets),
                "size": sizes.astype(np.int32),
                "prefix": to_list_array(prefixes, sizes_to_offsets(prefix_lengths)),
                "bitmap": pack_records(*build_bitmaps(hashes, sizes, threshold)),
            }
        )


def prefix_words(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Return the prefix words as the unsigned hashes that :func:`packs` looks up in ``wanted``."""
    return (batch["prefix"].flatten().to_numpy().view(np.uint32) for batch in batches)


def _to_packed_columns(
    records: np.ndarray, bitmaps: np.ndarray, widths: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "entries": pack_records(records, offsets),
        "widths": pack_records(widths.astype(np.uint8), offsets),
        "bitmaps": pack_records(bitmaps, sizes_to_offsets(widths)[offsets]),
    }


def _pack(
    sets: pa.RecordBatch, n_buckets: int, wanted: np.ndarray | None
) -> pa.RecordBatch:
    prefix_lengths = list_sizes(sets["prefix"])
    words = sets["prefix"].flatten().to_numpy()
    buckets = words % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    if wanted is not None:
        order = order[wanted[words.view(np.uint32)[order] % len(wanted)] > 0]
    row = row_indices(prefix_lengths)[order]
    position = concat_ranges(0, prefix_lengths)[order]
    size, line, key = (sets[name].to_numpy()[row] for name in ("size", "line", "key"))
    records = np.rec.fromarrays(
        [words[order], size, size - position, line, key], ENTRY_DTYPE
    )

    bitmaps, bounds = unpack_records(sets["bitmap"], np.uint64)
    widths = np.diff(bounds)[row]
    offsets = sizes_to_offsets(run_lengths(buckets[order]))
    columns = _to_packed_columns(
        records, bitmaps[concat_ranges(bounds[row], widths)], widths, offsets
    )
    return pa.record_batch({"bucket": buckets[order[offsets[:-1]]], **columns})


def packs(
    batches: Iterable[pa.RecordBatch],
    n_buckets: int,
    at_once: int,
    wanted: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Pack one entry per prefix word into rows by bucket, filtering by ``wanted`` if given."""
    buffer, n_buffered = [], 0
    for batch in batches:
        prefix_lengths = list_sizes(batch["prefix"])
        for row_slice in slice_by_budget(prefix_lengths, at_once):
            buffer.append(batch[row_slice])
            n_buffered += prefix_lengths[row_slice].sum()
            if n_buffered >= at_once:
                yield _pack(
                    pa.concat_batches(buffer), n_buckets, wanted and wanted.value
                )
                buffer, n_buffered = [], 0
    if buffer:
        yield _pack(pa.concat_batches(buffer), n_buckets, wanted and wanted.value)


def _unpack(packed: pa.Table, threshold: Fraction) -> PrefixEntries:
    records, bitmaps, widths = (
        unpack_records(packed[name], dtype)[0]
        for name, dtype in (
            ("entries", ENTRY_DTYPE),
            ("bitmaps", np.uint64),
            ("widths", np.uint8),
        )
    )
    return PrefixEntries(records, bitmaps, widths.astype(np.int64), threshold)


def _split_index_and_probes(packed: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_indexed = packed["indexed"].to_numpy()
    return packed.filter(is_indexed), packed.filter(~is_indexed)


def propose_candidates(shard: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one earlier candidate for each entry that has one in the same shard.

    If the bucket has multiple shards, unmatched entries are also returned, with null partner columns.
    """
    entries = _unpack(shard, threshold)
    match_idx = find_matches(entries, entries)
    emit_mask = (match_idx >= 0) | (shard["shards"][0].as_py() > 1)
    match_idx, lines = match_idx[emit_mask], {"key": entries.key, "line": entries.line}
    line_columns = {name: column[emit_mask] for name, column in lines.items()}
    match_columns = {
        f"partner_{name}": pa.array(lines[name][match_idx], mask=match_idx < 0)
        for name in lines
    }
    return pa.table(line_columns | match_columns)


def _make_verification_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a batch with :data:`VERIFICATION_SCHEMA`, filling missing columns with nulls."""
    nulls = {
        name: pa.nulls(len(columns["key"]), dtype)
        for name, dtype in _VERIFICATION_ARROW_TYPES.items()
    }
    return pa.record_batch(nulls | columns)


def _find_candidate_pairs(
    probes: PrefixEntries, index: PrefixEntries
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct candidate pairs and a mask of the probes that exceeded their pair budget."""
    pair_budget = probes.size // _WORDS_PER_PAIR
    pair_batches = [np.empty(0, _PAIR_DTYPE)]

    def collect_until_over_budget(
        probe_idx: np.ndarray, match_idx: np.ndarray
    ) -> np.ndarray:
        np.subtract.at(pair_budget, probe_idx, 1)
        over_budget = pair_budget[probe_idx] < 0
        left = probe_idx[~over_budget]
        right = match_idx[~over_budget]
        pairs = [
            probes.key[left],
            probes.line[left],
            index.key[right],
            index.line[right],
        ]
        pair_batches.append(np.unique(np.rec.fromarrays(pairs, _PAIR_DTYPE)))
        return over_budget

    has_more = find_matches(probes, index, confirm=collect_until_over_budget) >= 0
    return np.unique(np.concatenate(pair_batches)), has_more


def expand_candidates(
    shard: pa.Table, threshold: Fraction, tile_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield all candidates for the probes, as line pairs if there are few and otherwise as tiles.

    Two long lines can share thousands of prefix words, but as a pair they are verified only once.

    A tile has one entry per row, and each side holds lines totalling up to ``tile_words`` words. A
    small probe side is cheap to replicate, so its candidates are split into chunks no larger than
    the probe side itself.
    """
    index, probes = sides = [
        _unpack(side, threshold) for side in _split_index_and_probes(shard)
    ]
    pairs, has_more = _find_candidate_pairs(probes, index)
    yield _make_verification_batch(
        **{name: pairs[name].copy() for name in _PAIR_DTYPE.names}
    )

    def split_into_chunks(
        side: PrefixEntries, is_candidate: np.ndarray, word_budget: int
    ) -> list[np.ndarray]:
        indices = np.flatnonzero(is_candidate)
        return [
            indices[row_slice]
            for row_slice in slice_by_budget(side.size[indices], word_budget)
        ]

    probe_chunks = split_into_chunks(probes, has_more, tile_words)
    word_budget = np.clip(
        sum(probes.size[chunk].sum() for chunk in probe_chunks),
        tile_words >> 8,
        tile_words,
    )
    index_chunks = split_into_chunks(
        index, find_matches(index, probes, stands=np.greater) >= 0, word_budget
    )
    for tile, chunks in enumerate(product(index_chunks, probe_chunks)):
        words = [side.records["word"][chunk] for side, chunk in zip(sides, chunks)]
        for side, chunk, side_words, other_words in zip(
            sides, chunks, words, reversed(words)
        ):
            rows = chunk[np.isin(side_words, other_words)]
            bitmaps = side.bitmaps[concat_ranges(side.start[rows], side.width[rows])]
            yield _make_verification_batch(
                bucket=pa.repeat(shard["bucket"][0], len(rows)),
                **_to_packed_columns(
                    side.records[rows],
                    bitmaps,
                    side.width[rows],
                    np.arange(len(rows) + 1),
                ),
                shard=pa.repeat(shard["shard"][0], len(rows)),
                tile=np.full(len(rows), tile, np.int32),
                indexed=np.full(len(rows), side is index),
                key=side.key[rows],
                line=side.line[rows],
            )


def verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile's probes that match an index entry, by exact similarity of line ``content``."""
    sides = _split_index_and_probes(tile)
    index, probes = (_unpack(side, threshold) for side in sides)
    words = Words(pa.concat_tables(sides)["content"].combine_chunks())
    line_words = _distinct_line_words(words.sizes, words.distinct()[1])
    sizes = run_lengths(line_words >> 32)
    starts = sizes_to_offsets(sizes)
    numerator, denominator = threshold.as_integer_ratio()

    def are_similar(probe_idx: np.ndarray, match_idx: np.ndarray) -> np.ndarray:
        probe_rows = len(index.order) + probes.order[probe_idx]
        index_rows = index.order[match_idx]
        probe_sizes = sizes[probe_rows]
        overlap = np.zeros(len(probe_idx), np.int64)
        for chunk in slice_by_budget(probe_sizes, len(line_words)):
            lookup_keys = (
                line_words[concat_ranges(starts[probe_rows[chunk]], probe_sizes[chunk])]
                & 0xFFFFFFFF
            )
            lookup_keys |= np.repeat(index_rows[chunk] << 32, probe_sizes[chunk])
            found = (
                line_words.take(np.searchsorted(line_words, lookup_keys), mode="clip")
                == lookup_keys
            )
            overlap[chunk] = row_sums(found, sizes_to_offsets(probe_sizes[chunk]))
        return (
            overlap * (numerator + denominator)
            >= (probe_sizes + sizes[index_rows]) * numerator
        )

    matched = find_matches(probes, index, confirm=are_similar) >= 0
    return pa.table({"key": probes.key[matched], "line": probes.line[matched]})
