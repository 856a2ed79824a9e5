"""Set-similarity join filters that prune pairs of word sets with no false negatives.

Sets of sizes ``a`` and ``b`` meet a Jaccard threshold ``t`` if they share at least
``t / (1 + t) * (a + b)`` words. Given a global word ordering, this implies three filters (Xiao,
Wang, Lin and Yu, 2008):

- **prefix**: they share a word among the first ``a - ceil(t * a) + 1`` of each;
- **length**: neither is smaller than ``t`` times the other;
- **position**: from their first shared word on, each has enough words for the required overlap.

A **bitmap** filter adds a fourth (Sandes, Teodoro and Melo, 2020). Every word flips one bit, so the
Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from linework.llm.arrays import (
    slice_by_budget,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)

# One word of a set's prefix. ``rest`` counts the set's remaining words, including this one.
ENTRY_DTYPE = np.dtype(
    [("word", "<i4"), ("size", "<i4"), ("rest", "<i4"), ("line", "<i4"), ("key", "<i8")]
)

_MAX_BITMAP_WORDS = 64
_INITIAL_STRIDE = 32
_BITMAP_WORDS_PER_BATCH = 1 << 19


def min_similar_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum size of a matching set for each set size."""
    return -(-sizes.astype(np.int64) * threshold.numerator // threshold.denominator)


def prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length, in words, for each set size."""
    return sizes - min_similar_size(sizes, threshold) + 1


def _max_symmetric_difference(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    numerator, denominator = threshold.as_integer_ratio()
    return (
        size_sums.astype(np.int64)
        * (denominator - numerator)
        // (denominator + numerator)
    )


def build_bitmaps(
    hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Build a bitmap for each set, returned as a ragged array of 64-bit words and its offsets.

    Each bitmap's width is a power of two that grows with the size of the set.
    """
    target_widths = (2.5 * _max_symmetric_difference(2 * sizes, threshold) + 24) / 64
    widths = 1 << np.ceil(np.log2(np.clip(target_widths, 1, _MAX_BITMAP_WORDS))).astype(
        np.int64
    )
    offsets = sizes_to_offsets(widths)
    bit_positions = np.repeat(64 * offsets[:-1], sizes)
    bit_positions += hashes.view(np.int64) & np.repeat(64 * widths - 1, sizes)
    flip_counts = np.bincount(bit_positions, minlength=64 * offsets[-1]).astype(
        np.uint8
    )
    return np.packbits(flip_counts & 1).view(np.uint64), offsets


class PrefixEntries:
    """Prefix entries with the bitmaps of their sets, sorted by word and then by size.

    Attributes:
        order: Each entry's original index before sorting.
        reach: The maximum candidate set size for which the entry's word can be the first shared one.
    """

    def __init__(
        self,
        records: np.ndarray,
        bitmaps: np.ndarray,
        widths: np.ndarray,
        threshold: Fraction,
    ):
        sort_keys = records["word"].astype(np.int64) << 32 | records["size"]
        self.order = order = np.argsort(sort_keys)
        self.threshold = threshold
        self.rank = sort_keys[order]
        self.records = records.take(order)
        self.size, self.line, self.key = (
            self.records[field].copy() for field in ("size", "line", "key")
        )
        numerator, denominator = threshold.as_integer_ratio()
        self.reach = (
            self.records["rest"].astype(np.int64)
            * (numerator + denominator)
            // numerator
            - self.size
        )
        starts = sizes_to_offsets(widths)[:-1]
        self.bitmaps = bitmaps
        self.start = starts[order]
        self.width = widths[order]
        self.folded = np.bitwise_xor.reduceat(bitmaps, starts)[order]


def _bitmap_hamming_distance(
    probes: PrefixEntries,
    probe_idx: np.ndarray,
    index: PrefixEntries,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the wider bitmap to the narrower width."""
    widths = np.minimum(probes.width[probe_idx], index.width[candidate_idx])
    offsets = sizes_to_offsets(widths)
    difference = np.zeros(offsets[-1], np.uint64)
    for side, entry_idx in ((probes, probe_idx), (index, candidate_idx)):
        pair_idx = row_indices(side.width[entry_idx])
        word_idx = concat_ranges(0, side.width[entry_idx])
        words = side.bitmaps[side.start[entry_idx][pair_idx] + word_idx]
        np.bitwise_xor.at(
            difference, offsets[pair_idx] + word_idx % widths[pair_idx], words
        )
    return row_sums(np.bitwise_count(difference), offsets)


def _filter_candidate_pairs(
    probes: PrefixEntries,
    probe_idx: np.ndarray,
    index: PrefixEntries,
    candidate_idx: np.ndarray,
    stands: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass ``stands`` and all filters, each probe's best candidate first."""
    max_distance = _max_symmetric_difference(
        probes.size[probe_idx] + index.size[candidate_idx], index.threshold
    )
    within_bound = np.flatnonzero(
        np.bitwise_count(probes.folded[probe_idx] ^ index.folded[candidate_idx])
        <= max_distance
    )
    probe_idx = probe_idx[within_bound]
    candidate_idx = candidate_idx[within_bound]
    max_distance = max_distance[within_bound]

    probe_key = probes.key[probe_idx]
    candidate_key = index.key[candidate_idx]
    in_line_order = stands(index.line[candidate_idx], probes.line[probe_idx])
    eligible = np.where(
        candidate_key == probe_key, in_line_order, stands(candidate_key, probe_key)
    )
    eligible &= probes.size[probe_idx] <= index.reach[candidate_idx]
    probe_idx = probe_idx[eligible]
    candidate_idx = candidate_idx[eligible]

    slack = max_distance[eligible] - _bitmap_hamming_distance(
        probes, probe_idx, index, candidate_idx
    )
    order = np.lexsort((-slack, probe_idx))
    order = order[slack[order] >= 0]
    return probe_idx[order], candidate_idx[order]


def find_matches(
    probes: PrefixEntries,
    index: PrefixEntries,
    stands: Callable = np.less,
    confirm: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Return one index entry that passes all filters for each probe, or -1 if there is none.

    Each probe scans increasingly large batches of entries and stops once it has a match, which
    avoids pairwise comparison within a large cluster of near-duplicates.

    Args:
        stands: Ordering predicate on the candidate's and the probe's ``(key, line)``. By default
            the candidate must come first.
        confirm: Optional final check on pairs, given as indices into ``probes`` and ``index``.
    """
    word_bits = probes.rank >> 32 << 32
    cursor = np.searchsorted(
        index.rank, word_bits | min_similar_size(probes.size, index.threshold)
    )
    stop = np.searchsorted(
        index.rank, word_bits | np.minimum(probes.reach, 0xFFFFFFFF), "right"
    )
    matches = np.full(len(cursor), -1)
    pending = np.flatnonzero(cursor < stop)
    stride = _INITIAL_STRIDE
    while len(pending):
        scan_sizes = np.minimum(stop[pending] - cursor[pending], stride)
        for batch in slice_by_budget(
            scan_sizes * probes.width[pending], _BITMAP_WORDS_PER_BATCH
        ):
            probe_idx = np.repeat(pending[batch], scan_sizes[batch])
            candidate_idx = concat_ranges(cursor[pending[batch]], scan_sizes[batch])
            probe_idx, candidate_idx = _filter_candidate_pairs(
                probes, probe_idx, index, candidate_idx, stands
            )
            if confirm:
                confirmed = confirm(probe_idx, candidate_idx)
                probe_idx = probe_idx[confirmed]
                candidate_idx = candidate_idx[confirmed]
            best = run_starts(probe_idx)
            matches[probe_idx[best]] = candidate_idx[best]
        cursor[pending] += scan_sizes
        pending = pending[(cursor[pending] < stop[pending]) & (matches[pending] < 0)]
        stride = min(2 * stride, _BITMAP_WORDS_PER_BATCH // _MAX_BITMAP_WORDS)
    return matches
