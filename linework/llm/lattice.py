"""Batched Viterbi segmentation of texts into pieces, computing shared prefixes only once.

Texts are split into *blocks*. Most blocks are pre-tokens, whose boundaries no piece can cross.
*Forced splits* occur inside very long pre-tokens and at document chunk boundaries. The states of a
forced split are the pieces that could cover the next character, and a block between splits has a
max-plus transfer matrix (see :mod:`linework.llm.maxplus`). A block with a forced split at either
end is *open*; all other blocks are *closed*.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linework.llm.arrays import (
    to_list_array,
    extract_spans,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from linework.llm.maxplus import best_states, times
from linework.llm.vocabulary import (
    CODE_BITS,
    NO_SYMBOL,
    SPACE_MARK,
    Vocabulary,
    code_points,
)

# The only state of a split between pre-tokens. Rows: symbol, length before and after the split.
_CLEAN_SPLIT_STATES = np.array([[NO_SYMBOL], [0], [0]])


class PrefixTrie:
    """A trie of strings in which each node stores the best segmentation of its prefix.

    A string may have a preceding symbol, which becomes the first symbol of its segmentation.

    Attributes:
        terminals: The terminal node of each string.
        score, count: Each node's forward score and the token count of its best segmentation.
        last, back: The last symbol of that segmentation and a backpointer to its start node.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        prev_symbols: np.ndarray,
    ):
        self.vocabulary = vocabulary
        roots, self.terminals = np.unique(prev_symbols, return_inverse=True)
        levels = [np.full(len(roots), -1 << CODE_BITS)]
        n_nodes = len(roots)
        active = np.flatnonzero(starts < ends)
        while len(active):
            positions = starts[active] + len(levels) - 1
            edges = self.terminals[active] << CODE_BITS | codes[positions]
            level, child = np.unique(edges, return_inverse=True)
            self.terminals[active] = n_nodes + child
            levels.append(level)
            n_nodes = n_nodes + len(level)
            active = active[positions + 1 < ends[active]]
        self.parent, self.code = np.divmod(np.concatenate(levels), 1 << CODE_BITS)

        self.last, self.back = np.full((2, n_nodes), -1)
        self.last[: len(roots)] = roots
        self.score = np.where(self.parent < 0, vocabulary.score_of(self.last), -np.inf)
        self.count = vocabulary.token_counts(self.last)
        level_offsets = sizes_to_offsets([len(level) for level in levels])
        for start, stop in zip(level_offsets[1:], level_offsets[2:]):
            self._score_level(np.arange(start, stop))

    def _score_level(self, level: np.ndarray) -> None:
        """Score one trie level, walking up from each node to evaluate every piece ending there."""
        vocabulary = self.vocabulary
        nodes, ancestors, state, candidates = (
            level,
            level,
            np.zeros(len(level), np.int64),
            [],
        )
        while len(nodes):
            code = self.code[ancestors]
            state, ancestors = (
                vocabulary.backwards[state << CODE_BITS | code],
                self.parent[ancestors],
            )
            symbol = np.where(state >= 0, vocabulary.spelled[state], NO_SYMBOL)
            if not candidates:
                symbol = np.where(symbol >= 0, symbol, vocabulary.n_pieces + code)
            candidates.append(
                [values[symbol >= 0] for values in (nodes, ancestors, symbol)]
            )
            is_active = (state >= 0) & (self.parent[ancestors] >= 0)
            nodes, ancestors, state = (
                nodes[is_active],
                ancestors[is_active],
                state[is_active],
            )

        nodes, ancestors, symbol = map(np.concatenate, zip(*candidates))
        score = self.score[ancestors] + vocabulary.score_of(symbol)
        score[~vocabulary.may_follow(self.last[ancestors], symbol)] = -np.inf
        np.maximum.at(self.score, nodes, score)
        # Candidates are ordered by increasing length; break ties in favour of the longest piece.
        tied = np.flatnonzero(score == self.score[nodes])
        best = np.zeros(len(level), np.int64)
        np.maximum.at(best, nodes[tied] - level[0], tied)
        self.last[level], self.back[level] = symbol[best], ancestors[best]
        self.count[level] = self.count[ancestors[best]] + vocabulary.token_counts(
            symbol[best]
        )

    def backtrace(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of the best segmentations of ``nodes``."""
        is_requested = np.zeros(len(self.last), bool)
        is_requested[nodes] = True
        unique_nodes = np.flatnonzero(is_requested)
        path_ids = np.arange(len(unique_nodes))
        current = unique_nodes
        steps = []
        n_symbols = np.zeros(len(unique_nodes), np.int64)
        while (is_active := (current >= 0) & (self.last[current] != NO_SYMBOL)).any():
            path_ids = path_ids[is_active]
            current = current[is_active]
            steps.append((path_ids, self.last[current]))
            n_symbols[path_ids] += 1
            current = self.back[current]

        offsets = sizes_to_offsets(n_symbols)
        symbols = np.empty(offsets[-1], np.int64)
        for offset_from_end, (path_ids, step_symbols) in enumerate(steps, 1):
            symbols[offsets[path_ids + 1] - offset_from_end] = step_symbols
        starts = sizes_to_offsets(self.count * is_requested)[nodes]
        return self.vocabulary.token_ids(symbols)[
            concat_ranges(starts, self.count[nodes])
        ]


class TextChunk(NamedTuple):
    """The span ``[start, end)`` of a normalised text.

    Any text outside the span is a context margin. It indicates a forced split and is used to find
    the pieces that could cross that split.
    """

    text: str
    start: int
    end: int


def min_block_size(vocabulary: Vocabulary) -> int:
    """Return the minimum distance between forced splits so their covering pieces never overlap."""
    return 2 * vocabulary.longest


def _forced_split_states(vocabulary: Vocabulary, text: str, split: int) -> np.ndarray:
    """Return the states of a forced split, in the same layout as ``_CLEAN_SPLIT_STATES``."""
    ids = vocabulary.ids
    max_piece_length = vocabulary.longest
    states = [(ids.get(text[split], vocabulary.n_pieces + ord(text[split])), 0, 1)]
    for start in range(max(split - max_piece_length + 1, 0), split + 1):
        for end in range(
            max(split + 1, start + 2), min(start + max_piece_length, len(text)) + 1
        ):
            if text[start:end] in ids:
                states.append((ids[text[start:end]], split - start, end - split))
    return np.array(states).T


class Lattice:
    """The segmentation lattice for a batch of text chunks."""

    def __init__(self, vocabulary: Vocabulary, chunks: Sequence[TextChunk]):
        self.vocabulary = vocabulary
        texts, local_starts, local_ends = zip(*chunks)
        codes = code_points("".join(texts))
        text_offsets = sizes_to_offsets([*map(len, texts)])
        chunk_starts = text_offsets[:-1] + local_starts
        chunk_ends = text_offsets[:-1] + local_ends
        starts, ends, forced = self._blocks(codes, chunk_starts, chunk_ends)
        self.offsets = np.append(np.searchsorted(starts, chunk_starts), len(starts))

        forced = np.concatenate(
            [
                forced,
                chunk_starts[chunk_starts > text_offsets[:-1]],
                chunk_ends[chunk_ends < text_offsets[1:]],
            ]
        )
        text_indices = np.searchsorted(text_offsets, forced, "right") - 1
        states = {
            split: _forced_split_states(
                vocabulary, texts[text_idx], split - int(text_offsets[text_idx])
            )
            for split, text_idx in zip(forced.tolist(), text_indices.tolist())
        }
        is_open = np.isin(starts, forced) | np.isin(ends, forced)
        closed_indices = np.flatnonzero(~is_open)
        open_indices = np.flatnonzero(is_open)
        entry_states = [
            states.get(split, _CLEAN_SPLIT_STATES)
            for split in starts[open_indices].tolist()
        ]

        # Insert each distinct pre-token into the trie once, and each open block once per entry state.
        encoded = extract_spans(
            codes, starts[closed_indices], ends[closed_indices]
        ).dictionary_encode()
        pretoken_ids = encoded.indices.to_numpy()
        unique_blocks = np.empty(len(encoded.dictionary), np.int64)
        unique_blocks[pretoken_ids] = closed_indices
        n_states = [entry.shape[1] for entry in entry_states]
        blocks = np.concatenate([unique_blocks, np.repeat(open_indices, n_states)])
        prev_symbols, _, n_after = np.hstack(
            [np.repeat(_CLEAN_SPLIT_STATES, len(unique_blocks), axis=1), *entry_states]
        )
        self.trie = PrefixTrie(
            vocabulary, codes, starts[blocks] + n_after, ends[blocks], prev_symbols
        )

        self.nodes = np.full(len(starts), -1)
        self.nodes[closed_indices] = self.trie.terminals[pretoken_ids]
        self.open_blocks = defaultdict(list)
        terminals = np.split(
            self.trie.terminals[len(unique_blocks) :], np.cumsum(n_states)
        )
        for block, block_terminals in zip(open_indices.tolist(), terminals):
            chunk_idx = int(np.searchsorted(self.offsets, block, "right")) - 1
            exit_states = states.get(int(ends[block]), _CLEAN_SPLIT_STATES)
            self.open_blocks[chunk_idx].append((block, block_terminals, exit_states))

    def _blocks(
        self, codes: np.ndarray, chunk_starts: np.ndarray, chunk_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block starts, block ends and positions of forced splits inside the chunks."""

        def get_block_ends(starts: np.ndarray) -> np.ndarray:
            enclosing_chunk_ends = chunk_ends[
                np.searchsorted(chunk_ends, starts, "right")
            ]
            return np.minimum(np.append(starts[1:], len(codes)), enclosing_chunk_ends)

        is_start = np.append(codes == ord(SPACE_MARK), False)
        is_start[1:] &= ~np.isin(codes, self.vocabulary.before_space)
        is_start[chunk_starts] = True
        margin_starts = np.append(0, chunk_ends)
        is_start[
            concat_ranges(
                margin_starts, np.append(chunk_starts, len(is_start)) - margin_starts
            )
        ] = False
        starts = np.flatnonzero(is_start)

        block_size = min_block_size(self.vocabulary)
        n_forced = np.maximum((get_block_ends(starts) - starts) // block_size - 1, 0)
        forced = np.repeat(starts, n_forced) + block_size * concat_ranges(1, n_forced)
        is_start[forced] = True
        starts = np.flatnonzero(is_start)
        return starts, get_block_ends(starts), forced

    def _crossing(
        self, terminals: np.ndarray, exit_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an open block's transfer matrix and the trie node for each matrix entry."""
        symbols, n_before, _ = exit_states
        ancestors = [terminals]
        for _ in range(n_before.max()):
            ancestors.append(self.trie.parent[ancestors[-1]])
        nodes = np.array(ancestors)[n_before].T
        next_symbols = np.tile(symbols, len(terminals))
        is_allowed = self.vocabulary.may_follow(
            self.trie.last[nodes].ravel(), next_symbols
        )
        return (
            np.where(is_allowed.reshape(nodes.shape), self.trie.score[nodes], -np.inf),
            nodes,
        )

    def _crossings(self, chunk_idx: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return :meth:`_crossing` for each open block in a chunk.

        Results are cached because most blocks in a run of one repeated character are identical.
        """
        cache, transfers = {}, []
        for _, terminals, exit_states in self.open_blocks.get(chunk_idx, ()):
            if (cache_key := (terminals.tobytes(), exit_states.tobytes())) not in cache:
                cache[cache_key] = self._crossing(terminals, exit_states)
            transfers.append(cache[cache_key])
        return transfers

    def transfer_matrices(self) -> list[np.ndarray]:
        """Return each chunk's matrix of best scores from its entry states to its exit states."""
        closed_scores = np.where(self.nodes >= 0, self.trie.score[self.nodes], 0)
        matrices = []
        for chunk_idx, score in enumerate(
            row_sums(closed_scores, self.offsets, np.float64)
        ):
            block_matrices = [matrix for matrix, _ in self._crossings(chunk_idx)] or [
                np.zeros((1, 1))
            ]
            matrices.append(score + reduce(times, block_matrices))
        return matrices

    def _best_nodes(self, ends: Sequence[tuple[int, int]] | None) -> np.ndarray:
        nodes = self.nodes.copy()
        for chunk_idx, blocks in self.open_blocks.items():
            matrices, node_tables = zip(*self._crossings(chunk_idx))
            states = best_states(matrices, *(ends[chunk_idx] if ends else (0, 0)))
            for (block, _, _), node_table, *transition in zip(
                blocks, node_tables, states, states[1:]
            ):
                nodes[block] = node_table[*transition]
        return nodes

    def token_counts(self) -> np.ndarray:
        """Return each unchunked text's token count, summed over its blocks' terminal nodes."""
        return row_sums(self.trie.count[self._best_nodes(None)], self.offsets)

    def token_ids(self, ends: Sequence[tuple[int, int]] | None = None) -> pa.Array:
        """Return each chunk's token ids. For split texts, ``ends`` gives the (entry, exit) states."""
        nodes = self._best_nodes(ends)
        offsets = sizes_to_offsets(self.trie.count[nodes])[self.offsets]
        return to_list_array(self.trie.backtrace(nodes), offsets)


def build_unchunked_lattice(vocabulary: Vocabulary, texts: pa.Array) -> Lattice:
    """Build a lattice that treats each whole text as a single chunk."""
    chunks = [TextChunk(text, 0, len(text)) for text in vocabulary.normalised(texts)]
    return Lattice(vocabulary, chunks)
