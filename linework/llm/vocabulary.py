"""A SentencePiece vocabulary stored as arrays, for vectorized matching against batches of text.

A segmentation is a sequence of *symbols*. A symbol is either a piece id or, for an
out-of-vocabulary character, ``n_pieces`` plus its code point.

A unigram model selects the segmentation with the highest total piece score. A BPE model is scored
the same way, with one constraint: two pieces may be adjacent only if running BPE on their
concatenation yields the same two pieces. Exactly one segmentation of any text satisfies this, the
one BPE produces, so the same dynamic programs give the exact tokens for both model types. Results
can differ from SentencePiece's only when two unigram segmentations have exactly the same score.
"""

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from linework.llm.arrays import to_list_array, list_sizes, sizes_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARK = "▁"
NO_SYMBOL = -1
CODE_BITS = 21

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


class _VectorizedLookup:
    """An integer map that looks up an array of keys at once, returning -1 for missing keys."""

    def __init__(self, mapping: dict[int, int]):
        pairs = [*sorted(mapping.items()), (np.iinfo(np.int64).max, -1)]
        self.keys, self.values = np.array(pairs).T.copy()

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.values[indices], -1)


class _Merges:
    """Each piece's BPE merge sequence: every merge's score and the outermost symbols before it."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        shape = (len(scores), max(map(len, ids)))
        self.scores = np.array([*scores, -np.inf], np.float32)
        self.next_score = np.full(shape, -np.inf, np.float32)
        self.leftmost, self.rightmost = np.zeros((2, *shape), np.int32)
        self.buildable = np.zeros(len(scores), bool)
        merge_table = {}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merge_table[ids[piece[:split]] << 32 | ids[piece[split:]]] = (
                        piece_id
                    )
            if all(character in ids for character in piece):
                self._record(piece_id, list(piece), ids, scores)
        self.merged = _VectorizedLookup(merge_table)

    def _record(
        self, piece_id: int, parts: list[str], ids: dict, scores: list[float]
    ) -> None:
        for step in range(len(parts)):
            self.leftmost[piece_id, step] = ids[parts[0]]
            self.rightmost[piece_id, step] = ids[parts[-1]]
            pairs = enumerate(map(str.__add__, parts, parts[1:]))
            candidates = [
                (-scores[ids[pair]], pos) for pos, pair in pairs if pair in ids
            ]
            if not candidates:
                break
            cost, pos = min(candidates)
            self.next_score[piece_id, step] = -cost
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        self.buildable[piece_id] = len(parts) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds each pair of adjacent pieces without a cross-boundary merge."""
        is_separate = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        n_steps = self.next_score.shape[1]
        left_pos = left * n_steps
        right_pos = right * n_steps
        while len(active_pairs):
            key_prefix = self.rightmost.take(left_pos).astype(np.int64) << 32
            cross_score = self.scores[
                self.merged[key_prefix | self.leftmost.take(right_pos)]
            ]
            left_score = self.next_score.take(left_pos)
            right_score = self.next_score.take(right_pos)
            # Break ties in favor of the leftmost merge.
            crosses_boundary = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_first = (left_score >= right_score)[is_active]
            active_pairs = active_pairs[is_active]
            left_pos = left_pos[is_active] + left_first
            right_pos = right_pos[is_active] + ~left_first
        return is_separate


class Vocabulary:
    """A unigram or BPE model without user-defined symbols.

    An unknown character is encoded as its UTF-8 bytes if the model supports byte fallback, and as a
    single unknown token otherwise.

    Attributes:
        ids: Maps each normal piece to its id.
        backwards, spelled: A trie of the reversed pieces. ``backwards`` maps
            ``state << CODE_BITS | code point`` to the next state, and ``spelled`` maps a state to
            its piece id.
        before_space: The code points that directly precede a space marker in some piece.
    """

    def __init__(self, model: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        piece_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(piece_ids)
        scores = [*map(processor.get_score, piece_ids)]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.n_pieces = len(pieces)
        self.ids = {
            pieces[i]: i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self.longest = max(map(len, self.ids))
        self.scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        self.byte_ids = np.array(
            [i for i in piece_ids if processor.is_byte(i)], np.int32
        )
        # Unigram scores are log probabilities, whereas BPE scores are integer merge ranks.
        self.merges = (
            _Merges(self.ids, scores) if all(map(float.is_integer, scores)) else None
        )

        transitions, terminals = {}, {}
        for piece, piece_id in self.ids.items():
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state << CODE_BITS | ord(character), len(transitions) + 1
                )
            terminals[state] = piece_id
        self.backwards = _VectorizedLookup(transitions)
        self.spelled = np.array(
            [terminals.get(state, NO_SYMBOL) for state in range(len(transitions) + 1)]
        )
        char_pairs = (pair for piece in self.ids for pair in zip(piece, piece[1:]))
        self.before_space = sorted(
            {ord(left) for left, right in char_pairs if right == SPACE_MARK}
        )

        self.adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self.surfaces = pa.array([*map(self._surface, piece_ids, pieces)], pa.binary())

    def _surface(self, piece_id: int, piece: str) -> bytes:
        if self.processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if piece in self.ids:
            return piece.replace(SPACE_MARK, " ").encode()
        return self.processor.decode([piece_id]).encode()

    def normalised(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalizer, replacing spaces with markers. Null texts become empty."""
        raw_texts = texts.to_numpy(zero_copy_only=False)
        return [self.processor.normalize(text) if text else "" for text in raw_texts]

    def score_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the unigram score of each symbol."""
        return np.where(
            symbols < 0, 0.0, self.scores[np.minimum(symbols, self.n_pieces)]
        )

    def token_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of tokens each symbol expands to."""
        counts = (symbols >= 0).astype(np.int64)
        if len(self.byte_ids):
            unknown_indices = np.flatnonzero(symbols >= self.n_pieces)
            codes = symbols[unknown_indices] - self.n_pieces
            counts[unknown_indices] += np.searchsorted(_UTF8_LIMITS, codes, "right")
        return counts

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the model allows each ``right`` symbol directly after its ``left`` one."""
        allowed = np.ones(len(left), bool)
        if self.merges:
            is_piece = (right >= 0) & (right < self.n_pieces)
            allowed[is_piece] = self.merges.buildable[right[is_piece]]
            candidates = np.flatnonzero(
                allowed & is_piece & (left >= 0) & (left < self.n_pieces)
            )
            pairs, inverse = np.unique(
                left[candidates] << 32 | right[candidates], return_inverse=True
            )
            allowed[candidates] = self.merges.stay_apart(
                pairs >> 32, pairs & 0xFFFFFFFF
            )[inverse]
        return allowed

    def token_ids(self, symbols: np.ndarray) -> np.ndarray:
        """Convert a sequence of symbols to token ids."""
        is_unknown = symbols >= self.n_pieces
        if not len(self.byte_ids):
            return np.where(is_unknown, self.processor.unk_id(), symbols).astype(
                np.int32
            )
        characters = (
            (symbols[is_unknown] - self.n_pieces)
            .astype("<i4")
            .tobytes()
            .decode("utf-32-le")
        )
        ids = np.repeat(symbols, self.token_counts(symbols)).astype(np.int32)
        ids[ids >= self.n_pieces] = self.byte_ids[
            np.frombuffer(characters.encode(), np.uint8)
        ]
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes, treating null or out-of-range ids as unknown."""
        flat_ids = ids.flatten().fill_null(NO_SYMBOL).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.n_pieces),
            flat_ids,
            self.processor.unk_id(),
        )
        texts = pc.binary_join(
            to_list_array(
                self.surfaces.take(flat_ids), sizes_to_offsets(list_sizes(ids))
            ),
            b"",
        )
        if not self.adds_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, by default from the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file; executors receive the vocabulary in the task closure.
    """
    with open(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL), "rb"
    ) as file:
        return Vocabulary(file.read())
