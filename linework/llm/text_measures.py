"""Text metrics used by the quality rules, computed for a batch of texts at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linework.llm.arrays import (
    to_struct_array,
    row_indices,
    row_sums,
    splitmix64_finalize,
    window_hashes,
)
from linework.llm.words import Words

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letter_words",
    "n_shouted_words",
    "n_top_word",
)

# Characters that are common in markup and rare in prose.
SYMBOLS = b"#*$%&|<>"
# Line prefixes that mark list items, and suffixes that mark truncated previews.
BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
REPEAT_WINDOW = 3


def _line_counts(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.lstrip().startswith(BULLETS) for line in lines),
        sum(line.rstrip().endswith(ELLIPSES) for line in lines),
    )


def _in_repeated_windows(
    text_word_keys: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words inside an n-gram that occurs more than once in the same text."""
    hashes = window_hashes(
        splitmix64_finalize(text_word_keys.view(np.uint64)), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    _, inverse, counts = np.unique(
        hashes[starts], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def measure(texts: pa.Array) -> pa.Array:
    """Compute a struct of :data:`METRICS` per text. All metrics are 0 for a null or blank text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts the :data:`SYMBOLS`.
    ``n_lines`` counts non-blank lines; the other line metrics count those that duplicate an earlier
    line, start with a bullet or end with an ellipsis. The remaining metrics count words that are in
    a repeated trigram, contain a letter, are uppercase and longer than one character, or are the
    text's most frequent word.
    """
    words = Words(texts)
    vocabulary, word_ids = words.distinct()
    vocab_strings = vocabulary.view(pa.string())
    text_indices = row_indices(words.sizes)
    text_word_keys = text_indices << 32 | word_ids

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[word_ids], words.offsets
        )

    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, unique_keys >> 32, counts)

    raw_texts = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    line_counts = np.array([_line_counts(text) for text in raw_texts], np.int64).T
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[words.data]
    )
    lengths = pc.utf8_length(vocab_strings)
    metrics = {
        "n_words": words.sizes,
        "word_chars": sum_per_text(lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_bounds)),
        "n_repeat_words": row_sums(
            _in_repeated_windows(text_word_keys, text_indices), words.offsets
        ),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocab_strings, r"\pL")),
        "n_shouted_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocab_strings), pc.greater(lengths, 1))
        ),
        "n_top_word": n_top_word,
        **dict(
            zip(
                ("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines"),
                line_counts,
            )
        ),
    }
    return to_struct_array(**{name: metrics[name] for name in METRICS})
