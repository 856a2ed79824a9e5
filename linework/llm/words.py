"""Vectorized word and line splitting for batches of text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from linework.llm.arrays import (
    extract_spans,
    slice_by_budget,
    sizes_to_offsets,
    splitmix64_finalize,
    unpack_records,
)

WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. A single text larger than this is processed whole.
SLICE_BYTES = 2 << 20

_LINE_FEED = 0x0A
_SPACE = 0x20
_LONG_WORD_BYTES = 32
_LENGTH_FACTOR = 0x9E3779B97F4A7C15
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into slices of about ``target_bytes`` bytes each."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on slices sized by its first (text) column."""

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(columns[0]):
                yield kernel(*(column[row_slice] for column in columns))

    # Mark as nondeterministic so Catalyst does not duplicate the call in each filter on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


class Words:
    """The words in a batch of texts, indexed across the whole batch. A null text has no words.

    Attributes:
        data: The UTF-8 bytes of the texts, each followed by a line feed.
        text_bounds: The byte offsets of the texts in ``data``.
        starts, ends: The start and end byte offsets of each word in ``data``.
        offsets: The text boundaries as word indices.
        sizes: The number of words in each text.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        empty, line_feed = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(texts, empty, line_feed)
        self.data, self.text_bounds = unpack_records(
            pc.ascii_lower(terminated) if lower_case else terminated, "u1"
        )
        is_word_byte = (self.data != _SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.sizes = np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as binary values, and each word's index into them."""
        encoded = extract_spans(self.data, self.starts, self.ends).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. All but very long words are read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * _LENGTH_FACTOR
        remaining = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            lane = lanes[self.starts[remaining] + offset]
            lane &= _BYTE_PREFIX_MASKS.take(lengths[remaining] - offset, mode="clip")
            hashes[remaining] = splitmix64_finalize(hashes[remaining] + lane)
            remaining = np.flatnonzero(lengths > offset + 8)
        spans = map(slice, self.starts[remaining], self.ends[remaining])
        hashes[remaining] = [
            xxhash.xxh3_64_intdigest(self.data[span]) for span in spans
        ]
        return hashes

    def distinct_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct :meth:`hashes`, and each word's index into them."""
        ids, hashes = pd.factorize(self.hashes(), size_hint=len(self.starts) // 3)
        return hashes, ids

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one space after each, and their byte offsets."""
        delimited_words = extract_spans(self.data, self.starts, self.ends + 1)
        data, bounds = unpack_records(delimited_words, "u1")
        data = data.copy()
        data[bounds[1:] - 1] = _SPACE
        return data.tobytes(), bounds

    def line_bounds(self) -> np.ndarray:
        """Return the byte offsets of the lines in ``data``. Each line includes its line feed."""
        return np.concatenate([[0], np.flatnonzero(self.data == _LINE_FEED) + 1])

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given byte spans of ``data`` removed.

        Spans must be in ascending order and must not cross a text boundary.
        """
        text_ends = self.text_bounds[1:]
        segment_starts = np.sort(np.concatenate([self.text_bounds[:-1], ends]))
        segment_ends = np.sort(np.concatenate([text_ends - 1, starts]))
        n_spans = np.bincount(
            np.searchsorted(text_ends, starts, "right"), minlength=len(text_ends)
        )
        segments = extract_spans(self.data, segment_starts, segment_ends)
        segments_per_text = pa.LargeListArray.from_arrays(
            sizes_to_offsets(n_spans + 1), segments
        )
        return pc.binary_join(segments_per_text, b"").view(pa.string())
