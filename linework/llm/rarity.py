"""Approximate word frequencies in a hash table whose size is independent of the corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linework.llm.arrays import pack_records, unpack_records
from linework.llm.words import Words, text_batches
from linework.session import get_shuffle_partitions

# Takes a task's batches, and yields arrays of unsigned hashes.
Hasher = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]

_SLOT_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("n", "<i8")])
_MAX_STRIPES = 4096


def slot_frequencies(df: DataFrame, hasher: Hasher, n_slots: int) -> np.ndarray:
    """Count the hashes in each slot, quantized to one byte as ``4 * log2(count + 1)``.

    Collisions can overestimate a frequency but never underestimate it, and a slot is 0 only if no
    hash maps to it. Stripes (contiguous slot ranges) are aggregated in parallel.
    """
    stripe_width = -(
        -n_slots // min(get_shuffle_partitions(df.sparkSession), _MAX_STRIPES)
    )

    def count_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for hashes in hasher(batches):
            np.add.at(counts, hashes % n_slots, 1)
        used_slots = np.flatnonzero(counts)
        offsets = np.searchsorted(
            used_slots, np.arange(0, n_slots + stripe_width, stripe_width)
        )
        stripes = pack_records(
            np.rec.fromarrays(
                [used_slots % stripe_width, counts[used_slots]], _SLOT_COUNT_DTYPE
            ),
            offsets,
        )
        yield pa.record_batch({"stripe": np.arange(len(stripes)), "counts": stripes})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(stripe_width, np.int64)
        for batch in batches:
            records, _ = unpack_records(batch["counts"], _SLOT_COUNT_DTYPE)
            np.add.at(counts, records["slot"], records["n"])
        log_counts = (4 * np.log2(counts + 1)).astype(np.uint8)
        yield pa.record_batch(
            {"stripe": batch["stripe"][:1], "levels": [log_counts.tobytes()]}
        )

    stripes = (
        df.mapInArrow(count_hashes, "stripe long, counts binary")
        .groupBy("stripe")
        .applyInArrow(merge_counts, "stripe long, levels binary")
    )
    log_counts = b"".join(stripe.levels for stripe in sorted(stripes.collect()))
    return np.frombuffer(log_counts.ljust(n_slots, b"\0"), np.uint8, n_slots)


def _word_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (Words(batch["text"]).hashes() for batch in text_batches(batches))


def word_frequencies(texts: DataFrame, n_slots: int) -> np.ndarray:
    """Compute :func:`slot_frequencies` over every word in ``texts``."""
    return slot_frequencies(texts.select("text"), _word_hashes, n_slots)
