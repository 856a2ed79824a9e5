"""Compute corpus-wide n-gram counts and join them back to the blocks containing the n-grams.

The corpus is stored as blocks of a few megabytes of tokens. Each block pre-aggregates its n-gram
counts and shuffles them to hash buckets, which sum them and return the global totals. An n-gram is
sent once per block, regardless of its frequency. No count is pruned, and no count table is
broadcast or collected. N-grams are identified by 64-bit hashes, whose lowest bit marks a unigram.

Fan-in per bucket is bounded. When the number of blocks exceeds the limit, tree aggregation through
intermediate relays keeps the most frequent word from sending a row from every block to one task.

The hashes are shuffled in ``order`` waves, each covering one hash range. A wave's shuffle is
released before the next begins, keeping disk usage below one n-gram per token.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from linework.llm.arrays import (
    sizes_to_offsets,
    pack_records,
    run_lengths,
    splitmix64_finalize,
    unpack_records,
)
from linework.llm.skew import bucket_count
from linework.llm.words import Words, text_batches
from linework.llm.workspace import MaterializedTable, Workspace
from linework.session import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
NGRAMS_PER_BUCKET = 1_000_000
FAN_IN = 1 << 17

# Arbitrary hash value for the end-of-text token.
_END_OF_TEXT = np.uint64(0x243F6A8885A308D3)
_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, sizes array<long>, words binary, tokens binary, "
    "n_tokens long, train_tokens long, train_texts long"
)
_REQUEST_SCHEMA = "bucket int, sender long, ngrams binary, counts binary"
_RESPONSE_SCHEMA = "bucket int, sender long, totals binary, n_distinct long"


class CorpusTotals(NamedTuple):
    """The number of tokens, distinct tokens and texts in the training set."""

    n_tokens: int
    n_distinct: int
    n_texts: int


def _compress_ints(values: np.ndarray) -> bytes:
    """Downcast, byte-shuffle and zstd-compress integers. Byte shuffling helps small values compress."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))


class Block:
    """One row of the blocks table: complete tokenized texts, each with an end-of-text token."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.sizes = row["sizes"].flatten().to_numpy()
        self.offsets = sizes_to_offsets(self.sizes)
        self.trains = np.repeat(
            row["trains"].flatten().to_numpy(zero_copy_only=False), self.sizes
        )

    def shifted(self, values: np.ndarray, first: int) -> np.ndarray:
        """Lag ``values`` by one token, filling the start of each text with ``first``."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = first
        return lagged

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, with one row per order."""
        word_hashes, _ = unpack_records(self.row["words"], np.uint64)
        hashes = [word_hashes[_decompress_ints(self.row["tokens"][0].as_py())] | 1]
        for n in range(1, order):
            hashes.append(
                (splitmix64_finalize(self.shifted(hashes[-1], first=n)) | 1) + hashes[0]
            )
        return np.array(hashes)

    def counted(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the local ID and global count of the n-gram ending at each token."""
        wave_totals = (self.row[f"totals_{wave}"][0] for wave in range(order))
        totals = np.concatenate(
            [_decompress_ints(blob.as_py()) for blob in wave_totals if blob.is_valid]
        )
        return (
            (ids, totals[ids])
            for ids in np.unique(self.ngrams(order), return_inverse=True)[1]
        )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield a ``Block`` for each row of the input batches."""
    return (Block(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))


def _to_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, block_bytes):
        words = Words(batch["text"], lower_case=True)
        hashes, ids = words.distinct_hashes()
        tokens = np.insert(ids, words.offsets[1:], len(hashes))
        sizes = words.sizes + 1
        train_mask = batch["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": [train_mask],
                "sizes": [sizes],
                "words": [np.append(hashes, _END_OF_TEXT).tobytes()],
                "tokens": [_compress_ints(tokens)],
                "n_tokens": [len(tokens)],
                "train_tokens": [sizes[train_mask].sum()],
                "train_texts": [train_mask.sum()],
            }
        )


def _hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_ranges) >> 32).astype(np.int32)


def _count_local_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, wave: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams for a wave, sorted and bucketed, with local training counts."""
    for block in iter_blocks(batches):
        hashes = block.ngrams(order)
        in_wave = _hash_range_index(hashes, order) == wave
        ngrams, counts = np.unique(hashes[in_wave], return_counts=True)
        held_out, held_out_counts = np.unique(
            hashes[in_wave & ~block.trains], return_counts=True
        )
        counts[np.searchsorted(ngrams, held_out)] -= held_out_counts
        buckets = _hash_range_index(ngrams, order * n_buckets)
        offsets = sizes_to_offsets(run_lengths(buckets))
        yield pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]],
                "sender": pa.repeat(block.row["block"][0], len(offsets) - 1),
                "ngrams": pack_records(ngrams, offsets),
                "counts": pack_records(counts.astype(np.uint32), offsets),
            }
        )


def _sum_counts(
    requests: pa.Table, count_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``requests``, their total counts and the inverse indices."""
    distinct, ids = np.unique(
        unpack_records(requests["ngrams"], np.uint64)[0], return_inverse=True
    )
    totals = np.bincount(ids, unpack_records(requests["counts"], count_type)[0]).astype(
        np.int64
    )
    return distinct, totals, ids


def _build_responses(requests: pa.Table, totals: np.ndarray, n_words: int) -> pa.Table:
    """Return each sender's n-gram totals. Only one row carries the distinct word count."""
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[np.argmin(requests["sender"].to_numpy())] = n_words
    _, offsets = unpack_records(requests["ngrams"], np.uint64)
    columns = {"totals": pack_records(totals, offsets), "n_distinct": n_distinct}
    return pa.table(
        {"bucket": requests["bucket"], "sender": requests["sender"], **columns}
    )


def _aggregate_requests(
    workspace: Workspace,
    requests: DataFrame,
    count_type: type,
    n_senders: int,
    fan_in: int,
) -> DataFrame:
    """Return totals for every request, tree-aggregating up to about ``fan_in`` senders per task."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        distinct, totals, ids = _sum_counts(bucket, count_type)
        return _build_responses(
            bucket, totals[ids], np.count_nonzero(totals[distinct & 1 == 1])
        )

    def merge_requests(group: pa.Table) -> pa.Table:
        distinct, totals, _ = _sum_counts(group, count_type)
        merged = {"ngrams": [distinct.tobytes()], "counts": [totals.tobytes()]}
        return pa.table(
            {"bucket": group["bucket"][:1], "sender": group["relay"][:1], **merged}
        )

    def fan_out_response(group: pa.Table, response: pa.Table) -> pa.Table:
        *_, ids = _sum_counts(group, count_type)
        totals, _ = unpack_records(response["totals"], np.int64)
        return _build_responses(group, totals[ids], response["n_distinct"][0].as_py())

    if n_senders <= fan_in:
        partitioned = requests.repartitionById(
            get_shuffle_partitions(requests.sparkSession), "bucket"
        )
        return partitioned.groupBy("bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        )
    n_relays = -(-n_senders // fan_in)
    relay = pmod(xxhash64("sender"), lit(n_relays))
    relay_groups = workspace.store(requests.withColumn("relay", relay)).rows.groupBy(
        "bucket", "relay"
    )
    merged = workspace.store(
        relay_groups.applyInArrow(merge_requests, _REQUEST_SCHEMA)
    ).rows
    responses = _aggregate_requests(
        workspace, merged, np.int64, n_relays, fan_in
    ).groupBy("bucket", "sender")
    return relay_groups.cogroup(responses).applyInArrow(
        fan_out_response, _RESPONSE_SCHEMA
    )


def _gather_responses(answers: pa.Table) -> pa.Table:
    totals, _ = unpack_records(answers.sort_by("bucket")["totals"], np.int64)
    columns = {
        "totals": [_compress_ints(totals)],
        "n_distinct": [np.sum(answers["n_distinct"])],
    }
    return pa.table({"block": answers["sender"][:1], **columns})


def count_ngrams(
    workspace: Workspace, texts: DataFrame, order: int, block_bytes: int, fan_in: int
) -> tuple[DataFrame, CorpusTotals]:
    """Return blocks of all texts joined with their training-set n-gram counts, and corpus totals.

    Args:
        texts: DataFrame with columns ``doc_id``, ``text`` and ``trains`` (the training-set flag).
    """
    spark = texts.sparkSession
    blocks = texts.mapInArrow(
        partial(_to_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    sum_columns = ("n_tokens", "train_tokens", "train_texts")
    blocks = workspace.store(
        blocks.withColumn("block", monotonically_increasing_id()),
        **{name: coalesce(F.sum(name), lit(0)) for name in sum_columns},
    )
    n_buckets = bucket_count(spark, blocks.seen["n_tokens"], NGRAMS_PER_BUCKET)

    def compute_wave_totals(wave: int) -> MaterializedTable:
        count_local = partial(
            _count_local_ngrams, order=order, wave=wave, n_buckets=n_buckets
        )
        requests = blocks.rows.drop("doc_ids").mapInArrow(count_local, _REQUEST_SCHEMA)
        with Workspace() as relay_workspace:
            return workspace.store(
                _aggregate_requests(
                    relay_workspace, requests, np.uint32, blocks.n_rows, fan_in
                )
                .groupBy("sender")
                .applyInArrow(
                    _gather_responses, "block long, totals binary, n_distinct long"
                )
                .withColumnRenamed("totals", f"totals_{wave}"),
                n_distinct=F.sum("n_distinct"),
            )

    wave_totals = [compute_wave_totals(wave) for wave in range(order)]
    joined = blocks.rows
    for wave in wave_totals:
        joined = joined.join(wave.rows.drop("n_distinct"), "block", "left")
    n_distinct = sum(wave.seen["n_distinct"] or 0 for wave in wave_totals)
    return joined, CorpusTotals(
        blocks.seen["train_tokens"], n_distinct, blocks.seen["train_texts"]
    )
