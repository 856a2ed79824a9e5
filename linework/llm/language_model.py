"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
every order. The interpolation weights depend on a bucket, defined by the longest context seen in
training and the floor of the log2 of its frequency. They are fitted by expectation-maximisation
(EM) on leave-one-out counts: each training document in turn is removed from the counts and
predicted from the rest (Jelinek and Mercer, 1980). Documents outside the training set affect
neither the counts nor the weights.

The weights are fitted on every training token. The fit depends only on the ratios between a token's
estimates, so tokens are aggregated into a histogram keyed by bucket and by each estimate's ratio to
the largest, quantised to one byte. The histogram size is bounded by the quantisation grid rather
than by the corpus size. Scoring uses the exact estimates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from linework.llm.arrays import row_indices, row_sums, run_lengths
from linework.llm.ngram_counts import (
    BLOCK_BYTES,
    FAN_IN,
    Block,
    CorpusTotals,
    count_ngrams,
    iter_blocks,
)
from linework.llm.workspace import Workspace

# A histogram cell key packs a bucket and one byte per estimate, and must fit in 63 bits.
MAX_ORDER = 5
FREQUENCY_LEVELS = 64

# A ratio of 2 ** -(x * x) is quantised to step x * _STEP_SCALE, so resolution is finest near 1.
_STEP_SCALE = 16
_STEP_RATIOS = np.append(2.0 ** -np.square(np.arange(255) / _STEP_SCALE), 0)
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-5
_SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


class ScoringResult(NamedTuple):
    """Document scores, with the model's corpus totals and interpolation weights.

    Row ``n * FREQUENCY_LEVELS + floor(log2(frequency))`` of ``weights`` applies when ``n`` is the
    highest order with a known context. Its columns are the weights of the uniform distribution and
    of each order.
    """

    scores: DataFrame
    totals: CorpusTotals
    weights: np.ndarray


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], totals: CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability under the uniform model and each order."""
    context_counts = [
        totals.n_tokens,
        *(block.shifted(count, totals.n_texts) for count in counts[:-1]),
    ]
    buckets = np.zeros(len(block.trains), np.int64)
    estimates = np.full((len(counts) + 1, len(buckets)), 1 / (totals.n_distinct + 1))
    for n, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        np.divide(count, np.maximum(context_count, 1), out=estimates[n])
        level = np.frexp(context_count)[1] - 1 if n > 1 else 0
        np.copyto(buckets, n * FREQUENCY_LEVELS + level, where=context_count > 0)
    return buckets, estimates


def _counts_within_texts(ngram_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """For each token, count the occurrences of its n-gram within the same text."""
    sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
    positions = sorted_keys & 0xFFFFFFFF
    group_sizes = run_lengths(sorted_keys >> 32, text_indices[positions])
    counts = np.empty(len(ngram_ids), np.int64)
    counts[positions] = np.repeat(group_sizes, group_sizes)
    return counts


def _count_held_out_estimates(
    batches: Iterable[pa.RecordBatch], order: int, totals: CorpusTotals
) -> Iterator[pa.RecordBatch]:
    """Count training tokens by bucket and quantised estimates, holding out each token's text."""
    for block in iter_blocks(batches):
        text_indices = row_indices(block.sizes)
        held_out_counts = [
            corpus_counts - block.trains * _counts_within_texts(ngram_ids, text_indices)
            for ngram_ids, corpus_counts in block.counted(order)
        ]
        n_tokens = totals.n_tokens - block.trains * block.sizes[text_indices]
        held_out_totals = totals._replace(n_tokens=n_tokens, n_texts=totals.n_texts - 1)
        cells, estimates = _estimate_probabilities(
            block, held_out_counts, held_out_totals
        )
        max_estimate = estimates.max(axis=0)
        for estimate in estimates:
            log_ratios = np.log2(
                max_estimate / np.maximum(estimate, np.finfo(float).tiny)
            )
            steps = np.minimum(
                np.rint(_STEP_SCALE * np.sqrt(log_ratios)), len(_STEP_RATIOS) - 1
            )
            cells = cells << 8 | steps.astype(np.int64)
        cells, token_counts = np.unique(cells[block.trains], return_counts=True)
        yield pa.record_batch({"cell": cells, "n": token_counts})


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    is_active = np.arange(order + 1) <= bucket // FREQUENCY_LEVELS
    return is_active / is_active.sum()


def fit_weights(
    bucket: int, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM to maximise the likelihood of a bucket's held-out tokens.

    A pseudocount of one token is split evenly across the bucket's active components, so that none
    of their weights becomes zero.

    Args:
        estimates: One row per histogram cell and one column per mixture component.
        token_counts: The number of tokens in each cell.
    """
    weights = prior = _uniform_weights(bucket, estimates.shape[1] - 1)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = prior + weights * (
            token_counts / (estimates @ weights) @ estimates
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _learn_weights(
    blocks: DataFrame, workspace: Workspace, order: int, totals: CorpusTotals
) -> np.ndarray:
    def fit_bucket(histogram: pa.Table) -> pa.Table:
        cells, token_counts, buckets = (
            column.to_numpy() for column in histogram.sort_by("cell").columns
        )
        steps = cells[:, None] >> 8 * np.arange(order, -1, -1) & 0xFF
        weights = fit_weights(buckets[0], _STEP_RATIOS[steps], token_counts)
        return pa.table({"bucket": buckets[:1], "weights": [weights]})

    fitted = workspace.store(
        blocks.mapInArrow(
            partial(_count_held_out_estimates, order=order, totals=totals),
            "cell long, n long",
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .withColumn("bucket", shiftright("cell", 8 * (order + 1)))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    fitted, buckets = dict(fitted.rows.collect()), range((order + 1) * FREQUENCY_LEVELS)
    return np.array(
        [fitted.get(bucket, _uniform_weights(bucket, order)) for bucket in buckets]
    )


def _score_blocks(
    batches: Iterable[pa.RecordBatch],
    order: int,
    totals: CorpusTotals,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        counts = [corpus_counts for _, corpus_counts in block.counted(order)]
        buckets, estimates = _estimate_probabilities(block, counts, totals)
        mixture_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        add_one_probs = (counts[0] + 1) / (totals.n_tokens + totals.n_distinct + 1)
        yield pa.record_batch(
            {
                "doc_id": block.row["doc_ids"].flatten(),
                "trains": block.row["trains"].flatten(),
                "n_tokens": block.sizes,
                "n_known": row_sums(counts[0] > 0, block.offsets),
                "base_score": row_sums(
                    np.log10(add_one_probs), block.offsets, np.float64
                ),
                "score": row_sums(np.log10(mixture_probs), block.offsets, np.float64),
            }
        )


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> ScoringResult:
    """Train a model on the documents where ``trains`` is true, then score all documents.

    Tokens are the words with A to Z lowercased, followed by one end token; a null or empty text has
    only the end token. All out-of-vocabulary words share one vocabulary entry. Rows are counted and
    scored individually, so duplicate rows count each time and ids may be null or non-unique. Rows
    where ``trains`` is null are excluded from training. With no training rows all scores are 0, and
    empty input returns no rows. A training document is scored with counts that include its own.

    Args:
        block_bytes: Bytes of text per block. Counts are pre-aggregated per block before shuffling.
        fan_in: The number of blocks whose counts one task merges. Neither this nor ``block_bytes``
            affects the result.

    Returns:
        A result whose ``scores`` has one row per input row: ``doc_id``, ``trains``, ``n_tokens``,
        ``n_known`` (tokens seen in training), ``score`` (the text's log10 probability) and
        ``base_score`` (the same under a baseline unigram model with add-one smoothing).
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order lies between 1 and {MAX_ORDER}, not {order}")
    if fan_in < 2:
        raise ValueError(
            f"a task adds up the counts of at least two blocks, not {fan_in}"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        coalesce(trains, lit(False)).alias("trains"),
    )
    with Workspace() as workspace:
        blocks, totals = count_ngrams(workspace, texts, order, block_bytes, fan_in)
        weights = _learn_weights(blocks, workspace, order, totals)
        score_batches = partial(
            _score_blocks, order=order, totals=totals, weights=weights
        )
        scores = workspace.store(
            blocks.mapInArrow(score_batches, _SCORE_SCHEMA), lasting=True
        )
    return ScoringResult(scores.rows, totals, weights)
