"""Tests for the interpolated n-gram model against a pure-Python reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linework.llm.language_model import FREQUENCY_LEVELS, fit_weights, score_documents
from linework.llm.workspace import Workspace
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_rows_with_edge_cases,
    split_words,
)


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["< start >"] * (order - 1) + split_words(lower_ascii(text)) + ["< end >"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class Counts:
    def __init__(self, texts: list[str | None], order: int):
        max_order_ngrams = [ngram for text in texts for ngram in ngrams(text, order)]
        all_ngrams = [
            ngram[start:] for ngram in max_order_ngrams for start in range(order)
        ]
        self.of_ngram = Counter(all_ngrams)
        self.of_context = Counter(ngram[:-1] for ngram in all_ngrams)
        self.n_distinct = sum(len(ngram) == 1 for ngram in self.of_ngram)

    def estimates(self, ngram: tuple, held_out: "Counts") -> tuple[int, list[float]]:
        bucket, estimates = 0, [1 / (self.n_distinct + 1)]
        for n in range(1, len(ngram) + 1):
            ngram_count = self.of_ngram[ngram[-n:]] - held_out.of_ngram[ngram[-n:]]
            context_count = (
                self.of_context[ngram[-n:-1]] - held_out.of_context[ngram[-n:-1]]
            )
            estimates.append(ngram_count / context_count if context_count else 0)
            if context_count:
                bucket = n * FREQUENCY_LEVELS + (context_count.bit_length() - 1) * (
                    n > 1
                )
        return bucket, estimates


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    word_ids = [0, 0]
    for _ in range(n_words):
        successors = [
            (7 * word_ids[-1] + 1) % 40,
            (word_ids[-2] + 3 * word_ids[-1]) % 40,
        ]
        word_ids.append(
            rng.choice([*successors, *successors, int(3000 ** rng.random())])
        )
    return " ".join(f"{rng.choice('Ww')}{word_id}" for word_id in word_ids[2:])


def trains(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 5 != 2


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_and_weights_match_reference_model(spark, order):
    rng = random.Random(order)
    rows = make_rows_with_edge_cases(
        [generate_markov_text(rng, rng.randrange(300)) for _ in range(80)]
    )
    docs = documents(spark, rows, clashing=True)
    scored = score_documents(docs, col("doc_id") % 5 != 2, order, block_bytes=4000)

    train_texts = [text for doc_id, text in rows if trains(doc_id)]
    counts = Counts(train_texts, order)
    empty_counts = Counts([], order)
    n_tokens = counts.of_context[()]
    assert scored.totals == (n_tokens, counts.n_distinct, len(train_texts))

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        unigram_counts = [counts.of_ngram[unigram] for unigram in ngrams(text, 1)]
        base_score = sum(
            math.log10((n + 1) / (n_tokens + counts.n_distinct + 1))
            for n in unigram_counts
        )
        mixtures = (
            counts.estimates(ngram, empty_counts) for ngram in ngrams(text, order)
        )
        score = sum(
            math.log10(scored.weights[bucket] @ probs) for bucket, probs in mixtures
        )
        return (
            doc_id,
            trains(doc_id),
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            base_score,
            score,
        )

    actual = sorted(map(tuple, scored.scores.collect()), key=lambda row: repr(row[:4]))
    expected = sorted(
        (compute_expected_row(*row) for row in rows), key=lambda row: repr(row[:4])
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]

    leave_one_out_estimates = [
        counts.estimates(ngram, doc_counts)
        for text in train_texts
        for doc_counts in [Counts([text], order)]
        for ngram in ngrams(text, order)
    ]
    buckets, estimates = (np.array(column) for column in zip(*leave_one_out_estimates))
    for bucket in np.flatnonzero(np.bincount(buckets) > 300):
        bucket_estimates = estimates[buckets == bucket]
        exact_weights = fit_weights(
            bucket, bucket_estimates, np.ones(len(bucket_estimates))
        )
        assert scored.weights[bucket] == pytest.approx(exact_weights, abs=0.05)
    if order > 1:
        held_out = [row for row in actual if not row[1] and 50 < row[2] < 400]
        assert all(score > base_score for *_, base_score, score in held_out)

    vocabulary = [ngram[0] for ngram in counts.of_ngram if len(ngram) == 1] + [
        "never seen"
    ]
    for context in [ngram[:-1] for ngram in ngrams("w1 w8 w17 unknown w3", order)]:
        mixtures = (
            counts.estimates((*context, word), empty_counts) for word in vocabulary
        )
        assert sum(
            scored.weights[bucket] @ probs for bucket, probs in mixtures
        ) == pytest.approx(1)


def test_relays_limit_hot_key_fan_in_without_changing_scores(spark, monkeypatch):
    rng = random.Random(1)
    docs = documents(
        spark, [(n, f"the the {generate_markov_text(rng, 20)}") for n in range(150)]
    )
    settings = {"trains": col("doc_id") % 5 != 2, "order": 2, "block_bytes": 1}
    direct = score_documents(docs, **settings)
    max_fan_ins, original_store = [], Workspace.store

    def store_spy(*args, **kwargs):
        table = original_store(*args, **kwargs)
        if "relay" in table.rows.columns:
            max_fan_ins.append(
                max(Counter(table.rows.select("bucket", "relay").collect()).values())
            )
        return table

    monkeypatch.setattr(Workspace, "store", store_spy)
    relayed = score_documents(docs, **settings, fan_in=8)
    assert len(max_fan_ins) == 4 and max(max_fan_ins) <= 2 * 8
    assert relayed.totals == direct.totals
    assert sorted(relayed.scores.collect()) == sorted(direct.scores.collect())


def test_expectation_maximisation_recovers_known_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.1, 0.1, 0.1], [0, 0, 0.1, 0.9]]
    )
    bucket = 2 * FREQUENCY_LEVELS + 3
    true_weights = np.array([0.2, 0.5, 0.3])
    weights = fit_weights(bucket, components.T, 1e6 * true_weights @ components)
    assert weights == pytest.approx(true_weights, abs=0.01)
    assert fit_weights(FREQUENCY_LEVELS, np.zeros((0, 3)), np.zeros(0)).tolist() == [
        0.5,
        0.5,
        0,
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    scored = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert sorted(scored.scores.collect()) == [
        (1, False, 3, 0, 0, 0),
        (2, False, 1, 0, 0, 0),
    ]
    assert score_documents(documents(spark, []), lit(True)).scores.collect() == []
