"""Tests for line deduplication against an all-pairs reference."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from linework.llm.line_dedup import remove_similar_lines
from linework.llm.rarity import word_frequencies
from linework.llm.words import Words
from linework.llm.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    apply_random_edits,
    sort_rows,
    generate_words,
    split_words,
)


def reference_line_dedup(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    seen, expected = [], []
    for doc_id, text in rows:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            words = set(split_words(line))
            if not words or all(
                len(words & other) < threshold * len(words | other) for other in seen
            ):
                kept_lines.append(line)
            seen.append(words)
        n_lines = sum(bool(split_words(line)) for line in lines)
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                n_lines,
                len(lines) - len(kept_lines),
            )
        )
    return sort_rows(expected)


def summary(result) -> list[tuple]:
    return sort_rows(result.select("doc_id", "text", "n_lines", "n_removed").collect())


def make_similar_line_documents(seed: int) -> list[tuple]:
    """Generate documents with line similarities both above and below the Jaccard threshold."""
    rng = random.Random(seed)
    originals = [
        generate_words(rng, size, 300)
        for size in (4, 5, 9, 10, 14, 20, 45, 45, 130, 400)
    ]
    lines = ["", "  "] * 10
    for _ in range(500):
        words = rng.choice(originals)
        lines.append(
            " ".join(
                apply_random_edits(rng, words, rng.randint(0, 1 + len(words) // 3))
            )
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    return list(enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS))


@pytest.mark.parametrize("threshold", ["0.8", "0.5", "1"])
def test_removes_all_near_duplicates_of_earlier_lines(spark, threshold):
    rows = make_similar_line_documents(1)
    result = remove_similar_lines(
        documents(spark, rows), float(threshold), frequency_slots=1 << 12
    )
    assert summary(result) == reference_line_dedup(rows, Fraction(threshold))


def test_splits_oversized_buckets_without_losing_matches(spark, as_if_large):
    rows = make_similar_line_documents(2)
    result = remove_similar_lines(
        documents(spark, rows), frequency_slots=7, entries_per_bucket=40
    )
    assert summary(result) == reference_line_dedup(rows, Fraction(4, 5))


@pytest.fixture
def n_rows(monkeypatch):
    """Record the row count of every table written by ``Workspace.store``."""
    row_counts, original_store = [], Workspace.store

    def store_spy(*args, **kwargs):
        table = original_store(*args, **kwargs)
        row_counts.append(table.n_rows)
        return table

    monkeypatch.setattr(Workspace, "store", store_spy)
    return row_counts


def test_long_lines_are_not_shuffled_once_per_shared_word(spark, n_rows):
    def make_line(n_tagged: int, tag: str) -> str:
        return " ".join(f"{tag if n < n_tagged else 'w'}{n}" for n in range(40_000))

    # The last line makes the tagged words frequent, so prefix filtering selects the shared words.
    lines = [
        make_line(5000, "a"),
        make_line(5000, "b"),
        make_line(5000, "c"),
        make_line(5500, "c"),
    ]
    lines.append(" ".join(f"{tag}{n}" for tag in "abc" * 9 for n in range(5500)))
    rows = list(enumerate(lines))
    result = summary(remove_similar_lines(documents(spark, rows)))
    assert result == reference_line_dedup(rows, Fraction(4, 5))
    assert [doc_id for doc_id, *_, n_removed in result if n_removed] == [3]
    assert max(n_rows) < 100


def test_near_duplicate_cluster_is_not_expanded_into_pairs(spark, n_rows):
    shared_text = " ".join(f"w{n}" for n in range(30))
    result = remove_similar_lines(
        documents(spark, [(n, f"{shared_text} own{n}") for n in range(3000)])
    )
    assert result.filter(col("n_removed") == 0).select("doc_id").collect() == [(0,)]
    assert max(n_rows) <= 3000

    rng = random.Random(1)
    borderline_rows = [
        (n, " ".join(apply_random_edits(rng, shared_text.split(), 5)))
        for n in range(1500)
    ]
    result = remove_similar_lines(documents(spark, borderline_rows))
    assert summary(result) == reference_line_dedup(borderline_rows, Fraction(4, 5))
    assert max(n_rows) < 10 * 1500


def test_threshold_is_inclusive_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c d\nonly here"),
        (7, "d c b a e\nx y z"),
        (7, "d c b a e\nx y z"),
        (9, "x y z w\n\nz  y x x\n"),
        (None, None),
    ]
    result = remove_similar_lines(documents(spark, rows, clashing=True))
    assert summary(result) == sort_rows(
        [
            (None, "only here", 2, 1),
            (7, "d c b a e\nx y z", 2, 0),
            (7, "d c b a e\nx y z", 2, 0),
            (9, "x y z w\n\n", 2, 1),
            (None, None, 0, 0),
        ]
    )
    assert_columns_pass_through(result)


def test_counts_word_frequencies_across_partitions(spark):
    docs = documents(spark, [(n, f"common common rare{n}") for n in range(128)])
    levels = word_frequencies(docs, 1 << 16)
    common, _, rare = levels[
        Words(docs.limit(1).toArrow()["text"].chunk(0)).hashes() % (1 << 16)
    ]
    assert (common, rare) == (4 * 8, 4 * 1)


def test_handles_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []
