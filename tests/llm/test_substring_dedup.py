"""Test substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter

import pytest

from linework.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    apply_random_edits,
    sort_rows,
    make_rows_with_edge_cases,
    generate_words,
    split_words,
)


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(
        window for _, text in rows for window in get_windows(split_words(text))
    )
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i for i, window in enumerate(get_windows(words)) if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(expected)


def summary(result) -> list[tuple]:
    rows = result.collect()
    return sort_rows(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in rows
    )


def test_matches_reference_on_shared_passages_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    original = generate_words(rng, 300)
    passage = generate_words(rng, 70)
    texts = [generate_words(rng, 80), generate_words(rng, 20_000), original]
    texts += [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(25)]
    for _ in range(60):
        start = rng.randrange(30)
        texts.append(
            generate_words(rng, 40)
            + passage[start : start + rng.randint(30, 40)]
            + generate_words(rng, 9)
        )
    rows = make_rows_with_edge_cases(
        [rng.choice(" \n\t").join(words) for words in texts]
    )
    result = remove_repeats(documents(spark, rows, clashing=True))
    assert summary(result) == reference_substring_dedup(rows, 35)
    assert_columns_pass_through(result, replaced=("repeats",))


@pytest.mark.parametrize("width, anchor", [(9, 2), (7, 7), (12, 1)])
def test_binary_alphabet_with_seed_matches_extending_past_pivot(
    spark, as_if_large, width, anchor
):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(4 * width))))
        for doc_id in range(2 * width)
    ]
    result = remove_repeats(
        documents(spark, rows), min_words=width, anchor_words=anchor
    )
    assert summary(result) == reference_substring_dedup(rows, width)


def test_min_words_threshold_is_exact_and_remaining_text_is_preserved(spark):
    rows = [
        (1, " x\ta b\nc d  y\n"),
        (2, "a  b c d"),
        (3, "p q r  z\n"),
        (4, "p q r"),
        (5, None),
    ]
    result = (
        remove_repeats(documents(spark, rows), min_words=4).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [
        " x\t  y\n",
        "",
        "p q r  z\n",
        "p q r",
        None,
    ]
    assert [[*map(tuple, row.repeats)] for row in result] == [
        [(1, 5)],
        [(0, 4)],
        [],
        [],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
