"""Tests that compare chain roots and word centrality with Python reference implementations."""

import random
from collections import Counter

import pytest

from linework.operators.centrality import rank_words
from linework.operators.chains import find_roots
from linework.operators.joins import BROADCAST_LIMIT_SETTING
from linework.session import session_settings
from tests.support import make_lines_df, count_shuffled_rows, collect_tuples


def reference_root_and_depth(parents, event):
    visited = {event}
    while parents[event] in parents:
        event = parents[event]
        if event in visited:
            return None, None
        visited.add(event)
    return event, len(visited) - 1


def assert_roots_match_reference(spark, parents):
    edges_df = spark.createDataFrame(
        list(parents.items()), "event_id string, parent_id string"
    )
    expected = [(event, *reference_root_and_depth(parents, event)) for event in parents]
    assert Counter(collect_tuples(find_roots(edges_df))) == Counter(expected)


def make_parent_chain(prefix, length, first_parent):
    return {
        f"{prefix}{i}": f"{prefix}{i - 1}" if i else first_parent for i in range(length)
    }


def test_find_roots_with_long_chains_cycles_and_missing_parents(spark):
    parents = (
        make_parent_chain("long", 1030, None)
        | make_parent_chain("orphan", 3, "never arrived")
        | {"own": "own"}
    )
    parents |= (
        make_parent_chain("ring", 64, "ring63")
        | make_parent_chain("tail", 9, "ring5")
        | make_parent_chain("pair", 2, "pair1")
    )
    assert_roots_match_reference(spark, parents)


def test_find_roots_with_high_fanout_parent_mid_chain(spark, as_if_large):
    assert_roots_match_reference(
        spark,
        make_parent_chain("stem", 9, None) | {f"leaf{i}": "stem6" for i in range(500)},
    )


def test_find_roots_with_few_deep_and_many_shallow_chains(spark, as_if_large):
    rng = random.Random(5)
    parents = (
        make_parent_chain("deep", 21, "lost")
        | make_parent_chain("ring", 3, "ring2")
        | {"top": None}
    )
    parents |= {
        f"leaf{i}": rng.choice(["top"] * 50 + ["deep9", "ring0"]) for i in range(900)
    }
    assert_roots_match_reference(spark, parents)


def test_find_roots_with_only_a_cycle(spark):
    assert_roots_match_reference(spark, make_parent_chain("ring", 5, "ring4"))


def test_centrality_with_sharded_hot_word(spark, as_if_large):
    rng = random.Random(3)
    vocabulary = ["the"] * 20 + [f"w{i}" for i in range(40)]
    lines = [rng.choices(vocabulary, k=rng.randrange(7)) for _ in range(150)] + [
        ["alone"]
    ]
    edge_weights = Counter(pair for line in lines for pair in zip(line, line[1:]))
    out_degree = Counter(word for line in lines for word in line[:-1])
    words = {word for line in lines for word in line}

    scores = dict.fromkeys(words, 1 / len(words))
    for _ in range(4):
        contributions = dict.fromkeys(
            words, sum(scores[w] for w in words if not out_degree[w]) / len(words)
        )
        for (word, next_word), weight in edge_weights.items():
            contributions[next_word] += scores[word] * weight / out_degree[word]
        scores = {word: 0.3 / len(words) + 0.7 * contributions[word] for word in words}

    ranked_df = rank_words(
        make_lines_df(spark, map(" ".join, lines)), 4, 0.7, edges_per_shard=5
    )
    assert dict(collect_tuples(ranked_df)) == pytest.approx(scores, rel=1e-12)


def reference_scores(lines, iterations):
    bigrams = [pair for line in lines for pair in zip(line, line[1:])]
    out_degree = Counter(word for word, _ in bigrams)
    words = {word for line in lines for word in line}
    scores = dict.fromkeys(words, 1 / len(words))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            words, sum(scores[w] for w in words if not out_degree[w]) / len(words)
        )
        for word, next_word in bigrams:
            contributions[next_word] += scores[word] / out_degree[word]
        scores = {
            word: 0.15 / len(words) + 0.85 * contributions[word] for word in words
        }
    return scores


@pytest.mark.parametrize("limit", [0, 400, 4000, 40_000])
def test_centrality_is_independent_of_broadcast_limit(spark, as_if_large, limit):
    rng = random.Random(7)
    vocabulary = [f"w{rank}" for rank in range(1, 121) for _ in range(120 // rank)]
    lines = [rng.choices(vocabulary, k=rng.randrange(9)) for _ in range(200)]
    lines += [["alone"], ["echo", "echo"], ["w1", "last"]] + [["w2", "stop"]] * 130

    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        ranked_df = rank_words(
            make_lines_df(spark, map(" ".join, lines)), 3, edges_per_shard=3
        )
        rows = collect_tuples(ranked_df)
        expected = reference_scores(lines, 3)
    assert len(rows) == len(expected) and dict(rows) == pytest.approx(
        expected, rel=1e-12
    )


def test_rare_words_add_no_shuffle_for_common_word_bigrams(
    spark, as_if_large, tmp_path
):
    common_words = [f"w{i}" for i in range(200)]
    lines = [[word, next_word] for word in common_words for next_word in common_words]
    lines += [[f"rare{i}", common_words[i % 200]] for i in range(1200)]
    lines_df = make_lines_df(spark, map(" ".join, lines))

    def rank_and_verify():
        assert dict(collect_tuples(rank_words(lines_df, 2))) == pytest.approx(
            reference_scores(lines, 2), rel=1e-12
        )

    # The common words fit well within this broadcast limit; the full vocabulary exceeds it.
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 50_000}):
        n_shuffled = count_shuffled_rows(spark, rank_and_verify, tmp_path)
    # Each bigram is shuffled twice: once for counting and once for partitioning.
    assert 2 * len(lines) <= n_shuffled < 3 * len(lines)
