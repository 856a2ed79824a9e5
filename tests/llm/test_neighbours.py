"""Tests for the nearest-neighbour graph index against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from linework.llm.neighbours import (
    build_index,
    recall,
    brute_force_search,
    search_index,
)
from linework.llm.proximity_graph import (
    beam_search,
    build_graph,
    euclidean_metric,
    robust_prune,
)
from tests.support import fail_first_task_attempts

SCHEMA = "vec_id long, embedding array<double>, score string"
VECTOR_DISTRIBUTIONS = [
    "plain",
    "uneven lengths",
    "copies",
    "outliers",
    "far from the origin",
    "barely different",
]


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (4000, 1))
    if kind == "copies":
        vectors[::3] = vectors[0]
        vectors[1::3] = vectors[1] + 0.01 * vectors[1::3]
    if kind == "outliers":
        vectors[1:9] *= 1e12
        vectors[11:19] *= 1e-12
    if kind == "far from the origin":
        vectors += 10_000
    if kind == "barely different":
        vectors[::3] = 3 * vectors[0] + 1e-5 * vectors[::3]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("kind", VECTOR_DISTRIBUTIONS)
def test_search_has_high_recall_and_exact_scores(spark, kind):
    vectors = generate_vectors(kind)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(4000), "embedding": list(vectors)})
    )
    queries = df.filter("vec_id % 20 = 0")
    index = build_index(df, shard_size=2000)
    approx_df = search_index(index, queries, 10)
    exact_df = brute_force_search(index, queries, 10)

    vectors_f64 = vectors.astype(np.float64)
    scores = {
        query_id: (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        for query_id in range(0, 4000, 20)
    }
    expected = [
        (query_id, rank, vec_id)
        for query_id, query_scores in scores.items()
        for ranked_ids in [np.argsort(-query_scores, kind="stable")]
        for rank, vec_id in enumerate(ranked_ids[ranked_ids != query_id][:10], 1)
    ]
    assert sorted(exact_df.drop("score").collect()) == expected
    assert recall(approx_df, exact_df) >= 0.95
    actual = sorted(approx_df.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = [scores[row.query_id][row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_results_are_independent_of_shard_bundle_size(spark):
    vectors = generate_vectors("copies")[:900]
    mixed_dim_vectors = [vector[: 8 + 8 * (n % 2)] for n, vector in enumerate(vectors)]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(900), "embedding": mixed_dim_vectors})
    )
    index = build_index(df, shard_size=3)
    queries = df.filter("vec_id % 25 = 0")
    unbundled, bundled = (
        sorted(
            search_index(index, queries, 5, bundle_bytes=size).drop("score").collect()
        )
        for size in (1, 1 << 30)
    )

    def find_nearest(query_id: int) -> list[int]:
        query_vector = mixed_dim_vectors[query_id].astype(np.float64)
        candidates = [n for n in range(query_id % 2, 900, 2) if n != query_id]
        return sorted(
            candidates, key=lambda n: -(query_vector * mixed_dim_vectors[n]).sum()
        )[:5]

    expected = [
        (query_id, *pair)
        for query_id in range(0, 900, 25)
        for pair in enumerate(find_nearest(query_id), 1)
    ]
    assert unbundled == bundled == expected


def test_results_are_unchanged_after_task_failures(spark, as_if_large):
    vectors = list(generate_vectors("plain")[:200])
    df = spark.createDataFrame(
        pa.table({"vec_id": range(200), "embedding": vectors})
    ).coalesce(2)
    index = build_index(df, shard_size=10)
    retried_df = search_index(
        fail_first_task_attempts(index), fail_first_task_attempts(df), 3
    )
    assert (
        sorted(retried_df.collect())
        == sorted(brute_force_search(index, df, 3).collect())
        != []
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        *[(2, [2.0, 5.0])] * 2,
        (3, [2.0, -1.0]),
        (4, [-1e-200, 0.0]),
    ]
    rows += [
        (5, [1e200, 0.0]),
        (6, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = spark.createDataFrame([(*row, "clashing") for row in rows], SCHEMA)
    result = search_index(build_index(df), df.filter("vec_id = 1 or vec_id > 5"), 20)
    expected = [(1, 1, 5, 1e200), (1, 2, 2, 2), (1, 3, 3, 2), (1, 4, 4, -1e-200)]
    assert sorted(result.collect()) == expected


def test_pruning_drops_occluded_neighbours_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [9, 0]], np.float32)

    def select_neighbours(relaxation: float) -> list[int]:
        selected = robust_prune(
            points, np.array([0]), np.array([[4, 3, 2, 1, 1, -1]]), 4, relaxation
        )
        return [node for node in selected[0] if node]

    assert (select_neighbours(1.0), select_neighbours(1.2)) == ([1, 3], [1, 3, 4])


def test_all_nodes_are_reachable():
    points = generate_vectors("copies")[1::3][:300]
    graph = build_graph(points, degree=2, width=4, relaxation=1.0)
    visited = beam_search(euclidean_metric(points), graph, points[:1], 300, 300)[0]
    assert sorted(visited) == list(range(300))


def test_handles_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    result = search_index(build_index(df), df, 3)
    assert result.collect() == [] and recall(result, result) == 1
