"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from linework.llm.bktree import ROOT, hamming_distance, build_forest, search
from linework.llm.components import connected_components
from linework.llm.documents import FIRST_SURROGATE_KEY
from linework.llm.simhash import drop_near_duplicates, near_duplicate_groups
from linework.llm.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    apply_random_edits,
    sort_rows,
    lower_ascii,
    generate_words,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_near_duplicate_documents() -> list[tuple]:
    """Build chains of small edits with dissimilar endpoints, plus a cluster around one text."""
    rng = random.Random(1)
    texts = [generate_words(rng, 500)]
    texts += [apply_random_edits(rng, texts[0], 3) for _ in range(120)]
    for _ in range(6):
        texts.append(generate_words(rng, 300))
        texts += (apply_random_edits(rng, texts[-1], 1) for _ in range(25))
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS + ["two\twords\n"]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("radius, shard_size", [(2, 8192), (2, 12), (4, 100)])
def test_near_duplicate_groups_match_brute_force(request, spark, radius, shard_size):
    if shard_size == 12:
        request.getfixturevalue("as_if_large")
    rows = make_near_duplicate_documents()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(
        (fingerprints[a] ^ fingerprints[component_ids[a]]).bit_count() > radius
        for a in fingerprints
    )
    groups_df = near_duplicate_groups(
        documents(spark, rows), radius=radius, shard_size=shard_size
    )
    assert sorted(groups_df.collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (5, "A  b C"),
        (None, "a b c"),
        (None, "own text here"),
    ]
    rows += [
        (None, "own text here"),
        (7, "first of two"),
        (7, "the other"),
        (8, None),
        (9, " "),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [
            (3, "a b c"),
            (None, "own text here"),
            (7, "first of two"),
            (7, "the other"),
            (8, None),
        ]
    )
    assert_columns_pass_through(deduplicated_df)
    component_ids = sorted(
        row.component_id for row in near_duplicate_groups(docs_df).collect()
    )
    assert component_ids[:7] == [3, 3, 3, 3, 7, 8, 8]
    assert len(component_ids) == 10 and component_ids[7] >= FIRST_SURROGATE_KEY


def test_bktree_search_returns_exactly_the_nodes_within_radius():
    rng = np.random.default_rng(1)
    fingerprints = np.unique(rng.integers(0, 1 << 13, 900) << 51)
    tree_ids = rng.integers(0, 3, len(fingerprints))
    edges = build_forest(fingerprints, tree_ids)
    roots = {tree_ids[node]: node for node in np.flatnonzero(edges == ROOT)}
    matches = search(
        fingerprints,
        edges,
        fingerprints,
        np.array([roots[tree_id] for tree_id in tree_ids]),
        2,
    )
    expected_mask = (hamming_distance(fingerprints[:, None], fingerprints) <= 2) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(pair for batch in matches for pair in zip(*batch)) == sorted(
        zip(*np.nonzero(expected_mask))
    )


def test_connected_components_on_long_paths_and_star_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [*zip(range(40), range(1, 41)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(leaf, 900) for leaf in range(800, 900)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace() as workspace:
        actual = sorted(connected_components(workspace, edges_df).collect())
    assert actual == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
