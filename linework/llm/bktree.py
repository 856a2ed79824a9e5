"""Vectorised construction and search of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a search
within ``r`` of a fingerprint that is ``d`` away from a node needs only the children keyed ``d - r``
to ``d + r``. A forest is encoded as one parent edge per node: ``parent * FAN_OUT + distance``.
"""

from collections.abc import Iterator

import numpy as np

from linework.llm.arrays import concat_ranges

FAN_OUT = 65
ROOT = -1

_QUERY_BATCH_SIZE = 512


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(fingerprints: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
    """Build one tree per distinct value of ``tree_ids`` and return the forest's edges."""
    edges = np.full(len(fingerprints), ROOT)
    pending = np.arange(len(fingerprints))
    slots = tree_ids
    while len(pending):
        # Insert the first pending node at each slot; the rest descend to that node's child slots.
        _, first_indices, inverse = np.unique(
            slots, return_index=True, return_inverse=True
        )
        parents = pending[first_indices][inverse]
        pending, parents = pending[pending != parents], parents[pending != parents]
        edges[pending] = slots = parents * FAN_OUT + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
    return edges


def search(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and node indices of all matches within ``radius`` under each query's root."""
    children = np.argsort(edges)
    edges = edges[children]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_ids = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        node_ids = roots[query_ids]
        while len(query_ids):
            distance = hamming_distance(queries[query_ids], fingerprints[node_ids])
            yield query_ids[distance <= radius], node_ids[distance <= radius]
            min_edge = node_ids * FAN_OUT + np.maximum(distance - radius, 0)
            max_edge = node_ids * FAN_OUT + np.minimum(distance + radius, FAN_OUT - 1)
            child_starts = np.searchsorted(edges, min_edge)
            n_children = np.searchsorted(edges, max_edge, "right") - child_starts
            query_ids = np.repeat(query_ids, n_children)
            node_ids = children[concat_ranges(child_starts, n_children)]
