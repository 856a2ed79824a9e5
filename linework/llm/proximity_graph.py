"""A directed proximity graph with robust pruning for approximate nearest-neighbour search.

Implements the Vamana construction of Subramanya et al. (2019) with batched inserts and searches.
Points are rows of a matrix, and edges are selected by squared Euclidean distance. Row ``i`` of a
graph is the adjacency list of node ``i``; unused slots are padded with self-loops.
"""

from collections.abc import Callable

import numpy as np

from linework.llm.arrays import sizes_to_offsets, concat_ranges, run_lengths

# Takes aligned arrays of queries and nodes, and returns the distance for each pair.
DistanceFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_BATCH_SIZE = 256
_ENTRY_POINTS = 16
# A beam is saturated if its farther half spans less than this fraction of the entry points'
# distance range.
_SATURATED_FRACTION = 1 / 64
# The dense cluster that saturates a beam is assumed to extend this many times that half's span.
_DENSE_CLUSTER_RANGE = 32
_EMPTY = np.iinfo(np.int64).max


def euclidean_metric(points: np.ndarray) -> DistanceFunction:
    """Return a squared Euclidean distance function.

    Subtracting before squaring preserves precision for near-duplicate points.
    """

    def squared_distances(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        deltas = points[nodes]
        deltas -= queries
        return np.einsum("ij,ij->i", deltas, deltas)

    return squared_distances


def inner_product_metric(points: np.ndarray) -> DistanceFunction:
    """Return a distance function that computes the negative inner product."""
    return lambda queries, nodes: -np.einsum("ij,ij->i", points[nodes], queries)


def _encode_beam_entries(
    distances: np.ndarray, nodes: np.ndarray, node_mask: int
) -> np.ndarray:
    """Pack each distance and node into an int64 that sorts by distance.

    The lowest bit is reserved for the "expanded" flag.
    """
    bits = distances.astype(np.float64, copy=False).view(np.int64)
    return np.where(bits < 0, bits ^ _EMPTY, bits) & ~node_mask | nodes << 1


def beam_search(
    distance_fn: DistanceFunction,
    graph: np.ndarray,
    queries: np.ndarray,
    width: int,
    n_inserted: int,
) -> np.ndarray:
    """Return the ``width`` nearest nodes found for each query, nearest first and padded with -1.

    The search keeps a beam of the nearest nodes so far, and greedily expands the nearest unexpanded
    one until none remain. Only the first ``n_inserted`` nodes need to be in the graph.
    """
    node_mask = (2 << len(graph).bit_length()) - 1
    beam = np.full((len(queries), width), _EMPTY)
    visited = np.zeros((len(queries), len(graph)), bool)
    active = np.arange(len(queries))
    nodes = np.tile(np.arange(min(_ENTRY_POINTS, n_inserted)), (len(queries), 1))
    while len(active):
        unvisited = np.nonzero(~visited[active[:, None], nodes])
        query_idx = active[unvisited[0]]
        node_idx = nodes[unvisited]
        visited[query_idx, node_idx] = True
        candidates = np.full(nodes.shape, _EMPTY)
        candidates[unvisited] = _encode_beam_entries(
            distance_fn(queries[query_idx], node_idx), node_idx, node_mask
        )
        beam[active] = nearest = np.sort(np.hstack([beam[active], candidates]))[
            :, :width
        ]

        unexpanded = nearest & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        slot = unexpanded.argmax(axis=1)[has_unexpanded]
        beam[active, slot] |= 1
        nodes = graph[(beam[active, slot] & node_mask) >> 1]
    return np.where(beam == _EMPTY, -1, (beam & node_mask) >> 1)


def search(
    distance_fn: DistanceFunction, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return distinct candidate neighbours for each query, unordered and with -1 in unused slots.

    A dense cluster of near-duplicates can saturate a beam and hide closer nodes that are only
    reachable through farther ones. Such queries are retried once with the cluster ranked last.
    """
    neighbours = beam_search(distance_fn, graph, queries, width, len(graph))
    if len(graph) <= max(width, _ENTRY_POINTS):
        return neighbours
    max_distance = distance_fn(queries, neighbours[:, -1])
    span = max_distance - distance_fn(queries, neighbours[:, width // 2])
    entry_distances = [
        distance_fn(queries, np.full(len(queries), node))
        for node in range(_ENTRY_POINTS)
    ]
    saturated = np.flatnonzero(
        span < _SATURATED_FRACTION * np.ptp(entry_distances, axis=0)
    )

    def masked_distances(query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = distance_fn(queries[query_idx], nodes)
        in_cluster = np.abs(
            distances - max_distance[query_idx]
        ) <= _DENSE_CLUSTER_RANGE * np.abs(span[query_idx])
        return np.where(in_cluster, np.inf, distances)

    retry_neighbours = np.full_like(neighbours, -1)
    retry_neighbours[saturated] = beam_search(
        masked_distances, graph, saturated, width, len(graph)
    )
    neighbours = np.sort(np.hstack([neighbours, retry_neighbours]))
    return np.where(np.diff(neighbours, prepend=-1) == 0, -1, neighbours)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` of each node's ``candidates``, favouring close and diverse ones.

    Candidates are selected nearest first. One is skipped if a selected neighbour is ``relaxation``
    times closer to it than the node is. Unoccluded candidates, which are closer to the node than to
    any selected neighbour, take priority so that a dense cluster cannot displace the edges that
    lead out of it.
    """
    sources = nodes[:, None]
    candidates = np.sort(np.where(candidates < 0, sources, candidates))
    available = (np.diff(candidates, prepend=-1) != 0) & (candidates != sources)
    deltas = (points[candidates] - points[sources]).astype(np.float32)
    dist_to_source = np.square(deltas).sum(axis=2)

    rows = np.arange(len(nodes))
    selected = np.repeat(sources, degree, axis=1)
    dist_to_selected = np.full(dist_to_source.shape, np.inf, np.float32)
    for slot in range(degree):
        eligible = available & (relaxation**2 * dist_to_selected > dist_to_source)
        unoccluded = eligible & (dist_to_selected > dist_to_source)
        eligible = np.where(unoccluded.any(axis=1, keepdims=True), unoccluded, eligible)
        best = np.where(eligible, dist_to_source, np.inf).argmin(axis=1)
        has_candidate = eligible[rows, best]
        if not has_candidate.any():
            break
        selected[has_candidate, slot] = candidates[rows, best][has_candidate]
        available[rows, best] = False
        dot_products = np.matmul(deltas, deltas[rows, best, :, None])[:, :, 0]
        np.minimum(
            dist_to_selected,
            dist_to_source - 2 * dot_products + dist_to_source[rows, best, None],
            out=dist_to_selected,
        )
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add reverse edges for the new nodes, and prune any adjacency lists that overflow."""
    sources = np.repeat(new_nodes, degree)
    targets = graph[new_nodes, :degree].ravel()
    order = np.argsort(targets, kind="stable")
    order = order[sources[order] != targets[order]]
    sources = sources[order]
    sizes = run_lengths(targets[order])
    targets = targets[order][sizes_to_offsets(sizes)[:-1]]

    capacity = graph.shape[1]
    out_degrees = (graph[targets] != targets[:, None]).sum(axis=1)
    adjacency = np.repeat(targets[:, None], capacity + sizes.max(), axis=1)
    adjacency[:, :capacity] = graph[targets]
    adjacency[
        np.repeat(np.arange(len(targets)), sizes), concat_ranges(out_degrees, sizes)
    ] = sources
    graph[targets] = adjacency[:, :capacity]

    overflowing = np.flatnonzero(out_degrees + sizes > capacity)
    for start in range(0, len(overflowing), _BATCH_SIZE):
        batch = overflowing[start : start + _BATCH_SIZE]
        graph[targets[batch]] = targets[batch, None]
        pruned = robust_prune(
            points, targets[batch], adjacency[batch], degree, relaxation
        )
        graph[targets[batch], :degree] = pruned


def build_graph(
    points: np.ndarray, degree: int, width: int, relaxation: float
) -> np.ndarray:
    """Build a proximity graph over points, which must be distinct and in random order.

    Beam search finds candidates for each new point, pruning keeps up to ``degree`` of them, and
    reverse edges are added. A node is pruned again once it exceeds 1.5 times ``degree``. Finally,
    every node is linked to the next in a ring, which makes the graph strongly connected.
    """
    nodes = np.arange(len(points))
    graph = np.repeat(nodes[:, None], degree + degree // 2, axis=1)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = nodes[
            n_inserted : n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE)
        ]
        candidates = beam_search(
            euclidean_metric(points), graph, points[new_nodes], width, n_inserted
        )
        graph[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, relaxation
        )
        _add_reverse_edges(points, graph, new_nodes, degree, relaxation)
        n_inserted += len(new_nodes)
    successors = np.roll(nodes, -1)[:, None]
    needs_ring_edge = (graph != successors).all(axis=1, keepdims=True)
    return np.hstack(
        [graph, np.where(needs_ring_edge, successors, nodes[:, None])]
    ).astype(np.int32)
