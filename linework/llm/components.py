"""Connected components, computed in memory within a task or distributed over a DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from linework.llm.workspace import MaterializedTable, Workspace
from linework.operators.joins import skew_safe_left_join, size_in_bytes


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union node pairs in place, labelling each node with the minimum node in its component."""
    while (needs_union := labels[src] != labels[dst]).any():
        src = labels[src[needs_union]]
        dst = labels[dst[needs_union]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _join_min_neighbour(
    edges: DataFrame, min_neighbours: MaterializedTable, join_key: str, salt_col: str
) -> DataFrame:
    lookup = min_neighbours.rows.select(col("high").alias(join_key), "least")
    return skew_safe_left_join(
        edges,
        lookup,
        [join_key],
        spread_by=[salt_col],
        table_bytes=min_neighbours.seen["n_bytes"],
    )


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``least``, omitting the minimum itself.

    This alternates the large-star and small-star steps of Kiveris et al. (2014). They never increase
    the edge count, and in practice converge in a logarithmic number of iterations.

    Args:
        edges: One edge per row, with node ``high`` greater than node ``low``.
    """
    high, low = col("high"), col("low")

    def find_min_neighbours(edges: DataFrame) -> MaterializedTable:
        endpoints = edges.select(high, low).union(edges.select(low, lit(None)))
        # Every component is a star once each node with a smaller neighbour has no other neighbours.
        nodes = endpoints.groupBy(high).agg(
            F.min(low).alias("least"), (count("*") > 1).alias("busy")
        )
        nodes = nodes.filter(isnotnull("least"))
        return workspace.store(
            nodes, n_bytes=size_in_bytes(nodes), n_busy=count_if("busy")
        )

    while True:
        edges = workspace.store(edges.distinct()).rows
        min_neighbours = find_min_neighbours(edges)
        if not min_neighbours.seen["n_busy"]:
            return edges.select(high.alias("node"), low.alias("least"))
        large_star = _join_min_neighbour(edges, min_neighbours, "low", "high")
        large_star = large_star.select(high, coalesce("least", low).alias("low"))
        small_star = _join_min_neighbour(
            large_star, find_min_neighbours(large_star), "high", "low"
        )
        new_high = when(low == col("least"), high).otherwise(low)
        edges = small_star.select(new_high.alias("high"), col("least").alias("low"))
