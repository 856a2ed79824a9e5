"""Resolve the root and depth of each event in a parent-child hierarchy."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from linework.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    skew_safe_left_join,
    size_in_bytes,
)
from linework.storage.scratch import save_with

# Extra joins against an already broadcast table are cheaper than extra iterations.
_JUMPS_PER_BROADCAST = 4


class _Pointers(NamedTuple):
    """Events with an ``ancestor`` at some ``depth``; ``done`` marks the ancestor as a known root."""

    rows: DataFrame
    n_bytes: int

    def plus(self, other: "_Pointers") -> "_Pointers":
        return _Pointers(
            self.rows.unionByName(other.rows), self.n_bytes + other.n_bytes
        )


def _checkpoint_and_split_pointers(
    pointers: DataFrame,
) -> tuple[DataFrame, _Pointers, _Pointers]:
    """Checkpoint pointers and split them into roots, resolved events and pending events."""
    is_root = col("depth") == 0
    is_resolved = col("done")
    checkpointed, sizes = save_with(
        pointers,
        arrived=size_in_bytes(pointers, is_resolved & ~is_root),
        pending=size_in_bytes(pointers, ~is_resolved),
    )
    return (
        checkpointed.filter(is_root),
        _Pointers(checkpointed.filter(is_resolved & ~is_root), sizes["arrived"]),
        _Pointers(checkpointed.filter(~is_resolved), sizes["pending"]),
    )


def _init_pointers(links: DataFrame) -> DataFrame:
    """Point each event at its parent, and each root at itself."""
    links, metrics = save_with(links, id_bytes=size_in_bytes(links.select("event_id")))
    has_parent_id = col("parent_id").isNotNull()
    parents = links.select(
        col("event_id").alias("parent_id"), (~has_parent_id).alias("done")
    )
    children = links.filter(has_parent_id)
    joined = skew_safe_left_join(
        children, parents, ["parent_id"], ["event_id"], metrics["id_bytes"]
    )

    parent_exists = col("done").isNotNull()
    return joined.unionByName(
        links.filter(~has_parent_id), allowMissingColumns=True
    ).select(
        "event_id",
        when(parent_exists, col("parent_id"))
        .otherwise(col("event_id"))
        .alias("ancestor"),
        parent_exists.cast("long").alias("depth"),
        coalesce("done", lit(True)).alias("done"),
    )


def _jump_pointers(pending: DataFrame, lookup: _Pointers) -> DataFrame:
    """Advance each pending pointer to its ancestor's ancestor. An ancestor without one is a root."""
    next_pointers = lookup.rows.select(
        col("event_id").alias("ancestor"),
        col("ancestor").alias("next_ancestor"),
        col("depth").alias("next_depth"),
        col("done").alias("next_done"),
    )
    can_broadcast = fits_broadcast(pending.sparkSession, lookup.n_bytes)
    for _ in range(_JUMPS_PER_BROADCAST if can_broadcast else 1):
        pending = skew_safe_left_join(
            pending, next_pointers, ["ancestor"], ["event_id"], lookup.n_bytes
        ).select(
            "event_id",
            coalesce("next_ancestor", "ancestor").alias("ancestor"),
            (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
            (col("done") | coalesce("next_done", lit(True))).alias("done"),
        )
    return pending


def _prune_resolved_pointers(resolved: _Pointers, pending: _Pointers) -> _Pointers:
    """Drop resolved events that no pending event references, or ever will, if the saving is large."""
    spark = pending.rows.sparkSession
    total_bytes = resolved.n_bytes + pending.n_bytes
    if fits_broadcast(spark, total_bytes) or total_bytes < 4 * pending.n_bytes:
        return resolved
    referenced_ids = pending.rows.select(col("ancestor").alias("event_id")).distinct()
    referenced = resolved.rows.join(
        broadcast_if_small(referenced_ids, pending.n_bytes), "event_id", "semi"
    )
    _, pruned, _ = _checkpoint_and_split_pointers(referenced)
    return pruned


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root_id`` and ``depth`` of each ``event_id`` by following ``parent_id``.

    An event whose parent is null or unknown is a root. Both results are null for an event that is
    in a cycle or descends from one. ``links`` must have one row per event.

    Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes
    about log2(n) iterations, each over the events that are still pending. The pending event closest
    to a root always resolves in the next iteration, so an iteration that resolves nothing proves
    that only cycles remain.
    """
    roots, resolved, pending = _checkpoint_and_split_pointers(_init_pointers(links))
    resolved_dfs = [roots, resolved.rows]
    while pending.n_bytes:
        resolved = _prune_resolved_pointers(resolved, pending)
        _, newly_resolved, pending = _checkpoint_and_split_pointers(
            _jump_pointers(pending.rows, resolved.plus(pending))
        )
        if not newly_resolved.n_bytes:
            break
        resolved_dfs.append(newly_resolved.rows)
        resolved = resolved.plus(newly_resolved)

    return reduce(DataFrame.unionByName, resolved_dfs, pending.rows).select(
        "event_id",
        when(col("done"), col("ancestor")).alias("root_id"),
        when(col("done"), col("depth")).alias("depth"),
    )
