"""Approximate nearest neighbour search by inner product, using a sharded graph index.

Inputs are DataFrames with an integer ``vec_id`` and a numeric array ``embedding``. Rows are
hash-partitioned into shards of bounded size, and each shard gets its own graph (see
:mod:`linework.llm.proximity_graph`). Query blocks search every shard, candidates are rescored
exactly in double precision, and the top results are merged across shards. A task keeps a bundle of
shards in memory and streams the query blocks, so each shard is shuffled once and each block once
per bundle.

A row is dropped if its id is null, or if its vector is null, empty, zero or contains a null or
non-finite component. Only vectors of the same dimension are compared. Other columns are ignored.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    nvl,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from linework.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_lengths,
    unpack_records,
)
from linework.llm.proximity_graph import build_graph, inner_product_metric, search
from linework.llm.skew import explode_range
from linework.llm.workspace import Workspace
from linework.operators.joins import size_in_bytes
from linework.session import get_shuffle_partitions

QUERIES_PER_BLOCK = 256
BUNDLE_BYTES = 128 << 20

# Keeps distances between inverted vectors within single-precision range.
_MAX_LOG2_RATIO_TO_MEDIAN = 30
_INDEX_SCHEMA = (
    "length int, shard int, ids binary, copies binary, vectors binary, graph binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return valid rows as ``vec_id``, a double-precision ``vector`` and its ``length``."""
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.withColumn("length", size("vector"))


def _partition_vectors(
    workspace: Workspace, vectors: DataFrame, group_col: str, group_size: int
) -> DataFrame:
    """Hash-partition the vectors of each dimension into groups of about ``group_size``."""
    n_groups = greatest(ceil(count("*") / group_size), lit(2)).alias("n_groups")
    group_counts = workspace.join_side(vectors.groupBy("length").agg(n_groups))
    group_id = pmod(xxhash64("vec_id", "vector"), col("n_groups")).cast("int")
    return (
        vectors.join(group_counts, "length")
        .withColumn(group_col, group_id)
        .drop("n_groups")
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _spherical_inversion(vectors: np.ndarray) -> np.ndarray:
    """Apply spherical inversion, which makes the largest-norm vectors neighbours of each other.

    Those vectors dominate inner product search, so the graph is built in this space (Zhou et al.,
    2019). The radius is the median norm, so an outlier cannot collapse the other vectors.
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    log_norms = np.log2(max_abs) + np.log2(scaled_norms)
    limit = _MAX_LOG2_RATIO_TO_MEDIAN
    return (
        scaled
        / scaled_norms
        * np.exp2(np.clip(np.median(log_norms) - log_norms, -limit, limit))
    )


def build_index(
    df: DataFrame,
    shard_size: int = 8192,
    degree: int = 32,
    beam_width: int = 96,
    relaxation: float = 1.2,
) -> DataFrame:
    """Index all valid rows, returning a table with one row per shard that can be saved and loaded.

    Identical vectors within a shard share a node, and rows are deduplicated by id and vector. Empty
    input produces an empty index.

    Args:
        degree: Number of edges kept per node after pruning.
        beam_width: Number of candidate neighbours considered per node.
        relaxation: Pruning factor, at least 1. Larger values keep more nearly redundant edges.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        vectors, node_ids = np.unique(
            _to_matrix(shard["vector"].combine_chunks()), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[np.argsort(permutation)]
        node_ids = permutation[node_ids]
        arrays = {
            "ids": ids[np.lexsort((ids, node_ids))],
            "copies": np.bincount(node_ids),
            "vectors": vectors,
            "graph": build_graph(
                _spherical_inversion(vectors), degree, beam_width, relaxation
            ),
        }
        shard_key = {name: shard[name][:1] for name in ("length", "shard")}
        return pa.table(
            shard_key | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    with Workspace() as workspace:
        index = (
            _partition_vectors(workspace, filter_valid_vectors(df), "shard", shard_size)
            .distinct()
            .repartitionById(get_shuffle_partitions(df.sparkSession), "shard")
            .groupBy("length", "shard")
            .applyInArrow(index_shard, _INDEX_SCHEMA)
        )
        return workspace.store(index, lasting=True).rows


def _graph_candidates(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    return search(inner_product_metric(vectors), graph, queries, width)


def _brute_force_candidates(
    vectors: np.ndarray, _: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the top ``width`` nodes per query, or more if there are ties at the cutoff."""
    scores = queries @ vectors.T
    nodes = np.argsort(-scores)
    scores = np.take_along_axis(scores, nodes, axis=1)
    return nodes[:, : (scores >= scores[:, :width][:, -1:]).sum(axis=1).max()]


class _Found(NamedTuple):
    """Scored (query, vector) pairs, stored as parallel arrays."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> "_Found":
        """Return the top ``k`` rows per query, excluding rows with the query's own id."""
        order = np.lexsort((self.vec_id, -self.score, self.query_id))
        order = order[self.vec_id[order] != self.query_id[order]]
        order = order[concat_ranges(0, run_lengths(self.query_id[order])) < k]
        return _Found(*(column[order] for column in self))


class _Shard:
    """A shard deserialized from one row of the index."""

    def __init__(self, row: pa.RecordBatch):
        self.ids, self.copies = (
            unpack_records(row[name], np.int64)[0] for name in ("ids", "copies")
        )
        self.vectors = unpack_records(row["vectors"], np.float64)[0].reshape(
            len(self.copies), -1
        )
        self.graph = unpack_records(row["graph"], np.int32)[0].reshape(
            len(self.copies), -1
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, propose: Callable, k: int
    ) -> _Found:
        """Return this shard's top ``k`` rows for each query, labelled by ``query_ids``."""
        candidates = propose(self.vectors, self.graph, queries)
        query_idx = np.nonzero(candidates >= 0)[0]
        node_ids = candidates[candidates >= 0]
        scores = sum(
            q[query_idx] * v[node_ids] for q, v in zip(queries.T, self.vectors.T)
        )
        # Ties are broken by smallest id, so only a node's first k + 1 rows can reach the top k.
        n_rows = np.minimum(self.copies[node_ids], k + 1)
        vec_ids = self.ids[
            concat_ranges(sizes_to_offsets(self.copies)[node_ids], n_rows)
        ]
        return _Found(
            np.repeat(query_ids[query_idx], n_rows), vec_ids, np.repeat(scores, n_rows)
        ).best(k)


def _search_bundles(
    batches: Iterable[pa.RecordBatch], propose: Callable, k: int
) -> Iterator[pa.RecordBatch]:
    """Load one bundle of shards at a time and search it with the query blocks that follow it."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for _, bundle in groupby(rows, lambda row: (row["length"][0], row["bundle"][0])):
        shards = []
        for row in bundle:
            if row["queries"].null_count:
                shards.append(_Shard(row))
            elif shards:
                query_ids, queries = row["queries"].flatten().flatten()
                query_ids, queries = query_ids.to_numpy(), _to_matrix(queries)
                results = zip(
                    *(shard.search(query_ids, queries, propose, k) for shard in shards)
                )
                yield pa.record_batch(
                    _Found(*map(np.concatenate, results)).best(k)._asdict()
                )


def _bundle_counts(index: DataFrame, bundle_bytes: int) -> DataFrame:
    """Compute ``n_bundles`` per ``length`` to respect ``bundle_bytes`` and use all cores."""
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    target_bundles = greatest(ceil(size_in_bytes(index) / bundle_bytes), lit(n_cores))
    n_bundles = least(target_bundles, F.max("shard") + 1).cast("int")
    return index.groupBy("length").agg(n_bundles.alias("n_bundles"))


def _search(
    index: DataFrame, queries: DataFrame, k: int, propose: Callable, bundle_bytes: int
) -> DataFrame:
    if k < 1 or bundle_bytes < 1:
        raise ValueError(
            "a search asks for a neighbour or more, in bundles of a byte or more"
        )
    queries = (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = queries.withColumn("length", size("vector"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    with Workspace() as workspace:
        counts = workspace.join_side(_bundle_counts(index, bundle_bytes))
        n_bundles = col("n_bundles")
        shards = index.join(counts, "length").withColumn(
            "bundle", col("shard") % n_bundles
        )
        query_blocks = (
            _partition_vectors(workspace, queries, "block", QUERIES_PER_BLOCK)
            .groupBy("length", "block")
            .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
            .join(counts, "length")
            .select("length", "queries", explode_range(n_bundles).alias("bundle"))
        )
        top_k = (
            shards.unionByName(query_blocks, allowMissingColumns=True)
            .repartitionById(get_shuffle_partitions(index.sparkSession), "bundle")
            .sortWithinPartitions("bundle", "length", isnotnull("queries"))
            .mapInArrow(partial(_search_bundles, propose=propose, k=k), _RESULT_SCHEMA)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )
        return workspace.store(top_k, lasting=True).rows


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by beam search, excluding its own id.

    Ties are broken by smallest ``vec_id``, and a query with fewer than ``k`` candidates returns all
    of them. Queries are deduplicated by id, keeping the lexicographically smallest vector.

    Args:
        bundle_bytes: Approximate size of the index data a task holds in memory at a time. Queries
            are shuffled once per bundle of shards. Does not affect the result.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product.
    """
    propose = partial(_graph_candidates, width=max(beam_width, 2 * k))
    return _search(index, queries, k, propose, bundle_bytes)


def brute_force_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute the ground truth for :func:`search_index` by comparing each query with every row."""
    return _search(
        index, queries, k, partial(_brute_force_candidates, width=2 * k), BUNDLE_BYTES
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours retrieved, or 1 if it is empty."""
    hits = results.select("query_id", "vec_id", lit(True).alias("hit")).distinct()
    hit_rate = avg(isnotnull("hit").cast("double"))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(nvl(hit_rate, lit(1.0)))
        .first()[0]
    )
