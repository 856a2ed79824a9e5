"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Identical fingerprints are deduplicated first. To avoid searching every tree for every fingerprint,
the 64 bits are split into ``radius + 2`` blocks. Fingerprints within the radius match on at least
two blocks, so there is one tree for each value of each pair of blocks, and a fingerprint searches
only the trees it belongs to.

Trees are stored in shards of bounded size; an oversized bucket of trees is split across several
shards. Each shard is then joined to the queries of its bucket, using a broadcast join if the
measured size of all shards is small enough and a shuffle join otherwise. A search emits only a
spanning forest of its matches, so a dense cluster of fingerprints never expands into all pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    size,
    xxhash64,
)

from linework.llm.arrays import row_indices, concat_ranges, run_lengths
from linework.llm.bktree import ROOT, build_forest, search
from linework.llm.components import union_components, connected_components
from linework.llm.documents import (
    with_document_key,
    deduplicate_by_key,
    restore_columns,
)
from linework.llm.skew import (
    bucket_count,
    find_skewed_buckets,
    explode_range,
    with_shard_counts,
)
from linework.llm.words import Words, make_text_udf
from linework.llm.workspace import MaterializedTable, Workspace
from linework.operators.joins import (
    broadcast_if_small,
    skew_safe_left_join,
    size_in_bytes,
)

SHINGLE_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_NODE_FIELDS = ("tree", "bits", "node", "edge")
_SHARD_SCHEMA = "bucket int, shard int" + "".join(
    f", {name} array<long>" for name in _NODE_FIELDS
)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, lower_case=True)
    normalized, bounds = words.single_spaced()
    n_shingles = np.where(
        words.sizes > 0, np.maximum(words.sizes - shingle_words + 1, 1), 0
    )
    text_idx = row_indices(n_shingles)
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    ends = (
        bounds[np.minimum(first_word + shingle_words, words.offsets[text_idx + 1])] - 1
    )
    shingles = map(
        normalized.__getitem__, map(slice, bounds[first_word].tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )

    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles, counting
    duplicates. Shingles are space-joined word n-grams with ASCII letters lowercased. A text with
    fewer than ``shingle_words`` words is one shingle. Null and blank texts have the fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def _tree_masks(radius: int) -> list[int]:
    """Return the bitmask of each pair of blocks as a signed integer."""
    n_blocks = radius + 2
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array(
        [left | right for left, right in combinations(blocks, 2)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_shard_forest(members: pa.Table) -> pa.Table:
    shard_row = members.select(["bucket", "shard"])[:1]
    members = members.sort_by([("tree", "ascending"), ("node", "ascending")])
    if members["shards"][0].as_py() == 1:
        # Drop single-node trees, which cannot produce a match.
        tree_sizes = run_lengths(members["tree"].to_numpy())
        members = members.filter(np.repeat(tree_sizes > 1, tree_sizes))
    nodes = {name: members[name].to_numpy() for name in ("tree", "bits", "node")}
    nodes["edge"] = build_forest(nodes["bits"], nodes["tree"])
    for name in _NODE_FIELDS:
        shard_row = shard_row.append_column(
            name, pa.array([nodes[name]], pa.list_(pa.int64()))
        )
    return shard_row[: min(len(members), 1)]


def _spanning_links(row: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Match a query shard against an index shard; link each node to its component's minimum id."""
    tree, bits, node, edge, query_tree, query_bits, query_node = (
        column.flatten().to_numpy() for column in row.columns
    )
    roots = np.flatnonzero(edge == ROOT)
    searchable = np.flatnonzero(np.isin(query_tree, tree))
    query_roots = roots[np.searchsorted(tree[roots], query_tree[searchable])]
    node_ids, dense_ids = np.unique(
        np.concatenate([node, query_node[searchable]]), return_inverse=True
    )
    labels = np.arange(len(node_ids))
    for query_idx, match_idx in search(
        bits, edge, query_bits[searchable], query_roots, radius
    ):
        union_components(labels, dense_ids[len(node) + query_idx], dense_ids[match_idx])
    is_linked = node_ids[labels] != node_ids
    return pa.record_batch(
        {"high": node_ids[is_linked], "low": node_ids[labels][is_linked]}
    )


def _find_near_duplicate_links(
    workspace: Workspace,
    distinct_fingerprints: MaterializedTable,
    radius: int,
    shard_size: int,
) -> DataFrame:
    """Return links that give the same connected components as all pairs within the radius."""
    masks = _tree_masks(radius)
    n_buckets = bucket_count(
        distinct_fingerprints.rows.sparkSession,
        len(masks) * distinct_fingerprints.n_rows,
        shard_size,
    )
    tree_ids = [xxhash64(lit(mask), col("bits").bitwiseAND(mask)) for mask in masks]
    members = distinct_fingerprints.rows.select(
        "bits", "node", explode(array(tree_ids)).alias("tree")
    )
    members = members.withColumn("bucket", pmod("tree", lit(n_buckets)).cast("int"))
    shards = workspace.store(
        with_shard_counts(
            members, workspace.join_side(find_skewed_buckets(members, shard_size))
        )
        .withColumn("shard", pmod(F.hash("bits"), col("shards")))
        .groupBy("bucket", "shard")
        .applyInArrow(_build_shard_forest, _SHARD_SCHEMA),
        n_bytes=F.sum(8 * len(_NODE_FIELDS) * (size("node") + 4)),
    )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _spanning_links(batch.slice(i, 1), radius) for i in range(len(batch))
            )

    query_cols = [
        col(name).alias(f"asking_{name}") for name in ("tree", "bits", "node")
    ]
    queries = shards.rows.select(
        "bucket", explode_range(col("shard") + 1).alias("shard"), *query_cols
    )
    return (
        broadcast_if_small(shards.rows, shards.seen["n_bytes"] or 0)
        .join(queries.repartition("bucket", "shard"), ["bucket", "shard"])
        .drop("bucket", "shard")
        .mapInArrow(search_shards, "high long, low long")
    )


def _assign_groups(
    keyed_docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``bits`` and its group's minimum key, ``least``."""
    if shingle_words < 1 or not 0 <= radius <= 62:
        raise ValueError(
            "shingles hold at least one word, and a radius lies between 0 and 62"
        )
    with Workspace() as workspace:
        fingerprint_col = fingerprint("text", shingle_words).alias("bits")
        fingerprints = workspace.store(
            keyed_docs.select("key", "row.doc_id", fingerprint_col), lasting=True
        ).rows
        distinct_fingerprints = workspace.store(
            fingerprints.groupBy("bits").agg(
                F.min("key").alias("node"), F.max("key").alias("last")
            )
        )
        components = connected_components(
            workspace,
            _find_near_duplicate_links(
                workspace, distinct_fingerprints, radius, shard_size
            ),
        )
        group_lookup = (
            distinct_fingerprints.rows.join(components, "node", "left")
            .withColumn("least", coalesce("least", "node"))
            .filter(col("least") != col("last"))
            .select("bits", "least")
        )
        group_lookup = workspace.store(
            group_lookup, lasting=True, n_bytes=size_in_bytes(group_lookup)
        )
    joined = skew_safe_left_join(
        fingerprints, group_lookup.rows, ["bits"], ["key"], group_lookup.seen["n_bytes"]
    )
    return joined.withColumn("least", coalesce("least", "key"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 8192
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Null and blank texts have the fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A document whose id is null or shared with a different text uses a surrogate key
    (see :func:`linework.llm.documents.with_document_key`). Empty input returns no rows.

    Args:
        shard_size: Approximate number of tree nodes per shard. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``, its ``fingerprint`` as 16 hex digits, and
        ``component_id``, the minimum id in its group.
    """
    return _assign_groups(
        with_document_key(docs), shingle_words, radius, shard_size
    ).select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 8192
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the :func:`near_duplicate_groups`.

    The row with the minimum id is retained.
    """
    keyed_docs = with_document_key(docs)
    groups = _assign_groups(keyed_docs, shingle_words, radius, shard_size)
    with Workspace() as workspace:
        duplicate_keys = groups.filter(col("key") != col("least")).select("key")
        retained_docs = keyed_docs.join(
            workspace.join_side(duplicate_keys, lasting=True), "key", "left_anti"
        )
    return restore_columns(deduplicate_by_key(retained_docs), docs.columns)
