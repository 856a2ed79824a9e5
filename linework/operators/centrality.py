"""Keyword extraction using weighted PageRank over the word adjacency graph.

Based on TextRank (Mihalcea and Tarau, 2004).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linework.operators import joins
from linework.operators.words import extract_bigrams
from linework.session import estimate_partition_count
from linework.storage.scratch import checkpoint_with

# Several common-word tables are held in memory at once, so they share the broadcast limit.
_MAX_BROADCAST_PARTS = 4


def _split_nodes_by_frequency(nodes: DataFrame, node_bytes: int) -> list[DataFrame]:
    """Split nodes into the most frequent words that fit in a broadcast and the rest, if any.

    Common words get ``n_shards`` 0 because their scores are broadcast rather than shuffled.
    """
    remaining_bytes = joins.broadcast_limit(nodes.sparkSession) // _MAX_BROADCAST_PARTS
    unsharded = nodes.withColumn("n_shards", lit(0).cast("long"))
    if node_bytes > remaining_bytes:
        sizes = nodes.groupBy("magnitude").agg(joins.size_in_bytes(nodes)).collect()
        for magnitude, n_bytes in sorted(sizes, reverse=True):
            remaining_bytes -= n_bytes
            if remaining_bytes < 0:
                is_common = col("magnitude") > magnitude
                return [unsharded.filter(is_common), nodes.filter(~is_common)]
    return [unsharded]


def _join_node_parts(
    df: DataFrame, node_parts: list[DataFrame], join_key: str
) -> list[DataFrame]:
    """Join ``df`` to each part returned by :func:`_split_nodes_by_frequency`.

    Only rows for rare words are shuffled. A rare word cannot be a hot key, because enough words to
    fill a broadcast have a similar or higher frequency.
    """
    common, *rare = node_parts
    unmatched = df.join(broadcast(common), join_key, "anti")
    return [
        df.join(broadcast(common), join_key),
        *(unmatched.join(part, join_key) for part in rare),
    ]


def _build_sharded_edges(
    bigrams: DataFrame, node_parts: list[DataFrame]
) -> list[DataFrame]:
    """Build edges from a ``shard`` of node ``id`` to ``target``, with normalized weight ``share``.

    Returns one DataFrame of outgoing edges per node part. Each node also gets a zero-weight
    self-loop, which preserves the node and its ``n_shards`` across iterations even if it has no
    other incoming edges.
    """
    targets = [
        nodes.select("word", "id").toDF("follower", "target") for nodes in node_parts
    ]
    with_targets = reduce(
        DataFrame.unionByName, _join_node_parts(bigrams.dropna(), targets, "follower")
    )
    shard = pmod(xxhash64("target"), nullifzero("n_shards")).alias("shard")
    weight = (col("count") / col("out_weight")).alias("share")
    self_loop = {"shard": lit(0), "target": col("id"), "share": lit(0.0)}
    return [
        edges.select("id", shard, "target", weight).unionByName(
            nodes.select("id", "n_shards").withColumns(self_loop),
            allowMissingColumns=True,
        )
        for edges, nodes in zip(
            _join_node_parts(with_targets, node_parts, "word"), node_parts
        )
    ]


def _join_source_scores(edges: list[DataFrame], scores: DataFrame) -> DataFrame:
    common_edges, *rare_edges = edges
    is_common = col("n_shards") == 0
    shards = explode(sequence(lit(0), col("n_shards") - 1))
    replicated_scores = scores.filter(~is_common).select(
        "id", "score", shards.alias("shard")
    )
    return reduce(
        DataFrame.unionByName,
        [part.join(replicated_scores, ["id", "shard"]) for part in rare_edges],
        common_edges.join(broadcast(scores.filter(is_common).drop("n_shards")), "id"),
    )


def rank_words(
    lines: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    edges_per_shard: int = joins.HOT_GROUP_ROWS,
) -> DataFrame:
    """Compute a PageRank ``score`` for each distinct ``word``. The scores sum to 1.

    Each word distributes its score to the words that follow it, weighted by bigram frequency. A
    dangling word (one with no successors) distributes its score uniformly over all words.

    Edges are partitioned once, and only scores are exchanged after that. Regardless of vocabulary
    size, the ids and scores of the most frequent words, which have most of the edges, are
    broadcast; only the rest use a shuffle join. To limit skew in that join, the edges of a word
    with a high out-degree are split into shards, and its score is replicated to each shard.
    """
    spark = lines.sparkSession
    # Every word appears first in some bigram, because the last word of a line is paired with null.
    bigrams = (
        extract_bigrams(lines)
        .toDF("word", "follower")
        .groupBy("word", "follower")
        .count()
    )
    bigrams, bigram_metrics = checkpoint_with(bigrams, n_pairs=count("*"))
    nodes = (
        bigrams.groupBy("word")
        .agg(
            F.sum(when(col("follower").isNotNull(), col("count"))).alias("out_weight"),
            ceil(count("*") / edges_per_shard).alias("n_shards"),
            floor(log2(F.sum("count"))).alias("magnitude"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    nodes, node_metrics = checkpoint_with(
        nodes, n_words=count("*"), n_bytes=joins.size_in_bytes(nodes)
    )
    n_words = max(node_metrics["n_words"], 1)
    node_parts = _split_nodes_by_frequency(nodes, node_metrics["n_bytes"])

    n_partitions = estimate_partition_count(spark, bigram_metrics["n_pairs"])
    edges = [
        part.repartition(n_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .persist()
        for part, partition_cols in zip(
            _build_sharded_edges(bigrams, node_parts), [["target"], ["id", "shard"]]
        )
    ]
    initial_score = lit(1 / n_words).alias("score")
    scores = reduce(DataFrame.unionByName, node_parts).select(
        "id", "n_shards", initial_score
    )
    incoming_score = F.sum(col("score") * col("share")).alias("received")
    try:
        for _ in range(iterations):
            totals, metrics = checkpoint_with(
                _join_source_scores(edges, scores)
                .groupBy(col("target").alias("id"))
                .agg(F.max("n_shards").alias("n_shards"), incoming_score),
                along_edges=coalesce(F.sum("received"), lit(0.0)),
            )
            # Redistribute the teleport and dangling-node mass uniformly.
            score = (1 - damping * metrics["along_edges"]) / n_words + damping * col(
                "received"
            )
            scores = totals.select("id", "n_shards", score.alias("score"))
    finally:
        for part in edges:
            part.unpersist()
    can_broadcast = len(node_parts) == 1
    return nodes.join(broadcast(scores) if can_broadcast else scores, "id").select(
        "word", "score"
    )
