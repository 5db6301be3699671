"""Connected components and clustering of bibs by shared control numbers."""

from contextlib import ExitStack, closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from shelfsync.operators.skew import hot_keys, join_with_hot_key_split
from shelfsync.storage.scratch import IterationCheckpoint, materialized
from shelfsync.tasks.graphs import propose_leaders


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the ``leader`` of its connected component.

    Each iteration ranks the nodes randomly, merges every node into a connected lower-ranked node,
    and keeps only the edges between different leaders. The graph shrinks by a constant factor per
    iteration regardless of its shape, so even a chain converges in O(log n) iterations. This is
    randomized contraction (Bögeholz, Brand and Todor, 2020), sped up by letting each task traverse
    its local edges. No step collects all of a node's edges in a single partition.

    Intermediate checkpoints are cleaned up; only the result remains in scratch storage.
    """
    leader_maps = []
    label_checkpoint = IterationCheckpoint("components")
    with ExitStack() as stack:
        edge_checkpoint = stack.enter_context(closing(IterationCheckpoint("edges")))
        edges = edge_checkpoint.store(edges)
        while not edges.isEmpty():
            leaders = _elect_leaders(edges, seed=len(leader_maps))
            leader_maps.append(stack.enter_context(materialized(leaders, "leaders")))
            edges = edge_checkpoint.store(_contract_edges(edges, leader_maps[-1]))

        labels = leader_maps.pop() if leader_maps else edges.toDF("node", "leader")
        if not leader_maps:
            return label_checkpoint.store(labels)
        for leaders in reversed(leader_maps):
            later_labels = labels.toDF("leader", "later_leader")
            joined = join_with_hot_key_split(leaders, later_labels, "leader", "left")
            final_leader = coalesce("later_leader", "leader").alias("leader")
            labels = label_checkpoint.store(joined.select("node", final_leader))
        return labels


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    return (
        edges.withColumns({"rank_a": hash_rank("a"), "rank_b": hash_rank("b")})
        .mapInArrow(propose_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(min_by("leader", hash_rank("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    endpoint_cols = ["leader_a", "leader_b"]
    hot_nodes = hot_keys(edges.select(explode(array("a", "b")).alias("node")), "node")
    with_leader_a = join_with_hot_key_split(
        edges, leaders.toDF("a", "leader_a"), "a", hot=hot_nodes
    )
    return (
        join_with_hot_key_split(
            with_leader_a, leaders.toDF("b", "leader_b"), "b", hot=hot_nodes
        )
        .filter(col("leader_a") != col("leader_b"))
        .select(least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b"))
        .distinct()
    )


def cluster_bibs(numbers: DataFrame) -> DataFrame:
    """Cluster bibs linked transitively by shared numbers, given distinct ``(bib_id, number)`` rows.

    Each cluster has an ID (its minimum ``bib_id``), a size and a minimum number. Bibs that share a
    number are linked to the smallest of them, which needs one edge per bib instead of a clique.
    """
    shared_numbers = (
        numbers.groupBy("number")
        .agg(F.min("bib_id").alias("a"), count("*").alias("bibs"))
        .filter(col("bibs") > 1)
    )
    edges = (
        join_with_hot_key_split(numbers, shared_numbers, "number")
        .filter(col("a") != col("bib_id"))
        .select("a", col("bib_id").alias("b"))
        .distinct()
    )
    bibs = numbers.groupBy("bib_id").agg(F.min("number").alias("number"))
    labels = connected_components(edges).toDF("bib_id", "leader")
    clusters = (
        labels.join(bibs, "bib_id")
        .groupBy("leader")
        .agg(
            F.min("bib_id").alias("cluster_id"),
            count("*").alias("cluster_size"),
            F.min("number").alias("cluster_number"),
        )
    )
    return bibs.join(
        join_with_hot_key_split(labels, clusters, "leader"), "bib_id", "left"
    ).select(
        "bib_id",
        coalesce("cluster_id", "bib_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
        coalesce("cluster_number", "number").alias("cluster_number"),
    )
