"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Texts whose signatures share a band are candidates. Candidate pairs are never materialized, because
a single common template would make their number quadratic. Instead:

1. Documents with identical weighted shingles are collapsed into one *node*.
2. Nodes that share buckets get a common *home bucket*, which is split into bounded-size *blocks*.
3. If a home bucket spans several blocks, its nodes are first compared within two random block
   assignments, with its most central node replicated to every block. In linear time, this merges
   most of a large group of copies into one *large cluster* (the ``crowd`` column), even if the
   copies are similar only to their original.
4. A bucket that is still oversized without those nodes mostly holds distinct texts with shared
   boilerplate. Counting their shingles, also in linear time, identifies the texts with too much
   unique content to be near duplicates.
5. A node is sent to the *tile* (block pair) of its own block and another block if it shares a
   bucket with a node in that block, unless both blocks belong to the same large cluster. Each tile
   is verified by one task, which returns a spanning forest.
6. The connected components of all edges are the final clusters.

Every candidate pair is therefore verified, already connected, or provably below the threshold. No
bucket or candidate set is truncated.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfsync.llm.rows import fetch_rows_by_key, select_canonical_documents, row_key
from shelfsync.llm.tasks import minhash
from shelfsync.llm.text import or_empty, apply_block_udf
from shelfsync.operators.components import connected_components
from shelfsync.operators.skew import join_with_hot_key_split, join_salted
from shelfsync.storage.scratch import materialize, materialized

# Sentinel ``crowd`` value for nodes that cannot match each other. Never a valid node ID.
_NO_CLUSTER = -1
# Keeps floating-point error in summed weights from pruning a pair exactly at the threshold.
_SHARE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and partitioning settings for near-duplicate detection.

    Attributes:
        threshold: The minimum probability Jaccard similarity of the weighted shingles.
        shingle_words: The number of words per shingle.
        bands: The number of LSH bands. A pair with similarity s shares no band with probability
            (1 - s^rows)^bands: by default 6 in 100,000 at 0.8, and 3 in 10^11 at 0.9.
        rows: The number of signature values per band.
        block_bytes: The approximate text size of a block. A task processes two blocks at a time.
        block_texts: The approximate number of short texts per block. Neither block size setting
            affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_bytes: int = 2 * 1024 * 1024
    block_texts: int = 1024


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are transitively connected by similar texts.

    Case and whitespace are normalized. Texts are never truncated, and a text shorter than one
    shingle only matches texts with the same words. Null, empty and blank texts form one cluster.
    Rows with the same ``doc_id`` and text count as one document and produce one output row. Each
    cluster keeps its smallest ``doc_id``, with nulls last and ties broken by a hash of the text.
    Other columns are ignored, and empty input returns no rows.

    Returns:
        Per document: ``doc_id``, ``class_id`` (the ID of the cluster's canonical document),
        ``class_size`` and ``kept``.
    """
    return _cluster_documents(docs, similarity).select(
        col("row.id").alias("doc_id"),
        col("keeper.id").alias("class_id"),
        "class_size",
        (col("row") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the canonical document of each ``find_near_duplicates`` cluster, with all columns."""
    return select_canonical_documents(docs, _cluster_documents(docs, similarity))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        row_key().alias("row"), make_valid_utf8(or_empty("text")).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(F.min(struct("row", "load", "bands")).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("node")),
        "nodes",
    )
    memberships = materialize(_find_shared_buckets(nodes), "buckets")
    candidate_nodes = materialize(
        nodes.drop("digest").join(_assign_home_buckets(memberships), "node"), "homes"
    )
    with materialized(
        fetch_rows_by_key(texts, candidate_nodes).drop("row"), "candidates"
    ) as candidates:
        components = _cluster_verified_pairs(candidates, memberships, similarity)

    digest_labels = _with_component_labels(nodes, components).select("digest", "label")
    documents = sketches.select("row", "digest").distinct()
    cluster_members = materialize(
        join_salted(documents, digest_labels, "digest", "row"), "members"
    )
    clusters = cluster_members.groupBy("label").agg(
        F.min("row").alias("keeper"), count("*").alias("class_size")
    )
    return join_salted(cluster_members, clusters, "label", "row")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's ``digest``, ``bands`` and ``load`` (bytes counted toward block size)."""
    sketch_fn = partial(
        minhash.sketch, similarity.shingle_words, similarity.bands, similarity.rows
    )
    sketch = apply_block_udf("text", sketch_fn, "digest binary, bands array<bigint>")
    min_load = lit(max(similarity.block_bytes // similarity.block_texts, 1))
    load = greatest(octet_length("text"), min_load)
    return texts.select("row", load.alias("load"), sketch.alias("sketch")).select(
        "row", "load", "sketch.*"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size)`` memberships for LSH buckets with more than one node."""
    memberships = nodes.select(explode("bands").alias("bucket"), "node")
    sizes = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return join_with_hot_key_split(
        memberships, materialize(sizes, "bucket-sizes"), "bucket"
    )


def _assign_home_buckets(memberships: DataFrame) -> DataFrame:
    """Set each node's ``home`` to the largest bucket of any node it shares a bucket with.

    One hop is enough to co-locate a group of copies. Unlike connected components, it does not merge
    unrelated groups through chains of false-positive candidates. ``centrality`` is highest for a
    group's original, which appears in all of the group's large buckets.
    """
    largest_by_node = memberships.groupBy("node").agg(
        F.max(struct("size", "bucket")).alias("largest")
    )
    largest_by_bucket = (
        memberships.join(largest_by_node, "node")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    return (
        join_salted(memberships, largest_by_bucket, "bucket", "node")
        .groupBy("node")
        .agg(
            F.max("largest")["bucket"].alias("home"), F.sum("size").alias("centrality")
        )
    )


def _cluster_verified_pairs(
    candidates: DataFrame, memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of all verified candidate pairs as ``(node, leader)``."""
    nodes = candidates.select("node", "home", "load", "centrality")
    texts = candidates.select("node", "bands", "text")
    initial_components = connected_components(
        _verify(_assign_initial_tiles(nodes, similarity), texts, similarity)
    )
    marked_nodes = _mark_large_clusters(
        _with_component_labels(nodes, initial_components), similarity
    )
    node_blocks = _assign_blocks(
        _prune_candidates(marked_nodes, memberships, texts, similarity), similarity
    )
    edges = _verify(_assign_tiles(memberships, node_blocks), texts, similarity)
    return connected_components(edges.union(initial_components))


def _assign_initial_tiles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node in a multi-block home bucket to two random tiles.

    The bucket's most central node is replicated to all of its tiles.
    """
    multi_block_nodes = _with_block_count(nodes, "home", similarity).filter(
        col("blocks") > 1
    )
    random_tiles = explode(
        array(_random_block("home", seed=1), _random_block("home", seed=2))
    )
    assigned = materialize(
        multi_block_nodes.withColumn("tile", random_tiles), "first-tiles"
    )
    central_nodes = assigned.groupBy("home").agg(
        max_by("node", "centrality").alias("node")
    )
    central_replicas = (
        assigned.select("home", "tile").distinct().join(central_nodes, "home")
    )
    tiles = assigned.select("node", "tile").union(
        central_replicas.select("node", "tile")
    )
    return tiles.withColumn("label", col("node"))


def _mark_large_clusters(
    labeled_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Set ``crowd`` to the node's label if its cluster exceeds one block in its home bucket."""
    with_cluster_key = labeled_nodes.withColumn(
        "class_at_home", struct("home", "label")
    )
    large_cluster_id = when(col("blocks") > 1, col("label")).alias("crowd")
    with_block_counts = _with_block_count(with_cluster_key, "class_at_home", similarity)
    return materialize(
        with_block_counts.select("node", "label", "load", "home", large_cluster_id),
        "crowds",
    )


def _prune_candidates(
    nodes: DataFrame,
    memberships: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Prune pairs that cannot reach the threshold from oversized buckets.

    A bucket is oversized if its nodes outside large clusters do not fit in one tile.

    Two texts that share fractions p and q of their weights have a similarity of at most
    1 / (1/p + 1/q - 1). At threshold t, a node that shares less than t with all its candidates
    combined therefore matches none of them and is dropped. Nodes that share less than 2t / (1 + t)
    cannot match each other, so they are marked ``_NO_CLUSTER`` to skip comparisons among them.
    """
    unclustered = memberships.join(nodes.filter(col("crowd").isNull()), "node")
    bucket_loads = unclustered.groupBy("bucket").agg(F.sum("load").alias("total"))
    oversized_buckets = materialize(
        bucket_loads.filter(bucket_loads.total > 2 * similarity.block_bytes),
        "packed-buckets",
    )
    if oversized_buckets.isEmpty():
        return nodes
    nodes_to_check = materialize(
        _get_nodes_in_buckets(oversized_buckets, unclustered), "suspects"
    )
    neighbors = _get_nodes_in_buckets(
        memberships.join(nodes_to_check, "node"), memberships
    )
    shared_weights = _compute_shared_weights(
        texts.join(neighbors, "node"), similarity
    ).join(nodes_to_check, "node")

    shared = coalesce("shared", lit(1.0)) + _SHARE_TOLERANCE
    threshold = similarity.threshold
    cluster_id = when(shared < 2 * threshold / (1 + threshold), _NO_CLUSTER).otherwise(
        col("crowd")
    )
    remaining_nodes = nodes.join(shared_weights, "node", "left").filter(
        shared >= threshold
    )
    return materialize(
        remaining_nodes.withColumn("crowd", cluster_id).drop("shared"), "sifted"
    )


def _get_nodes_in_buckets(buckets: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that belongs to any of the given buckets."""
    matched = join_salted(
        memberships, buckets.select("bucket").distinct(), "bucket", "node"
    )
    return matched.select("node").distinct()


def _compute_shared_weights(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the fraction of each node's shingle weight that is ``shared`` with other nodes.

    Nodes with no unique shingles are omitted.
    """
    count_fn = partial(minhash.tally_shingles, similarity.shingle_words)
    partial_counts = texts.select("node", "text").mapInArrow(
        count_fn, minhash.SHINGLE_COUNTS_SCHEMA
    )
    shingles = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        F.min("node").alias("node"),
        F.min("part").alias("part"),
    )
    unique_shingles = shingles.filter(col("holders") == 1)
    return unique_shingles.groupBy("node").agg((1 - F.sum("part")).alias("shared"))


def _assign_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node a ``block``. Each ``(home, crowd)`` group gets its own blocks."""
    grouped = nodes.withColumn("group", struct("home", "crowd"))
    node_blocks = _with_block_count(grouped, "group", similarity).select(
        "node", "label", "crowd", _random_block("group", seed=3).alias("block")
    )
    return materialize(node_blocks, "places")


def _assign_tiles(memberships: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Assign each node to the block pairs in which it has a candidate outside its own ``crowd``."""
    block_memberships = memberships.join(node_blocks, "node").withColumn(
        "side", struct("bucket", "crowd")
    )
    bucket_blocks = block_memberships.select(
        "bucket", col("crowd").alias("host"), col("block").alias("other")
    )
    target_blocks = (
        block_memberships.select("bucket", "side")
        .distinct()
        .join(bucket_blocks.distinct(), "bucket")
        .filter(coalesce(col("side.crowd") != col("host"), lit(True)))
        .select("side", "other")
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    replicated_nodes = join_salted(block_memberships, target_blocks, "side", "node")
    return replicated_nodes.select("node", "label", tile.alias("tile")).distinct()


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the candidates in each tile and return edges between the labels of matching texts."""
    verify_tile = partial(
        minhash.link_tile, similarity.shingle_words, similarity.threshold
    )
    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(lambda tile: verify_tile(tile), "a bigint, b bigint")
    )


def _with_block_count(
    nodes: DataFrame, group_column: str, similarity: SimilarityConfig
) -> DataFrame:
    """Add the number of ``blocks`` needed to hold each node's group."""
    num_blocks = ceil(F.sum("load") / similarity.block_bytes).alias("blocks")
    return join_salted(
        nodes, nodes.groupBy(group_column).agg(num_blocks), group_column, "node"
    )


def _random_block(group_column: str, seed: int) -> Column:
    """Pick one of the group's blocks pseudo-randomly by hashing the node ID."""
    return xxhash64(
        group_column, lit(seed), pmod(xxhash64("node", lit(seed)), "blocks")
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component ID as its ``label``. Isolated nodes use their own ID."""
    return nodes.join(components, "node", "left").withColumn(
        "label", coalesce("leader", "node")
    )
