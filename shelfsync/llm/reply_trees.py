"""Select the best root-to-leaf paths in reply trees using iterative self-joins.

A *messages* table has the columns ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role``
and ``text``. Each self-join doubles the distance to a message's known ancestor (pointer jumping),
so a thread of depth d needs log2(d) joins. Message text is excluded from these joins.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    first,
    lit,
    monotonically_increasing_id,
    nanvl,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfsync.llm.text import or_empty
from shelfsync.operators.sequences import OrderedSequences
from shelfsync.operators.skew import (
    ALL_KEYS,
    hot_keys,
    join_with_hot_key_split,
    join_salted,
)
from shelfsync.storage.scratch import materialize


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat ``(conv_id, turn, role, text)`` rows to a linear reply chain per conversation.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text, with nulls treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    numbered = turns.select(
        "conv_id",
        or_empty(col("conv_id").cast("string")).alias("thread"),
        col("turn").isNull().alias("is_last"),
        coalesce("turn", lit(0)).alias("turn"),
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
        # Only breaks ties between identical rows, so its values do not affect the result.
        monotonically_increasing_id().alias("row_no"),
    )
    sort_columns = ["is_last", "turn", "role", "text", "row_no"]
    position = col("position")
    return (
        OrderedSequences.of(numbered, "thread", sort_columns, ["row_no"])
        .rows()
        .select(
            "conv_id",
            position.alias("message_id"),
            when(position > 1, position - 1).alias("parent_id"),
            lit(0.0).alias("score"),
            "role",
            "text",
        )
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of the top-ranked root-to-leaf paths in each conversation.

    Paths are ranked by mean message score, then by length, then by the smaller leaf id. They are
    ranked before being expanded into turns, so the work scales with the size of the result.

    A message whose parent is null or missing is a root. A null or NaN score is treated as 0, and a
    null role or text as empty. Rows are deduplicated on ``conv_id`` and ``message_id`` (null-safe),
    keeping the highest score. Messages in a cycle and their descendants are excluded. Other columns
    are ignored, and empty input returns no rows.

    Args:
        messages: The messages that form the reply trees.
        branches: Maximum number of paths to select per conversation.

    Returns:
        ``conv_id``, the path's rank as ``branch``, its ``branch_score``, and each message's
        1-based ``position``, ``role`` and ``text``.
    """
    return reduce(DataFrame.unionByName, select_best_path_splits(messages, branches))


def select_best_path_splits(messages: DataFrame, branches: int = 1) -> list[DataFrame]:
    """Return the ``select_best_paths`` rows as one or two DataFrames with disjoint conversations.

    The first is partitioned by conversation, so grouping its turns does not reshuffle the text.
    Any conversations too large for a single task are in the second, partitioned by message.
    """
    numbered = materialize(_numbered(messages), "messages")
    nodes = materialize(_deduplicate_nodes(numbered), "nodes")
    replies = nodes.select(
        "node", "score", struct("conv_id", "parent_id").alias("address")
    )
    parent_lookup = nodes.filter(col("message_id").isNotNull()).select(
        struct("conv_id", col("message_id").alias("parent_id")).alias("address"),
        col("node").alias("above"),
    )
    edges = join_salted(replies, parent_lookup, "address", "node", "left")
    length = lit(1).cast("long").alias("length")
    segments = materialize(edges.select("node", "above", "score", length), "links")
    ancestor_tables, root_paths = _build_ancestor_tables(segments)

    parents = segments.select(col("above").alias("node")).distinct()
    leaves = root_paths.join(parents, "node", "left_anti").join(
        nodes.select("node", "conv_id", "message_id"), "node"
    )
    paths = _expand_paths(_select_top_leaves(leaves, branches), ancestor_tables)

    texts = numbered.select("conv_id", "node", "role", "text")
    conv_hash = xxhash64("conv_id")
    hot_hashes = hot_keys(texts.select(conv_hash.alias("thread")), "thread")
    if not hot_hashes:
        return [_attach_texts(paths, texts)]
    is_hot = lit(True) if hot_hashes == ALL_KEYS else conv_hash.isin(hot_hashes)
    hot_paths = join_with_hot_key_split(
        paths.filter(is_hot), texts.filter(is_hot).drop("conv_id"), "node"
    )
    return [
        _attach_texts(paths.filter(~is_hot), texts.filter(~is_hot)),
        hot_paths.drop("node"),
    ]


def _attach_texts(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each ``node`` with its role and text, using a single shuffle by conversation.

    A join would partition by node. Instead, a window sorts each message directly before the turns
    that reference it.
    """
    combined = paths.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    node_window = Window.partitionBy("conv_id", "node").orderBy(
        asc_nulls_first("branch")
    )
    message_columns = {name: first(name).over(node_window) for name in ("role", "text")}
    return (
        combined.withColumns(message_columns)
        .filter(col("branch").isNotNull())
        .drop("node")
    )


def _numbered(messages: DataFrame) -> DataFrame:
    """Fill nulls in score, role and text, and assign each row a unique ``node`` id."""
    return messages.select(
        "conv_id",
        "message_id",
        col("parent_id")
        .cast(messages.schema["message_id"].dataType)
        .alias("parent_id"),
        nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("score"),
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
        xxhash64("role", "text").alias("content"),
        monotonically_increasing_id().alias("node"),
    )


def _deduplicate_nodes(messages: DataFrame) -> DataFrame:
    """Return the highest-scoring row for each message, without its text."""
    best_row = F.max(struct("score", "parent_id", "content", "node")).alias("best")
    deduplicated = messages.groupBy("conv_id", "message_id").agg(best_row)
    return deduplicated.select(
        "conv_id", "message_id", "best.score", "best.parent_id", "best.node"
    )


def _build_ancestor_tables(segments: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Find each node's ancestors at distances 1, 2, 4, ... and its root path's length and score.

    Each row aggregates the path segment from ``node`` up to, but not including, ``above``. If no
    row reaches a root in an iteration, only cycles remain and the loop stops.
    """
    has_ancestor = col("above").isNotNull()
    ancestor_tables = []
    root_paths = [segments.filter(~has_ancestor)]
    while all(segments.agg(count_if(has_ancestor), count_if(~has_ancestor)).first()):
        pending = segments.filter(has_ancestor)
        ancestor_tables.append(pending.select("node", "above"))
        all_segments = reduce(DataFrame.union, root_paths, pending)
        ancestor_segments = all_segments.select(
            col("node").alias("above"), struct("*").alias("upper")
        )
        extended = join_with_hot_key_split(pending, ancestor_segments, "above").select(
            "node",
            "upper.above",
            (col("score") + col("upper.score")).alias("score"),
            (col("length") + col("upper.length")).alias("length"),
        )
        segments = materialize(extended, "links")
        root_paths.append(segments.filter(~has_ancestor))
    return ancestor_tables, reduce(DataFrame.union, root_paths)


def _select_top_leaves(leaves: DataFrame, branches: int) -> DataFrame:
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("branch_score"), desc("length"), asc_nulls_last("message_id")
    )
    ranked = leaves.withColumn("branch_score", col("score") / col("length")).select(
        "node",
        "conv_id",
        row_number().over(rank_window).alias("branch"),
        "branch_score",
        col("length").alias("position"),
    )
    # Spark applies this limit per task before the shuffle, which prunes trees with many leaves.
    return ranked.filter(col("branch") <= branches)


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path, doubling the path segment with each ancestor table."""
    segments = [materialize(leaves, "paths")]
    for level, ancestor_table in enumerate(ancestor_tables):
        expandable = reduce(DataFrame.union, segments).filter(
            col("position") > 2**level
        )
        ancestors = join_with_hot_key_split(
            expandable, ancestor_table, "node"
        ).withColumns({"node": col("above"), "position": col("position") - 2**level})
        segments.append(materialize(ancestors.select(leaves.columns), "paths"))
    return reduce(DataFrame.union, segments)
