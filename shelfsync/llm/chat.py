"""Format reply tree paths as training conversations with a loss mask.

The chat template is ``<s>[SYS]...[/SYS][INST]...[/INST][REPLY]...</s>``. Message text is escaped by
doubling backslashes and inserting a backslash after the first character of any special token. This
prevents the text from opening or closing a turn, and removing the added backslashes restores it.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from shelfsync.llm.reply_trees import select_best_path_splits
from shelfsync.llm.rows import map_partition_rows
from shelfsync.llm.tasks.transcripts import (
    BOS_TOKEN,
    SPECIAL_TOKENS,
    NAMED_END,
    NAMED_ROLE,
    TURN_DELIMITERS,
    fingerprint,
)

_PART_KEY = ["conv_id", "branch", "part"]
_FINGERPRINT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def format_conversations(
    messages: DataFrame, branches: int = 1, turns_per_part: int = 1_000
) -> DataFrame:
    """Format each path selected by ``reply_trees.select_best_paths`` as one conversation.

    See that function for the handling of nulls, ties and duplicate rows. Texts are never truncated.
    An empty reply has an empty span, and a role missing from the template is written out by name.

    Args:
        messages: The reply trees. ``reply_trees.turns_to_messages`` builds them from flat turns.
        branches: Maximum number of paths to select from each tree.
        turns_per_part: Maximum turns per output row. Longer conversations are split into rows whose
            texts concatenate without a separator, so no row or task holds an unbounded thread.

    Returns:
        ``conv_id``, ``branch``, zero-based ``part``, ``branch_score``, the formatted ``text``, and
        ``loss_spans``: the ``begin`` and exclusive ``end`` of each assistant text, in code points.
    """
    path_splits = select_best_path_splits(messages, branches)
    return reduce(
        DataFrame.unionByName,
        (_format_paths(paths, turns_per_part) for paths in path_splits),
    )


def _format_paths(paths: DataFrame, turns_per_part: int) -> DataFrame:
    role = col("role")
    body = escape_special_tokens("text")
    named_role_header = concat(
        lit(NAMED_ROLE[0]), escape_special_tokens(role), lit(NAMED_ROLE[1])
    )
    turn_prefix = concat(
        when(col("position") == 1, BOS_TOKEN).otherwise(""),
        coalesce(
            *(
                when(role == name, delimiters[0])
                for name, delimiters in TURN_DELIMITERS.items()
            ),
            named_role_header,
        ),
    )
    turn_suffix = coalesce(
        *(
            when(role == name, delimiters[1])
            for name, delimiters in TURN_DELIMITERS.items()
        ),
        lit(NAMED_END),
    )
    turns = paths.select(
        "conv_id",
        "branch",
        floor((col("position") - 1) / turns_per_part).alias("part"),
        "branch_score",
        "position",
        (role == "assistant").alias("is_learned"),
        concat(turn_prefix, body, turn_suffix).alias("text"),
        length(turn_prefix).alias("opening_chars"),
        length(turn_suffix).alias("closing_chars"),
    )
    turn_end = F.sum(length("text")).over(
        Window.partitionBy(_PART_KEY).orderBy("position")
    )
    span = struct(
        (turn_end - length("text") + col("opening_chars")).alias("begin"),
        (turn_end - col("closing_chars")).alias("end"),
    )
    sorted_turns = sort_array(collect_list(struct("position", "text")))
    return (
        turns.withColumn("span", when(col("is_learned"), span))
        .groupBy(*_PART_KEY, "branch_score")
        .agg(
            array_join(sorted_turns["text"], "").alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def escape_special_tokens(text: Column | str) -> Column:
    """Escape backslashes and the chat template's special tokens in a text."""
    token_start_patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in SPECIAL_TOKENS
    )
    return regexp_replace(text, "|".join([r"\\", *token_start_patterns]), r"$0\\")


def parse_and_digest(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash the content a trainer sees, to audit the formatting.

    Hashing is sequential, so one task streams all parts of a conversation in constant memory.
    Spark skips the shuffle if the rows are already partitioned by conversation.

    Returns:
        One row per ``conv_id`` and ``branch`` with ``n_turns``; ``turns_sha256`` over each role and
        text, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` of the unescaped text
        covered by the loss mask; and ``formatted_chars``.
    """
    parts = conversations.select(*_PART_KEY, "text", "loss_spans").repartition(
        "conv_id"
    )
    key_ddl = parts.select("conv_id", "branch").schema.toDDL()
    return map_partition_rows(
        parts.sortWithinPartitions(_PART_KEY),
        fingerprint,
        f"{key_ddl}, {_FINGERPRINT_SCHEMA}",
    )
