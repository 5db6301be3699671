"""Chronological status change sequences and loss episodes per item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfsync.functions.statuses import status_in
from shelfsync.operators.sequences import OrderedSequences
from shelfsync.policy import Policy

EVENT_ORDER = ["changed_at", "history_id"]
EPISODE_CONTEXT_COLUMNS = ["earlier_events", "status_before", "last_seen_at"]


def build_status_sequences(
    history: DataFrame, value_cols: Sequence[str]
) -> OrderedSequences:
    """Deduplicate and order events per item, dropping any with a null item, time or new status."""
    columns = dict.fromkeys(["item_id", *EVENT_ORDER, "new_item_status", *value_cols])
    valid_events = history.filter(
        col("item_id").isNotNull()
        & col("changed_at").isNotNull()
        & col("new_item_status").isNotNull()
    )
    return OrderedSequences.of(
        valid_events.select(*columns),
        "item_id",
        EVENT_ORDER,
        value_cols,
        has_copies=True,
    )


def build_loss_episodes(history: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per loss episode: a consecutive run of recoverable statuses for an item.

    Each row describes the episode's first event, the event that ended it, and the prior history:
    the count of ``earlier_events``, and ``status_before`` and ``last_seen_at`` from the latest one.
    """
    is_lost = status_in("new_item_status", policy.recoverable)
    was_lost = status_in("previous.new_item_status", policy.recoverable)
    transitions = build_status_sequences(
        history, ["changed_at", "new_item_status"]
    ).keep(
        is_lost != was_lost,
        earlier_events=col("position") - 1,
        status_before=col("previous.new_item_status"),
        last_seen_at=col("previous.changed_at"),
    )
    return (
        transitions.rows()
        .filter(is_lost)
        .select(
            "history_id",
            "item_id",
            col("changed_at").alias("lost_at"),
            col("new_item_status").alias("lost_status"),
            col("following.changed_at").alias("ended_at"),
            col("following.new_item_status").alias("end_status"),
            status_in("following.new_item_status", policy.circulating).alias(
                "recovered"
            ),
            *EPISODE_CONTEXT_COLUMNS,
        )
    )
