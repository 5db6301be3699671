"""Predicates on the status columns of item rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfsync.policy import Policy


def status_in(column: str, statuses: Iterable[int]) -> Column:
    """Check whether a status is in ``statuses``. Never returns null, so it is safe to negate."""
    return col(column).isNotNull() & col(column).isin(list(statuses))


def is_terminal(policy: Policy) -> Column:
    """Check whether an item has a terminal (out of use) status. A null status is not terminal."""
    return status_in("item_status", policy.terminal)


def is_eligible(policy: Policy) -> Column:
    """Check whether an item can trigger an add: not an interlibrary loan, with a final record."""
    return ~col("is_ill") & (col("record_status") == policy.final_record_status)


def is_circulating(policy: Policy) -> Column:
    """Check whether an item is eligible and in normal circulation."""
    return is_eligible(policy) & status_in("item_status", policy.circulating)


def is_held(policy: Policy) -> Column:
    """Check whether an item is eligible and not in a terminal status."""
    return is_eligible(policy) & ~is_terminal(policy)
