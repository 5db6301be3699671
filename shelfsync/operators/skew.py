"""Helpers for handling data skew: hot key detection, broadcast hints and salted joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shelfsync.session import get_shuffle_partitions
from shelfsync.storage.scratch import materialize

HOT_KEY_SETTING = "spark.shelfsync.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_LISTED_KEYS = 2_000
MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_BROADCAST_ROWS = 100_000
ALL_KEYS = "every key"
_SAMPLED_ROWS_PER_HOT_KEY = 200

type HotKeys = list | Literal["every key"]


def hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Use a sample to find the key values that have too many rows for a single task.

    If there are too many to list, return ``ALL_KEYS`` instead of truncating, and callers treat
    every key as hot. The result only affects how a key is processed, never whether it is processed.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hot_key_counts = (
        rows.select(key)
        .filter(col(key).isNotNull())
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(col("count") >= threshold * fraction)
        .orderBy(key)
        .take(MAX_LISTED_KEYS + 1)
    )
    return (
        ALL_KEYS
        if len(hot_key_counts) > MAX_LISTED_KEYS
        else [row[key] for row in hot_key_counts]
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is small; otherwise leave it to be shuffled.

    Joins on branch or library have low-cardinality, skewed keys. The hint avoids a shuffle even on
    clusters where automatic broadcast joins are disabled.
    """
    return (
        broadcast(lookup)
        if _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_with_hot_key_split(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join to a lookup table without sending all rows of a hot key to a single task.

    If the hot keys match few lookup rows, those are broadcast so that the hot rows avoid a shuffle.
    Otherwise the join is salted.

    Unless ``hot`` is provided, detecting hot keys requires an extra scan. This suits materialized
    input; use ``join_aggregated`` for input that is expensive to recompute.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key, how)
    if hot != ALL_KEYS:
        is_hot = col(key).isNotNull() & col(key).isin(hot)
        hot_lookup = materialize(lookup.filter(is_hot), "hot-lookup")
        if hot_lookup.count() <= MAX_BROADCAST_ROWS:
            hot_joined = rows.filter(is_hot).join(broadcast(hot_lookup), key, how)
            return rows.filter(~is_hot).join(lookup, key, how).union(hot_joined)
    rows_with_id = materialize(
        rows.withColumn("_row_no", monotonically_increasing_id()), "numbered"
    )
    return join_salted(rows_with_id, lookup, key, "_row_no", how).drop("_row_no")


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, salt_source: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, salting the join key to spread each key across partitions.

    The salt is a hash of ``salt_source``, a column that varies within a key. Lookup rows are
    replicated only for the salts that occur with their key: once for a rare key, and once per
    shuffle partition for a hot key. No sampling or broadcast is used, but ``rows`` is read twice.
    """
    num_salts = lit(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_source), num_salts))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_aggregated(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a table aggregated by the join key, relying on adaptive execution to handle skew."""
    return rows.join(
        hide_partitioning(summary, [on] if isinstance(on, str) else on), on, how
    )


def hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by ``keys`` hidden from the optimizer.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle
    and nothing depends on its output partitioning. An adjacent aggregation on the same keys
    prevents this, unless the keys pass through an expression in between.
    """
    return rows.withColumns({key: greatest(key, key) for key in keys})


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and very large without them."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
