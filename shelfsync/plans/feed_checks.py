"""Checks on the current feeds for conflicts, missed entries and unsafe deletes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from shelfsync.functions.statuses import is_circulating, status_in
from shelfsync.functions.times import start_of_day
from shelfsync.operators.feeds import get_title_changes, with_feed_numbers
from shelfsync.operators.items import classify_items
from shelfsync.operators.numbers import bib_numbers, feed_number
from shelfsync.operators.skew import broadcast_if_small
from shelfsync.operators.titles import (
    TITLE_KEY,
    acquired_at,
    dropped_at,
    is_dropped,
    last_deleted_at,
    get_number_states,
    get_title_states,
)
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.schedule import DEFAULT_SINCE
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.scratch import materialize


def feed_conflicts(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the numbers in both a tenant's add and delete feeds, with the operation to keep.

    ``same_bib`` distinguishes one title in both feeds from two titles that share a number. The add
    takes precedence if the tenant has an active item on any bib with that number.
    """
    catalog = open_catalog(spark, source)
    is_add = col("operation") == ADD
    conflicts = (
        with_feed_numbers(get_title_changes(catalog, since, policy), catalog, policy)
        .groupBy(*TITLE_KEY, "number")
        .agg(bool_or(is_add).alias("added"), bool_or(~is_add).alias("deleted"))
        .groupBy("tenant_id", "number")
        .agg(
            (bool_or("added") & bool_or("deleted")).alias("in_both"),
            bool_or(col("added") & col("deleted")).alias("same_bib"),
        )
        .filter("in_both")
    )
    conflicts = materialize(conflicts, "conflicts")
    matching_bibs = bib_numbers(catalog).join(
        broadcast_if_small(conflicts), "number", "left_semi"
    )
    active_numbers = (
        classify_items(catalog, policy)
        .filter("is_active")
        .select(TITLE_KEY)
        .distinct()
        .join(matching_bibs, "bib_id")
        .select("tenant_id", "number", lit(ADD).alias("keep_operation"))
        .distinct()
    )
    return (
        conflicts.join(active_numbers, ["tenant_id", "number"], "left")
        .fillna({"keep_operation": DELETE})
        .select("tenant_id", feed_number(), "same_bib", "keep_operation")
    )


def deletes_still_held(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return deletes that would withdraw a number the tenant still holds under another bib."""
    return (
        get_number_states(open_catalog(spark, source), since, policy)
        .filter(col("is_withdrawn") & (col("held_bibs") > 0))
        .select(
            "tenant_id", feed_number(), "held_bibs", "first_held_bib_id", "active_items"
        )
    )


def last_holder_alerts(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return numbers deleted in this run that at most one tenant in the consortium still holds."""
    is_holder = col("held_bibs") > 0
    return (
        get_number_states(open_catalog(spark, source), since, policy)
        .groupBy("number")
        .agg(
            count_if("is_withdrawn").alias("deleting_tenants"),
            count_if(is_holder).alias("holders"),
            F.min(when(is_holder, col("tenant_id"))).alias("last_tenant_id"),
        )
        .filter((col("deleting_tenants") > 0) & (col("holders") <= 1))
        .select(feed_number(), "deleting_tenants", "holders", "last_tenant_id")
    )


def mass_delete_guard(
    spark: SparkSession,
    source: Source,
    *,
    min_titles: int = 10,
    max_share: float = 0.1,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each tenant's share of dropped titles and flag mass deletes for manual review."""
    dropped_count = col("dropped_titles")
    dropped_share = col("dropped_share")
    is_excessive = (dropped_count >= min_titles) & (dropped_share > max_share)
    return (
        get_title_states(open_catalog(spark, source), policy)
        .groupBy("tenant_id")
        .agg(
            count_if(col("active_items") > 0).alias("active_titles"),
            count_if(is_dropped(since)).alias("dropped_titles"),
        )
        .withColumn(
            "dropped_share",
            try_divide(dropped_count, dropped_count + col("active_titles")),
        )
        .withColumn("needs_review", is_excessive.eqNullSafe(True))
    )


def missed_deletes(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return titles that have no active tenant-owned item but do not match the delete rule.

    The reason is ``only_ill`` if all active items are interlibrary loans (ILL), ``all_deleted`` if
    every item was deleted before ``since``, and ``mixed`` for any other title with no active items.
    """
    is_active = col("is_active")
    is_ill = col("is_ill")
    titles = (
        classify_items(open_catalog(spark, source), policy)
        .groupBy(TITLE_KEY)
        .agg(
            count("*").alias("item_count"),
            count_if(is_active).alias("active"),
            count_if(is_active & is_ill).alias("active_borrowed"),
            count_if(~is_ill).alias("owned"),
            bool_and("is_deleted").alias("all_deleted"),
            last_deleted_at().alias("last_deleted_at"),
            dropped_at().alias("dropped_at"),
        )
    )
    active_count = col("active")
    only_ill = (
        (active_count > 0)
        & (col("active_borrowed") == active_count)
        & (col("owned") > 0)
    )
    reason = (
        when(only_ill, "only_ill")
        .when(col("all_deleted"), "all_deleted")
        .when(active_count == 0, "mixed")
    )
    return titles.filter(reason.isNotNull() & ~is_dropped(since)).select(
        *TITLE_KEY, reason.alias("reason"), "item_count", "last_deleted_at"
    )


def missed_adds(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return titles that are circulating again but do not match the add rule.

    ``returned`` is true if an item left a terminal, non-recoverable status, which triggers a delete
    but no new add. ``replaced`` is true if a new item arrived and no older item is active.
    """
    catalog = open_catalog(spark, source)
    unrecoverable = sorted(set(policy.terminal) - set(policy.recoverable))
    transition_flags = (
        catalog.history_since(since, "item_id", "old_item_status")
        .filter(status_in("old_item_status", [*policy.recoverable, *unrecoverable]))
        .groupBy("item_id")
        .agg(
            bool_or(status_in("old_item_status", policy.recoverable)).alias(
                "recovered"
            ),
            bool_or(status_in("old_item_status", unrecoverable)).alias("returned"),
        )
    )
    circulating = is_circulating(policy)
    is_recent = (col("first_available_at") >= start_of_day(since)).eqNullSafe(True)
    is_new = (acquired_at(policy) >= start_of_day(since)).eqNullSafe(True)
    older_active_count = count_if(col("is_active") & ~is_recent)
    return (
        classify_items(catalog, policy)
        .join(transition_flags, "item_id", "left")
        .groupBy(TITLE_KEY)
        .agg(
            (is_new | (count_if(circulating & col("recovered")) > 0)).alias("is_added"),
            (count_if(circulating & col("returned")) > 0).alias("returned"),
            ((count_if(circulating & is_recent) > 0) & (older_active_count == 0)).alias(
                "replaced"
            ),
        )
        .filter(~col("is_added") & (col("returned") | col("replaced")))
        .drop("is_added")
    )
