"""What-if analysis of the feeds under different lookback windows or status policies."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    datediff,
    explode,
    lit,
    when,
)

from shelfsync.functions.times import date_literal
from shelfsync.operators.feeds import (
    FEED_KEY,
    FEED_ENTRY_KEY,
    get_title_changes,
    with_feed_numbers,
)
from shelfsync.operators.items import get_tenant_branches
from shelfsync.operators.numbers import feed_number
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.schedule import DEFAULT_RUN_DATE, DEFAULT_SINCE
from shelfsync.sources.catalog import Source, open_catalog

# Copies that are only unavailable or not for loan still count as holdings, and every status that
# triggers a delete also triggers an add when the copy returns to circulation.
SYMMETRIC_POLICY = Policy(
    terminal=(7, 8, 9, 10, 11, 21), recoverable=(7, 8, 9, 10, 11, 21)
)


def lookback_sweep(
    spark: SparkSession,
    source: Source,
    *,
    lookbacks: Sequence[int] = (1, 2, 7, 30, 90, 365),
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count each library's feed entries per lookback window, to help choose a backfill date.

    The feeds are computed once, for the longest window. Each control number is then counted in
    every window that includes its latest change.
    """
    catalog = open_catalog(spark, source)
    changes = get_title_changes(
        catalog, run_date - timedelta(days=max(lookbacks)), policy
    )
    counts_by_age = (
        with_feed_numbers(changes, catalog, policy)
        .groupBy(FEED_ENTRY_KEY)
        .agg(F.max("effective_at").cast("date").alias("changed_on"))
        .groupBy(*FEED_KEY, datediff(date_literal(run_date), "changed_on").alias("age"))
        .count()
    )
    lookback_days = array(*map(lit, sorted(set(lookbacks))))
    in_window = col("age") <= col("lookback_days")
    count_exprs = [
        F.sum(
            when(in_window & (col("operation") == operation), col("count")).otherwise(0)
        )
        for operation in (ADD, DELETE)
    ]
    return (
        get_tenant_branches(catalog)
        .select("tenant_id")
        .distinct()
        .join(counts_by_age, "tenant_id", "left")
        .withColumn("lookback_days", explode(lookback_days))
        .groupBy("tenant_id", "lookback_days")
        .agg(*count_exprs)
        .toDF("tenant_id", "lookback_days", "add_count", "delete_count")
    )


def status_policy_impact(
    spark: SparkSession,
    source: Source,
    *,
    proposed: Policy = SYMMETRIC_POLICY,
    policy: Policy = DEFAULT_POLICY,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Return the feed entries ``gained`` or ``lost`` by each library under a proposed policy."""
    catalog = open_catalog(spark, source)

    def build_entries(status_policy: Policy, is_proposed: bool) -> DataFrame:
        entries = with_feed_numbers(
            get_title_changes(catalog, since, status_policy), catalog, status_policy
        )
        return entries.select(*FEED_ENTRY_KEY, lit(is_proposed).alias("is_proposed"))

    effect = when(bool_and("is_proposed"), "gained").when(
        ~bool_or("is_proposed"), "lost"
    )
    return (
        build_entries(policy, False)
        .union(build_entries(proposed, True))
        .groupBy(FEED_ENTRY_KEY)
        .agg(effect.alias("effect"))
        .filter(col("effect").isNotNull())
        .select(*FEED_KEY, feed_number(), "effect")
    )
