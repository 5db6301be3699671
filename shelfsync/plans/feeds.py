"""The add and delete feeds, and their diagnostic reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, when

from shelfsync.functions.times import start_of_day
from shelfsync.operators.feeds import (
    get_added_titles,
    dropped_titles,
    to_feed_records,
    get_title_numbers,
    get_qualifying_items,
)
from shelfsync.operators.items import (
    classify_items,
    is_transition_from,
    get_tenant_items,
)
from shelfsync.operators.numbers import (
    get_add_feed_numbers,
    bib_numbers,
    feed_number,
    get_min_numbers,
)
from shelfsync.operators.skew import join_aggregated
from shelfsync.operators.titles import TITLE_KEY
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import DEFAULT_SINCE
from shelfsync.sources.catalog import Source, open_catalog


def add_feed(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    tenant_id: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the control numbers that each tenant adds to the union catalog.

    A title is added if the tenant's first item for it became available on or after ``since``, or if
    an item left a lost, missing or withdrawn status in that period and is now circulating. The item
    must be owned by the tenant and have a final record. The title's smallest valid number is sent.
    """
    catalog = open_catalog(spark, source).for_tenant(tenant_id)
    titles = get_added_titles(catalog, since, policy)
    return to_feed_records(
        get_title_numbers(titles, get_add_feed_numbers(catalog, policy))
    )


def add_feed_case_sensitive(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    tenant_id: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the add feed using case-sensitive matching of control number prefixes."""
    case_sensitive_policy = replace(policy, case_sensitive=True)
    return add_feed(
        spark, source, since=since, tenant_id=tenant_id, policy=case_sensitive_policy
    )


def delete_feed(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    tenant_id: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the control numbers that each tenant withdraws from the union catalog.

    A title is withdrawn if the tenant has no active items for it, and either all its items have a
    terminal status or one was deleted on or after ``since``. All its valid numbers are sent.
    """
    catalog = open_catalog(spark, source).for_tenant(tenant_id)
    return to_feed_records(
        get_title_numbers(dropped_titles(catalog, since, policy), bib_numbers(catalog))
    )


def add_reasons(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each item that qualifies for an add, the rule it matched, and its outcome."""
    catalog = open_catalog(spark, source)
    bibs = catalog.select("bibs", "bib_id").withColumn("bib_exists", lit(True))
    bibs_with_numbers = bibs.join(get_min_numbers(catalog, policy), "bib_id", "left")
    outcome = (
        when(col("bib_exists").isNull(), "no_bib")
        .when(col("number").isNull(), "no_number")
        .otherwise("sent")
    )
    items = get_qualifying_items(catalog, since, policy)
    return join_aggregated(items, bibs_with_numbers, "bib_id", "left").select(
        "item_id",
        *TITLE_KEY,
        "is_new",
        "is_recovered",
        outcome.alias("outcome"),
        feed_number(),
    )


def first_copy_dates(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return the earliest arrival time per tenant and title, and how many items arrived then."""
    arrivals = (
        get_tenant_items(open_catalog(spark, source))
        .groupBy(*TITLE_KEY, col("first_available_at").alias("arrived_at"))
        .agg(count("first_available_at").alias("copies"))
    )
    first_arrival = F.min("arrived_at")
    return arrivals.groupBy(TITLE_KEY).agg(
        first_arrival.alias("first_copy_at"),
        coalesce(min_by("copies", "arrived_at"), lit(0)).alias("first_copies"),
        coalesce(first_arrival >= start_of_day(since), lit(False)).alias("is_new"),
    )


def item_history_summary(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count history rows per item and flag items that recently left a recoverable status."""
    recently_lost = count_if(is_transition_from(policy.recoverable, since)) > 0
    return (
        open_catalog(spark, source)["item_history"]
        .filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(count("*").alias("history_count"), recently_lost.alias("recently_lost"))
    )


def title_state_counts(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the delete rule's item counts and resulting reason for each tenant and title."""
    deleted_in_period = col("is_deleted") & (
        col("record_status_at") >= start_of_day(since)
    )
    reason = when(col("terminal_items") == col("total_items"), "all_terminal").when(
        (col("deleted_in_period") > 0) & (col("active_items") == 0), "deleted_in_period"
    )
    return (
        classify_items(open_catalog(spark, source), policy)
        .groupBy(TITLE_KEY)
        .agg(
            count_if("is_active").alias("active_items"),
            count_if(deleted_in_period).alias("deleted_in_period"),
            count_if("is_terminal").alias("terminal_items"),
            count("*").alias("total_items"),
        )
        .withColumn("delete_reason", reason)
    )
