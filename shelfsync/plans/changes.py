"""Incremental jobs that use daily change data capture (CDC) instead of a full item snapshot."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit

from shelfsync.operators.changes import StoredItems, TitleStateStore, get_latest_changes
from shelfsync.operators.feeds import FEED_KEY, build_feed_entries
from shelfsync.operators.items import classify_items
from shelfsync.operators.numbers import feed_number, get_matching_bib_numbers
from shelfsync.operators.titles import TITLE_KEY
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import DEFAULT_RUN_DATE, get_reference_date
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import resolve_output_folder, materialize


def item_changes_merge(
    spark: SparkSession, source: Source, *, state_dir: Location | None = None
) -> DataFrame:
    """Merge the CDC records into the stored items and return the merged table.

    The first run does a full load; later runs write only the changed rows.
    """
    catalog = open_catalog(spark, source)
    item_store = StoredItems(resolve_output_folder(spark, state_dir, "items"))
    item_store.seed(catalog["item_records"])
    item_store.commit(item_store.pending(catalog["item_changes"]))
    return item_store.read()


def next_day_feeds(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE + timedelta(days=1),
    policy: Policy = DEFAULT_POLICY,
    state_dir: Location | None = None,
) -> DataFrame:
    """Apply the CDC records to the stored title states and build both feeds for the next run."""
    catalog = open_catalog(spark, source)
    store = TitleStateStore(
        resolve_output_folder(spark, state_dir, "titles"), catalog, policy
    )
    store.seed()
    store.apply(catalog["item_changes"])
    feeds = build_feed_entries(
        store.catalog(), get_reference_date(run_date), policy, store.states()
    )
    return feeds.select(*FEED_KEY, feed_number())


def vanished_title_deletes(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return deletes that regular runs miss because a tenant's active title has no item rows left.

    ``still_held`` is true if the tenant has an active item on another bib with the same number.
    """
    catalog = open_catalog(spark, source)
    latest_changes = get_latest_changes(catalog["item_changes"])
    is_unchanged = col("last_change_id").isNull()
    old_rows = (
        catalog["item_records"]
        .join(latest_changes.select("item_id", "last_change_id"), "item_id", "left")
        .withColumns({"is_before": lit(True), "is_after": is_unchanged})
    )
    new_rows = latest_changes.filter("not is_purged").withColumn("is_after", lit(True))
    all_rows = old_rows.unionByName(new_rows, allowMissingColumns=True)

    is_active = col("is_active")
    is_after = col("is_after")
    was_active = count_if(is_active & col("is_before")) > 0
    titles = (
        classify_items(catalog, policy, all_rows)
        .groupBy(TITLE_KEY)
        .agg(
            (was_active & ~bool_or(is_after)).alias("has_vanished"),
            bool_or(is_active & is_after).alias("is_held"),
        )
        .filter(col("has_vanished") | col("is_held"))
    )
    titles = materialize(titles, "titles")
    return (
        titles.join(
            get_matching_bib_numbers(titles.filter("has_vanished"), catalog), "bib_id"
        )
        .groupBy("tenant_id", "number")
        .agg(
            count_if("has_vanished").alias("vanished_bibs"),
            bool_or("is_held").alias("still_held"),
        )
        .filter(col("vanished_bibs") > 0)
        .select("tenant_id", feed_number(), "vanished_bibs", "still_held")
    )
