"""Data quality reports for control numbers, which the sync uses to identify titles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    size,
    sort_array,
)

from shelfsync.functions.control_numbers import (
    format_canonical_number,
    number_verdict,
    repaired_number,
    valid_number,
)
from shelfsync.operators.components import cluster_bibs
from shelfsync.operators.items import with_tenant
from shelfsync.operators.numbers import (
    bib_numbers,
    feed_number,
    get_identifying_numbers,
    get_valid_numbers,
)
from shelfsync.operators.skew import hot_keys, join_with_hot_key_split, join_aggregated
from shelfsync.operators.titles import get_held_numbers, is_dropped, get_title_states
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import DEFAULT_SINCE
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.scratch import materialize


def control_number_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bib's distinct control numbers with their canonical form or rejection reason."""
    control_number = col("control_number")
    return (
        open_catalog(spark, source)["control_numbers"]
        .groupBy("bib_id", "control_number")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "verdict": number_verdict(control_number),
                "number": valid_number(control_number),
            }
        )
        .select("*", feed_number())
    )


def bib_sync_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return, per bib, the number sent in adds and the additional numbers sent only in deletes."""
    number_count = size("numbers")
    return (
        get_valid_numbers(open_catalog(spark, source))
        .groupBy("bib_id")
        .agg(sort_array(collect_set("number")).alias("numbers"))
        .select(
            "bib_id",
            get("numbers", 0).alias("add_number"),
            F.slice("numbers", 2, number_count - 1).alias("other_numbers"),
            number_count.cast("bigint").alias("number_count"),
        )
    )


def control_number_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest corrections for legacy or malformed control numbers that the feeds drop.

    ``unlocks_bib`` is true if the bib has no valid number and so cannot sync without a correction.
    """
    catalog = open_catalog(spark, source)
    control_number = col("control_number")
    repairable = (
        catalog["control_numbers"]
        .filter(col("bib_id").isNotNull())
        .filter(
            valid_number(control_number).isNull()
            & repaired_number(control_number).isNotNull()
        )
        .distinct()
    )
    syncable = (
        get_valid_numbers(catalog)
        .select("bib_id", lit(True).alias("syncable"))
        .distinct()
    )
    return join_aggregated(repairable, syncable, "bib_id", "left").select(
        "bib_id",
        "control_number",
        format_canonical_number(repaired_number(control_number)).alias("repaired"),
        col("syncable").isNull().alias("unlocks_bib"),
    )


def shared_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find numbers shared by multiple bibs; the sync assumes each number identifies one title.

    ``split_tenants`` counts the tenants with items on more than one of those bibs.
    """
    catalog = open_catalog(spark, source)
    numbers = bib_numbers(catalog)
    duplicate_numbers = (
        numbers.groupBy("number")
        .agg(count("*").alias("bib_count"), F.min("bib_id").alias("first_bib_id"))
        .filter(col("bib_count") > 1)
    )
    items_by_title = with_tenant(catalog["item_records"], catalog, "left").groupBy(
        "bib_id", "tenant_id"
    )
    is_split = col("tenant_id").isNotNull() & (col("bibs") > 1)
    hot_numbers = hot_keys(get_valid_numbers(catalog), "number")
    usage_counts = (
        join_with_hot_key_split(
            numbers, duplicate_numbers.select("number"), "number", hot=hot_numbers
        )
        .join(items_by_title.count(), "bib_id")
        .groupBy("number", "tenant_id")
        .agg(count("*").alias("bibs"), F.sum("count").alias("items"))
        .groupBy("number")
        .agg(
            F.sum("items").alias("item_count"),
            count_if(is_split).alias("split_tenants"),
        )
    )
    return (
        duplicate_numbers.join(usage_counts, "number", "left")
        .fillna(0, ["item_count", "split_tenants"])
        .select(
            feed_number(), "bib_count", "first_bib_id", "item_count", "split_tenants"
        )
    )


def duplicate_bib_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster bibs into connected components by shared number to find merge candidates."""
    numbers = get_identifying_numbers(open_catalog(spark, source))
    return cluster_bibs(materialize(numbers, "numbers"))


def cluster_safe_deletes(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a conservative delete feed that skips clusters where the tenant has active items."""
    catalog = open_catalog(spark, source)
    numbers = materialize(get_identifying_numbers(catalog), "numbers")
    join_key = ["tenant_id", "cluster_id"]
    blocks_delete = (col("active_items") > 0) & (col("cluster_size") > 1)
    titles = materialize(
        get_title_states(catalog, policy)
        .join(cluster_bibs(numbers), "bib_id")
        .filter(blocks_delete | is_dropped(since))
        .select(*join_key, "bib_id", blocks_delete.alias("is_active")),
        "clustered-titles",
    )
    deletes = numbers.join(titles.filter("not is_active"), "bib_id").select(
        *join_key, "number"
    )
    active_clusters = titles.filter("is_active").select(join_key).distinct()
    return join_aggregated(
        deletes.distinct(), active_clusters, join_key, "left_anti"
    ).select("tenant_id", feed_number(), "cluster_id")


def duplicate_holdings(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find bib clusters that a tenant holds under multiple numbers.

    These appear as duplicate holdings in the union catalog, so they should be merged first.
    """
    catalog = open_catalog(spark, source)
    held_numbers = get_held_numbers(catalog, policy).filter(col("number") > 0)
    return (
        held_numbers.join(duplicate_bib_clusters(spark, catalog), "bib_id")
        .groupBy("tenant_id", "cluster_id")
        .agg(
            count_distinct("number").alias("number_count"),
            count("*").alias("bib_count"),
            F.sum("copy_count").alias("copy_count"),
        )
        .filter(col("number_count") > 1)
    )
