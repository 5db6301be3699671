"""Data quality checks for catalog rows that are silently excluded from the feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, when

from shelfsync.operators.feeds import FEED_KEY
from shelfsync.operators.hierarchy import ancestry
from shelfsync.operators.items import with_tenant
from shelfsync.operators.sync_jobs import build_sync_jobs
from shelfsync.receiver import OPERATIONS
from shelfsync.schedule import DEFAULT_RUN_DATE
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.sources.schemas import SCHEMAS
from shelfsync.sources.settings import Settings, load_settings

# (table, foreign key column, referenced table). The referenced key is that table's first column.
FOREIGN_KEYS = (
    ("item_records", "bib_id", "bibs"),
    ("item_records", "branch_id", "organizations"),
    ("item_records", "item_status", "item_statuses"),
    ("item_records", "record_status", "record_statuses"),
    ("item_history", "item_id", "item_records"),
    ("item_history", "old_item_status", "item_statuses"),
    ("control_numbers", "bib_id", "bibs"),
    ("organizations", "parent_org_id", "organizations"),
)


def catalog_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with null or dangling references for each foreign key in the catalog."""
    catalog = open_catalog(spark, source)
    return reduce(
        DataFrame.union, (_check_foreign_key(catalog, *fk) for fk in FOREIGN_KEYS)
    )


def _check_foreign_key(
    catalog: Catalog, table: str, column: str, ref_table: str
) -> DataFrame:
    """Check one foreign key, reading only its column and aggregating by value before the join."""
    value, row_count = col("value"), col("count")
    ref_keys = catalog[ref_table].select(col(SCHEMAS[ref_table].names[0]).alias("key"))
    is_dangling = value.isNotNull() & col("key").isNull()
    return (
        catalog[table]
        .groupBy(col(column).alias("value"))
        .count()
        .join(ref_keys, value == col("key"), "left")
        .agg(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(when(is_dangling, row_count)).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_values"),
            F.min(when(is_dangling, value)).alias("smallest_dangling"),
        )
        .fillna(0, ["total_rows", "null_rows", "dangling_rows"])
    )


def item_status_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Count items by tenant, item status and record status, including null and unknown values."""
    catalog = open_catalog(spark, source)
    group_cols = ["tenant_id", "item_status", "record_status"]
    share = col("item_count") / F.sum("item_count").over(
        Window.partitionBy("tenant_id")
    )
    return (
        with_tenant(catalog["item_records"], catalog, "left")
        .groupBy(group_cols)
        .agg(count("*").alias("item_count"))
        .join(catalog["item_statuses"], "item_status", "left")
        .join(catalog["record_statuses"], "record_status", "left")
        .select(*group_cols, "item_status_name", "record_status_name", "item_count")
        .withColumn("tenant_share", share)
    )


def uncovered_branches(
    spark: SparkSession, source: Source, *, settings: Settings = None
) -> DataFrame:
    """Return branches whose items no planned job covers, per operation and with the reason."""
    catalog = open_catalog(spark, source)
    configured_feeds = (
        build_sync_jobs(load_settings(catalog, settings), DEFAULT_RUN_DATE)
        .groupBy(FEED_KEY)
        .agg(bool_or(col("state") == "planned").alias("is_planned"))
    )
    branches = catalog["organizations"].withColumnRenamed("parent_org_id", "tenant_id")
    reason = (
        when(col("org_id").isNull(), "unknown_branch")
        .when(col("tenant_id").isNull(), "no_parent")
        .when(~col("is_planned"), "job_not_planned")
        .when(col("is_planned").isNull(), "not_configured")
    )
    return (
        _count_items_per_branch(catalog)
        .join(branches, col("branch_id") == col("org_id"), "left")
        .withColumn("operation", explode(lit(list(OPERATIONS))))
        .join(configured_feeds, FEED_KEY, "left")
        .filter(reason.isNotNull())
        .select("branch_id", "operation", reason.alias("reason"), "item_count")
    )


def organization_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each organization's root, depth, and item counts for its subtree and direct children.

    The feeds cover only ``direct_items``. Root and depth are null where the hierarchy has a cycle.
    """
    catalog = open_catalog(spark, source)
    organizations = catalog["organizations"]
    item_counts = _count_items_per_branch(catalog)
    ancestors = ancestry(organizations)
    parents = organizations.select(col("org_id").alias("parent_org_id"))
    roots = organizations.join(parents, "parent_org_id", "left_anti").select("org_id")
    org_roots = ancestors.join(
        roots.toDF("ancestor_id"), "ancestor_id", "left_semi"
    ).select(
        "org_id", col("ancestor_id").alias("root_org_id"), col("steps").alias("depth")
    )
    is_child = col("parent_org_id") == col("ancestor_id")
    subtrees = (
        ancestors.join(item_counts, col("org_id") == col("branch_id"), "left")
        .join(organizations, "org_id")
        .fillna(0, ["item_count"])
        .groupBy(col("ancestor_id").alias("org_id"))
        .agg(
            count("*").alias("subtree_orgs"),
            F.sum("item_count").alias("subtree_items"),
            F.sum(when(is_child, col("item_count")).otherwise(0)).alias("direct_items"),
        )
    )
    return org_roots.join(subtrees, "org_id", "right")


def _count_items_per_branch(catalog: Catalog) -> DataFrame:
    return (
        catalog["item_records"].groupBy("branch_id").agg(count("*").alias("item_count"))
    )
