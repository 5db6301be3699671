"""Map items to their tenants and classify them by status."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, rtrim

from shelfsync.functions.statuses import is_terminal, is_circulating, status_in
from shelfsync.functions.times import start_of_day
from shelfsync.operators.skew import broadcast_if_small
from shelfsync.policy import Policy
from shelfsync.sources.catalog import Catalog


def get_tenant_branches(catalog: Catalog) -> DataFrame:
    """Map each organization with a parent (``branch_id``) to its direct parent (``tenant_id``)."""
    return (
        catalog.select("organizations", "org_id", "parent_org_id")
        .select(
            col("org_id").alias("branch_id"), col("parent_org_id").alias("tenant_id")
        )
        .filter(col("tenant_id").isNotNull())
    )


def with_tenant(df: DataFrame, catalog: Catalog, how: str = "inner") -> DataFrame:
    """Add ``tenant_id`` by joining on ``branch_id``."""
    return df.join(broadcast_if_small(get_tenant_branches(catalog)), "branch_id", how)


def get_tenant_items(catalog: Catalog, items: DataFrame | None = None) -> DataFrame:
    """Return only the items that have a bib and a tenant. Defaults to the catalog's items."""
    items = catalog["item_records"] if items is None else items
    return with_tenant(items.filter(col("bib_id").isNotNull()), catalog)


def deleted_status_code(catalog: Catalog, policy: Policy) -> Column:
    """Look up the deleted record status code: null if none matches, an error if several do."""
    name = rtrim("record_status_name")
    deleted_name = lit(policy.deleted_status_name)
    is_match = (
        name == deleted_name
        if policy.case_sensitive
        else lower(name) == lower(deleted_name)
    )
    return catalog["record_statuses"].filter(is_match).select("record_status").scalar()


def classify_items(
    catalog: Catalog, policy: Policy, items: DataFrame | None = None
) -> DataFrame:
    """Return tenant items with the flags ``is_terminal``, ``is_deleted`` and ``is_active``.

    An item with a null record status is neither deleted nor active. The same applies to all items
    if the deleted status code is unknown. An item with a null item status can still be active.
    The flags are never null.
    """
    is_deleted = col("is_deleted")
    return (
        get_tenant_items(catalog, items)
        .withColumn(
            "is_deleted", col("record_status") == deleted_status_code(catalog, policy)
        )
        .withColumns(
            {
                "is_terminal": is_terminal(policy),
                "is_active": is_deleted.eqNullSafe(False) & ~is_terminal(policy),
                "is_deleted": is_deleted.eqNullSafe(True),
            }
        )
    )


def is_transition_from(statuses: Iterable[int], since: date) -> Column:
    """Check whether a history row is a transition from one of ``statuses`` on or after a date."""
    return status_in("old_item_status", statuses) & (
        col("changed_at") >= start_of_day(since)
    )


def get_recovered_items(catalog: Catalog, since: date, policy: Policy) -> DataFrame:
    """Return circulating tenant items recovered since a date, with their latest ``returned_at``."""
    recoveries = (
        catalog.history_since(since, "item_id", "old_item_status", "changed_at")
        .filter(status_in("old_item_status", policy.recoverable))
        .groupBy("item_id")
        .agg(F.max("changed_at").alias("returned_at"))
    )
    return (
        get_tenant_items(catalog)
        .filter(is_circulating(policy))
        .join(recoveries, "item_id")
    )
