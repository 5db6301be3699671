"""Title-level aggregations of each library's items.

Items are always aggregated to one row per library and bib before any join on bib. Partial
aggregation handles the skew from a catch-all bib, however many items it has.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, when

from shelfsync.functions.statuses import is_eligible, is_held
from shelfsync.functions.times import start_of_day, timestamp_ntz_literal
from shelfsync.operators.items import classify_items, get_tenant_items
from shelfsync.operators.numbers import (
    get_add_feed_numbers,
    get_matching_bib_numbers,
    filter_existing_bibs,
)
from shelfsync.policy import Policy
from shelfsync.sources.catalog import Catalog
from shelfsync.storage.scratch import materialize

TITLE_KEY = ["tenant_id", "bib_id"]


def first_copies(catalog: Catalog) -> DataFrame:
    """Return each title's ``first_copy_at`` across all of its copies, or null if none has a date."""
    first_copy_at = F.min("first_available_at")
    return (
        get_tenant_items(catalog)
        .groupBy(TITLE_KEY)
        .agg(first_copy_at.alias("first_copy_at"))
    )


def count_new_titles_per_day(catalog: Catalog) -> DataFrame:
    """Count ``titles`` per tenant and the ``day`` on which their first copy became available."""
    return (
        first_copies(catalog)
        .filter(col("first_copy_at").isNotNull())
        .groupBy("tenant_id", col("first_copy_at").cast("date").alias("day"))
        .agg(count("*").alias("titles"))
    )


def acquired_at(policy: Policy) -> Column:
    """Aggregate items to a title's earliest availability time, or null if no eligible copy has it."""
    first_copy_at = F.min("first_available_at")
    first_eligible_at = F.min(when(is_eligible(policy), col("first_available_at")))
    return when(first_eligible_at == first_copy_at, first_copy_at)


def last_deleted_at() -> Column:
    """Aggregate classified items to a title's latest deletion timestamp."""
    return F.max(when(col("is_deleted"), col("record_status_at")))


def dropped_at() -> Column:
    """Aggregate classified items to the latest ``since`` for which a title is in the delete feed.

    A title whose copies are all terminal is deleted on every run, so it gets ``datetime.max``.
    A title with no active copy is deleted while its last deletion is within the lookback window.
    """
    return when(bool_and("is_terminal"), timestamp_ntz_literal(datetime.max)).when(
        count_if("is_active") == 0, last_deleted_at()
    )


def is_dropped(since: date) -> Column:
    """Check whether ``dropped_at`` puts the title in the delete feed. Never returns null."""
    return col("dropped_at").isNotNull() & (col("dropped_at") >= start_of_day(since))


def summarize_titles(items: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate classified items to the date-independent title state that the feeds need."""
    return items.groupBy(TITLE_KEY).agg(
        acquired_at(policy).alias("acquired_at"),
        dropped_at().alias("dropped_at"),
        count_if("is_active").alias("active_items"),
    )


def get_title_states(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return ``acquired_at``, ``dropped_at`` and ``active_items`` per tenant and bib with items."""
    return summarize_titles(classify_items(catalog, policy), policy)


def get_number_states(catalog: Catalog, since: date, policy: Policy) -> DataFrame:
    """Return ``is_withdrawn`` and a summary of the active bibs for each tenant and number.

    Feed rules are evaluated per bib but the feeds contain numbers, so a number can be both
    withdrawn and active. Only numbers withdrawn by at least one tenant are included, so most held
    titles are never joined to their numbers.
    """
    is_active = col("active_items") > 0
    active_or_dropped = get_title_states(catalog, policy).filter(
        is_active | is_dropped(since)
    )
    titles = materialize(active_or_dropped.select(*TITLE_KEY, "active_items"), "titles")
    return (
        titles.join(
            get_matching_bib_numbers(titles.filter(~is_active), catalog), "bib_id"
        )
        .groupBy("tenant_id", "number")
        .agg(
            bool_or(~is_active).alias("is_withdrawn"),
            count_if(is_active).alias("held_bibs"),
            F.min(when(is_active, col("bib_id"))).alias("first_held_bib_id"),
            F.sum("active_items").alias("active_items"),
        )
    )


def count_held_copies(
    catalog: Catalog, policy: Policy, holder_columns: Sequence[str] = ("tenant_id",)
) -> DataFrame:
    """Return the ``copy_count`` of owned, final, in-use copies per holder and bib, even missing bibs."""
    held_copies = get_tenant_items(catalog).filter(is_held(policy))
    return held_copies.groupBy(*holder_columns, "bib_id").agg(
        count("*").alias("copy_count")
    )


def get_held_titles(
    catalog: Catalog, policy: Policy, holder_columns: Sequence[str] = ("tenant_id",)
) -> DataFrame:
    """Return the ``copy_count`` of held copies per holder and existing bib."""
    return filter_existing_bibs(
        count_held_copies(catalog, policy, holder_columns), catalog
    )


def get_held_numbers(
    catalog: Catalog, policy: Policy, holder_columns: Sequence[str] = ("tenant_id",)
) -> DataFrame:
    """Return the held titles that can be synced, each with the ``number`` used in the add feed."""
    return count_held_copies(catalog, policy, holder_columns).join(
        get_add_feed_numbers(catalog, policy), "bib_id"
    )
