"""Add and delete feed rules, applied to all libraries in a single query plan.

The rules are not mutually exclusive: a new item that is already lost is both added and deleted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit

from shelfsync.functions.statuses import is_eligible
from shelfsync.functions.text import to_delimited_line
from shelfsync.functions.times import start_of_day
from shelfsync.operators.items import get_recovered_items, get_tenant_items
from shelfsync.operators.numbers import feed_number, get_numbers_by_operation
from shelfsync.operators.skew import join_aggregated
from shelfsync.operators.titles import (
    TITLE_KEY,
    acquired_at,
    first_copies,
    is_dropped,
    get_title_states,
)
from shelfsync.policy import Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.sources.catalog import Catalog

FEED_KEY = ["tenant_id", "operation"]
FEED_ENTRY_KEY = [*FEED_KEY, "number"]


def get_new_title_items(catalog: Catalog, since: date, policy: Policy) -> DataFrame:
    """Return recent eligible items that are their library's first of a title, including ties."""
    earliest = first_copies(catalog).withColumnRenamed(
        "first_copy_at", "first_available_at"
    )
    is_recent = col("first_available_at") >= start_of_day(since)
    new_items = get_tenant_items(catalog).filter(is_eligible(policy) & is_recent)
    return join_aggregated(
        new_items, earliest.filter(is_recent), [*TITLE_KEY, "first_available_at"]
    )


def get_qualifying_items(catalog: Catalog, since: date, policy: Policy) -> DataFrame:
    """Return items that trigger an add, with ``is_new`` and ``is_recovered``; both may be true."""
    item_key = ["item_id", *TITLE_KEY]
    new = get_new_title_items(catalog, since, policy).select(
        *item_key, lit(True).alias("is_new")
    )
    recovered = get_recovered_items(catalog, since, policy).select(
        *item_key, lit(False).alias("is_new")
    )
    return (
        new.union(recovered)
        .groupBy(item_key)
        .agg(
            bool_or("is_new").alias("is_new"),
            (~bool_and("is_new")).alias("is_recovered"),
        )
    )


def get_added_titles(catalog: Catalog, since: date, policy: Policy) -> DataFrame:
    """Return the tenant and bib pairs with a new or recovered item. May contain duplicates."""
    new = (
        get_tenant_items(catalog)
        .groupBy(TITLE_KEY)
        .agg(acquired_at(policy).alias("acquired_at"))
        .filter(col("acquired_at") >= start_of_day(since))
    )
    recovered = get_recovered_items(catalog, since, policy).select(TITLE_KEY).distinct()
    return new.select(TITLE_KEY).union(recovered)


def dropped_titles(catalog: Catalog, since: date, policy: Policy) -> DataFrame:
    """Return the tenant and bib pairs that match the delete rule."""
    return get_title_states(catalog, policy).filter(is_dropped(since)).select(TITLE_KEY)


def get_title_numbers(titles: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return the distinct ``tenant_id`` and ``number`` pairs for the given titles."""
    return titles.join(numbers, "bib_id").select("tenant_id", "number").distinct()


def get_title_changes(
    catalog: Catalog, since: date, policy: Policy, states: DataFrame | None = None
) -> DataFrame:
    """Return the titles of both feeds, using a single item aggregation or precomputed states.

    Each row has an ``operation`` and ``effective_at``. A row also applies to any later reference
    date up to ``effective_at``, so the result can be reused across dates. Titles may be duplicated.
    """
    states = get_title_states(catalog, policy) if states is None else states
    from_states = states.select(
        *TITLE_KEY, col("acquired_at").alias(ADD), col("dropped_at").alias(DELETE)
    ).unpivot(TITLE_KEY, [ADD, DELETE], "operation", "effective_at")
    from_history = (
        get_recovered_items(catalog, since, policy)
        .groupBy(TITLE_KEY)
        .agg(lit(ADD).alias("operation"), F.max("returned_at").alias("effective_at"))
    )
    return from_states.filter(col("effective_at") >= start_of_day(since)).unionByName(
        from_history
    )


def with_feed_numbers(
    changes: DataFrame, catalog: Catalog, policy: Policy
) -> DataFrame:
    """Expand each title change to one row per ``number`` sent for its operation."""
    bibs = catalog.select("bibs", "bib_id").withColumn("bib_exists", lit(True))
    return (
        changes.join(bibs, "bib_id", "left")
        .filter((col("operation") == DELETE) | col("bib_exists"))
        .drop("bib_exists")
        .join(get_numbers_by_operation(catalog, policy), ["bib_id", "operation"])
    )


def build_feed_entries(
    catalog: Catalog, since: date, policy: Policy, states: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``tenant_id``, ``operation`` and ``number`` to send."""
    changes = get_title_changes(catalog, since, policy, states)
    return with_feed_numbers(changes, catalog, policy).select(FEED_ENTRY_KEY).distinct()


def to_feed_records(entries: DataFrame) -> DataFrame:
    """Replace ``number`` with the feed record fields ``lsn`` (always empty) and ``feed_number``."""
    return entries.select("*", lit("").alias("lsn"), feed_number()).drop("number")


def feed_lines(entries: DataFrame) -> DataFrame:
    """Replace ``number`` with the delimited ``line`` written to the feed file."""
    fields = ["lsn", "feed_number"]
    records = to_feed_records(entries)
    return records.withColumn("line", to_delimited_line(map(col, fields))).drop(*fields)
