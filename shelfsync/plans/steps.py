"""Intermediate sync stages as DataFrames, for debugging where an item or number is filtered out.

The stages run from the table scan to the output files. The feeds fuse them into a few aggregations.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from shelfsync.functions import control_numbers as identifiers
from shelfsync.functions.statuses import is_eligible
from shelfsync.nightly import SyncOptions, run_sync
from shelfsync.operators import feeds, items, numbers, sync_jobs, titles
from shelfsync.operators.sequences import OrderedSequences
from shelfsync.operators.skew import join_with_hot_key_split, join_aggregated
from shelfsync.operators.user_query import UserQuery
from shelfsync.plans.feeds import item_history_summary
from shelfsync.plans.sync import EXAMPLE_QUERY
from shelfsync.policy import DEFAULT_POLICY
from shelfsync.schedule import DEFAULT_RUN_DATE, DEFAULT_SINCE, get_reference_date
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.sources.feed_files import fingerprint_files
from shelfsync.sources.settings import load_settings
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import materialize

ITEM_KEY_COLUMNS = ["item_id", *titles.TITLE_KEY]


def catalog_scan(
    spark: SparkSession, source: Source, *, table: str = "item_records"
) -> DataFrame:
    """Read a catalog table as the jobs do, validating that the source has the expected columns."""
    return open_catalog(spark, source)[table]


def tenant_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items that belong to a tenant, with the branch that links them to it."""
    return items.get_tenant_items(open_catalog(spark, source)).select(
        *ITEM_KEY_COLUMNS, "branch_id"
    )


def eligible_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return tenant-owned items with a final record status; only these can trigger an add."""
    items_df = items.get_tenant_items(open_catalog(spark, source))
    return items_df.filter(is_eligible(DEFAULT_POLICY)).select(ITEM_KEY_COLUMNS)


def items_with_bib(spark: SparkSession, source: Source) -> DataFrame:
    """Return tenant items whose bib still exists; only existing bibs can be added."""
    catalog = open_catalog(spark, source)
    items_df = items.get_tenant_items(catalog)
    bibs = catalog.select("bibs", "bib_id")
    return join_with_hot_key_split(items_df, bibs, "bib_id", "left_semi").select(
        ITEM_KEY_COLUMNS
    )


def with_item_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return every item with its status name, which is null for unknown status codes."""
    catalog = open_catalog(spark, source)
    joined = catalog["item_records"].join(
        catalog["item_statuses"], "item_status", "left"
    )
    return joined.select("item_id", "item_status", "item_status_name")


def with_first_copy(spark: SparkSession, source: Source) -> DataFrame:
    """Return tenant items with their first-available timestamp and the earliest for their title."""
    catalog = open_catalog(spark, source)
    joined = join_aggregated(
        items.get_tenant_items(catalog), titles.first_copies(catalog), titles.TITLE_KEY
    )
    return joined.select(*ITEM_KEY_COLUMNS, "first_available_at", "first_copy_at")


def with_history(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return every item with its history summary, including items with no history."""
    catalog = open_catalog(spark, source)
    summaries = item_history_summary(spark, catalog, since=since)
    joined = (
        catalog["item_records"].select("item_id").join(summaries, "item_id", "left")
    )
    return joined.fillna({"history_count": 0, "recently_lost": False})


def mark_terminal(spark: SparkSession, source: Source) -> DataFrame:
    """Return tenant items with the terminal, deleted and active flags used by the delete rule."""
    classified = items.classify_items(open_catalog(spark, source), DEFAULT_POLICY)
    return classified.select(
        *ITEM_KEY_COLUMNS, "is_terminal", "is_deleted", "is_active"
    )


def new_title_items(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return eligible items that recently arrived as their tenant's first copy of a title."""
    return feeds.get_new_title_items(
        open_catalog(spark, source), since, DEFAULT_POLICY
    ).select(ITEM_KEY_COLUMNS)


def recovered_items(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return usable items recently recovered from lost, missing or withdrawn, with timestamps."""
    recovered = items.get_recovered_items(
        open_catalog(spark, source), since, DEFAULT_POLICY
    )
    return recovered.select(*ITEM_KEY_COLUMNS, "returned_at")


def add_candidates(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return each tenant's titles to add, before checking for an existing bib and valid number."""
    return feeds.get_added_titles(
        open_catalog(spark, source), since, DEFAULT_POLICY
    ).distinct()


def delete_candidates(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return each tenant's titles to delete, before checking for a valid number."""
    return feeds.dropped_titles(open_catalog(spark, source), since, DEFAULT_POLICY)


def prefix_like(
    spark: SparkSession, source: Source, *, case_sensitive: bool = False
) -> DataFrame:
    """Return the control numbers that start with the receiver's prefix."""
    is_prefixed = identifiers.has_prefix(col("control_number"), case_sensitive)
    return open_catalog(spark, source)["control_numbers"].filter(is_prefixed)


def number_suffix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prefixed control numbers with their unvalidated ``suffix``."""
    suffix = identifiers.extract_number_suffix(col("control_number"))
    return prefix_like(spark, source).withColumn("suffix", suffix)


def prefix_folded(spark: SparkSession, source: Source) -> DataFrame:
    """Return the control numbers with a case-insensitive prefix match and a non-empty suffix."""
    return number_suffix(spark, source).filter(col("suffix") != "").drop("suffix")


def numeric_suffix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the control numbers that consist of the prefix and an integer that fits in 64 bits."""
    is_numeric = identifiers.valid_number(col("control_number")).isNotNull()
    return open_catalog(spark, source)["control_numbers"].filter(is_numeric)


def parse_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return the numeric control numbers with their parsed ``number``."""
    number = identifiers.parse_number(col("control_number"))
    return numeric_suffix(spark, source).withColumn("number", number)


def canonical_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bib's distinct valid numbers in the canonical feed format."""
    return numbers.bib_numbers(open_catalog(spark, source)).select(
        "bib_id", numbers.feed_number()
    )


def min_control_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bib's numerically smallest valid number."""
    return numbers.get_min_numbers(open_catalog(spark, source), DEFAULT_POLICY)


def with_control_numbers(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return the add and delete feed entries, with one row per contributing bib."""
    catalog = open_catalog(spark, source)
    changes = feeds.get_title_changes(catalog, since, DEFAULT_POLICY)
    entries = feeds.with_feed_numbers(changes, catalog, DEFAULT_POLICY)
    return entries.select(*feeds.FEED_ENTRY_KEY, "bib_id").distinct()


def distinct_numbers(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return the add and delete feed numbers, deduplicated per tenant and operation."""
    return feeds.build_feed_entries(open_catalog(spark, source), since, DEFAULT_POLICY)


def feed_projection(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return the add and delete feed records with the two fields that the receiver expects."""
    return feeds.to_feed_records(distinct_numbers(spark, source, since=since))


def delimited_lines(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return the add and delete feed records serialized as delimited lines."""
    return feeds.feed_lines(distinct_numbers(spark, source, since=since))


def sorted_feed(
    spark: SparkSession, source: Source, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return the feed lines with a ``line_no`` assigned in lexicographic order within each feed."""
    lines = materialize(delimited_lines(spark, source, since=since), "feed-lines")
    ordered = OrderedSequences.of(
        lines.withColumn("feed", concat(*feeds.FEED_KEY)), "feed", ["line"]
    )
    return ordered.rows().select(
        *feeds.FEED_KEY, col("position").alias("line_no"), "line"
    )


def feed_counts(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the stem and record count of each file that a run would write."""
    catalog = open_catalog(spark, source)
    jobs = sync_jobs.planned(
        sync_jobs.build_sync_jobs(load_settings(catalog), run_date)
    )
    entries = distinct_numbers(spark, catalog, since=get_reference_date(run_date))
    jobs_with_counts = sync_jobs.with_record_counts(jobs, entries)
    return jobs_with_counts.select(*feeds.FEED_KEY, "file_stem", "record_count")


def feed_sink(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: Location | None = None,
) -> DataFrame:
    """Write a run's files with delivery disabled and return their fingerprints."""
    result = run_sync(
        spark, source, output_dir, SyncOptions(run_date, delivery_enabled=False)
    )
    files = result.files.select("file_stem", "operation", "file_name")
    return fingerprint_files(files, result.folder).drop("file_name")


def parameterized_query(
    spark: SparkSession,
    source: Source,
    *,
    query_file: Location = EXAMPLE_QUERY,
    tenant_id: int | None = None,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Preview a custom query for one or all tenants, prepending a ``for_tenant`` column."""
    catalog = open_catalog(spark, source)
    tenants = items.get_tenant_branches(catalog.for_tenant(tenant_id))
    query = UserQuery(catalog, query_file, since)
    return query.for_tenants(tenants).toDF("for_tenant", *query.names)
