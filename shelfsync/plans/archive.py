"""Jobs that load the archive of sent feeds and compare it with current feeds and holdings."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    when,
)

from shelfsync.functions.control_numbers import format_canonical_number
from shelfsync.functions.times import date_literal
from shelfsync.operators.feeds import (
    FEED_KEY,
    FEED_ENTRY_KEY,
    get_title_changes,
    with_feed_numbers,
)
from shelfsync.operators.ledger import (
    HOLDING_KEY,
    StoredLedger,
    parse_valid_lines,
    build_ledger,
)
from shelfsync.operators.numbers import bib_numbers, feed_number, get_min_numbers
from shelfsync.operators.sent_files import SentFileStore, read_archive_from_folder
from shelfsync.operators.skew import broadcast_if_small, join_aggregated
from shelfsync.operators.sync_jobs import planned, build_sync_jobs
from shelfsync.operators.titles import get_held_titles, count_new_titles_per_day
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.schedule import (
    DEFAULT_RUN_DATE,
    DEFAULT_SINCE,
    LOOKBACK_DAYS,
    get_reference_date,
)
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.sources.settings import Settings, load_settings
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialize
from shelfsync.storage.tables import publish_table


def archive_ingest(
    spark: SparkSession,
    source: Source,
    *,
    run_dates: Sequence[date] | None = None,
    files_dir: Location | None = None,
    settings: Settings = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Store deduplicated sent numbers, quarantine malformed lines, and count both per file.

    Reads the archive table, or the feed files in ``files_dir`` using the job settings. All run
    dates are loaded unless ``run_dates`` is given. Reloading a date overwrites only that date.
    Use ``SentFileStore`` to read the stored tables.
    """
    catalog = open_catalog(spark, source)
    if files_dir is None:
        archive = catalog["feed_archive"]
    else:
        jobs = planned(
            build_sync_jobs(load_settings(catalog, settings), DEFAULT_RUN_DATE)
        )
        archive = read_archive_from_folder(SharedPath(spark, files_dir), jobs)
    if run_dates is not None:
        archive = archive.filter(
            col("run_date").isin([date_literal(day) for day in run_dates])
        )
    return SentFileStore(resolve_output_folder(spark, output_dir, "sent-files")).load(
        archive
    )


def sent_ledger_upsert(
    spark: SparkSession,
    source: Source,
    *,
    loads: int = 3,
    ledger_dir: Location | None = None,
) -> DataFrame:
    """Upsert the archive into the stored ledger and return each holding's last sent operation.

    Run dates are split into at most ``loads`` batches. Each batch is committed separately, so an
    interruption loses only the batch in progress.
    """
    archive = open_catalog(spark, source)["feed_archive"]
    ledger = StoredLedger(resolve_output_folder(spark, ledger_dir, "ledger"))
    run_dates = sorted(
        day for (day,) in archive.select("run_date").distinct().collect()
    )
    for batch in batched(run_dates, max(1, math.ceil(len(run_dates) / loads))):
        in_batch = col("run_date").between(
            date_literal(batch[0]), date_literal(batch[-1])
        )
        ledger.merge(archive.filter(in_batch))
    return ledger.read().select(
        "tenant_id", feed_number(), "last_operation", "first_sent_on", "last_sent_on"
    )


def feeds_without_repeats(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
    ledger_dir: Location | None = None,
) -> DataFrame:
    """Return the current feeds, excluding entries that repeat a holding's last sent operation.

    A number in both feeds counts as a delete, since deletes are sent second. Previous operations
    are read from the stored ledger if ``ledger_dir`` is given, otherwise from the archive.
    """
    catalog = open_catalog(spark, source)
    operation = when(bool_or(col("operation") == DELETE), DELETE).otherwise(ADD)
    return (
        with_feed_numbers(get_title_changes(catalog, since, policy), catalog, policy)
        .groupBy(HOLDING_KEY)
        .agg(operation.alias("operation"))
        .join(_read_ledger(catalog, ledger_dir), HOLDING_KEY, "left")
        .filter(~col("operation").eqNullSafe(col("last_operation")))
        .select(
            "tenant_id",
            feed_number(),
            "operation",
            col("last_operation").alias("previous_operation"),
            col("last_sent_on").alias("previous_sent_on"),
        )
    )


def holdings_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = DEFAULT_POLICY,
    ledger_dir: Location | None = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Write the adds and deletes needed to reconcile the union catalog with actual holdings.

    Tenants with no ledger entries are excluded. A previously added number is retained as long as
    any held bib has it, even if that bib would now send a smaller number.
    """
    catalog = open_catalog(spark, source)
    ledger = _read_ledger(catalog, ledger_dir)
    ledger_tenants = ledger.select("tenant_id").distinct()
    held_numbers = _get_held_bib_numbers(catalog.for_tenants(ledger_tenants), policy)
    last_operation = col("last_operation")
    is_due = col("is_due")
    reason = (
        when(is_due & last_operation.isNull(), "never_sent")
        .when(is_due & (last_operation == DELETE), "deleted_but_held")
        .when(is_due.isNull() & (last_operation == ADD), "not_held")
    )
    corrections = (
        held_numbers.join(ledger, HOLDING_KEY, "full")
        .filter(reason.isNotNull())
        .select(
            "tenant_id",
            feed_number(),
            when(is_due, ADD).otherwise(DELETE).alias("operation"),
            reason.alias("reason"),
            "last_sent_on",
        )
    )
    return publish_table(corrections, output_dir, "corrections", partition_by=FEED_KEY)


def superseded_numbers(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = DEFAULT_POLICY,
    ledger_dir: Location | None = None,
) -> DataFrame:
    """Return holdings listed in the union catalog under a number that no held bib would send now.

    This happens when a bib gains a smaller number after it was added. ``is_shown_twice`` is true
    if the ``successor`` number has also been added.
    """
    catalog = open_catalog(spark, source)
    listed = _read_ledger(catalog, ledger_dir).filter(col("last_operation") == ADD)
    successors = listed.select(
        "tenant_id", col("number").alias("successor"), "last_operation"
    )
    return (
        _get_held_bib_numbers(catalog, policy)
        .filter(~col("is_due"))
        .join(listed.select(*HOLDING_KEY, "last_sent_on"), HOLDING_KEY)
        .join(successors, ["tenant_id", "successor"], "left")
        .select(
            "tenant_id",
            feed_number(),
            "last_sent_on",
            format_canonical_number(col("successor")).alias("successor"),
            col("last_operation").isNotNull().alias("is_shown_twice"),
        )
    )


def catch_up_feeds(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill both feeds after an outage, extending each tenant's lookback over missed runs."""
    catalog = open_catalog(spark, source)
    default_since = get_reference_date(run_date)
    resume_since = date_add(F.max("run_date"), 1 - LOOKBACK_DAYS)
    since_dates = (
        catalog["feed_archive"]
        .groupBy("tenant_id")
        .agg(resume_since.alias("since_date"))
    )
    since_dates = materialize(since_dates, "catch-up-dates")
    (earliest,) = since_dates.select(
        least(F.min("since_date"), date_literal(default_since))
    ).first()
    changes = (
        get_title_changes(catalog, earliest, policy)
        .join(broadcast_if_small(since_dates), "tenant_id", "left")
        .withColumn("since_date", least("since_date", date_literal(default_since)))
        .filter(col("effective_at") >= col("since_date").cast("timestamp_ntz"))
    )
    return (
        with_feed_numbers(changes, catalog, policy)
        .select(*FEED_ENTRY_KEY, "since_date")
        .distinct()
        .select(*FEED_KEY, feed_number(), "since_date")
    )


def reported_holding_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods during which each holding was listed in the union catalog.

    A high ``period_count`` indicates a holding that is flapping between added and deleted.
    """
    is_shown = col("is_shown")
    # After the aggregation, each window partition has at most one row per day.
    holding_window = Window.partitionBy(HOLDING_KEY)
    date_window = holding_window.orderBy("run_date")
    return (
        parse_valid_lines(open_catalog(spark, source)["feed_archive"])
        .groupBy(*HOLDING_KEY, "run_date")
        .agg(bool_and(col("operation") == ADD).alias("is_shown"))
        .withColumn(
            "is_turn", is_shown != lag(is_shown, default=False).over(date_window)
        )
        .filter("is_turn")
        .withColumn("shown_until", lead("run_date").over(date_window))
        .filter(is_shown)
        .select(
            "tenant_id",
            feed_number(),
            col("run_date").alias("shown_from"),
            "shown_until",
            count("*").over(holding_window).alias("period_count"),
        )
    )


def missed_run_gaps(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find each tenant's run gaps that exceed the lookback and count the new titles missed."""
    catalog = open_catalog(spark, source)
    last_run = col("last_run_date")
    next_run = col("next_run_date")
    runs = (
        catalog["feed_archive"]
        .select("tenant_id", "run_date")
        .distinct()
        .select("tenant_id", explode(array("run_date", date_literal(run_date))))
        .distinct()
        .toDF("tenant_id", "last_run_date")
    )
    gaps = (
        runs.withColumn(
            "next_run_date",
            lead(last_run).over(Window.partitionBy("tenant_id").orderBy(last_run)),
        )
        .withColumn("uncovered_days", datediff(next_run, last_run) - lookback_days)
        .filter(col("uncovered_days") > 0)
    )
    in_gap = datediff("day", last_run).between(0, col("uncovered_days") - 1)
    return (
        gaps.join(count_new_titles_per_day(catalog), "tenant_id", "left")
        .groupBy(gaps.columns)
        .agg(F.sum(when(in_gap, col("titles")).otherwise(0)).alias("new_titles"))
    )


def _get_held_bib_numbers(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return all valid control numbers of each tenant's held bibs.

    ``is_due`` is true if adding any held bib with the number would send that number.
    ``successor`` is the smallest number that any of those bibs would send.
    """
    min_numbers = get_min_numbers(catalog, policy).withColumnRenamed(
        "number", "add_number"
    )
    titles = get_held_titles(catalog, policy).join(min_numbers, "bib_id", "left")
    return (
        join_aggregated(bib_numbers(catalog), titles, "bib_id")
        .groupBy(HOLDING_KEY)
        .agg(
            bool_or(col("number").eqNullSafe(col("add_number"))).alias("is_due"),
            F.min("add_number").alias("successor"),
        )
    )


def _read_ledger(catalog: Catalog, ledger_dir: Location | None) -> DataFrame:
    if ledger_dir is None:
        return build_ledger(catalog["feed_archive"])
    return StoredLedger(SharedPath(catalog.spark, ledger_dir)).read()
