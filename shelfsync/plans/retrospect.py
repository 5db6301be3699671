"""Replay the feeds of past runs and measure sync latency for new titles."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from shelfsync.functions.statuses import is_held
from shelfsync.functions.times import date_literal
from shelfsync.operators.feeds import FEED_KEY, FEED_ENTRY_KEY, with_feed_numbers
from shelfsync.operators.items import get_tenant_items
from shelfsync.operators.ledger import HOLDING_KEY, parse_valid_lines
from shelfsync.operators.numbers import feed_number, get_min_numbers
from shelfsync.operators.replay import replay_title_changes, trim_overlapping_spans
from shelfsync.operators.skew import broadcast_if_few_rows
from shelfsync.operators.titles import TITLE_KEY
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.receiver import ADD
from shelfsync.schedule import DEFAULT_RUN_DATE
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.storage.partitions import RunDateTableStore
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialize

_REPLAY_DAYS = 28
_FEEDS_SCHEMA = "run_date date, tenant_id bigint, operation string, feed_number string, was_sent boolean"


def replayed_feeds(folder: SharedPath) -> RunDateTableStore:
    """Return the store for the ``feeds`` table that ``feed_replay`` writes to ``folder``."""
    return RunDateTableStore(folder, feeds=_FEEDS_SCHEMA)


def feed_replay(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    first_run: date | None = None,
    last_run: date | None = None,
    policy: Policy = DEFAULT_POLICY,
    output_dir: Location | None = None,
) -> DataFrame:
    """Rebuild and store both feeds for past run dates, flagging whether each line ``was_sent``.

    Item state as of each run is reconstructed from the history, and each run sees only the
    recoveries loaded by then. Defaults to the four weeks before the run date. Replaying a date
    again overwrites only that date's partition.
    """
    last_run = last_run or run_date - timedelta(1)
    first_run = first_run or last_run - timedelta(_REPLAY_DAYS - 1)
    if first_run > last_run:
        raise ValueError(f"The first run, {first_run}, is after the last, {last_run}")
    catalog = open_catalog(spark, source)
    changes = replay_title_changes(catalog, first_run, last_run, policy)
    in_period = col("run_date").between(date_literal(first_run), date_literal(last_run))
    sent_lines = parse_valid_lines(catalog["feed_archive"].filter(in_period))
    sent_dates = sent_lines.groupBy(FEED_ENTRY_KEY).agg(
        collect_set("run_date").alias("sent_on")
    )
    was_sent = coalesce(array_contains("sent_on", col("run_date")), lit(False))
    # Explode the date ranges last so that no join or aggregation processes a row per run date.
    feeds = (
        trim_overlapping_spans(
            with_feed_numbers(changes, catalog, policy), FEED_ENTRY_KEY
        )
        .join(sent_dates, FEED_ENTRY_KEY, "left")
        .withColumn("run_date", explode(sequence("from_run", "to_run")))
        .select("run_date", *FEED_KEY, feed_number(), was_sent.alias("was_sent"))
    )
    store = replayed_feeds(resolve_output_folder(spark, output_dir, "replayed-feeds"))
    run_dates = (
        first_run + timedelta(offset)
        for offset in range((last_run - first_run).days + 1)
    )
    with store.loading(run_dates) as load:
        return store.write(load, "feeds", feeds)


def sync_latency(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each tenant's distribution of days from a holding's arrival until its add was sent.

    Includes holdings that arrived from the tenant's first add up to, but excluding, the day before
    the run date. Holdings that were never sent have a null delay. ``share_within`` is the
    cumulative share of all included holdings sent within the delay.
    """
    catalog = open_catalog(spark, source)
    arrival = col("arrival")
    adds = parse_valid_lines(catalog["feed_archive"].filter(col("operation") == ADD))
    adds = materialize(adds.select(*HOLDING_KEY, "run_date").distinct(), "sent-adds")
    first_add_dates = materialize(
        adds.groupBy("tenant_id").agg(F.min("run_date").alias("start")), "starts"
    )
    delay_days = when(col("run_date") >= arrival, datediff("run_date", arrival))
    tenant_window = Window.partitionBy("tenant_id")
    cumulative_count = F.sum("holdings").over(
        tenant_window.orderBy(asc_nulls_last("delay_days"))
    )
    cumulative_share = when(
        col("delay_days").isNotNull(),
        cumulative_count / F.sum("holdings").over(tenant_window),
    )
    return (
        _get_arrival_dates(catalog, policy)
        .join(broadcast_if_few_rows(first_add_dates), "tenant_id")
        .filter(
            (arrival >= col("start"))
            & (arrival < date_literal(run_date - timedelta(1)))
        )
        .join(adds, HOLDING_KEY, "left")
        .groupBy(HOLDING_KEY)
        .agg(F.min(delay_days).alias("delay_days"))
        .groupBy("tenant_id", "delay_days")
        .agg(count("*").alias("holdings"))
        .withColumn("share_within", cumulative_share)
    )


def _get_arrival_dates(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return each current holding with its ``arrival`` date.

    This is the earliest date on which the tenant had an item of any bib with that number.
    """
    bibs = catalog.select("bibs", "bib_id").withColumn("bib_exists", lit(True))
    return (
        get_tenant_items(catalog)
        .groupBy(TITLE_KEY)
        .agg(
            F.min("first_available_at").alias("first"),
            bool_or(is_held(policy)).alias("held"),
        )
        .join(get_min_numbers(catalog, policy), "bib_id")
        .join(bibs, "bib_id", "left")
        .groupBy(HOLDING_KEY)
        .agg(
            F.min("first").cast("date").alias("arrival"),
            bool_or(col("held") & col("bib_exists")).alias("is_held"),
        )
        .filter("is_held")
    )
