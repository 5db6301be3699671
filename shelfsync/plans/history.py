"""Reports on item status history and its data quality."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    least,
    min_by,
    product,
    struct,
    when,
)

from shelfsync.functions.statuses import status_in
from shelfsync.functions.times import (
    date_literal,
    interval_literal,
    month_start,
    timestamp_ntz_literal,
)
from shelfsync.operators.history import (
    EPISODE_CONTEXT_COLUMNS,
    EVENT_ORDER,
    build_loss_episodes,
    build_status_sequences,
)
from shelfsync.operators.items import classify_items, with_tenant
from shelfsync.operators.titles import TITLE_KEY
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import DEFAULT_RUN_DATE, LOOKBACK_DAYS, RUN_HOUR
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.paths import Location
from shelfsync.storage.tables import publish_table


def item_status_intervals(
    spark: SparkSession, source: Source, *, output_dir: Location | None = None
) -> DataFrame:
    """Write each item's status intervals (SCD Type 2); the latest has a null ``valid_to``."""
    history = open_catalog(spark, source)["item_history"]
    is_change = ~col("new_item_status").eqNullSafe(col("previous.new_item_status"))
    status_changes = build_status_sequences(
        history, ["changed_at", "new_item_status"]
    ).keep(is_change)
    intervals = status_changes.rows().select(
        "item_id",
        col("position").alias("period_no"),
        col("new_item_status").alias("item_status"),
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
    )
    return publish_table(intervals, output_dir, "status-intervals")


def loss_episodes(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per item loss episode, with its recovery if there is one.

    Consecutive loss statuses, such as missing and then withdrawn, count as one episode.
    """
    history = open_catalog(spark, source)["item_history"]
    return build_loss_episodes(history, policy).drop(*EPISODE_CONTEXT_COLUMNS)


def return_curve(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate the cumulative recovery rate of lost, missing and withdrawn items by days elapsed.

    This shows how many deletes a grace period of each length would avoid. It uses the Kaplan-Meier
    estimator: episodes that are still open or ended without a recovery are right-censored.
    """
    as_of_date = date_literal(run_date)
    lost_on = col("lost_at").cast("date")
    ended_on = col("ended_at").cast("date")
    status_window = Window.partitionBy("lost_status")
    survival_factor = 1 - col("returned") / col("still_away")
    return (
        build_loss_episodes(open_catalog(spark, source)["item_history"], policy)
        .filter(lost_on <= as_of_date)
        .groupBy(
            "lost_status", datediff(least(ended_on, as_of_date), lost_on).alias("days")
        )
        .agg(
            count("*").alias("episodes"),
            count_if(col("recovered") & (ended_on <= as_of_date)).alias("returned"),
        )
        .withColumn(
            "still_away", F.sum("episodes").over(status_window.orderBy(desc("days")))
        )
        .filter(col("returned") > 0)
        .withColumn(
            "share_back",
            1 - product(survival_factor).over(status_window.orderBy("days")),
        )
        .select("lost_status", "days", "still_away", "returned", "share_back")
    )


def history_breaks(
    spark: SparkSession, source: Source, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find item status changes that are missing from the history.

    An event's new status should match the next event's old status (otherwise ``kind`` is ``gap``)
    or, for the last event, the item's current status (otherwise ``kind`` is ``present``). A
    mismatch that hides a recovery means an add was missed.
    """
    catalog = open_catalog(spark, source)
    logged_status = col("new_item_status")
    found_status = col("found_status")
    is_last = col("following").isNull()
    next_old_status = col("following.old_item_status")
    events = build_status_sequences(catalog["item_history"], ["old_item_status"]).rows()
    # Only an item's last event needs its item record. The others use history_id as the join key
    # to avoid skew from items with many gaps.
    candidates = events.filter(is_last | (logged_status != next_old_status)).withColumn(
        "lookup_id", when(is_last, col("item_id")).otherwise(col("history_id"))
    )
    current_statuses = catalog["item_records"].select(
        col("item_id").alias("lookup_id"), "item_status"
    )
    was_lost = status_in("new_item_status", policy.recoverable)
    return (
        candidates.join(current_statuses, "lookup_id", "left")
        .withColumn(
            "found_status", when(is_last, col("item_status")).otherwise(next_old_status)
        )
        .filter(logged_status != found_status)
        .select(
            "history_id",
            "item_id",
            when(is_last, "present").otherwise("gap").alias("kind"),
            logged_status.alias("logged_status"),
            found_status,
            (was_lost & status_in("found_status", policy.circulating)).alias(
                "hides_recovery"
            ),
        )
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count item status transitions by month, old status and new status."""
    transition_key = ["month_start", "old_item_status", "new_item_status"]
    old_status_window = Window.partitionBy("month_start", "old_item_status")
    return (
        open_catalog(spark, source)["item_history"]
        .filter(col("changed_at").isNotNull())
        .withColumn("month_start", month_start(col("changed_at")))
        .groupBy(*transition_key, "item_id")
        .agg(count_distinct("history_id").alias("changes"))
        .groupBy(transition_key)
        .agg(F.sum("changes").alias("changes"), count("item_id").alias("item_count"))
        .withColumn(
            "share_of_old", col("changes") / F.sum("changes").over(old_status_window)
        )
    )


def late_recoveries(
    spark: SparkSession,
    source: Source,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    run_hour: int = RUN_HOUR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return late-arriving recoveries that every run missed, with the lookback each required."""
    catalog = open_catalog(spark, source)
    loaded_on = col("loaded_at").cast("date")
    same_day_run_at = loaded_on.cast("timestamp_ntz") + interval_literal(
        timedelta(hours=run_hour)
    )
    first_run_date = date_add(
        loaded_on, (col("loaded_at") > same_day_run_at).cast("int")
    )
    late_events = (
        catalog["item_history"]
        .filter(status_in("old_item_status", policy.recoverable))
        .select(
            "history_id",
            "item_id",
            first_run_date.alias("first_run_date"),
            datediff(first_run_date, col("changed_at").cast("date")).alias(
                "days_needed"
            ),
        )
        .filter(col("days_needed") > lookback_days)
        .distinct()
    )
    item_tenants = with_tenant(catalog["item_records"], catalog).select(
        "item_id", "tenant_id"
    )
    return late_events.join(item_tenants, "item_id", "left").select(
        "history_id", "item_id", "tenant_id", "first_run_date", "days_needed"
    )


def holdings_as_of(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    instant: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the titles each tenant held at a point in time, with their item counts.

    An item's status at ``instant`` is the old status of its next change, falling back to its
    current status. Its branch and bib are assumed not to have changed. ``instant`` defaults to the
    start of the run date's year.
    """
    catalog = open_catalog(spark, source)
    instant = instant or datetime(run_date.year, 1, 1)
    as_of_ts = timestamp_ntz_literal(instant)
    next_changes = (
        catalog.history_since(instant)
        .filter((col("changed_at") > as_of_ts) & col("old_item_status").isNotNull())
        .groupBy("item_id")
        .agg(min_by("old_item_status", struct(*EVENT_ORDER)).alias("status_then"))
    )
    had_record = (col("record_status") == policy.final_record_status) | (
        col("is_deleted") & (col("record_status_at") > as_of_ts)
    )
    return (
        classify_items(catalog, policy)
        .filter(~col("is_ill") & (col("first_available_at") <= as_of_ts) & had_record)
        .join(next_changes, "item_id", "left")
        .withColumn("status_then", coalesce("status_then", "item_status"))
        .filter(~status_in("status_then", policy.terminal))
        .groupBy(TITLE_KEY)
        .agg(count("*").alias("copies_held"))
    )
