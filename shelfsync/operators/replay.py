"""Replay the add and delete rules for a range of past run dates in a single query plan.

Each row covers a span of run dates, ``from_run`` to ``to_run``, during which an item or title was
unchanged. Until the feed lines are written, row count scales with changes rather than run dates.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shelfsync.functions.statuses import is_circulating, status_in
from shelfsync.functions.times import (
    date_literal,
    interval_literal,
    start_of_day,
    timestamp_ntz_literal,
)
from shelfsync.operators.history import EVENT_ORDER
from shelfsync.operators.items import classify_items, deleted_status_code
from shelfsync.operators.skew import ALL_KEYS, HotKeys, hot_keys
from shelfsync.operators.titles import TITLE_KEY, acquired_at, dropped_at
from shelfsync.policy import Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.schedule import (
    LOOKBACK_DAYS,
    RUN_HOUR,
    get_reference_date,
    get_run_start,
)
from shelfsync.session import estimate_task_count
from shelfsync.sources.catalog import Catalog

_ITEM_STATE_COLUMNS = [
    "is_terminal",
    "is_active",
    "is_deleted",
    "is_ill",
    "record_status",
]
_SPAN_COLUMNS = ["from_run", "to_run"]


def replay_title_changes(
    catalog: Catalog, start: date, end: date, policy: Policy
) -> DataFrame:
    """Return one row per title, ``operation`` and span of runs that send it, from start to end."""
    return (
        _reconstruct_title_states(catalog, start, end, policy)
        # The lookback window only advances, so a span not sent on its first run is never sent.
        .filter(_is_added(col("from_run")) | _is_dropped(col("from_run")))
        .withColumns(
            {
                ADD: _last_sent_run_date(_is_added),
                DELETE: _last_sent_run_date(_is_dropped),
            }
        )
        .unpivot([*TITLE_KEY, "from_run"], [ADD, DELETE], "operation", "to_run")
        .filter(col("to_run").isNotNull())
    )


def trim_overlapping_spans(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Trim each key's spans so that they cover the same run dates without overlapping."""
    preceding = (
        Window.partitionBy(*key)
        .orderBy(*_SPAN_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered = date_add(F.max("to_run").over(preceding), 1)
    return (
        spans.select(*key, *_SPAN_COLUMNS)
        .distinct()
        .withColumn("from_run", greatest("from_run", first_uncovered))
        .filter(col("from_run") <= col("to_run"))
    )


def _reconstruct_title_states(
    catalog: Catalog, start: date, end: date, policy: Policy
) -> DataFrame:
    """Compute ``acquired_at``, ``dropped_at`` and ``is_recovered`` per span of each candidate title."""
    # Both full shuffles of the items are followed by a sort, so size their partitions by row count.
    num_partitions = estimate_task_count(catalog.spark, catalog["item_records"].count())
    item_states = _reconstruct_item_states(catalog, start, end, policy, num_partitions)
    is_recovered = is_circulating(policy) & array_contains(
        "recovery_runs", col("from_run")
    )
    items = classify_items(catalog, policy, item_states).withColumn(
        "is_recovered", is_recovered
    )
    items = _aggregate_hot_bib_items(items, hot_keys(catalog["item_records"], "bib_id"))
    # If a pre-existing item is active for the whole range, its title can only be sent as a
    # recovery, which does not depend on the title's other items.
    is_preexisting = col("first_available_at") < start_of_day(get_reference_date(start))
    covers_full_range = datediff("to_run", "from_run") == (end - start).days
    always_active_count = count_if(
        covers_full_range & col("is_active") & is_preexisting
    )
    title_window = Window.partitionBy(TITLE_KEY)
    is_open = col("is_open")
    # Spans outnumber items, and this stage aggregates as well as sorts, so double the partitions.
    candidate_items = (
        items.repartition(2 * num_partitions, *TITLE_KEY)
        .withColumn("is_open", always_active_count.over(title_window) == 0)
        .filter(is_open | col("is_recovered"))
        .withColumn("turns", collect_set("from_run").over(title_window))
    )
    return (
        _split_spans(candidate_items, col("turns"))
        .groupBy(*TITLE_KEY, *_SPAN_COLUMNS, "is_open")
        .agg(
            when(is_open, acquired_at(policy)).alias("acquired_at"),
            when(is_open, dropped_at()).alias("dropped_at"),
            bool_or("is_recovered").alias("is_recovered"),
        )
    )


def _aggregate_hot_bib_items(items: DataFrame, hot_bib_ids: HotKeys) -> DataFrame:
    """Pre-aggregate hot bibs' items by span and state into rows the rules treat as single items.

    Other titles have few items, so aggregating them would keep most of a task's input in memory.
    """
    is_hot = lit(True) if hot_bib_ids == ALL_KEYS else col("bib_id").isin(hot_bib_ids)
    aggregated = (
        items.filter(is_hot)
        .groupBy(*TITLE_KEY, *_SPAN_COLUMNS, *_ITEM_STATE_COLUMNS)
        .agg(
            F.min("first_available_at").alias("first_available_at"),
            F.max("record_status_at").alias("record_status_at"),
            bool_or("is_recovered").alias("is_recovered"),
        )
    )
    return items.filter(~is_hot).select(aggregated.columns).union(aggregated)


def _reconstruct_item_states(
    catalog: Catalog, start: date, end: date, policy: Policy, num_partitions: int
) -> DataFrame:
    """Return each item's point-in-time state per span, from its first availability to the last run."""
    is_deleted = col("record_status") == deleted_status_code(catalog, policy)
    first_run = greatest(_next_run_date(col("first_available_at")), date_literal(start))
    split_dates = concat(
        array(_next_run_date(col("deleted_at"))),
        _next_run_dates(col("later_statuses.last_run")),
        coalesce("recovery_runs", array()),
        _next_run_dates(col("recovery_runs")),
    )
    future_changes = F.filter(
        "later_statuses", lambda change: change["last_run"] >= col("from_run")
    )
    statuses = _get_statuses_after_runs(catalog, start, end, num_partitions)
    recoveries = _get_recovery_run_dates(catalog, start, end, policy, num_partitions)
    items = (
        catalog["item_records"]
        .withColumn("deleted_at", when(is_deleted, col("record_status_at")))
        .repartition(num_partitions, "item_id")
        .join(statuses, "item_id", "left")
        .join(recoveries, "item_id", "left")
        .withColumns({"from_run": first_run, "to_run": date_literal(end)})
        .filter(col("from_run") <= col("to_run"))
    )
    return _split_spans(items, split_dates).withColumns(
        {
            "item_status": coalesce(array_min(future_changes)["status"], "item_status"),
            "record_status": when(
                col("deleted_at") > _run_start_timestamp(col("from_run")),
                policy.final_record_status,
            ).otherwise(col("record_status")),
        }
    )


def _split_spans(df: DataFrame, split_dates: Column) -> DataFrame:
    """Explode each row into sub-spans, starting a new one on each date in ``split_dates``."""
    dates_in_span = F.filter(
        split_dates, lambda day: day.between(col("from_run"), col("to_run"))
    )
    next_start = get("starts", col("part") + 1)
    return (
        df.withColumn(
            "starts", sort_array(array_union(array("from_run"), dates_in_span))
        )
        .drop("from_run")
        .select("*", posexplode("starts").alias("part", "from_run"))
        .withColumn("to_run", coalesce(date_sub(next_start, 1), "to_run"))
        .drop("starts", "part")
    )


def _get_statuses_after_runs(
    catalog: Catalog, start: date, end: date, num_partitions: int
) -> DataFrame:
    """Collect each item's ``status`` before its first change after a run, at most one per run date."""
    last_run = least(date_sub(_next_run_date(col("changed_at")), 1), date_literal(end))
    return (
        catalog.history_since(start)
        .filter(col("changed_at") > timestamp_ntz_literal(get_run_start(start)))
        .filter(col("old_item_status").isNotNull())
        .groupBy("item_id", last_run.alias("last_run"))
        .agg(min_by("old_item_status", struct(*EVENT_ORDER)).alias("status"))
        .repartition(num_partitions, "item_id")
        .groupBy("item_id")
        .agg(collect_list(struct("last_run", "status")).alias("later_statuses"))
    )


def _get_recovery_run_dates(
    catalog: Catalog, start: date, end: date, policy: Policy, num_partitions: int
) -> DataFrame:
    """Collect each item's run dates on which a recovery was loaded and within the lookback window."""
    earliest = greatest(_next_run_date(col("loaded_at")), date_literal(start))
    changed_on = col("changed_at").cast("date")
    latest = least(date_add(changed_on, LOOKBACK_DAYS), date_literal(end))
    return (
        catalog.history_since(get_reference_date(start))
        .filter(
            status_in("old_item_status", policy.recoverable)
            & col("loaded_at").isNotNull()
        )
        .select(
            "item_id", explode(when(earliest <= latest, sequence(earliest, latest)))
        )
        .groupBy("item_id")
        .agg(collect_set("col").alias("recovery_runs"))
        .repartition(num_partitions, "item_id")
    )


def _last_sent_run_date(is_sent: Callable[[Column], Column]) -> Column:
    """Return a span's last run date that sends the title, or null. All its earlier runs send it too."""
    return array_max(F.filter(sequence(*_SPAN_COLUMNS), is_sent))


def _is_added(run_date: Column) -> Column:
    return (col("acquired_at") >= _since(run_date)) | col("is_recovered")


def _is_dropped(run_date: Column) -> Column:
    return col("dropped_at") >= _since(run_date)


def _since(run_date: Column) -> Column:
    return date_sub(run_date, LOOKBACK_DAYS).cast("timestamp_ntz")


def _next_run_dates(run_dates: Column) -> Column:
    return transform(
        coalesce(run_dates, array()), lambda run_date: date_add(run_date, 1)
    )


def _run_start_timestamp(run_date: Column) -> Column:
    return run_date.cast("timestamp_ntz") + interval_literal(timedelta(hours=RUN_HOUR))


def _next_run_date(timestamp: Column) -> Column:
    """Return the date of the first run that starts at or after the timestamp."""
    day = timestamp.cast("date")
    return date_add(day, (timestamp > _run_start_timestamp(day)).cast("int"))
