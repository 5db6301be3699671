"""Sessionize withdrawals per branch. A burst is an early indicator of a large delete feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from shelfsync.functions.times import interval_literal, time_bucket
from shelfsync.policy import WITHDRAWN
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.partitions import EventLog
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder
from shelfsync.storage.tables import KeyedTable
from shelfsync.streaming.job import DEFAULT_BATCHES, StreamJob

SESSION_GAP = timedelta(minutes=60)

_WITHDRAWALS_SCHEMA = "history_id bigint, branch_id bigint, changed_at timestamp_ntz"
_SLOT_KEY = ["branch_id", "change_date", "slot"]
_SLOTS_SCHEMA = (
    "branch_id bigint, change_date date, slot bigint, started_at timestamp_ntz,"
    " ended_at timestamp_ntz, withdrawals bigint"
)


class WeedingSessions(StreamJob):
    """Groups each branch's withdrawals into sessions, split on inactivity longer than ``gap``.

    The job keeps one aggregate per branch, day and time bucket (``slot``). Buckets are as long as
    the gap, so a session cannot be split within one, and sessions are sequences of buckets. A late
    event updates one bucket and may merge two sessions. Even for a high-volume branch, the number
    of aggregate rows is bounded by the number of buckets.
    """

    table = "item_history"

    def __init__(self, folder: SharedPath, gap: timedelta = SESSION_GAP):
        super().__init__(folder, gap=gap)
        self._gap = gap
        self._withdrawals = EventLog(folder / "withdrawals", _WITHDRAWALS_SCHEMA)
        self._slots = KeyedTable(folder / "slots", _SLOTS_SCHEMA, _SLOT_KEY)

    def plan(self, events: DataFrame) -> DataFrame:
        withdrawals = events.filter(col("new_item_status") == WITHDRAWN)
        return withdrawals.select("history_id", "branch_id", "changed_at").dropna()

    def write(self, batch: DataFrame) -> None:
        affected_dates = self._withdrawals.add(batch)
        slot = time_bucket(col("changed_at"), self._gap).alias("slot")
        self._slots.upsert(
            self._withdrawals.read(affected_dates)
            .groupBy("branch_id", "change_date", slot)
            .agg(
                F.min("changed_at").alias("started_at"),
                F.max("changed_at").alias("ended_at"),
                count("*").alias("withdrawals"),
            )
            .join(batch.select("branch_id", slot).distinct(), ["branch_id", "slot"])
        )

    def result(self) -> DataFrame:
        branch_window = Window.partitionBy("branch_id").orderBy("started_at")
        idle_time = col("started_at") - lag("ended_at").over(branch_window)
        return (
            self._slots.read()
            .withColumn("is_start", idle_time > interval_literal(self._gap))
            .withColumn("session", count_if("is_start").over(branch_window))
            .groupBy("branch_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("withdrawals").alias("withdrawals"),
            )
            .drop("session")
        )


def stream_weeding_sessions(
    spark: SparkSession,
    source: Source,
    *,
    gap: timedelta = SESSION_GAP,
    batches: int = DEFAULT_BATCHES,
    state_dir: Location | None = None,
) -> DataFrame:
    """Stream the item history and return all withdrawal sessions, including open ones."""
    job = WeedingSessions(
        resolve_output_folder(spark, state_dir, "weeding-sessions"), gap
    )
    return job.backfill(open_catalog(spark, source), batches)
