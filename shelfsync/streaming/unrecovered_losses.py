"""Lost or missing items that did not return to circulation within a grace period."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    lit,
)

from shelfsync.functions.statuses import status_in
from shelfsync.functions.times import (
    interval_literal,
    time_bucket,
    timestamp_ntz_literal,
)
from shelfsync.operators.skew import MAX_BROADCAST_ROWS, join_aggregated
from shelfsync.policy import DEFAULT_POLICY, LOST, MISSING, Policy
from shelfsync.schedule import DEFAULT_RUN_DATE, get_run_start
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialized
from shelfsync.storage.tables import KeyedTable, read_partitions, write_partitions
from shelfsync.streaming.job import DEFAULT_BATCHES, StreamJob

GRACE_PERIOD = timedelta(days=30)

_ITEM_SLOT_KEY = ["item_id", "slot"]
_LOSSES_SCHEMA = (
    "history_id bigint, item_id bigint, lost_status bigint, lost_at timestamp_ntz,"
    " due_at timestamp_ntz, is_answered boolean, slot bigint"
)


class _Batch(NamedTuple):
    """A persisted micro-batch of events, with its time buckets and loss count."""

    rows: DataFrame
    slots: list[int]
    loss_count: int


class UnrecoveredLosses(StreamJob):
    """Tracks losses not resolved by a sighting (an in-circulation event) within the grace period.

    Events are grouped into time buckets (``slot``) as long as the grace period, and only each
    item's first and last sighting per bucket are kept. A grace period spans the end of one bucket
    and the start of the next, so these two timestamps give an exact result without joining a hot
    item's losses to all of its events. Losses and sightings may arrive out of order; a resolved
    loss stays resolved. Both are partitioned by bucket, and a micro-batch reads only its own and
    adjacent partitions.
    """

    table = "item_history"

    def __init__(
        self,
        folder: SharedPath,
        grace: timedelta = GRACE_PERIOD,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(folder, grace=grace, circulating=sorted(policy.circulating))
        self._grace = grace
        self._policy = policy
        self._losses = KeyedTable(
            folder / "losses", _LOSSES_SCHEMA, ["history_id"], partition="slot"
        )

    def plan(self, events: DataFrame) -> DataFrame:
        non_null_events = events.select(
            "history_id", "item_id", "changed_at", "new_item_status"
        ).dropna()
        relevant_events = non_null_events.filter(
            _is_loss() | _is_circulating(self._policy)
        )
        return relevant_events.withColumn(
            "slot", time_bucket(col("changed_at"), self._grace)
        )

    def store(self, batch: DataFrame, folder: SharedPath) -> _Batch:
        observation = Observation()
        slots = collect_set("slot")
        loss_count = count_if(_is_loss())
        observed_batch = batch.observe(
            observation, slots.alias("slots"), loss_count.alias("loss_count")
        )
        rows = super().store(observed_batch, folder)
        return _Batch(rows, **observation.get)

    def write(self, batch: _Batch) -> None:
        # A micro-batch needs the sightings from its own and the following buckets, and the losses
        # from its own and the preceding buckets.
        events, slots, loss_count = batch
        sightings = self._record_sightings(
            events, [*slots, *(slot + 1 for slot in slots)]
        )
        stored_losses = _filter_unresolved_losses(
            self._losses.read([*slots, *(slot - 1 for slot in slots)])
        )
        new_losses = events.filter(_is_loss()).select(
            "history_id",
            "item_id",
            col("new_item_status").alias("lost_status"),
            col("changed_at").alias("lost_at"),
            (col("changed_at") + interval_literal(self._grace)).alias("due_at"),
            lit(False).alias("is_stored"),
        )
        losses = new_losses.unionByName(
            stored_losses.withColumn("is_stored", lit(True))
        )
        # Upsert only new losses that are unresolved and stored losses that are now resolved.
        needs_upsert = col("is_stored") == col("is_answered")
        # Both joins use the losses, so materialize them to filter the batch only once.
        with materialized(losses, "open-losses") as open_losses:
            updates = self._with_answers(open_losses, sightings, loss_count).filter(
                needs_upsert
            )
            self._losses.upsert(
                updates.withColumn("slot", time_bucket(col("lost_at"), self._grace))
            )

    def result(self) -> DataFrame:
        """Return all unresolved losses, including those whose ``due_at`` has not yet passed."""
        return _filter_unresolved_losses(self._losses.read())

    def _record_sightings(self, batch: DataFrame, slots: list[int]) -> DataFrame:
        """Write the batch's sightings and return all stored sightings for the given buckets."""
        circulating_events = batch.filter(_is_circulating(self._policy))
        sightings = _aggregate_time_bounds(
            circulating_events, "changed_at", "changed_at"
        )
        write_partitions(sightings, self.folder / "sightings", "slot")
        return read_partitions(
            self.folder / "sightings", sightings.schema, "slot", slots
        )

    def _with_answers(
        self, losses: DataFrame, sightings: DataFrame, new_loss_count: int
    ) -> DataFrame:
        """Return one row per loss, with ``is_stored`` and ``is_answered`` flags."""
        slot = time_bucket(col("lost_at"), self._grace)
        exploded_losses = losses.withColumn("slot", explode(array(slot, slot + 1)))
        join_keys = exploded_losses.select(_ITEM_SLOT_KEY).distinct()
        if new_loss_count > MAX_BROADCAST_ROWS:
            # Force a sort-merge join. Spark estimates size from the compressed files and would
            # otherwise broadcast millions of keys.
            join_keys = join_keys.hint("merge")
        matched_sightings = sightings.join(join_keys, _ITEM_SLOT_KEY, "left_semi")
        within_grace_period = (col("last") >= col("lost_at")) & (
            col("first") <= col("due_at")
        )
        return (
            join_aggregated(
                exploded_losses,
                _aggregate_time_bounds(matched_sightings, "first", "last"),
                _ITEM_SLOT_KEY,
                "left",
            )
            .groupBy(losses.drop("is_stored").columns)
            .agg(
                bool_or("is_stored").alias("is_stored"),
                (count_if(within_grace_period) > 0).alias("is_answered"),
            )
        )


def _is_loss() -> Column:
    return status_in("new_item_status", (LOST, MISSING))


def _is_circulating(policy: Policy) -> Column:
    return status_in("new_item_status", policy.circulating)


def _filter_unresolved_losses(losses: DataFrame) -> DataFrame:
    return losses.filter("not is_answered").drop("is_answered", "slot")


def _aggregate_time_bounds(rows: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return rows.groupBy(_ITEM_SLOT_KEY).agg(
        F.min(start_col).alias("first"), F.max(end_col).alias("last")
    )


def stream_unrecovered_losses(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    instant: datetime | None = None,
    grace: timedelta = GRACE_PERIOD,
    policy: Policy = DEFAULT_POLICY,
    batches: int = DEFAULT_BATCHES,
    state_dir: Location | None = None,
) -> DataFrame:
    """Stream the item history and return the losses that are overdue as of ``instant``.

    ``instant`` defaults to the start of the run.
    """
    job = UnrecoveredLosses(
        resolve_output_folder(spark, state_dir, "losses"), grace, policy
    )
    unresolved_losses = job.backfill(open_catalog(spark, source), batches)
    return unresolved_losses.filter(
        col("due_at") <= timestamp_ntz_literal(instant or get_run_start(run_date))
    )
