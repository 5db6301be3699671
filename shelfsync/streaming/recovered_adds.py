"""Re-add a title as soon as the recovery event for a lost copy arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfsync.functions.statuses import is_circulating
from shelfsync.functions.times import date_literal
from shelfsync.operators.items import is_transition_from, get_tenant_items
from shelfsync.operators.ledger import HOLDING_KEY
from shelfsync.operators.numbers import get_add_feed_numbers, feed_number
from shelfsync.operators.skew import join_with_hot_key_split
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import DEFAULT_SINCE
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.storage.partitions import BucketedTable, EventLog
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialized
from shelfsync.storage.tables import KeyedTable
from shelfsync.streaming.job import DEFAULT_BATCHES, StreamJob

_EVENTS_SCHEMA = "history_id bigint, item_id bigint, changed_at timestamp_ntz"
_ITEM_NUMBERS_SCHEMA = "item_id bigint, tenant_id bigint, number bigint"
_RECOVERY_KEY = ["item_id", "change_date"]
_RECOVERIES_SCHEMA = (
    f"{_ITEM_NUMBERS_SCHEMA}, change_date date, first_at timestamp_ntz, events bigint"
)
_PENDING_ADDS_SCHEMA = "tenant_id bigint, number bigint, first_recovered_at timestamp_ntz, recoveries bigint"


class RecoveredAdds(StreamJob):
    """Maintains a table of the feed numbers with a pending add because a copy was recovered.

    On initialization, the job builds a lookup table from each circulating item to its feed number
    and joins the existing recovery events to it. Each micro-batch then reads only the affected
    dates, items and numbers, and upserts only their rows. ``since`` can be moved forward on a
    restart; moving it back requires a backfill.
    """

    table = "item_history"

    def __init__(
        self,
        folder: SharedPath,
        catalog: Catalog,
        since: date,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(folder, recoverable=sorted(policy.recoverable))
        self._since = since
        self._policy = policy
        self._events = EventLog(folder / "events", _EVENTS_SCHEMA)
        self._senders = BucketedTable(
            folder / "senders", _ITEM_NUMBERS_SCHEMA, ["item_id"], "item_id"
        )
        self._returns = BucketedTable(
            folder / "daily_returns", _RECOVERIES_SCHEMA, _RECOVERY_KEY, "number"
        )
        self._pending = KeyedTable(
            folder / "pending_adds", _PENDING_ADDS_SCHEMA, HOLDING_KEY
        )

        circulating_df = get_tenant_items(catalog).filter(is_circulating(policy))
        self._senders.replace(
            join_with_hot_key_split(
                circulating_df, get_add_feed_numbers(catalog, policy), "bib_id"
            )
        )
        if self._events.exists():
            self._returns.replace(
                self._daily(self._events.read(), self._senders.read())
            )
            self._pending.replace(_aggregate_by_number(self._returns.read()))

    def plan(self, events_df: DataFrame) -> DataFrame:
        recoveries_df = events_df.filter(
            is_transition_from(self._policy.recoverable, self._since)
        )
        return recoveries_df.select("history_id", "item_id", "changed_at").dropna()

    def write(self, batch: DataFrame) -> None:
        events_df = self._events.read(self._events.add(batch))
        item_numbers_df = self._senders.matching(batch.select("item_id"))
        with materialized(
            self._daily(events_df, item_numbers_df), "returns"
        ) as recoveries_df:
            self._returns.upsert(recoveries_df)
            self._pending.upsert(
                _aggregate_by_number(
                    self._returns.matching(recoveries_df.select(HOLDING_KEY))
                )
            )

    def result(self) -> DataFrame:
        return self._pending.read().select(
            "tenant_id", feed_number(), "first_recovered_at", "recoveries"
        )

    def _daily(self, events_df: DataFrame, item_numbers_df: DataFrame) -> DataFrame:
        return (
            events_df.filter(col("change_date") >= date_literal(self._since))
            .groupBy(_RECOVERY_KEY)
            .agg(F.min("changed_at").alias("first_at"), count("*").alias("events"))
            .join(item_numbers_df, "item_id")
        )


def _aggregate_by_number(recoveries_df: DataFrame) -> DataFrame:
    return recoveries_df.groupBy(HOLDING_KEY).agg(
        F.min("first_at").alias("first_recovered_at"),
        F.sum("events").alias("recoveries"),
    )


def stream_recovered_adds(
    spark: SparkSession,
    source: Source,
    *,
    since: date = DEFAULT_SINCE,
    policy: Policy = DEFAULT_POLICY,
    batches: int = DEFAULT_BATCHES,
    state_dir: Location | None = None,
) -> DataFrame:
    """Stream the item history and return the pending adds for recovered copies."""
    catalog = open_catalog(spark, source)
    folder = resolve_output_folder(spark, state_dir, "recovered-adds")
    job = RecoveredAdds(folder, catalog, since, policy)
    return job.backfill(catalog, batches)
