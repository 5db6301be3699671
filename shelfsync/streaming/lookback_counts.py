"""Running counts of losses and recoveries over the nightly runs' lookback windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, date_sub, explode

from shelfsync.functions.statuses import status_in
from shelfsync.operators.items import with_tenant
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import LOOKBACK_DAYS
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.storage.partitions import EventLog
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder
from shelfsync.storage.tables import KeyedTable
from shelfsync.streaming.job import DEFAULT_BATCHES, StreamJob

_EVENTS_SCHEMA = (
    "history_id bigint, branch_id bigint, changed_at timestamp_ntz, is_loss boolean,"
    " is_recovery boolean"
)
_DAILY_KEY = ["branch_id", "change_date"]
_DAILY_COUNTS_SCHEMA = (
    "branch_id bigint, change_date date, losses bigint, recoveries bigint"
)


class LookbackCounts(StreamJob):
    """Counts events by the library where they occurred, in sliding windows starting each midnight.

    Counts are stored per branch and day, and each micro-batch recomputes only the affected days.
    """

    table = "item_history"

    def __init__(
        self, folder: SharedPath, catalog: Catalog, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(
            folder,
            recoverable=sorted(policy.recoverable),
            circulating=sorted(policy.circulating),
        )
        self._catalog = catalog
        self._policy = policy
        self._events = EventLog(folder / "events", _EVENTS_SCHEMA)
        self._days = KeyedTable(folder / "days", _DAILY_COUNTS_SCHEMA, _DAILY_KEY)

    def plan(self, events_df: DataFrame) -> DataFrame:
        lost = self._policy.recoverable
        circulating = self._policy.circulating
        is_loss = status_in("new_item_status", lost)
        is_recovery = status_in("old_item_status", lost) & status_in(
            "new_item_status", circulating
        )
        flags = [is_loss.alias("is_loss"), is_recovery.alias("is_recovery")]
        relevant_df = events_df.filter(is_loss | is_recovery)
        return relevant_df.select(
            "history_id", "branch_id", "changed_at", *flags
        ).dropna()

    def write(self, batch: DataFrame) -> None:
        affected_dates = self._events.add(batch)
        affected_keys_df = batch.select(
            "branch_id", col("changed_at").cast("date").alias("change_date")
        )
        self._days.upsert(
            self._events.read(affected_dates)
            .groupBy(_DAILY_KEY)
            .agg(
                count_if("is_loss").alias("losses"),
                count_if("is_recovery").alias("recoveries"),
            )
            .join(affected_keys_df.distinct(), _DAILY_KEY)
        )

    def result(self) -> DataFrame:
        period_starts = array(
            [date_sub("change_date", offset) for offset in range(LOOKBACK_DAYS)]
        )
        return (
            with_tenant(self._days.read(), self._catalog)
            .withColumn("period_start", explode(period_starts))
            .groupBy("tenant_id", "period_start")
            .agg(
                F.sum("losses").alias("losses"), F.sum("recoveries").alias("recoveries")
            )
        )


def stream_lookback_counts(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = DEFAULT_POLICY,
    batches: int = DEFAULT_BATCHES,
    state_dir: Location | None = None,
) -> DataFrame:
    """Stream the item history and return loss and recovery counts per library and window."""
    catalog = open_catalog(spark, source)
    job = LookbackCounts(
        resolve_output_folder(spark, state_dir, "lookback-counts"), catalog, policy
    )
    return job.backfill(catalog, batches)
