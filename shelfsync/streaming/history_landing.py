"""Continuous, exactly-once ingestion of item status history events."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit
from pyspark.sql.types import DateType, StructField, StructType

from shelfsync.session import estimate_task_count
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.sources.schemas import SCHEMAS
from shelfsync.storage.partitions import EventLog, event_stats, deduplicate_new_events
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder
from shelfsync.storage.tables import append, read_partitions
from shelfsync.streaming.job import DEFAULT_BATCHES, StreamJob

_QUARANTINE_SCHEMA = StructType(
    [*SCHEMAS["item_history"], StructField("change_date", DateType())]
)


class _Batch(NamedTuple):
    """A materialized micro-batch with the ``event_stats`` of its valid and invalid events."""

    rows: DataFrame
    usable: Row
    damaged: Row


class HistoryLanding(StreamJob):
    """Appends each event once to a date-partitioned table, or to a quarantine table if invalid."""

    table = "item_history"

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self._landed = EventLog(folder / "landed", SCHEMAS[self.table].toDDL())
        self._most_landed: int | None = None

    def backfill(self, catalog: Catalog, batches: int = DEFAULT_BATCHES) -> DataFrame:
        # If the table starts empty, the input row count bounds its size, so ``result`` can skip a count.
        self._most_landed = None if self._landed.exists() else 0
        try:
            return super().backfill(catalog, batches)
        finally:
            self._most_landed = None

    def plan(self, events_df: DataFrame) -> DataFrame:
        return events_df.withColumn("change_date", col("changed_at").cast("date"))

    def store(self, batch: DataFrame, folder: SharedPath) -> _Batch:
        observation = Observation()
        valid_stats = event_stats(_is_valid_event())
        invalid_stats = event_stats(~_is_valid_event())
        observed_df = batch.observe(
            observation, valid_stats.alias("usable"), invalid_stats.alias("damaged")
        )
        stored_df = super().store(observed_df, folder)
        return _Batch(stored_df, **observation.get)

    def write(self, batch: _Batch) -> None:
        self._landed.add(batch.rows.filter(_is_valid_event()), batch.usable)
        if self._most_landed is not None:
            self._most_landed += batch.usable.size
        invalid_count, min_id, max_id, _ = batch.damaged
        if min_id is not None:
            existing_df = self.quarantine().filter(
                col("history_id").between(min_id, max_id)
            )
            new_df = deduplicate_new_events(
                batch.rows.filter(~_is_valid_event()), invalid_count, existing_df
            )
            append(new_df.hint("rebalance"), self.folder / "quarantine")

    def landed(self) -> DataFrame:
        """Return the landed events. Filtering on ``change_date`` prunes partitions."""
        return self._landed.read()

    def quarantine(self) -> DataFrame:
        """Return the events quarantined for a null ``item_id`` or ``changed_at``."""
        return read_partitions(self.folder / "quarantine", _QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        events_df = self.landed().select("change_date", "item_id")
        estimated_rows = (
            events_df.count() if self._most_landed is None else self._most_landed
        )
        # Nearly every event is a distinct (date, item) pair that a task must hold in memory.
        landed_counts_df = (
            events_df.repartition(
                estimate_task_count(self.spark, estimated_rows), *events_df.columns
            )
            .groupBy("change_date")
            .agg(
                count("*").alias("landed_rows"),
                count_distinct("item_id").alias("item_count"),
            )
        )
        quarantined_df = self.quarantine().select(
            "change_date", lit(1).alias("quarantined_rows")
        )
        count_columns = ["landed_rows", "quarantined_rows", "item_count"]
        return (
            landed_counts_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("change_date")
            .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns))
        )


def _is_valid_event() -> Column:
    return col("item_id").isNotNull() & col("changed_at").isNotNull()


def stream_history_landing(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_BATCHES,
    state_dir: Location | None = None,
) -> DataFrame:
    """Ingest the item history as a stream and return daily landed and quarantined event counts."""
    job = HistoryLanding(resolve_output_folder(spark, state_dir, "history-landing"))
    return job.backfill(open_catalog(spark, source), batches)
