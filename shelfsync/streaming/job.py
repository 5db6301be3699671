"""Shared logic for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit
from pyspark.sql.streaming import StreamingQuery

from shelfsync.functions.times import time_bucket
from shelfsync.sources.catalog import Catalog
from shelfsync.sources.parquet import get_stored_columns
from shelfsync.sources.schemas import SCHEMAS, conform_to_schema, require_columns
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import temporary_folder, write_new

DEFAULT_BATCHES = 3


class StreamJob(ABC):
    """Base class for a streaming job that keeps its checkpoint and tables in one folder.

    Events are persisted in partitioned tables, and the streaming query itself is stateless.
    Processing is idempotent: a redelivered event has no effect, in any batch and however late. A new
    job on the same folder therefore resumes where the previous one stopped, and backfills can
    alternate with live runs.
    """

    table: ClassVar[str]

    def __init__(self, folder: SharedPath, **settings):
        """Record the ``settings`` that the stored tables depend on.

        Raises ``ValueError`` if the folder was initialized with different settings.
        """
        self.folder = folder
        self.spark = folder.spark
        settings_path = folder / "_settings"
        requested_settings = repr(settings)
        if not settings_path.exists():
            settings_path.create(requested_settings.encode())
        elif (
            stored_settings := settings_path.read_bytes().decode()
        ) != requested_settings:
            raise ValueError(
                f"{folder} was filled with {stored_settings}; use a new folder for {requested_settings}"
            )

    @abstractmethod
    def plan(self, events_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation that selects the events and columns for ``write``."""

    def store(self, batch: DataFrame, folder: SharedPath) -> Any:
        """Materialize a micro-batch and return the input for ``write``, by default the stored rows.

        Subclasses that need batch metrics can observe them here to avoid an extra pass.
        """
        batch.write.parquet(str(folder))
        return self.spark.read.schema(batch.schema).parquet(str(folder))

    @abstractmethod
    def write(self, batch: Any) -> None:
        """Apply one materialized micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all events processed so far."""

    def start(
        self, events_df: DataFrame, checkpoint: Location | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query. The default trigger processes all available data and stops."""
        return (
            self.plan(events_df)
            .writeStream.foreachBatch(lambda batch, _: self._store_and_write(batch))
            .option("checkpointLocation", str(checkpoint or self.folder / "checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def backfill(self, catalog: Catalog, batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Replay all current rows of the catalog's table in micro-batches and return the result.

        The rows are written to a temporary inbox one ``loaded_at`` period at a time, so the
        backfill does not depend on the table's storage layout or on which files were already read.
        """
        events_df = _with_arrival_period(
            conform_to_schema(self.table, catalog[self.table]), batches
        )
        with temporary_folder(self.spark, "backfill") as scratch_dir:
            # Partitioning the write by period would make every task sort its entire input.
            staged_df = write_new(events_df, scratch_dir / "staged")
            inbox = scratch_dir / "inbox"
            for period in range(batches):
                period_df = staged_df.filter(col("period") == period).drop("period")
                if not period_df.isEmpty():
                    period_df.write.parquet(str(inbox / str(period)))
                    stream_df = read_inbox(self.spark, inbox, self.table)
                    self.start(stream_df, scratch_dir / "checkpoint").awaitTermination()
        return self.result()

    def _store_and_write(self, batch: DataFrame) -> None:
        """Materialize the micro-batch before processing it, so the source is read only once."""
        with temporary_folder(self.spark, "batch") as batch_dir:
            self.write(self.store(batch, batch_dir))


def read_inbox(
    spark: SparkSession, inbox: Location, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's rows from all Parquet files under a folder, regardless of file age.

    Each file is read once, so every delivery needs a new file name. Use a backfill for tables whose
    files are rewritten. Raises ``SchemaError`` if the existing files are missing a column.
    """
    existing_df = spark.read.schema(SCHEMAS[table]).parquet(
        str(inbox), recursiveFileLookup=True
    )
    require_columns(table, get_stored_columns(table, existing_df))
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox), recursiveFileLookup=True)


def _with_arrival_period(events_df: DataFrame, num_periods: int) -> DataFrame:
    minute = time_bucket(col("loaded_at"), timedelta(minutes=1))
    first_minute, last_minute = (
        events_df.select(F.min(minute), F.max(minute)).fillna(0).first()
    )
    period = floor(
        (minute - first_minute) * num_periods / (last_minute - first_minute + 1)
    )
    # A live source may gain rows between the two reads, so clamp to the first or last period.
    return events_df.withColumn(
        "period", least(greatest(period, lit(0)), lit(num_periods - 1))
    )
