"""Partitioned tables whose reads scan only the requested partitions."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfsync.operators.skew import MAX_BROADCAST_ROWS
from shelfsync.session import get_shuffle_partitions, estimate_task_count
from shelfsync.storage.paths import SharedPath
from shelfsync.storage.tables import (
    KeyedTable,
    VersionStore,
    append,
    repartition_evenly_by_range,
    create_empty_df,
    read_partitions,
    write_partitions,
)


def event_stats(condition: Column) -> Column:
    """Aggregate the events that match ``condition`` into a struct of statistics.

    The fields are the row count (``size``), the minimum and maximum ``history_id`` (``lowest`` and
    ``highest``) and the distinct change dates (``days``).
    """
    history_id = when(condition, col("history_id"))
    return struct(
        count(when(condition, 1)).alias("size"),
        F.min(history_id).alias("lowest"),
        F.max(history_id).alias("highest"),
        collect_set(when(condition, col("changed_at").cast("date"))).alias("days"),
    )


def deduplicate_new_events(
    events_df: DataFrame, size: int, seen: DataFrame
) -> DataFrame:
    """Deduplicate events by ``history_id`` and drop those already in the stored table ``seen``.

    ``size`` is the number of input events. Duplicates are dropped after the shuffle, because
    map-side deduplication would make each task hold every event it reads.
    """
    num_tasks = estimate_task_count(events_df.sparkSession, size + seen.count())
    deduplicated_df = events_df.repartition(num_tasks, "history_id").dropDuplicates(
        ["history_id"]
    )
    return deduplicated_df.join(seen, "history_id", "left_anti")


class EventLog:
    """History events, deduplicated by ``history_id`` and partitioned by ``change_date``.

    New events are checked against the table itself, so duplicates are detected however late they
    arrive, and there is no separate state that grows with the history.
    """

    def __init__(self, folder: SharedPath, schema: str):
        self._folder = folder
        self._schema = StructType.fromDDL(f"{schema}, change_date date")

    def exists(self) -> bool:
        return self._folder.exists()

    def add(self, events_df: DataFrame, stats: Row | None = None) -> list[date]:
        """Append the new events of a materialized batch and return the dates of all its events.

        Deduplication reads only the batch's date partitions and ID range. Computing those takes an
        extra pass over the events, unless their ``event_stats`` are passed as ``stats``.
        """
        events_df = events_df.withColumn("change_date", col("changed_at").cast("date"))
        size, min_id, max_id, days = (
            stats or events_df.select(event_stats(lit(True))).first()[0]
        )
        if days:
            existing_df = self.read(days).filter(
                col("history_id").between(min_id, max_id)
            )
            new_df = deduplicate_new_events(events_df, size, existing_df).select(
                self._schema.names
            )
            sorted_df = repartition_evenly_by_range(
                new_df, "change_date", "history_id", size=size
            )
            append(sorted_df, self._folder, "change_date")
        return days

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the events for the given dates, or all events by default."""
        return read_partitions(self._folder, self._schema, "change_date", days)


class BucketedTable:
    """A keyed table, hash-partitioned on one column for selective lookups.

    The bucket count is fixed at the session's shuffle partition count when the folder is first used.
    """

    def __init__(
        self, folder: SharedPath, schema: str, key: Sequence[str], bucket_column: str
    ):
        bucket_count_path = folder / "_buckets"
        if not bucket_count_path.exists():
            bucket_count_path.create(b"%d" % get_shuffle_partitions(folder.spark))
        self._bucket = pmod(
            xxhash64(bucket_column), lit(int(bucket_count_path.read_bytes()))
        )
        self._table = KeyedTable(
            folder, f"{schema}, bucket bigint", key, partition="bucket"
        )

    def exists(self) -> bool:
        return self._table.exists()

    def replace(self, rows: DataFrame) -> None:
        self._table.replace(rows.withColumn("bucket", self._bucket))

    def upsert(self, rows: DataFrame) -> None:
        self._table.upsert(rows.withColumn("bucket", self._bucket))

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table to a materialized ``lookup_df``, reading only the relevant buckets.

        All columns of ``lookup_df`` are used as the join key.
        """
        buckets, row_count = lookup_df.select(
            collect_set(self._bucket), count("*")
        ).first()
        keys_df = (
            broadcast(lookup_df)
            if row_count <= MAX_BROADCAST_ROWS
            else lookup_df.distinct()
        )
        return (
            self._table.read(buckets)
            .drop("bucket")
            .join(keys_df, lookup_df.columns, "left_semi")
        )


class RunDateTableStore:
    """A group of tables that are loaded together and partitioned by ``run_date``.

    Each load is a separate version. For each date, readers see the latest load that covers it.
    Reloading a date therefore replaces it atomically in all tables, even where the new load has no
    rows for it, and leaves other dates unchanged.
    """

    _DATES = "_dates.json"

    def __init__(self, folder: SharedPath, **schemas: str):
        self._spark = folder.spark
        self._loads = VersionStore(folder)
        self._schemas = {
            table: StructType.fromDDL(ddl) for table, ddl in schemas.items()
        }

    @contextmanager
    def loading(self, run_dates: Iterable[date]) -> Iterator[SharedPath]:
        """Yield the path of a new load and commit it if the block exits without an error."""
        with self._loads.writing(increment=True) as load_path:
            yield load_path
            (load_path / self._DATES).create(
                json.dumps(sorted(map(str, run_dates))).encode()
            )

    def write(self, load_path: SharedPath, table: str, rows: DataFrame) -> DataFrame:
        """Write one table of a load and return a DataFrame that reads the written files."""
        write_partitions(
            rows.select(self._schemas[table].names), load_path / table, "run_date"
        )
        return read_partitions(load_path / table, self._schemas[table])

    def read(self, table: str, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for the given run dates (default: all), skipping superseded files."""
        schema = self._schemas[table]
        dfs = []
        covered_dates = set()
        requested_dates = None if run_dates is None else set(map(str, run_dates))
        for load_path in reversed(self._loads.current()):
            active_dates = (
                set(json.loads((load_path / self._DATES).read_bytes())) - covered_dates
            )
            covered_dates |= active_dates
            if dates := (
                active_dates
                if requested_dates is None
                else active_dates & requested_dates
            ):
                dfs.append(
                    read_partitions(load_path / table, schema, "run_date", dates)
                )
        return reduce(DataFrame.union, dfs or [create_empty_df(self._spark, schema)])
