"""Versioned Parquet tables, where changes add a new version instead of overwriting one.

A version is a numbered subfolder that becomes visible only once its commit marker exists. An
interrupted write therefore leaves the previous contents readable, even on stores without atomic
rename. Each table supports one writer at a time. This module never deletes data;
``VersionStore.superseded`` lists the versions that a retention job can remove.
"""

import json
import re
import secrets
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsync.session import get_shuffle_partitions, estimate_task_count
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder

COMMIT_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"
MAX_INCREMENTS = 16
_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<kind>full|increment)-[0-9a-f]+"
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. one row per library or file, that needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def repartition_evenly_by_range(
    rows: DataFrame, *columns: str, size: int = 0
) -> DataFrame:
    """Repartition rows into sorted ranges of roughly equal size for a partitioned write.

    With the partition columns first, a small partition gets one file and a large one many writers.
    If the row count is passed as ``size``, large inputs get more ranges instead of larger ones.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if size:
        num_partitions = max(
            num_partitions, estimate_task_count(rows.sparkSession, size)
        )
    return rows.repartitionByRange(num_partitions, *columns).sortWithinPartitions(
        *columns
    )


def append(rows: DataFrame, folder: SharedPath, *partition: str) -> None:
    """Append rows to a Parquet folder.

    Hadoop's output committer commits all finished tasks with the same application attempt ID,
    including those left behind by a killed writer, so each append uses its own random ID.
    """
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.parquet(str(folder), "append", partitionBy=list(partition))


def write_partitions(rows: DataFrame, folder: SharedPath, partition: str) -> None:
    """Append rows to a partitioned folder, rebalancing large partitions across several writers."""
    append(rows.hint("rebalance", partition), folder, partition)


def read_partitions(
    folder: SharedPath,
    schema: StructType,
    partition: str | None = None,
    values: Iterable | None = None,
) -> DataFrame:
    """Read a whole folder, or only the given partitions without listing files in the others."""
    if values is None:
        paths = [str(folder)] if folder.exists() else []
    else:
        partition_dirs = {f"{partition}={value}" for value in values}.intersection(
            folder.names()
        )
        paths = [f"{folder}/{name}" for name in sorted(partition_dirs)]
    if not paths:
        return create_empty_df(folder.spark, schema)
    reader = folder.spark.read.schema(schema).option("basePath", str(folder))
    return reader.parquet(*paths).selectExpr(schema.names)


class VersionStore:
    """Manages the numbered versions in a folder."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def _names(self) -> list[re.Match]:
        return [
            match
            for name in self.folder.names()
            if (match := _VERSION_NAME_PATTERN.fullmatch(name))
        ]

    @contextmanager
    def writing(self, increment: bool = False) -> Iterator[SharedPath]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        version_number = (
            max((int(match["number"]) for match in self._names()), default=0) + 1
        )
        kind = "increment" if increment else "full"
        version = self.folder / f"{version_number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield version
        (version / COMMIT_MARKER).create()

    def current(self) -> list[SharedPath]:
        """Return the latest committed full version and the increments after it, oldest first."""
        versions = []
        for match in reversed(self._names()):
            version = self.folder / match.string
            if (version / COMMIT_MARKER).exists():
                versions.insert(0, version)
                if match["kind"] == "full":
                    break
        return versions

    def latest(self) -> SharedPath:
        """Return the latest committed version."""
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"No complete version in {self.folder}")
        return versions[-1]

    def superseded(self) -> list[SharedPath]:
        """Return all versions, committed or not, that precede the latest full version."""
        current = self.current()
        versions = [self.folder / match.string for match in self._names()]
        return [
            version
            for version in versions
            if current and str(version) < str(current[0])
        ]


def publish_table(
    rows: DataFrame,
    folder: Location | None,
    label: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write rows as a new full version of the table in ``folder``, and read them back.

    If ``folder`` is ``None``, the table is written to a scratch folder prefixed with ``label``.
    """
    spark = rows.sparkSession
    data_columns = [column for column in rows.columns if column not in partition_by]
    balanced_df = (
        repartition_evenly_by_range(rows, *partition_by, *data_columns)
        if partition_by
        else rows
    )
    with VersionStore(resolve_output_folder(spark, folder, label)).writing() as version:
        balanced_df.write.partitionBy(*partition_by).parquet(str(version))
        (version / SCHEMA_FILE).create(rows.schema.json().encode())
    return _read_version(version)


def read_table(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the latest version that ``publish_table`` wrote to a folder."""
    return _read_version(VersionStore(SharedPath(spark, folder)).latest())


def _read_version(version: SharedPath) -> DataFrame:
    """Read a version using its saved schema.

    The data files alone record neither partition column types nor an empty table's schema.
    """
    schema = StructType.fromJson(json.loads((version / SCHEMA_FILE).read_bytes()))
    return version.spark.read.schema(schema).parquet(str(version)).select(schema.names)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, where upserts write only changed rows.

    It may be partitioned by a column whose value never changes for a given key.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        key: Sequence[str],
        partition: str | None = None,
    ):
        self._spark = folder.spark
        self._versions = VersionStore(folder)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._partition = partition

    def exists(self) -> bool:
        return bool(self._versions.current())

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later writes."""
        version_dfs = [
            read_partitions(version, self._schema, self._partition, partitions)
            for version in self._versions.current()
        ]
        base_df, *increment_dfs = version_dfs or [
            create_empty_df(self._spark, self._schema)
        ]
        if not increment_dfs:
            return base_df
        numbered_dfs = (
            df.withColumn("step", lit(i)) for i, df in enumerate(increment_dfs)
        )
        updates_df = reduce(DataFrame.union, numbered_dfs)
        unchanged_df = base_df.join(updates_df, self._key, "left_anti")
        if len(increment_dfs) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(self._key).orderBy(desc("step"))
            )
            updates_df = updates_df.withColumn("age", recency_rank).where(
                col("age") == 1
            )
        return unchanged_df.selectExpr(self._schema.names).union(
            updates_df.selectExpr(self._schema.names)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's entire contents with the given rows."""
        self._write(rows, increment=False)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update rows by key. The input must have one row per key.

        Increments are periodically compacted into a full version to keep reads cheap.
        """
        version_count = len(self._versions.current())
        self._write(rows, increment=version_count > 0)
        if version_count > MAX_INCREMENTS:
            self.replace(self.read())

    def _write(self, rows: DataFrame, increment: bool) -> None:
        rows = rows.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        with self._versions.writing(increment) as version:
            if self._partition:
                write_partitions(rows, version, self._partition)
            else:
                rows.write.parquet(str(version))
