"""Ingest the catalog into a validated snapshot so that all nightly jobs read the same data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelfsync.concurrency import run_concurrently
from shelfsync.functions.times import month_start
from shelfsync.sources.catalog import (
    ACCEPTED,
    REJECT_REASON,
    ParquetFolder,
    Source,
    open_catalog,
)
from shelfsync.sources.schemas import CATALOG_TABLES, conform_to_schema
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder
from shelfsync.storage.tables import VersionStore, create_empty_df

# Rows with a null in any of these columns are quarantined, since no feed can use them.
REQUIRED_COLUMNS = {
    "item_records": ("bib_id", "branch_id"),
    "control_numbers": ("bib_id", "control_number"),
    "item_history": ("item_id", "changed_at"),
}


def catalog_landing(
    spark: SparkSession, source: Source, *, output_dir: Location | None = None
) -> DataFrame:
    """Ingest the catalog tables into a new snapshot and return row counts for each table.

    A missing column fails the job before any data is copied. Columns that a database's layout
    intentionally omits are also omitted from the snapshot. Rejected rows are written to separate
    partitions that only ``quarantine`` reads. The history is partitioned by month so that the feeds
    can prune older partitions. The snapshot replaces the previous one only after all tables are
    written; use ``latest_snapshot`` to locate it.
    """
    catalog = open_catalog(spark, source)
    tables = {
        name: catalog.select(name, *catalog.store.promised(name))
        for name in CATALOG_TABLES
    }
    with VersionStore(
        resolve_output_folder(spark, output_dir, "snapshots")
    ).writing() as snapshot:
        ingest_tasks = [
            partial(_ingest_table, name, df, snapshot) for name, df in tables.items()
        ]
        row_count_dfs = run_concurrently(spark, ingest_tasks)
    return reduce(DataFrame.union, row_count_dfs)


def latest_snapshot(spark: SparkSession, output_dir: Location) -> SharedPath:
    """Return the path of the latest complete snapshot, a source for the seven catalog tables.

    The snapshot excludes settings, the archive and captured changes. Pass the settings to the job,
    and add other tables with ``Catalog.with_tables``.
    """
    return VersionStore(SharedPath(spark, output_dir)).latest()


def quarantine(spark: SparkSession, snapshot: Location, name: str) -> DataFrame:
    """Return a snapshot table's rejected rows, each with its ``reject_reason``."""
    df = ParquetFolder(snapshot).read_with_rejects(spark, name)
    return df.filter(col(REJECT_REASON) != ACCEPTED)


def _ingest_table(name: str, source: DataFrame, snapshot: SharedPath) -> DataFrame:
    """Write one table to its final location in the snapshot and return its row counts.

    The source is read in a single pass because a live source may change between reads.
    """
    reject_reasons = [
        when(col(column).isNull(), f"null_{column}")
        for column in REQUIRED_COLUMNS.get(name, ())
    ]
    spark = source.sparkSession
    observation = Observation()
    table_path = snapshot / f"{name}.parquet"
    df = conform_to_schema(name, source).observe(observation, count("*").alias("rows"))
    partition_columns = {REJECT_REASON: coalesce(*reject_reasons, lit(ACCEPTED))}
    if name == "item_history":
        partition_columns["change_month"] = month_start(col("changed_at"))
    df.withColumns(partition_columns).write.partitionBy(*partition_columns).parquet(
        str(table_path)
    )
    if not observation.get["rows"]:
        create_empty_df(spark, df.schema).write.parquet(
            f"{table_path}/{REJECT_REASON}={ACCEPTED}"
        )

    is_accepted = col(REJECT_REASON) == ACCEPTED
    written_df = spark.read.schema(df.schema).parquet(str(table_path))
    return written_df.agg(
        lit(name).alias("table_name"),
        lit(observation.get["rows"]).cast("bigint").alias("source_rows"),
        count_if(is_accepted).alias("landed_rows"),
        count_if(~is_accepted).alias("rejected_rows"),
    )
