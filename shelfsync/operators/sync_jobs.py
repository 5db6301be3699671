"""Build sync jobs from settings entries, and the manifest and run report from finished jobs.

An invalid entry is recorded in its row's state instead of raising, so it never blocks other jobs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelfsync.functions.file_names import (
    destination_path,
    feed_file_name,
    file_stem,
    is_portable_stem,
)
from shelfsync.functions.text import is_null_or_empty, parse_integer
from shelfsync.functions.times import date_literal
from shelfsync.operators.feeds import FEED_KEY
from shelfsync.operators.skew import broadcast_if_small
from shelfsync.receiver import ADD, DELETE

JOB_KEY = ["entry_no", "operation"]


def filter_by_tenant(settings: DataFrame, tenant_key: str | None) -> DataFrame:
    """Return the entries that exactly match the tenant key, or all entries if no key is given."""
    return settings.filter(col("tenant_key") == tenant_key) if tenant_key else settings


def build_sync_jobs(settings: DataFrame, run_date: date) -> DataFrame:
    """Build an add job and a delete job per entry, each with its file name and ``state``.

    The state is the first of these that applies:

    - ``skipped_settings``: the entry is missing its key, name or file prefix;
    - ``skipped_collection``: it has no collection for this operation;
    - ``failed``: the key is not a 32-bit integer or the file stem is invalid (see ``error``);
    - ``overwritten``: a later entry writes a file with the same name;
    - ``planned``.
    """
    rename_map = {"add_collection_id": ADD, "delete_collection_id": DELETE}
    id_columns = [column for column in settings.columns if column not in rename_map]
    jobs = settings.withColumnsRenamed(rename_map).unpivot(
        id_columns, [ADD, DELETE], "operation", "collection_id"
    )

    key = col("tenant_key")
    name = col("tenant_name")
    prefix = col("file_prefix")
    collection = col("collection_id")
    stem = col("file_stem")
    state = col("state")
    skipped_state = when(
        is_null_or_empty(key) | is_null_or_empty(name) | is_null_or_empty(prefix),
        "skipped_settings",
    ).when(is_null_or_empty(collection), "skipped_collection")
    error = when(
        col("tenant_id").isNull(), "The tenant key is not a 32-bit integer"
    ).when(
        ~is_portable_stem(stem), "The collection and the prefix do not make a file name"
    )
    failed_state = when(col("error").isNotNull(), "failed")
    last_entry_no = F.max("entry_no").over(
        Window.partitionBy("operation", "file_stem", "state")
    )
    runnable_state = when(col("entry_no") < last_entry_no, "overwritten").otherwise(
        "planned"
    )
    return (
        jobs.withColumn("run_date", date_literal(run_date))
        .withColumn("tenant_id", parse_integer(key, "int").cast("bigint"))
        .withColumn(
            "file_stem",
            when(skipped_state.isNull(), file_stem(collection, prefix, run_date)),
        )
        .withColumn("file_name", feed_file_name(stem, col("operation")))
        .withColumn("error", when(skipped_state.isNull(), error))
        .withColumn("state", coalesce(skipped_state, failed_state))
        .withColumn("state", coalesce(state, runnable_state))
    )


def planned(jobs: DataFrame) -> DataFrame:
    """Return the planned jobs, which are the ones that write a file."""
    return jobs.filter(col("state") == "planned")


def mark_failed_jobs(jobs: DataFrame, error: Column) -> DataFrame:
    """Mark planned jobs as failed where ``error`` is not null, and record the error message."""
    has_failed = (col("state") == "planned") & error.isNotNull()
    return jobs.withColumns(
        {
            "state": when(has_failed, "failed").otherwise(col("state")),
            "error": when(has_failed, error).otherwise(col("error")),
        }
    )


def with_record_counts(jobs: DataFrame, records: DataFrame) -> DataFrame:
    """Add each planned job's feed size as ``record_count``, which is null for other jobs."""
    feed_counts = records.groupBy(FEED_KEY).agg(count("*").alias("record_count"))
    record_count = when(col("state") == "planned", coalesce("record_count", lit(0)))
    return jobs.join(feed_counts, FEED_KEY, "left").withColumn(
        "record_count", record_count
    )


def build_archive_rows(jobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert the jobs' feed lines to the archive schema."""
    return lines.join(broadcast_if_small(jobs), FEED_KEY).select(
        "tenant_id",
        "run_date",
        "operation",
        "collection_id",
        col("line").alias("feed_line"),
    )


def build_manifest(jobs: DataFrame, delivery_enabled: bool) -> DataFrame:
    """Return each planned job's delivery status and destination. Requires ``record_count``."""
    is_missing_config = ~col("has_credentials") | is_null_or_empty(col("remote_dir"))
    delivery_status = (
        when(lit(not delivery_enabled), "disabled")
        .when(is_missing_config, "missing_config")
        .when(col("record_count") == 0, "empty")
        .otherwise("ready")
    )
    destination = destination_path(col("remote_dir"), col("file_stem"))
    return planned(jobs).select(
        "entry_no",
        "operation",
        "file_stem",
        "record_count",
        delivery_status.alias("delivery"),
        when(delivery_status == "ready", destination).alias("destination_stem"),
    )


def build_run_report(jobs: DataFrame) -> DataFrame:
    """Report job outcomes, job counts per outcome and overall success. Requires ``record_count``."""
    state = col("state")
    failure_count = jobs.select(count_if(state == "failed")).scalar()
    return jobs.select(
        "entry_no",
        "operation",
        "tenant_key",
        when(state == "planned", "exported").otherwise(state).alias("outcome"),
        "record_count",
        count("*").over(Window.partitionBy("state")).alias("jobs_with_outcome"),
        (failure_count == 0).alias("run_ok"),
        "error",
    )
