"""Entry points for the nightly sync and its variants. Each returns its results as a DataFrame."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsync.nightly import SyncOptions, prepare_run, run_sync
from shelfsync.operators.feeds import FEED_KEY, build_feed_entries
from shelfsync.operators.skew import broadcast_if_small
from shelfsync.operators.sync_jobs import (
    JOB_KEY,
    build_manifest,
    planned,
    build_sync_jobs,
    with_record_counts,
)
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.receiver import ADD, DELETE
from shelfsync.schedule import DEFAULT_RUN_DATE, get_reference_date
from shelfsync.sinks.delivery import Destination
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.sources.feed_files import (
    fingerprint_files,
    list_feed_files,
    read_feed_lines,
)
from shelfsync.sources.settings import (
    Settings,
    SettingsError,
    check_settings_file,
    load_settings,
    parse_settings,
)
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import resolve_output_folder
from shelfsync.storage.tables import publish_table

_EXAMPLES_DIR = f"file:{Path(__file__).resolve().parent / 'exports'}"
EXAMPLE_QUERY = f"{_EXAMPLES_DIR}/changed_items.sql"
EXAMPLE_TENANT = "203"
EPOCH_DATE = date(1970, 1, 1)


def consortium_sync(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    since: date | None = None,
    tenant_key: str | None = None,
    settings: Settings = None,
    output_dir: Location | None = None,
    delivery_enabled: bool = True,
) -> DataFrame:
    """Run the nightly sync and return the data lines read back from its output files."""
    options = SyncOptions(
        run_date, since, tenant_key, settings, delivery_enabled=delivery_enabled
    )
    result = run_sync(spark, source, output_dir, options)
    files = result.files.select(
        "entry_no", "operation", "tenant_id", "file_stem", "file_name"
    )
    return read_feed_lines(files, result.folder).drop("file_name")


def initial_library_sync(
    spark: SparkSession,
    source: Source,
    *,
    tenant_key: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    since: date = EPOCH_DATE,
    settings: Settings = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Onboard a single library by running an initial load of its entire collection.

    The early ``since`` date widens the lookback window over the current state; it does not replay
    history. Other libraries' output files are left unchanged. ``tenant_key`` is required when
    ``output_dir`` is set; only a trial run in the scratch folder defaults to the example tenant.
    """
    if not tenant_key and output_dir is not None:
        raise SettingsError("Name the library to bring on board by its tenant key")
    return consortium_sync(
        spark,
        source,
        run_date=run_date,
        since=since,
        tenant_key=tenant_key or EXAMPLE_TENANT,
        settings=settings,
        output_dir=output_dir,
    )


def sync_restart(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    settings: Settings = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Simulate a sync interrupted after writing its add files, rerun it and checksum the output.

    The file sizes and checksums must match those of an uninterrupted run.
    """
    options = SyncOptions(run_date, settings=settings)
    partial_run = prepare_run(spark, source, output_dir, options)
    partial_run.write_files(planned(partial_run.jobs).filter(col("operation") == ADD))
    folder = run_sync(spark, source, partial_run.folder, options).folder
    return fingerprint_files(list_feed_files(folder, run_date), folder).drop(
        "file_name"
    )


def custom_query_export(
    spark: SparkSession,
    source: Source,
    *,
    query_file: Location = EXAMPLE_QUERY,
    operation: str = ADD,
    run_date: date = DEFAULT_RUN_DATE,
    since: date | None = None,
    settings: Settings = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Export one operation's files using a custom SQL file and return their headers and records.

    Values are never quoted and may contain line breaks, so the records are taken from the
    DataFrame the files were written from instead of being read back from the files.
    """
    options = SyncOptions(
        run_date,
        since,
        settings=settings,
        operations=[operation],
        query_files={operation: query_file},
    )
    result = run_sync(spark, source, output_dir, options)
    headers = result.files.select(
        "entry_no",
        lit(True).alias("is_header"),
        lit(result.headers[operation]).alias("line"),
    )
    records = result.lines.join(broadcast_if_small(result.files), FEED_KEY).select(
        "entry_no", lit(False).alias("is_header"), "line"
    )
    return headers.union(records)


def replacement_query_sync(
    spark: SparkSession,
    source: Source,
    *,
    add_query: Location = f"{_EXAMPLES_DIR}/faulty.sql",
    delete_query: Location = f"{_EXAMPLES_DIR}/lost_items.sql",
    run_date: date = DEFAULT_RUN_DATE,
    settings: Settings = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Run the sync with custom add and delete queries and return each job's outcome and lines.

    The header row has ``line_no`` 0. A failed job has only that row, with a null ``line``. The
    default queries simulate a run where the add query fails and deletes must still be delivered.
    """
    catalog = open_catalog(spark, source)
    queries = {ADD: add_query, DELETE: delete_query}
    options = SyncOptions(run_date, settings=settings, query_files=queries)
    result = run_sync(spark, catalog, output_dir, options)
    outcomes = result.report.select(*JOB_KEY, "outcome")
    lines = read_feed_lines(
        result.files.select(*JOB_KEY, "file_name"), result.folder, headers=True
    )
    exported_lines = lines.join(broadcast_if_small(outcomes), JOB_KEY)
    planned_jobs = planned(build_sync_jobs(load_settings(catalog, settings), run_date))
    failed_jobs = outcomes.filter(col("outcome") == "failed").join(
        planned_jobs, JOB_KEY, "left_semi"
    )
    return exported_lines.select(*JOB_KEY, "outcome", "line_no", "line").union(
        failed_jobs.select(*JOB_KEY, "outcome", lit(0), lit(None))
    )


def feed_delivery(
    spark: SparkSession,
    source: Source,
    *,
    receiver_dir: Location | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    settings: Settings = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Run the nightly sync, deliver its files to a folder and return each delivery's status."""
    destination = Destination(resolve_output_folder(spark, receiver_dir, "receiver"))
    options = SyncOptions(run_date, settings=settings, destination=destination)
    deliveries = run_sync(spark, source, output_dir, options).deliveries
    return deliveries.select(
        "entry_no", "operation", "destination_stem", "status", "record_count"
    )


def run_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    settings: Settings = None,
    output_dir: Location | None = None,
) -> DataFrame:
    """Run the nightly sync and return the outcome for each settings entry and operation."""
    result = run_sync(
        spark, source, output_dir, SyncOptions(run_date, settings=settings)
    )
    return result.report.drop("error")


def delivery_manifest(
    spark: SparkSession,
    source: Source,
    *,
    delivery_enabled: bool = True,
    run_date: date = DEFAULT_RUN_DATE,
    settings: Settings = None,
    policy: Policy = DEFAULT_POLICY,
    output_dir: Location | None = None,
) -> DataFrame:
    """Write the manifest that a run would produce, without writing or delivering feed files."""
    catalog = open_catalog(spark, source)
    jobs = build_sync_jobs(load_settings(catalog, settings), run_date)
    jobs_with_counts = with_record_counts(
        jobs, build_feed_entries(catalog, get_reference_date(run_date), policy)
    )
    return publish_table(
        build_manifest(jobs_with_counts, delivery_enabled), output_dir, "manifest"
    )


def sync_job_list(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    settings: Settings = None,
) -> DataFrame:
    """List each settings entry's add and delete jobs, their file stems and whether they run."""
    jobs = build_sync_jobs(
        load_settings(open_catalog(spark, source), settings), run_date
    )
    return jobs.select(
        "entry_no", "operation", "tenant_id", "collection_id", "file_stem", "state"
    )


def settings_load(
    spark: SparkSession, source: Source, *, path: Location | None = None
) -> DataFrame:
    """Validate the source's draft settings files, or the file at ``path``, omitting credentials."""
    if path is not None:
        return check_settings_file(spark, path)
    return parse_settings(open_catalog(spark, source)["settings_files"])
