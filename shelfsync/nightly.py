"""Nightly sync pipeline: read the settings and catalog, deliver feed files and record results."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shelfsync.concurrency import run_concurrently
from shelfsync.operators.feeds import FEED_KEY, build_feed_entries, feed_lines
from shelfsync.operators.skew import broadcast_if_small
from shelfsync.operators.sync_jobs import (
    JOB_KEY,
    build_archive_rows,
    build_manifest,
    planned,
    build_run_report,
    filter_by_tenant,
    build_sync_jobs,
    mark_failed_jobs,
)
from shelfsync.operators.user_query import UserQuery, empty_export
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.receiver import DEFAULT_FORMAT, FEED_HEADER, OPERATIONS, FileFormat
from shelfsync.schedule import get_reference_date
from shelfsync.sinks.delivery import Destination, deliver_files
from shelfsync.sinks.feed_files import SortedLines
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.sources.settings import Settings, load_settings
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.scratch import resolve_output_folder, materialize, write_new
from shelfsync.storage.tables import VersionStore

logger = logging.getLogger(__name__)

RUN_RECORDS_FOLDER = "_runs"


@dataclass(frozen=True)
class SyncOptions:
    """Configuration for a sync run.

    Attributes:
        run_date: The date used in the file names.
        since: First day of changes to include. Defaults to two days before the run date.
        tenant_key: Restricts the run to the settings entries with exactly this key.
        settings: A settings table or the path of a JSON file. Defaults to the source's table.
        operations: The feeds to produce.
        query_files: SQL files that override the built-in rule of an operation.
        policy: The status rules of the built-in feeds.
        file_format: Byte-order mark and line ending options.
        delivery_enabled: If false, no file is marked as ready for delivery.
        destination: Where to deliver ready files. If unset, delivery is left to downstream
            consumers of the manifest.
    """

    run_date: date
    since: date | None = None
    tenant_key: str | None = None
    settings: Settings = None
    operations: Sequence[str] = OPERATIONS
    query_files: Mapping[str, Location] = field(default_factory=dict)
    policy: Policy = DEFAULT_POLICY
    file_format: FileFormat = DEFAULT_FORMAT
    delivery_enabled: bool = True
    destination: Destination | None = None

    def __post_init__(self):
        if not self.operations or not {*self.operations, *self.query_files} <= {
            *OPERATIONS
        }:
            raise ValueError(f"The operations of a run are one or both of {OPERATIONS}")


@dataclass(frozen=True)
class SyncResult:
    """Outputs of a sync run. All tables are read from storage, so using them recomputes nothing.

    Attributes:
        folder: The output folder.
        jobs: Every job with its final ``state`` and, if it failed, the ``error``.
        headers: The header line of each operation's files.
        lines: The exported ``line`` rows per ``tenant_id`` and ``operation``.
        manifest: The delivery status and target of each file.
        report: The outcome of every job, including the ``error`` of failed jobs.
        deliveries: The outcome of every delivery, if the run had a destination.
    """

    folder: SharedPath
    jobs: DataFrame
    headers: Mapping[str, str]
    lines: DataFrame
    manifest: DataFrame
    report: DataFrame
    deliveries: DataFrame | None

    @property
    def files(self) -> DataFrame:
        """The jobs whose file was written, with ``file_name`` and ``record_count``."""
        return planned(self.jobs)

    def sent_lines(self) -> DataFrame:
        """Return archive rows for delivered files, or ready files if there was no destination."""
        sent_files = self.manifest.filter(col("delivery") == "ready")
        if self.deliveries is not None:
            sent_files = self.deliveries.filter(col("status") == "delivered")
        return build_archive_rows(
            self.files.join(sent_files, JOB_KEY, "left_semi"), self.lines
        )

    def failures(self) -> list[str]:
        """Return an error message for each failed job and each failed delivery."""
        failed = self.jobs.filter(col("state") == "failed").select(*JOB_KEY, "error")
        if self.deliveries is not None:
            undelivered = self.deliveries.filter(col("status") == "failed")
            failed = failed.union(undelivered.select(*JOB_KEY, "error"))
        return [
            f"Entry {entry}, {op}: {error}"
            for entry, op, error in sorted(failed.collect())
        ]


@dataclass(frozen=True)
class PreparedRun:
    """A run whose jobs and lines are computed but not yet written to the output folder."""

    options: SyncOptions
    folder: SharedPath
    jobs: DataFrame
    headers: Mapping[str, str]
    lines: SortedLines

    def write_files(self, jobs: DataFrame) -> DataFrame:
        """Write the files of planned jobs, marking a job as failed if its write fails."""
        written = self.lines.write_files(
            jobs, self.headers, self.folder, self.options.file_format
        )
        return mark_failed_jobs(written, col("refusal")).drop("refusal")

    def finish(self, written_jobs: DataFrame) -> SyncResult:
        """Write the manifest and the report, then deliver the files marked as ready."""
        not_run = self.jobs.filter(col("state") != "planned")
        jobs = written_jobs.unionByName(not_run, allowMissingColumns=True)
        tables = {
            "manifest": build_manifest(written_jobs, self.options.delivery_enabled),
            "report": build_run_report(jobs),
        }
        deliveries = None
        with VersionStore(self.folder / RUN_RECORDS_FOLDER).writing() as run_dir:
            writes = [
                partial(write_new, df, run_dir / name) for name, df in tables.items()
            ]
            manifest, report = run_concurrently(self.folder.spark, writes)
            if self.options.destination is not None:
                delivery_results = deliver_files(
                    manifest, self.folder, self.options.destination
                )
                deliveries = write_new(delivery_results, run_dir / "deliveries")
        logger.info("Recorded the run in %s", run_dir)
        lines = self.lines.rows
        return SyncResult(
            self.folder, jobs, self.headers, lines, manifest, report, deliveries
        )


def run_sync(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None,
    options: SyncOptions,
) -> SyncResult:
    """Write the feed files of all configured libraries, deliver them and record the outcome.

    Missing or malformed settings, a missing query file, or a missing column required by the
    built-in rules raise before any file is written. An invalid entry, an invalid query, a value on
    which a query fails, or a failed write or delivery is recorded and fails only the affected jobs.
    A run is safe to retry at any point: it overwrites files with the same names and leaves all
    others untouched. Its tables are written to a new version under ``_runs`` in the output folder.
    """
    run = prepare_run(spark, source, output_dir, options)
    return run.finish(run.write_files(planned(run.jobs)))


def prepare_run(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None,
    options: SyncOptions,
) -> PreparedRun:
    """Load the settings and any query files, build the jobs and compute their feed lines."""
    catalog = open_catalog(spark, source)
    since = get_reference_date(options.run_date, options.since)
    entries = filter_by_tenant(
        load_settings(catalog, options.settings), options.tenant_key
    )
    is_requested = col("operation").isin(*options.operations)
    jobs = materialize(
        build_sync_jobs(entries, options.run_date).filter(is_requested), "jobs"
    )
    logger.info(
        "Computing the feeds of %s with changes since %s", options.run_date, since
    )

    headers = dict.fromkeys(options.operations, FEED_HEADER)
    line_dfs = []
    feeds = planned(jobs).select(FEED_KEY)
    for operation in sorted(headers.keys() & options.query_files.keys()):
        matches_operation = col("operation") == operation
        try:
            query = UserQuery(catalog, options.query_files[operation], since)
            exported, failures = query.export(feeds.filter(matches_operation))
            headers[operation], error = query.header, _error_by_tenant(failures)
        except AnalysisException as exc:
            reason = str(exc).strip().splitlines()[0]
            exported, error = empty_export(spark), lit(f"The query is faulty: {reason}")
        line_dfs.append(exported.withColumn("operation", lit(operation)))
        jobs = mark_failed_jobs(jobs, when(matches_operation, error))
    if default_operations := list(headers.keys() - options.query_files.keys()):
        default_feeds = feeds.filter(col("operation").isin(default_operations))
        line_dfs.append(
            _build_default_feed_lines(catalog, default_feeds, since, options)
        )

    folder = resolve_output_folder(spark, output_dir, "feeds")
    sorted_lines = SortedLines(reduce(DataFrame.unionByName, line_dfs))
    return PreparedRun(options, folder, jobs, headers, sorted_lines)


def _build_default_feed_lines(
    catalog: Catalog, feeds: DataFrame, since: date, options: SyncOptions
) -> DataFrame:
    """Build the lines of the given feeds using the built-in rules, which define no sort order."""
    scoped = catalog.for_tenants(feeds)
    entries = build_feed_entries(
        scoped.with_own_items() if options.tenant_key else scoped, since, options.policy
    )
    lines = feed_lines(entries.join(broadcast_if_small(feeds), FEED_KEY, "left_semi"))
    return lines.withColumn("position", lit(0).cast("bigint"))


def _error_by_tenant(failures: Mapping[int, str]) -> Column:
    """Return a column with the error message of each row's tenant, or null if it has none."""
    messages = [
        when(col("tenant_id") == tenant, error) for tenant, error in failures.items()
    ]
    return coalesce(*messages, lit(None))
