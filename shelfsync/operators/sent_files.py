"""Load the feed files sent by previous runs into cleaned tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit

from shelfsync.functions.file_names import parse_run_date, strip_run_date
from shelfsync.operators.ledger import SENT_FILE_KEY, parse_archive_lines
from shelfsync.sources.feed_files import list_feed_files, read_feed_lines
from shelfsync.storage.partitions import RunDateTableStore
from shelfsync.storage.paths import SharedPath

_FILE_KEY_SCHEMA = (
    "tenant_id bigint, run_date date, operation string, collection_id string"
)
_TABLE_SCHEMAS = {
    "numbers": f"{_FILE_KEY_SCHEMA}, number bigint, lines bigint",
    "quarantine": f"{_FILE_KEY_SCHEMA}, feed_line string",
    "files": (
        f"{_FILE_KEY_SCHEMA}, line_count bigint, bad_lines bigint, distinct_numbers bigint,"
        " repeated_lines bigint"
    ),
}


def read_archive_from_folder(folder: SharedPath, jobs: DataFrame) -> DataFrame:
    """Read the data lines of all feed files in a folder as archive rows.

    The run date is parsed from the file name. The tenant and collection come from the planned job
    with the same file name pattern, and both are null if no job matches.
    """
    stem = col("file_stem")
    job_lookup = jobs.select(
        strip_run_date(stem).alias("series"), "operation", "tenant_id", "collection_id"
    )
    files = (
        list_feed_files(folder)
        .withColumns({"series": strip_run_date(stem), "run_date": parse_run_date(stem)})
        .filter(col("run_date").isNotNull())
        .join(job_lookup, ["series", "operation"], "left")
    )
    return read_feed_lines(files, folder).select(
        *SENT_FILE_KEY, col("line").alias("feed_line")
    )


class SentFileStore:
    """Store for the ``files``, ``numbers`` and ``quarantine`` tables, which are loaded together.

    Each is partitioned by run date. Reloading a date atomically overwrites it in all three tables.
    """

    def __init__(self, folder: SharedPath):
        self._loads = RunDateTableStore(folder, **_TABLE_SCHEMAS)

    def load(self, archive: DataFrame) -> DataFrame:
        """Write the archive rows for complete run dates and return the line counts per file."""
        lines = parse_archive_lines(archive)
        is_valid = col("number").isNotNull()
        numbers = lines.filter(is_valid).groupBy(*SENT_FILE_KEY, "number")
        (run_dates,) = archive.select(collect_set("run_date")).first()
        with self._loads.loading(run_dates) as load:
            numbers = self._loads.write(
                load, "numbers", numbers.agg(count("*").alias("lines"))
            )
            quarantined = self._loads.write(load, "quarantine", lines.filter(~is_valid))
            return self._loads.write(load, "files", _count_lines(numbers, quarantined))

    def read(self, table: str, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows of one of the three tables, optionally filtered by run date."""
        return self._loads.read(table, run_dates)


def _count_lines(numbers: DataFrame, quarantined: DataFrame) -> DataFrame:
    is_valid = col("number").isNotNull()
    line_count = coalesce("lines", lit(1))
    return (
        numbers.unionByName(quarantined.select(SENT_FILE_KEY), allowMissingColumns=True)
        .groupBy(SENT_FILE_KEY)
        .agg(
            F.sum(line_count).alias("line_count"),
            count_if(~is_valid).alias("bad_lines"),
            count_if(is_valid).alias("distinct_numbers"),
            F.sum(line_count - 1).alias("repeated_lines"),
        )
    )
