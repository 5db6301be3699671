"""Write one named, sorted feed file per job."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from shelfsync.receiver import DEFAULT_FORMAT, FileFormat
from shelfsync.storage.file_actions import for_each_file
from shelfsync.storage.paths import SharedPath
from shelfsync.storage.scratch import new_scratch_folder, write_new
from shelfsync.storage.tables import repartition_evenly_by_range
from shelfsync.tasks.files import assemble

_FEED_KEY = ["operation", "tenant_id"]


class SortedLines:
    """Staged feed lines, sorted by ``operation``, ``tenant_id``, ``position`` and ``line``.

    Lines are range-partitioned evenly to avoid skew, so a library with a third of the lines gets a
    third of the tasks. Writing a feed file then only requires streaming its part files in order.
    """

    def __init__(self, lines: DataFrame):
        self._parts = new_scratch_folder(lines.sparkSession, "feed-lines")
        self.rows = write_new(
            repartition_evenly_by_range(lines, *_FEED_KEY, "position", "line"),
            self._parts,
        )

    def write_files(
        self,
        jobs: DataFrame,
        headers: Mapping[str, str],
        folder: SharedPath,
        file_format: FileFormat = DEFAULT_FORMAT,
    ) -> DataFrame:
        """Write each job's file, atomically replacing any existing file with the same name.

        Args:
            jobs: Rows with ``operation``, ``tenant_id``, a unique ``file_name`` and any other columns.
            headers: Header line for each operation.
            folder: Output folder.
            file_format: Byte order mark and line ending options.

        Returns:
            The jobs with ``record_count`` on success, or the write error in ``refusal``.
        """
        part_files = self.rows.groupBy(_FEED_KEY).agg(
            collect_set("_metadata.file_name").alias("parts")
        )
        preambles = {
            operation: file_format.preamble(header)
            for operation, header in headers.items()
        }
        write_file = partial(
            assemble, self._parts.uri, folder.uri, preambles, file_format.line_end
        )
        result_schema = "record_count bigint, refusal string"
        return for_each_file(
            jobs.join(part_files, _FEED_KEY, "left"), write_file, result_schema
        ).drop("parts")
