"""Deliver completed feed files to the receiver."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfsync.functions.file_names import feed_file_name
from shelfsync.storage.file_actions import for_each_file
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.tasks.files import deliver


@dataclass(frozen=True)
class Destination:
    """The receiver's root folder, such as a mount or bucket, and the delivery retry settings."""

    folder: Location
    attempts: int = 2
    pause_seconds: float = 5.0

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("A delivery needs at least one attempt")


def deliver_files(
    manifest: DataFrame, output_dir: SharedPath, destination: Destination
) -> DataFrame:
    """Copy the files marked ready in the manifest in parallel, isolating failures per file.

    Returns one row per ready file with its ``status`` (``delivered`` or ``failed``), the number of
    ``attempts``, the ``record_count`` read back from the destination and the last ``error``.
    """
    operation = col("operation")
    ready_files = manifest.filter(col("delivery") == "ready").select(
        "entry_no",
        "operation",
        "destination_stem",
        feed_file_name(col("file_stem"), operation).alias("file_name"),
        feed_file_name(col("destination_stem"), operation).alias("destination"),
    )
    receiver_dir = SharedPath(manifest.sparkSession, destination.folder)
    deliver_file = partial(
        deliver,
        output_dir.uri,
        receiver_dir.uri,
        destination.attempts,
        destination.pause_seconds,
    )
    result_schema = "status string, record_count bigint, attempts int, error string"
    return for_each_file(ready_files, deliver_file, returns=result_schema).drop(
        "file_name", "destination"
    )
