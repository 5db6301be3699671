"""Scratch space on the cluster's shared storage, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfsync.storage.paths import Location, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PROCESS_FOLDER_NAME = f"shelfsync-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> SharedPath:
    """Return the root scratch folder, which is unique to this process."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfsync-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return SharedPath(spark, f"{shared_dir}/{_PROCESS_FOLDER_NAME}")


def new_scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique, unused path under the scratch root."""
    return _get_scratch_root(spark) / f"{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, folder: Location | None, label: str
) -> SharedPath:
    """Return the given folder, or a new scratch folder for a trial run if it is ``None``."""
    return (
        new_scratch_folder(spark, label)
        if folder is None
        else SharedPath(spark, folder)
    )


def write_new(rows: DataFrame, folder: SharedPath) -> DataFrame:
    """Write rows as Parquet to a folder that must not exist yet, and read them back."""
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space to compute it once and truncate its lineage.

    Unlike a cache, the written table survives executor loss, and it gives the optimizer accurate
    size statistics for choosing a join strategy.
    """
    return write_new(rows, new_scratch_folder(rows.sparkSession, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[SharedPath]:
    """Yield a scratch folder and delete it on exit, so long-running jobs do not accumulate files."""
    folder = new_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield write_new(rows, folder)


class IterationCheckpoint:
    """Checkpoints a DataFrame in a loop, deleting each checkpoint once the next is written."""

    def __init__(self, label: str):
        self._label = label
        self._own_folder: SharedPath | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows, then delete the previous checkpoint.

        The rows may derive from the previous checkpoint, which is unreadable after this call.
        """
        folder = new_scratch_folder(rows.sparkSession, self._label)
        checkpoint_df = write_new(rows, folder)
        self.close()
        self._own_folder = folder
        return checkpoint_df

    def close(self) -> None:
        if self._own_folder is not None:
            self._own_folder.remove()
            self._own_folder = None


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data. DataFrames backed by it become unreadable."""
    _get_scratch_root(spark).remove()
