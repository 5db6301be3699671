"""Read feed files back from a folder."""

import re
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    sha2,
    when,
)

from shelfsync.functions.text import is_full_match
from shelfsync.receiver import FILE_SUFFIXES
from shelfsync.storage.file_actions import for_each_file
from shelfsync.storage.paths import SharedPath
from shelfsync.storage.scratch import new_scratch_folder
from shelfsync.storage.tables import create_small_df
from shelfsync.tasks.files import Folder, copy_to_alias, measure

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]*"


def read_feed_lines(
    files: DataFrame, folder: SharedPath, headers: bool = False
) -> DataFrame:
    """Join each ``file_name`` to that file's data lines, adding ``line_no`` and ``line``.

    Large files are read in splits. A line's number is its position within its split plus the line
    count of all preceding splits, so no task has to process a whole file. If ``headers`` is true,
    the header is included as line 0.
    """
    aliased_files, text_df = _open_files(files, folder)
    lines = text_df.select(
        col("_metadata.file_name").alias("alias"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("sequence"),
        "line",
    )
    running_total = F.sum("count").over(Window.partitionBy("alias").orderBy("split"))
    offsets = (
        lines.groupBy("alias", "split")
        .count()
        .select("alias", "split", (running_total - col("count")).alias("offset"))
    )
    position_in_split = row_number().over(
        Window.partitionBy("alias", "split").orderBy("sequence")
    )
    return (
        lines.withColumn("place", position_in_split)
        .join(offsets.join(aliased_files, "alias"), ["alias", "split"])
        .select(
            *files.columns, (col("offset") + col("place") - 1).alias("line_no"), "line"
        )
        .filter(col("line_no") >= (0 if headers else 1))
    )


def _open_files(files: DataFrame, folder: SharedPath) -> tuple[DataFrame, DataFrame]:
    """Return ``files`` with the ``alias`` Spark reads each by, and a DataFrame of their lines.

    File names come from the settings. Spark skips some names as hidden files and treats others as
    glob patterns, so a file with an unsafe name is read from a safely named copy.
    """
    file_name = col("file_name")
    is_safe_name = is_full_match(file_name, _SAFE_NAME_PATTERN)
    aliased_files = files.withColumn(
        "alias", when(is_safe_name, file_name).otherwise(sha2(file_name, 256))
    )
    aliases = dict(aliased_files.select("file_name", "alias").collect())
    folders = [folder] if aliases else []
    if any(original != alias for original, alias in aliases.items()):
        staging_dir = new_scratch_folder(folder.spark, "renamed-files")
        for_each_file(
            aliased_files.filter(~is_safe_name),
            partial(copy_to_alias, folder.uri, staging_dir.uri),
        )
        folders.append(staging_dir)
    alias_glob = "{" + ",".join(aliases.values()) + "}"
    reader = folder.spark.read.schema("line string")
    return aliased_files, reader.text(
        list(map(str, folders)), pathGlobFilter=alias_glob
    )


def list_feed_files(folder: SharedPath, run_date: date | None = None) -> DataFrame:
    """List feed files as ``file_name``, ``file_stem`` and ``operation``, optionally for one date."""
    date_pattern = f"{run_date:%Y%m%d}" if run_date else "[0-9]{8}"
    rows = [
        (name, match[1], operation)
        for name in Folder(folder.uri).names()
        for operation, suffix in FILE_SUFFIXES.items()
        if (match := re.fullmatch(rf"(.+\.{date_pattern})\.{re.escape(suffix)}", name))
    ]
    return create_small_df(
        folder.spark, rows, "file_name string, file_stem string, operation string"
    )


def fingerprint_files(files: DataFrame, folder: SharedPath) -> DataFrame:
    """Add the line count, byte size and SHA-256 of each ``file_name``, excluding its header."""
    result_schema = "record_count bigint, body_bytes bigint, body_sha256 string"
    return for_each_file(files, partial(measure, folder.uri), result_schema)
