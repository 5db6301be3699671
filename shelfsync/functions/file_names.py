"""Column expressions for feed file names and destination paths."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    substring_index,
    try_to_date,
    when,
)

from shelfsync.receiver import ADD, DELETE, FILE_SUFFIXES

# Leaves room for the suffix within the 255-byte file name limit of common file systems.
MAX_STEM_BYTES = 200
_FORBIDDEN_CHARACTER = r'[\x00-\x1F/\\:*?"<>|]'


def file_stem(collection_id: Column, file_prefix: Column, run_date: date) -> Column:
    """Build a feed file name without its suffix."""
    return concat_ws(".", collection_id, file_prefix, lit(f"{run_date:%Y%m%d}"))


def strip_run_date(stem: Column) -> Column:
    """Remove the trailing run date from a stem."""
    return regexp_replace(stem, r"\.[0-9]{8}\z", "")


def parse_run_date(stem: Column) -> Column:
    """Parse the trailing run date of a stem, returning null if it is not a valid date."""
    return try_to_date(substring_index(stem, ".", -1), "yyyyMMdd")


def is_portable_stem(stem: Column) -> Column:
    """Check whether a stem is valid as a single file name on all common file systems."""
    return (octet_length(stem) <= MAX_STEM_BYTES) & ~stem.rlike(_FORBIDDEN_CHARACTER)


def feed_file_name(stem: Column, operation: Column) -> Column:
    """Append the operation's file suffix to a stem, or to a path that ends in a stem."""
    suffix = when(operation == ADD, FILE_SUFFIXES[ADD]).otherwise(FILE_SUFFIXES[DELETE])
    return concat(stem, lit("."), suffix)


def destination_path(directory: Column, file_name: Column) -> Column:
    """Join a remote directory, with or without a trailing slash, and a file name."""
    return concat(
        directory, when(directory.endswith("/"), "").otherwise("/"), file_name
    )
