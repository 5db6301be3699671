"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, make_date, trunc

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Convert a date to a literal, dropping any time component."""
    return make_date(lit(day.year), lit(day.month), lit(day.day))


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the given day as a ``timestamp_ntz``."""
    return date_literal(day).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal, truncated to whole seconds."""
    return expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two wall-clock timestamps as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket that contains a timestamp."""
    epoch_seconds = floor(
        seconds_between(timestamp_ntz_literal(EPOCH), timestamp)
    ).cast("bigint")
    return floor(epoch_seconds / int(bucket_size.total_seconds()))
