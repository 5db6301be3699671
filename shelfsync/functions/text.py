"""Predicates and conversions for manually entered text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

PADDED_INTEGER_PATTERN = " *[+-]?[0-9]+ *"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_null_or_empty(text: Column) -> Column:
    """Check whether a value is null or empty. Whitespace counts as non-empty."""
    return text.isNull() | (text == "")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an ASCII integer with optional sign and space padding; null if invalid or out of range.

    The pattern is needed because a cast alone also accepts tabs and line breaks as padding.
    """
    return when(is_full_match(text, PADDED_INTEGER_PATTERN), text.try_cast(data_type))


def to_delimited_line(values: Iterable[Column]) -> Column:
    """Join values with commas, writing nulls as empty strings, without quoting or trimming."""
    return concat_ws(
        ",", *(coalesce(value.cast("string"), lit("")) for value in values)
    )
