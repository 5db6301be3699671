"""Column expressions to validate, normalize and repair union catalog control numbers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    substr,
    trim,
    when,
)

from shelfsync.functions.text import PADDED_INTEGER_PATTERN, is_full_match
from shelfsync.receiver import NUMBER_PREFIX

_EXACT_PREFIX = re.escape(NUMBER_PREFIX)
_CASE_INSENSITIVE_PREFIX = f"(?i:{_EXACT_PREFIX})"

# Legacy records mark the number with ocm, ocn or on, either after the prefix or in place of it.
_LEGACY_MARKER = "(?i:ocm|ocn|on)"
_OPTIONAL_WHITESPACE = r"[ \t\r\n\u00A0]*"
_REPAIRABLE_PATTERN = (
    rf"{_OPTIONAL_WHITESPACE}(?:{_CASE_INSENSITIVE_PREFIX} *{_LEGACY_MARKER}?|{_LEGACY_MARKER})"
    rf"[0-9]+\.?{_OPTIONAL_WHITESPACE}"
)


def is_blank(value: Column) -> Column:
    """Check whether a value is null, empty or contains only spaces."""
    return value.isNull() | (trim(value) == "")


def has_prefix(value: Column, case_sensitive: bool = False) -> Column:
    """Check whether a value starts with the receiver's prefix, ignoring ASCII case by default."""
    if case_sensitive:
        return value.startswith(NUMBER_PREFIX)
    return value.rlike(rf"\A{_CASE_INSENSITIVE_PREFIX}")


def extract_number_suffix(value: Column) -> Column:
    """Return the substring after the prefix, with trailing spaces removed."""
    return substr(rtrim(value), lit(len(NUMBER_PREFIX) + 1))


def is_well_formed(value: Column, case_sensitive: bool = False) -> Column:
    """Check whether a value consists of the prefix followed by an integer of any size."""
    return is_full_match(
        value,
        (_EXACT_PREFIX if case_sensitive else _CASE_INSENSITIVE_PREFIX)
        + PADDED_INTEGER_PATTERN,
    )


def parse_number(value: Column) -> Column:
    """Parse the integer from a well-formed value, returning null on 64-bit overflow."""
    return extract_number_suffix(value).try_cast("bigint")


def valid_number(value: Column) -> Column:
    """Return the parsed integer if the value is valid for the feeds, otherwise null."""
    return when(is_well_formed(value), parse_number(value))


def format_canonical_number(number: Column) -> Column:
    """Format an integer for the feeds: prefixed, with no plus sign or leading zeros."""
    return concat(lit(NUMBER_PREFIX), number.cast("string"))


def number_verdict(value: Column) -> Column:
    """Return ``valid``, or the first reason the value is excluded from the feeds."""
    return (
        when(is_blank(value), "blank")
        .when(~has_prefix(value), "other_prefix")
        .when(extract_number_suffix(value) == "", "no_suffix")
        .when(~is_well_formed(value), "not_integer")
        .when(parse_number(value).isNull(), "overflow")
        .otherwise("valid")
    )


def repaired_number(value: Column) -> Column:
    """Recover the positive integer from an unambiguous legacy or malformed value, or return null.

    Digits without a prefix or marker are not repaired, since they could be any agency's number.
    """
    number = regexp_extract(value, "[0-9]+", 0).try_cast("bigint")
    return when(is_full_match(value, _REPAIRABLE_PATTERN), nullif(number, lit(0)))


def is_feed_line(line: Column) -> Column:
    """Check whether a line exactly matches the feed output format, with an integer of any size."""
    return is_full_match(line, f",{_EXACT_PREFIX}-?[0-9]+")


def parse_feed_number(line: Column) -> Column:
    """Parse the integer from a feed line, returning null on 64-bit overflow."""
    return substr(line, lit(len(NUMBER_PREFIX) + 2)).try_cast("bigint")
