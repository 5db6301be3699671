"""Tests for control number parsing. The malformed values are synthetic."""

import pytest
from pyspark.sql.functions import col

from shelfsync.functions.control_numbers import (
    format_canonical_number,
    number_verdict,
    repaired_number,
    valid_number,
)
from tests.support import session_settings

VALID_NUMBERS = {
    "(OCoLC)123": 123,
    "(OCoLC)000123": 123,
    "(OCoLC)+123": 123,
    "(OCoLC) 123": 123,
    "(OCoLC)123  ": 123,
    "(ocolc)123": 123,
    "(OCOLC)123": 123,
    "(OCoLC)-5": -5,
    "(OCoLC)-0": 0,
    "(OCoLC)" + "0" * 5000 + "1": 1,
    "(OCoLC)9223372036854775807": 2**63 - 1,
    "(OCoLC)-9223372036854775808": -(2**63),
}
NON_INTEGER_SUFFIXES = [
    "ocm123",
    "12 3",
    "1.5",
    "1e5",
    "$5",
    "1,000",
    "+",
    "- 1",
    "1\n",
    "\t1",
    "٤٢",
]
REJECTED_BY_REASON = {
    "blank": [None, "", "   "],
    "other_prefix": [
        "(DLC)12345",
        " (OCoLC)123",
        "123",
        "\t",
        "(OCoLC",
        "(\u041eCoLC)1",
    ],
    "no_suffix": ["(OCoLC)", "(ocolc)  "],
    "not_integer": [f"(OCoLC){suffix}" for suffix in NON_INTEGER_SUFFIXES],
    "overflow": ["(OCoLC)9223372036854775808", "(OCoLC)-9223372036854775809"],
}
EXPECTED_REPAIRS = {
    "(OCoLC)ocm00123": 123,
    "(ocolc)  OCN123.": 123,
    "on123": 123,
    "\u00a0\t(OCoLC)123\r\n": 123,
    "123": None,
    "ocm 123": None,
    "ocm0": None,
    "ocm-1": None,
    "ocm123..": None,
    "(OCoLC)\t123": None,
    "ocm9223372036854775808": None,
}


def evaluate(spark, column_fn, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_classifies_and_parses_control_numbers(spark, ansi):
    expected_statuses = {
        value: reason
        for reason, values in REJECTED_BY_REASON.items()
        for value in values
    }
    expected_statuses |= dict.fromkeys(VALID_NUMBERS, "valid")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, number_verdict, expected_statuses) == expected_statuses
        assert (
            evaluate(spark, valid_number, expected_statuses)
            == dict.fromkeys(expected_statuses) | VALID_NUMBERS
        )


def test_canonical_format_round_trips(spark):
    def round_trip(value):
        return valid_number(format_canonical_number(valid_number(value)))

    assert evaluate(spark, round_trip, VALID_NUMBERS) == VALID_NUMBERS


def test_repairs_only_prefixed_positive_numbers(spark):
    assert evaluate(spark, repaired_number, EXPECTED_REPAIRS) == EXPECTED_REPAIRS
