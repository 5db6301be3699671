"""Tests for the reference date that starts a run's reporting period."""

from datetime import date, datetime

import pytest

from shelfsync.schedule import get_reference_date


@pytest.mark.parametrize(
    ("override", "expected"),
    [
        (None, date(2024, 2, 28)),
        (date(2020, 5, 6), date(2020, 5, 6)),
        (datetime(1970, 1, 1, 15, 30), date(1970, 1, 1)),
    ],
)
def test_reference_date_is_two_days_before_run_unless_overridden(override, expected):
    assert get_reference_date(date(2024, 3, 1), override) == expected
