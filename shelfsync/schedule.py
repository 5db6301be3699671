"""Schedule and lookback window of the nightly sync."""

from datetime import date, datetime, time, timedelta

RUN_HOUR = 3
LOOKBACK_DAYS = 2

# Jobs never read the system clock, so reruns are deterministic. They use this run date by
# default; the CLI passes the current date.
DEFAULT_RUN_DATE = date(2025, 3, 12)


def get_reference_date(run_date: date, override: date | None = None) -> date:
    """Return the first day of the lookback window, or ``override`` truncated to a date."""
    if override is None:
        return run_date - timedelta(days=LOOKBACK_DAYS)
    return override.date() if isinstance(override, datetime) else override


def get_run_start(run_date: date) -> datetime:
    """Return the scheduled wall-clock start time for a run date."""
    return datetime.combine(run_date, time(RUN_HOUR))


def month_start_before(day: date, months: int) -> date:
    """Subtract ``months`` months from ``day`` and return the first day of that month."""
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


DEFAULT_SINCE = get_reference_date(DEFAULT_RUN_DATE)
