"""Date and timestamp helpers that do not depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_year(year: str = "obs_year") -> Column:
    """Return whether the year has four digits. The result is never null."""
    return F.expr(f"{year} IS NOT NULL AND {year} >= 1000 AND {year} <= 9999")


def is_valid_month(year: str = "obs_year", month: str = "obs_month") -> Column:
    """Return whether the year and month form a valid calendar month. The result is never null."""
    return is_valid_year(year) & F.expr(
        f"{month} IS NOT NULL AND {month} >= 1 AND {month} <= 12"
    )


def first_of_month(year: str = "obs_year", month: str = "obs_month") -> Column:
    """Return the first day of the month. The year and month must be valid."""
    return F.expr(f"make_date({year}, {month}, 1)")


def calendar_parts(date: str = "month_start") -> dict[str, Column]:
    """Extract ``obs_year`` and ``obs_month`` from a date, for use with ``withColumns``."""
    return {"obs_year": F.year(date), "obs_month": F.month(date)}


def month_index(date: str = "month_start") -> Column:
    """Return the number of months from January of year 0 to the date."""
    return F.expr(f"year({date}) * 12 + month({date}) - 1")


def format_iso_date(date: str) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return F.expr(f"CAST({date} AS STRING)")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` value to the hour."""
    return F.expr(
        f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal in UTC from a datetime or an ISO 8601 string."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")
