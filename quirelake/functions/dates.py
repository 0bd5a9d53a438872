"""Helpers for dates and timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timestamp_ntz literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as yyyy-MM-dd, returning null if invalid."""
    return F.regexp_extract(text, f"^{_DATE}", 0).try_cast("date")


def utc_instant(text: Column) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-ddTHH:mm:ssZ, returning null if invalid."""
    return F.regexp_extract(text, rf"^({_DATE}T{_TIME})Z\z", 1).try_cast(
        "timestamp_ntz"
    )


def date_text(timestamp: Column, zone: str | None = None) -> Column:
    """Format a UTC timestamp as yyyy-MM-dd, first converting it to `zone` if given."""
    if zone:
        timestamp = F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
    return timestamp.cast("date").cast("string")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def whole_days_until(timestamp: Column, day: Column) -> Column:
    """Return the number of days from `timestamp` to the start of `day`, rounded down."""
    start_date = timestamp.cast("date")
    return F.datediff(day, start_date) - (
        timestamp > start_date.cast("timestamp_ntz")
    ).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def week_end(day: Column) -> Column:
    """Return the Sunday on or after a date."""
    return F.date_add(day, 6 - F.weekday(day))
