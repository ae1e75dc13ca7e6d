"""Date parsers for the three channels. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    timestamp_add,
    trunc,
    try_to_date,
    unix_micros,
    when,
)

YEAR = r"(?!0000)\d{4}"
ISO_DAY = YEAR + r"-\d{2}-\d{2}"
ISO_TIME = ISO_DAY + r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
UTC_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def _parse_day_start(text: Column, regex: str, date_format: str) -> Column:
    return try_to_date(regexp_extract(text, regex, 1), date_format).cast(
        "timestamp_ntz"
    )


def parse_x_date(text: Column) -> Column:
    """Midnight of a day written like ``Mon, Jan 5, 2026``; the weekday is not checked."""
    return _parse_day_start(
        text, rf"\A[A-Za-z]{{3}}, ([A-Za-z]{{3}} \d\d?, {YEAR})\z", "MMM d, yyyy"
    )


def parse_linkedin_date(text: Column) -> Column:
    """Parse a month/day/year date as midnight; leading zeros are optional."""
    return _parse_day_start(text, rf"\A(\d\d?/\d\d?/{YEAR})\z", "M/d/yyyy")


def parse_iso_day(text: Column) -> Column:
    """Parse the date part of an ISO timestamp as midnight, ignoring its UTC offset."""
    return _parse_day_start(text, rf"\A({ISO_DAY})", "yyyy-MM-dd")


def utc_time(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp and convert it to UTC; assume UTC if it has no offset."""
    return when(
        text.rlike(rf"\A{ISO_TIME}{UTC_OFFSET}\z"),
        utc_time(text.try_cast("timestamp_ltz")),
    ).when(text.rlike(rf"\A{ISO_TIME}\z"), text.try_cast("timestamp_ntz"))


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")
