"""Timestamp helpers. All tables store timestamps as ``timestamp_ntz`` in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, lit, timestamp_add, unix_micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), parse_utc_timestamp("1970-01-01")
    )


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return to_utc_ntz(current_timestamp())


def parse_utc_timestamp(text: str) -> Column:
    """Parse a timestamp string such as ``2025-03-22`` or ``2025-03-22 14:00:00``."""
    return lit(text).cast("timestamp_ntz")
