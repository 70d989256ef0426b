"""Date and timestamp helpers that are independent of the session and system time zones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    floor,
    month,
    timestamp_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system time zone."""
    if moment.tzinfo is not None:
        raise ValueError(f"Expected a time without a zone, got {moment}")
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds for timestamp arithmetic."""
    return expr(f"INTERVAL {count:d} SECOND")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to whole seconds. ``date_trunc`` would convert it to the session time zone."""
    origin = timestamp_ntz_lit(datetime.min)
    return origin + (timestamp - origin).cast("bigint").cast("interval second")


def ntz_to_utc_instant(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to an instant, interpreting it as UTC."""
    return timestamp_seconds(
        (timestamp - timestamp_ntz_lit(datetime(1970, 1, 1))).cast("decimal(18,6)")
    )


def epoch_to_utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def year_month(date_col: Column) -> Column:
    """Return the year and month of a date as a ``YYYYMM`` integer."""
    return year(date_col) * 100 + month(date_col)


def count_days_inclusive(start_date: Column, end_date: Column) -> Column:
    """Count the days from ``start_date`` to ``end_date`` inclusive; zero or negative if the range is reversed."""
    return datediff(end_date, start_date) + 1
