"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    substring,
    unix_seconds,
    when,
)

UNKNOWN_PERIOD = "unknown"
SECONDS_PER_DAY = 86_400


def time_bucket(instant: Column, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting buckets of length ``seconds`` from the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def calendar_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date. Return null for invalid input such as ``2026-1-6`` or ``2026-02-30``."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def day_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``, or ``unknown`` if it is null."""
    return coalesce(date.cast("string"), lit(UNKNOWN_PERIOD))


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, or ``unknown`` if it is null."""
    return coalesce(substring(date.cast("string"), 1, 7), lit(UNKNOWN_PERIOD))
