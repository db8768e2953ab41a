"""Strict date parsing and calendar predicates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    datediff,
    hour,
    last_day,
    lit,
    localtimestamp,
    make_dt_interval,
    weekday,
    when,
)

from ledgerscope.functions.text import is_full_match


def parse_date(text: Column, padded: bool = False) -> Column:
    """Parse a strict year-month-day date, returning null for invalid input.

    Month and day may have one digit unless ``padded`` is set. A plain cast is too lenient:
    it accepts a bare year, surrounding whitespace and a trailing time.
    """
    part_pattern = "[0-9]{2}" if padded else "[0-9]{1,2}"
    return when(
        is_full_match(text, f"(?!0000)[0-9]{{4}}-{part_pattern}-{part_pattern}"),
        text.try_cast("date"),
    )


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def is_month_end(day: Column, days: int = 3) -> Column:
    """Check whether the date falls in the last ``days`` days of its month."""
    return datediff(last_day(day), day) < days


def is_night(moment: Column, from_hour: int = 22, to_hour: int = 6) -> Column:
    """Check whether the time of day is at or after ``from_hour``, or before ``to_hour``."""
    return (hour(moment) >= from_hour) | (hour(moment) < to_hour)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz``."""
    return convert_timezone(None, lit("UTC"), localtimestamp())
