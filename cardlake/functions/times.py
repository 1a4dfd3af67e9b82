"""Column functions for wall-clock timestamps, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time is a leading hour of 1-2 digits, then optionally a colon and two digits of minutes.
HOUR_PATTERN = r"\A\s*([0-9]{1,2})"
MINUTE_PATTERN = r"\A\s*[0-9]{1,2}:([0-9]{2})"
COMMON_TIME_PATTERN = r"\A[0-9]{2}:[0-9]{2}"
FIRST_YEAR, LAST_YEAR = 1000, 9999
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR


def assemble_timestamp(
    year: Column, month: Column, day: Column, time: Column
) -> Column:
    """Build a minute-precision ``timestamp_ntz``; null if any input is null or the date or time is invalid.

    An unparseable hour or minute defaults to 0. Seconds and AM/PM are ignored.
    """
    # Fast path: checking for the common HH:mm format costs half as much as extracting both parts by regex.
    is_common_format = time.rlike(COMMON_TIME_PATTERN)

    def parse_part(position: int, pattern: str) -> Column:
        extracted = F.concat(F.lit("0"), F.regexp_extract(time, pattern, 1))
        return (
            F.when(is_common_format, F.substring(time, position, 2))
            .otherwise(extracted)
            .cast("int")
        )

    ts = F.try_make_timestamp_ntz(
        year,
        month,
        day,
        parse_part(1, HOUR_PATTERN),
        parse_part(4, MINUTE_PATTERN),
        F.lit(0),
    )
    return F.when(year.between(FIRST_YEAR, LAST_YEAR), ts)


def time_features(moment: Column) -> tuple[Column, Column]:
    """Return the hour (0 to 23) and weekday (``Mon`` to ``Sun``) of a timestamp."""
    return F.hour(moment), F.get(F.lit(list(WEEKDAYS)), F.weekday(moment.cast("date")))


def epoch_minute(moment: Column) -> Column:
    """Return the wall-clock minutes since 1970-01-01 00:00 as a long."""
    days = F.unix_date(moment.cast("date")).cast("long")
    return days * MINUTES_PER_DAY + F.hour(moment) * MINUTES_PER_HOUR + F.minute(moment)


def month_number(year: Column, month: Column) -> Column:
    """Return the months since year 0, for month comparison and arithmetic; null if the month is not 1 to 12."""
    return F.when(month.between(1, 12), year * 12 + month - 1)


def format_year_month(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring(F.trunc(moment.cast("date"), "month").cast("string"), 1, 7)
