"""Parsing of update timestamps, and arithmetic on wall-clock timestamps.

Feed timestamps have no time zone. Everything here stays in ``TIMESTAMP_NTZ``, because casting through a
zone-aware timestamp would shift values that fall in a daylight-saving gap of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

_STANDARD_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})((?: \d\d?:\d\d(?::\d\d)?)?)\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def standard_time(text: Column) -> Column:
    """Strictly parse ``dd/MM/yyyy HH:mm:ss``; return null for other formats and invalid timestamps."""
    return F.when(text.rlike(_STANDARD_PATTERN), parse_time_unchecked(text))


def parse_time_unchecked(text: Column) -> Column:
    """Parse faster than ``standard_time`` but accept some malformed values. Use only for metrics."""
    year_first = F.concat(
        text.substr(7, 4),
        F.lit("-"),
        text.substr(4, 2),
        F.lit("-"),
        text.substr(1, 2),
        text.substr(11, 9),
    )
    return year_first.try_cast("timestamp_ntz")


def dayfirst_time(text: Column) -> Column:
    """Parse ``d/M/yyyy[ H:mm[:ss]]`` or an ISO timestamp, ignoring surrounding spaces and spaces after colons."""
    cleaned = F.regexp_replace(F.trim(text), ": +", ":")
    year_first = F.when(
        cleaned.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(cleaned, _DAY_FIRST_PATTERN, "$3-$2-$1$4"),
    )
    return year_first.when(cleaned.rlike(_YEAR_FIRST_PATTERN), cleaned).try_cast(
        "timestamp_ntz"
    )


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds for timestamp arithmetic and duration comparisons."""
    return F.make_dt_interval(secs=F.lit(count))


def interval_to_units(interval: Column, unit: str) -> Column:
    """Divide an interval by ``unit``, such as ``'1 hour'``, truncating towards zero."""
    return F.call_function("div", interval, F.expr(f"INTERVAL {unit}"))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return interval_to_units(
        timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01'"), f"{bucket_seconds} seconds"
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))
