"""Strict parsing of the feed's time formats, and calendar arithmetic in UTC.

Strings that do not match their format exactly, or are not valid dates or times, parse to null. Nothing here
depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    rlike,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_SERVICE_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_COLLECTION_TIME_PATTERN = _DATE_PREFIX_PATTERN + r"_\d\d_\d\d\z"
_STOP_TIME_PATTERN = _DATE_PREFIX_PATTERN + r"T\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"


def _utc_timestamp_sql(datetime_sql: str) -> str:
    # Time zone lookups and format patterns dominate the parsing cost, and UTC needs neither.
    return f"timestamp_seconds(to_unix_timestamp(try_cast({datetime_sql} AS timestamp_ntz)))"


def collection_time(text: str) -> Column:
    """Parse a column of collector timestamps (``yyyy-MM-dd_HH_mm``) as UTC."""
    datetime_sql = f"concat(substr({text}, 1, 10), ' ', substr({text}, 12, 2), ':', substr({text}, 15, 2))"
    return expr(
        f"if({text} RLIKE r'{_COLLECTION_TIME_PATTERN}', {_utc_timestamp_sql(datetime_sql)}, NULL)"
    )


def parse_service_date(text: str) -> Column:
    """Parse a column of ``yyyy-MM-dd`` strings as dates."""
    return when(rlike(text, lit(_SERVICE_DATE_PATTERN)), try_to_date(text))


def stop_time(text: str) -> Column:
    """Parse a column of ``yyyy-MM-ddTHH:mm:ss`` strings ending in ``Z`` or a UTC offset as timestamps."""
    timestamp_sql = f"if(endswith({text}, 'Z'), {_utc_timestamp_sql(f'substr({text}, 1, 19)')}, try_cast({text} AS timestamp_ltz))"
    return expr(f"if({text} RLIKE r'{_STOP_TIME_PATTERN}', {timestamp_sql}, NULL)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds, truncated toward zero. Unlike ``timestampdiff``, this is unaffected by DST changes."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``seconds_between`` as fractional minutes."""
    return seconds_between(start, end) / 60


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_second_of_day(timestamp: Column | str) -> Column:
    """Return a timestamp's time of day as seconds since midnight UTC."""
    return pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name for a date."""
    return date_format(date, "EEEE")
