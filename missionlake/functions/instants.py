"""Timestamp parsing and calendar arithmetic in UTC.

All functions take column names or SQL expressions. None depends on the session time zone, so
results are the same in a session that the library did not configure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A date, optionally followed by a time with up to six fractional digits and an optional time zone.
_ISO_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _has_zone_sql(text: str) -> str:
    return (
        f"(endswith({text}, 'Z') OR {text} LIKE '%T%+__:__' OR {text} LIKE '%T%-__:__')"
    )


def instant_sql(text: str) -> str:
    """Return ``parse_timestamp`` as a SQL string, for use inside larger SQL expressions."""
    return f"""
        CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast(
            CASE WHEN {_has_zone_sql(text)} THEN {text}
                 WHEN length({text}) = 10 THEN concat({text}, 'T00:00:00Z')
                 ELSE concat({text}, 'Z') END AS TIMESTAMP_LTZ)
        END"""


def parse_timestamp(text: str) -> Column:
    """Parse an ISO date string into a timestamp, or null if it is invalid.

    The time zone defaults to UTC and the time to midnight. Spark's own cast also accepts formats such as
    ``2020`` or ``2020-1-1 5:00``; those are treated as invalid here.
    """
    return F.expr(instant_sql(text))


def has_timezone(text: str) -> Column:
    """Check whether a valid date string includes a time zone."""
    return F.expr(_has_zone_sql(text))


def same_timezone_awareness(first: str, second: str) -> Column:
    """Check whether two valid date strings are both timezone-aware or both naive."""
    return F.expr(f"{_has_zone_sql(first)} = {_has_zone_sql(second)}")


def written_year(text: str) -> Column:
    """Extract a date string's year without converting to UTC; null unless it starts with four digits."""
    return F.expr(
        f"CASE WHEN {text} RLIKE '^[0-9]{{4}}' THEN int(substr({text}, 1, 4)) END"
    )


def elapsed(start: str, end: str, unit_micros: int = MICROS_PER_SECOND) -> Column:
    """Return the number of whole units between two timestamps, truncated toward zero."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) DIV {unit_micros}")


def _period_index_sql(timestamp: str, period_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros})) DIV {period_micros}"


def period_index(timestamp: str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return F.expr(_period_index_sql(timestamp, period_micros))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_period_index_sql(timestamp, MICROS_PER_DAY)}))"
    )


def utc_year(timestamp: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_week(timestamp: str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def timestamp_from_micros(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, or null for ``None``.

    Python code passes timestamps in this form because a ``datetime`` would depend on the system time zone.
    """
    return F.timestamp_micros(F.lit(micros).cast("long"))


def spelled(micros: int | None) -> str:
    """Format epoch microseconds as an ISO string, for logs and requests."""
    return "none" if micros is None else f"{np.datetime64(micros, 'us')}Z"
