"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert their argument to a zoned timestamp,
which shifts any reading that falls in a daylight-saving gap. Subtracting two ``timestamp_ntz``
values avoids that conversion, so these functions are built on subtraction.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorweave.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The origin is a midnight earlier than any reading, so offsets are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def format_utc(dt: datetime) -> str:
    """Format a datetime as UTC wall-clock time. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt.isoformat(" ")


def time_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret the datetime in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{format_utc(dt)}'")


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since ``_ORIGIN`` as a non-negative ``bigint``."""
    return (as_column(timestamp) - F.expr(_ORIGIN)).cast("bigint")


def to_microseconds(timestamp: ColumnOrName) -> Column:
    """Return microseconds since ``_ORIGIN`` as a non-negative ``bigint``."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_ORIGIN), F.lit(MICROSECOND)
    )


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step``, measured from the midnight origin."""
    if step < SECOND or step % SECOND:
        raise ValueError(
            f"the step must be a positive number of whole seconds, not {step}"
        )
    periods = F.call_function("div", to_seconds(timestamp), F.lit(step // SECOND))
    return F.expr(_ORIGIN) + F.lit(step) * periods


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / HOUR.total_seconds()
