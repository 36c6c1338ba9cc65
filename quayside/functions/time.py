"""Time arithmetic on wall-clock UTC timestamps (``timestamp_ntz``).

Integer microseconds since 1970-01-01 are computed with ``timestampdiff`` on
``timestamp_ntz`` values, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
_DIGITS = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` value."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def from_epoch_micros(us) -> Column:
    """``timestamp_ntz`` from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(_EPOCH))


def floor_micros(us, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (exact integer math)."""
    us = _col(us)
    return us - F.pmod(us, F.lit(step_us))


def floor_time(ts, step_us: int) -> Column:
    """Start of the ``step_us`` interval, aligned on 1970-01-01, holding ``ts``."""
    return from_epoch_micros(floor_micros(epoch_micros(ts), step_us))


def right_closed_start_micros(ts, step_us: int) -> Column:
    """Start ``s`` of the right-closed interval ``(s, s + step]`` holding ``ts``."""
    return floor_micros(epoch_micros(ts) - F.lit(1), step_us)


def epoch_millis_to_time(ms) -> Column:
    """``timestamp_ntz`` from epoch milliseconds."""
    return from_epoch_micros(_col(ms).cast("long") * F.lit(1000))


def parse_call_time(text) -> Column:
    """Call time as logged: epoch milliseconds when all digits, else an ISO
    date-time with ``T`` or a space and an optional fraction, read as UTC wall
    time. Anything else gives null."""
    text = F.trim(_col(text))
    return (
        F.when(text.rlike(_DIGITS), epoch_millis_to_time(text.try_cast("long")))
        .when(text.rlike(_ISO_LOCAL), text.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def parse_report_time(text) -> Column:
    """Report time from a stream message: epoch milliseconds (a number) or
    ISO-8601 text ending in ``Z``, both UTC. Anything else gives null."""
    text = F.trim(_col(text))
    return (
        F.when(text.rlike(r"^-?[0-9]+(\.0+)?$"), epoch_millis_to_time(text.try_cast("decimal(38,3)").cast("long")))
        .when(text.rlike(_ISO_UTC), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def utc_day(ts) -> Column:
    """Calendar date of a wall-clock UTC timestamp."""
    return F.to_date(_col(ts))


def month_start(ts) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "month")
