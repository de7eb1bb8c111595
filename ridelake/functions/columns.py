"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored range of the vault: times before 2000-01-01 or from 2030-01-01 on
# are treated as clock errors and never loaded.
VAULT_RANGE_START = "2000-01-01 00:00:00"
VAULT_RANGE_END = "2030-01-01 00:00:00"

# RFC 3339 date-time: full date, 'T' (or 't' or a blank), full time with an
# optional fraction, and a mandatory zone ('Z' or +hh:mm / -hh:mm).
RFC3339_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_ts(c: str | Column) -> Column:
    """Epoch microseconds (long) to a UTC timestamp."""
    return F.timestamp_micros(col(c))


def millis_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds (long) to a UTC timestamp."""
    return F.timestamp_millis(col(c))


def parse_rfc3339(c: str | Column) -> Column:
    """RFC 3339 text to a UTC timestamp truncated to microseconds.

    Offsets are honoured; empty, NULL or malformed text (including
    impossible dates) gives NULL.
    """
    text = col(c)
    return F.when(text.rlike(RFC3339_PATTERN), F.upper(text).try_cast("timestamp"))


# Validity ends at or after this instant mean "still valid" in stores that
# write a far-future end instead of NULL.
OPEN_END = "3000-01-01 00:00:00"


def open_ended(valid_to: str | Column) -> Column:
    """A validity end with far-future markers read as NULL (still valid)."""
    v = col(valid_to)
    return F.when(v < F.lit(OPEN_END).cast("timestamp"), v)


def in_vault_range(ts: str | Column) -> Column:
    """True when a timestamp lies in [2000-01-01, 2030-01-01) UTC."""
    t = col(ts)
    return (t >= F.lit(VAULT_RANGE_START).cast("timestamp")) & (
        t < F.lit(VAULT_RANGE_END).cast("timestamp")
    )


def hour_bucket(ts: str | Column) -> Column:
    return F.date_trunc("hour", col(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from start to end (negative kept, NULL-propagating)."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def money(c: str | Column) -> Column:
    """Two-decimal money, rounding half away from zero."""
    return F.round(col(c), 2).cast("decimal(10,2)")


def coordinate(c: str | Column) -> Column:
    """Stored coordinate: decimal(20,10), rounding half away from zero."""
    return F.round(col(c), 10).cast("decimal(20,10)")


def key_text(c: str | Column) -> Column:
    """A business key as text: decimal digits for integers, exact text otherwise."""
    return col(c).cast("string")


def surrogate_id(namespace: str, key: str | Column) -> Column:
    """Deterministic surrogate id: md5 of '<namespace>|<key text>'.

    Equal keys always get equal ids, in any run or batch split; NULL keys give
    NULL. ``concat`` (not ``concat_ws``) keeps NULL propagation.
    """
    return F.md5(F.concat(F.lit(namespace + "|"), key_text(key)))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating NULL as equal to NULL."""
    return ~a.eqNullSafe(b)


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A time given by a user, as an instant; one without a zone is in UTC
    (Spark would read it in the zone of the machine that runs the job)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
