"""UTC calendar parts of a timestamp, computed from epoch microseconds.

These do not depend on the session time zone: the day, slot and hour of a reading
are always those of UTC, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SLOT_MICROS = 5 * MICROS_PER_MINUTE
SLOTS_PER_DAY = 288

# 2020-01-01 00:00:00 UTC; earlier device clocks are treated as reset clocks.
CLOCK_VALID_FROM_MICROS = 1_577_836_800 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_bucket(ts: str | Column) -> Column:
    """Days since 1970-01-01 (UTC) as an integer, a cheap partitioning key."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def micros_of_day(ts: str | Column) -> Column:
    return F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY))


def slot_of_day(ts: str | Column) -> Column:
    """Five-minute slot of the UTC day, 1..288."""
    return (F.floor(micros_of_day(ts) / F.lit(SLOT_MICROS)) + 1).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of the day, 0..23."""
    return F.floor(micros_of_day(ts) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_start(ts: str | Column) -> Column:
    """Timestamp of the start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(
        F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def floor_to(ts: str | Column, micros: int) -> Column:
    """Start of the fixed-length bucket (aligned to the epoch) holding ``ts``."""
    return F.timestamp_micros(F.floor(epoch_micros(ts) / F.lit(micros)) * F.lit(micros))


def shift(ts: str | Column, micros: int) -> Column:
    """``ts`` moved by a fixed number of microseconds (no calendar or time-zone rules)."""
    return F.timestamp_micros(epoch_micros(ts) + F.lit(micros))


def week_start(day: str | Column) -> Column:
    """Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))


def is_weekend(day: str | Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(day)).isin(1, 7)


def clock_valid(ts: str | Column) -> Column:
    """True for timestamps on or after 2020-01-01 UTC (not a reset device clock)."""
    return epoch_micros(ts) >= F.lit(CLOCK_VALID_FROM_MICROS)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` as a double (microsecond exact)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_MINUTE))
