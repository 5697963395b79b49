"""Validity rules for CO2 values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausible physical range of a CO2 reading in ppm: (0, 40000].
MIN_EXCLUSIVE_PPM = 0.0
MAX_INCLUSIVE_PPM = 40000.0
# Values some firmware sends instead of a measurement.
SENTINEL_VALUES = (-1.0, 0.0, 65535.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must not reach a comparison."""
    v = _col(c)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def has_value(c: str | Column) -> Column:
    """Non-null and not NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def in_range(c: str | Column) -> Column:
    """Non-null, not NaN and within (0, 40000]."""
    v = _col(c)
    return has_value(v) & (v > F.lit(MIN_EXCLUSIVE_PPM)) & (v <= F.lit(MAX_INCLUSIVE_PPM))


def is_sentinel(c: str | Column) -> Column:
    return _col(c).isin(*SENTINEL_VALUES)
