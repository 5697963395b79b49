"""Normal probability density as a native column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_TWO_PI = math.sqrt(2.0 * math.pi)


def _col(c: str | Column | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(float(c))


def gaussian_density(x: str | Column, mu: str | Column | float, sigma: str | Column | float) -> Column:
    """``exp(-z^2 / 2) / (sigma * sqrt(2 pi))`` with ``z = (x - mu) / sigma``.

    NULL when ``sigma`` is NULL or zero (one value, or constant values), instead of a
    division error under ANSI mode.
    """
    s = _col(sigma)
    z = F.try_divide(_col(x) - _col(mu), s)
    dens = F.exp(-(z * z) / F.lit(2.0)) / (s * F.lit(SQRT_TWO_PI))
    return F.when(s.isNull() | (s == F.lit(0.0)), F.lit(None).cast("double")).otherwise(dens)
