"""Gaussian noise columns: Spark's seeded ``randn`` and a reproducible keyed variant.

``randn(seed)`` depends on how rows are partitioned, so the same seed gives different
values on different cluster sizes. The keyed variant hashes the seed together with key
columns (for example device and slot) and turns two 32-bit slices of the hash into a
standard normal draw with the Box-Muller transform, so every row's noise depends only on
its keys and the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_standard_normal(seed: int, *keys: str | Column) -> Column:
    """A N(0, 1) draw determined by ``seed`` and the key values (keys must not be NULL)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys]))
    h1 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    h2 = F.conv(F.substring(digest, 9, 8), 16, 10).cast("double")
    u1 = (h1 + F.lit(0.5)) / F.lit(TWO_POW_32)
    u2 = (h2 + F.lit(0.5)) / F.lit(TWO_POW_32)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def gaussian_noise(value: str | Column, sigma: float = 10.0, seed: int | None = None,
                   keys: tuple[str | Column, ...] | None = None) -> Column:
    """``value`` plus N(0, sigma^2) noise.

    With ``keys`` the noise is keyed and reproducible on any partitioning; without them
    it is Spark's ``randn(seed)`` (reproducible only on identical partitioning).
    """
    if keys:
        z = keyed_standard_normal(seed if seed is not None else 0, *keys)
    else:
        z = F.randn(seed) if seed is not None else F.randn()
    return _col(value) + z * F.lit(float(sigma))
