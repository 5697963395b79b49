"""Air-quality bands of a CO2 level.

The bands follow common indoor-air guidance; upper edges are inclusive because the
published ranges overlap at their edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (band name, inclusive upper edge in ppm), from cleanest to worst; above the last edge is 'harmful'.
BANDS = (
    ("background", 350.0),
    ("occupied_good", 1000.0),
    ("drowsy", 2000.0),
    ("stale", 5000.0),
    ("unusual", 40000.0),
)
BELOW_RANGE = "below_range"
HARMFUL = "harmful"
BACKGROUND_FLOOR = 250.0

# Band names in rising order of CO2, for ranking transitions.
BAND_ORDER = (BELOW_RANGE,) + tuple(name for name, _ in BANDS) + (HARMFUL,)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_rank(c: str | Column) -> Column:
    """0 for below_range up to 6 for harmful; NULL for NULL or NaN."""
    v = _col(c)
    expr = F.when(v.isNull() | F.isnan(v), F.lit(None).cast("int")).when(
        v < F.lit(BACKGROUND_FLOOR), F.lit(0))
    for rank, (_, upper) in enumerate(BANDS, start=1):
        expr = expr.when(v <= F.lit(upper), F.lit(rank))
    return expr.otherwise(F.lit(len(BANDS) + 1))


def air_quality_band(c: str | Column) -> Column:
    """Band name of a CO2 level; NULL for NULL or NaN."""
    v = _col(c)
    expr = F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string")).when(
        v < F.lit(BACKGROUND_FLOOR), F.lit(BELOW_RANGE))
    for name, upper in BANDS:
        expr = expr.when(v <= F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(HARMFUL))


def band_case_sql(col: str = "co2_ppm") -> str:
    """The same rule as SQL text, for engines reading the same tables."""
    parts = [f"WHEN {col} IS NULL OR isnan({col}) THEN NULL",
             f"WHEN {col} < {BACKGROUND_FLOOR} THEN '{BELOW_RANGE}'"]
    parts += [f"WHEN {col} <= {upper} THEN '{name}'" for name, upper in BANDS]
    return "CASE " + " ".join(parts) + f" ELSE '{HARMFUL}' END"
