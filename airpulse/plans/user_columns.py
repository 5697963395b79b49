"""Columns computed by functions that users supply, added to the whole readings table."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.operators.udfs import value_function
from airpulse.plans.common import DISTINCT_SQL, distinct_rows
from airpulse.session import checkpoint_root


def twice(interval: int) -> int:
    """Double a number."""
    return 2 * interval


def normal_density(x: float, mean: float, sd: float) -> float | None:
    """Density of the normal distribution at ``x``; none without a spread."""
    if not sd:
        return None
    z = (x - mean) / sd
    return math.exp(-z * z / 2) / (sd * math.sqrt(2 * math.pi))


def add_user_columns(df: DataFrame, column: str, plain: dict[str, tuple[Callable, str]],
                     fitted: dict[str, tuple[Callable, str]]) -> DataFrame:
    """``df`` plus one column per named ``(function, result type)``, computed from ``column``.

    ``plain`` functions take the value alone. ``fitted`` ones also take ``mean`` and ``sd``, the mean
    and sample standard deviation of the column, which are worked out first and then bound.
    No function receives a NULL; a deviation that does not exist is passed as None.
    """
    fit = df.agg(F.avg(column).alias("mean"), F.stddev_samp(column).alias("sd")).first().asDict() if fitted else {}
    return df.withColumns({name: value_function(fn, kind)(column) for name, (fn, kind) in plain.items()}
                          | {name: value_function(fn, kind, **fit)(column) for name, (fn, kind) in fitted.items()})


def user_function_columns(spark: SparkSession, tables_dir: str, plain: Callable[[int], int] = twice,
                          fitted: Callable[..., float | None] = normal_density) -> DataFrame:
    """Every reading's slot of the day, doubled, and scored by the normal curve fitted to all slots.

    Callers may replace both functions. Repeated deliveries are removed and set aside
    once, as the fit and the columns both read the result.
    """
    checkpoint_root(spark)
    rows = distinct_rows(spark, tables_dir, "interval").checkpoint()
    return add_user_columns(rows, "interval", {"doubled": (plain, "long")}, {"density": (fitted, "double")})


USER_FUNCTION_COLUMNS_SQL = "WITH " + DISTINCT_SQL + """,
fit AS (SELECT avg("interval") AS mean, stddev_samp("interval") AS sd FROM dist),
scored AS (SELECT *, CASE WHEN sd > 0 THEN ("interval" - mean) / sd END AS z FROM dist, fit)
SELECT reading_id, "interval", CAST(2 * "interval" AS BIGINT) AS doubled,
       exp(-0.5 * z * z) / (sd * sqrt(2 * pi())) AS density
FROM scored"""
