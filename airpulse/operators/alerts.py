"""Alert rules over a trend table: first rising exceedance per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 1000.0


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def rising_above_threshold(df: DataFrame, threshold: float | str | Column = DEFAULT_THRESHOLD,
                           level: str = "avg_window_co2_ppm",
                           slope: str = "avg_slope") -> DataFrame:
    """Rows whose averaged level is above ``threshold`` while the averaged slope is positive.

    Both comparisons are strict; the row's own reading plays no part.
    """
    t = F.col(threshold) if isinstance(threshold, str) else (
        threshold if isinstance(threshold, Column) else F.lit(float(threshold)))
    return df.where((F.col(slope) > F.lit(0.0)) & (F.col(level) > t))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows where ``column == value`` and drop the helper column."""
    return df.where(F.col(column) == F.lit(value)).drop(column)


def first_per_group(df: DataFrame, keys: Sequence[str],
                    order: Sequence[str | Column] = ("ts", "reading_id")) -> DataFrame:
    """The earliest row of each group.

    Written as ``row_number() == 1`` so that Spark plans a partial group limit before
    the shuffle: each task forwards at most one row per group, whatever the skew.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return filter_equals(df.withColumn("_rank", F.row_number().over(w)), "_rank", 1)


def first_rising_alerts(trend: DataFrame, threshold: float | str | Column = DEFAULT_THRESHOLD,
                        keys: Sequence[str] = ("device_id",),
                        order: Sequence[str | Column] = ("ts", "reading_id")) -> DataFrame:
    """The first qualifying row of each series: filter first, then rank.

    This is the first qualifying row, not a true crossing: a series that starts high
    and rising alerts on its first row, and each series alerts at most once.
    """
    return first_per_group(rising_above_threshold(trend, threshold), keys, order)


def tiered_alerts(trend: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = ("device_id",),
                  order: Sequence[str | Column] = ("ts", "reading_id"),
                  threshold_col: str = "threshold_ppm") -> DataFrame:
    """First rising exceedance per series and threshold, from one trend computation.

    A row can only qualify for thresholds below its level, so the explode is bounded
    by the number of levels and touches qualifying rows only.
    """
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    base = trend.where(F.col("avg_slope") > 0).withColumn(threshold_col, F.explode(levels))
    return first_rising_alerts(base, threshold_col, [*keys, threshold_col], order)
