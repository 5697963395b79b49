"""Trend of a reading series: moving average, first difference and its moving average.

The moving average is row-framed: it counts readings, ignores gaps in time, skips
NULL values and shrinks at the ends of a series instead of returning NULL. The slope
is the plain first difference of the raw readings (not divided by elapsed time), and
its average skips the NULL difference on a series' first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airpulse.operators.series import series_windows

DEFAULT_KEYS = ("device_id",)
DEFAULT_ORDER = ("ts", "reading_id")


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _spec(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_order(order))


def moving_average(df: DataFrame, value: str = "co2_ppm", out: str = "avg_window_co2_ppm",
                   keys: Sequence[str] = DEFAULT_KEYS,
                   order: Sequence[str | Column] = DEFAULT_ORDER,
                   frame: tuple[int, int] = (-2, 2)) -> DataFrame:
    """Mean of ``value`` over a caller-supplied row frame of each series."""
    return df.withColumn(out, F.avg(value).over(_spec(keys, order).rowsBetween(*frame)))


def previous_reading(df: DataFrame, value: str = "co2_ppm", out: str = "prev_co2_ppm",
                     keys: Sequence[str] = DEFAULT_KEYS,
                     order: Sequence[str | Column] = DEFAULT_ORDER) -> DataFrame:
    """The previous row's ``value`` in the same series (NULL on the first row)."""
    return df.withColumn(out, F.lag(value, 1).over(_spec(keys, order)))


def reading_delta(df: DataFrame, value: str = "co2_ppm", out: str = "delta",
                  keys: Sequence[str] = DEFAULT_KEYS,
                  order: Sequence[str | Column] = DEFAULT_ORDER) -> DataFrame:
    """First difference ``value - previous value``; NULL if either side is NULL."""
    return df.withColumn(out, F.col(value) - F.lag(value, 1).over(_spec(keys, order)))


def moving_slope(df: DataFrame, value: str = "co2_ppm", out: str = "avg_slope",
                 keys: Sequence[str] = DEFAULT_KEYS,
                 order: Sequence[str | Column] = DEFAULT_ORDER,
                 frame: tuple[int, int] = (-2, 2)) -> DataFrame:
    """Moving average of the first difference over the same row frame."""
    w = _spec(keys, order)
    delta = df.withColumn("_delta", F.col(value) - F.lag(value, 1).over(w))
    return delta.withColumn(out, F.avg("_delta").over(w.rowsBetween(*frame))).drop("_delta")


def reading_rank(df: DataFrame, out: str = "row_index", keys: Sequence[str] = DEFAULT_KEYS,
                 order: Sequence[str | Column] = DEFAULT_ORDER) -> DataFrame:
    """1-based position within each series."""
    return df.withColumn(out, F.row_number().over(_spec(keys, order)).cast("int"))


def trend_stages(value: str = "co2_ppm", frame: tuple[int, int] = (-2, 2),
                 keep_delta: bool = True):
    """Window stages computing prev, delta, the level average and the slope average."""
    def differences(w: WindowSpec) -> dict[str, Column]:
        prev = F.lag(value, 1).over(w)
        return {"prev_co2_ppm": prev, "delta": F.col(value) - prev}

    def averages(w: WindowSpec) -> dict[str, Column]:
        framed = w.rowsBetween(*frame)
        return {"avg_window_co2_ppm": F.avg(value).over(framed),
                "avg_slope": F.avg("delta").over(framed)}

    return [differences, averages]


def add_trend(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
              order: Sequence[str | Column] = DEFAULT_ORDER, value: str = "co2_ppm",
              frame: tuple[int, int] = (-2, 2), segment: Column | None = None) -> DataFrame:
    """Append prev_co2_ppm, delta, avg_window_co2_ppm and avg_slope to every row.

    With ``segment`` the series is processed in segments (see ``series_windows``), so a
    device with a huge history is spread over many tasks.
    """
    before, after = -frame[0], frame[1]
    return series_windows(df, keys, _order(order), trend_stages(value, frame),
                          look_back=before + 1, look_ahead=max(after, 0), segment=segment)
