"""De-duplication and validity filters for landed readings.

Landed readings carry two kinds of repeats: redeliveries (the whole row again, same
``reading_id``) and re-sends (same device and timestamp, new id, later arrival).
The clean series keeps, per ``(device_id, ts)``, the latest arrival, larger id on ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf



def distinct_readings(df: DataFrame, key: str = "reading_id") -> DataFrame:
    """One row per ``key``; rows sharing it are full copies, so any one will do.

    Copies are rare, so rows are dealt out by ``key`` first and then sorted: looking for
    copies in every part of the input as well would hold most of its rows in memory.
    """
    another_before = F.lag(F.lit(True)).over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_repeat", another_before).where(F.col("_repeat").isNull()).drop("_repeat")


def latest_resends(df: DataFrame, partition_by: Sequence[str | Column] = ("device_id", "ts"),
                   keys: Sequence[str] = ("device_id", "ts"),
                   newest_first: Sequence[Column] | None = None) -> DataFrame:
    """Keep, per ``keys``, the newest arrival; also removes full-row redeliveries.

    ``partition_by`` may be any grouping coarser than ``keys`` (for example device and
    day) so that a later window on the same grouping reuses this shuffle. The default
    spreads even a device that reports thousands of times a minute across tasks.
    """
    if newest_first is None:
        newest_first = (F.col("received_at").desc(), F.col("reading_id").desc())
    # Keys already in the partitioning add nothing to the order; leaving them out lets a
    # later window ordered by (ts, ...) in the same partitioning reuse this sort.
    in_partition = {p for p in partition_by if isinstance(p, str)}
    order = [F.col(k) for k in keys if k not in in_partition] + list(newest_first)
    w = Window.partitionBy(*partition_by).orderBy(*order)
    same_key_as_previous = None
    for k in keys:
        cond = F.lag(F.col(k)).over(w).eqNullSafe(F.col(k))
        same_key_as_previous = cond if same_key_as_previous is None else (same_key_as_previous & cond)
    return (df.withColumn("_repeat", same_key_as_previous)
              .where(~F.col("_repeat")).drop("_repeat"))


def clean_readings(df: DataFrame, partition_by: Sequence[str | Column] = ("device_id", "ts"),
                   nan_as_null: bool = True) -> DataFrame:
    """The clean series: one row per physical reading, NaN turned into NULL."""
    out = latest_resends(df, partition_by=partition_by)
    if nan_as_null and "co2_ppm" in df.columns:
        out = out.withColumn("co2_ppm", vf.nan_to_null("co2_ppm"))
    return out


def valid_readings(df: DataFrame, require_clock: bool = True) -> DataFrame:
    """Readings with a usable value in (0, 40000] and, optionally, a trusted clock."""
    cond = vf.in_range("co2_ppm")
    if require_clock:
        cond = cond & tf.clock_valid("ts")
    return df.where(cond)


def invalid_reason(co2: str = "co2_ppm", ts: str = "ts") -> Column:
    """Why a reading cannot enter an alert series, or NULL when it can."""
    v = F.col(co2)
    return (F.when(v.isNull(), F.lit("null_co2"))
            .when(F.isnan(v), F.lit("nan_co2"))
            .when(v <= F.lit(vf.MIN_EXCLUSIVE_PPM), F.lit("non_positive_co2"))
            .when(v > F.lit(vf.MAX_INCLUSIVE_PPM), F.lit("co2_above_range"))
            .when(~tf.clock_valid(ts), F.lit("clock_reset"))
            .otherwise(F.lit(None).cast("string")))
