"""Runs of consecutive rows in a series (gaps and islands), decided segment by segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.operators.series import SEGMENT


def label_runs(flagged: DataFrame, keys: Sequence[str], order: Sequence[Column],
               member: str, start: str, ts: str = "ts", out: str = "run_start") -> DataFrame:
    """Give every member row the ``ts`` of the first row of its run.

    ``flagged`` holds a ``SEGMENT`` column plus two booleans: ``member`` (the row belongs
    to some run) and ``start`` (a member that opens a run); only members are shuffled.
    Inside a segment, a member row takes
    the latest start at or before it; rows that continue a run from an earlier segment
    take the last start of the earlier segments, looked up in a table with one row per
    series and segment. Returns the member rows only.
    """
    w_seg = (Window.partitionBy(*keys, SEGMENT).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0))
    local = flagged.where(F.col(member)).withColumn(
        "_local_start", F.last(F.when(F.col(start), F.col(ts)), ignorenulls=True).over(w_seg))
    seg_last = local.groupBy(*keys, SEGMENT).agg(
        F.max(F.when(F.col(start), F.col(ts))).alias("_seg_last_start"))
    w_prev = (Window.partitionBy(*keys).orderBy(SEGMENT)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = seg_last.select(*keys, SEGMENT, F.last("_seg_last_start", ignorenulls=True)
                            .over(w_prev).alias("_carry_start"))
    members = local.join(carry, [*keys, SEGMENT])
    return (members.withColumn(out, F.coalesce("_local_start", "_carry_start"))
                   .drop("_local_start", "_carry_start"))
