"""Row-framed window functions over long, skewed per-device series.

A plain ``Window.partitionBy(device)`` puts a device's whole history in one task. One
shared factory-default id can hold a tenth of all readings, so that task would carry a
tenth of the table. Instead the series is cut into time segments (one UTC day, or
shorter for a device with too many rows per day, see ``with_adaptive_segment``):

1. Every row's frame is computed inside its segment. Rows far enough from the segment's
   edges (more than ``look_back`` rows after its start and ``look_ahead`` before its end)
   already have their exact values.
2. The few rows near segment edges, together with the context they need, form a small
   edge table (at most ``2 * (look_back + look_ahead)`` rows per segment). Because every
   row within reach of an edge row is itself in the edge table, the same window over the
   edge table, now partitioned by device only, gives the exact values for those rows.
3. The two disjoint parts are unioned.

The big table is shuffled once, by (device, segment); the edge table is tiny.
Time-framed windows (``range_windows``) instead copy each row into the later segments
that can still see it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airpulse.functions import time as tf

Stage = Callable[[WindowSpec], dict[str, Column]]

SEGMENT = "_segment"
_POS = "_seg_pos"
_CNT = "_seg_cnt"


def daily_segment(ts: str = "ts") -> Column:
    """Default segment: the UTC day of the ordering timestamp."""
    return tf.day_bucket(ts)


def apply_stages(df: DataFrame, w: WindowSpec, stages: Sequence[Stage]) -> DataFrame:
    for stage in stages:
        df = df.withColumns(stage(w))
    return df


def series_windows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   stages: Sequence[Stage], look_back: int, look_ahead: int,
                   segment: Column | None = None, counted: Column | None = None) -> DataFrame:
    """Add the columns produced by ``stages`` over each series ``keys`` ordered by ``order``.

    Each stage maps a window spec (partitioned and ordered) to new columns. The stages
    must only look ``look_back`` rows back and ``look_ahead`` rows ahead, counting a
    ``lag`` inside a framed average as one more row. ``segment`` must not decrease along
    ``order`` within a series; ``None`` uses plain per-series windows (for series that
    are already short, such as one device-day). If the frame must not cross segments
    (for example, alerts that reset at midnight), put the segment in ``keys`` instead.

    Stages that skip rows, such as a ``lag`` that ignores nulls, reach further than that.
    ``counted`` then says which rows they never skip; only those count towards
    ``look_back`` and ``look_ahead``.
    """
    if segment is None:
        return apply_stages(df, Window.partitionBy(*keys).orderBy(*order), stages)

    had_segment = SEGMENT in df.columns
    base_cols = [c for c in df.columns if c != SEGMENT]
    seg = df if had_segment else df.withColumn(SEGMENT, segment)
    w_local = Window.partitionBy(*keys, SEGMENT).orderBy(*order)
    if counted is None:
        seg = (seg.withColumn(_POS, F.row_number().over(w_local))
                  .withColumn(_CNT, F.count(F.lit(1)).over(Window.partitionBy(*keys, SEGMENT))))
        from_end = F.col(_CNT) - F.col(_POS) + 1
    else:
        row = F.when(counted, 1)
        seg = (seg.withColumn(_POS, F.count(row).over(w_local.rowsBetween(Window.unboundedPreceding, -1)) + 1)
                  .withColumn(_CNT, F.count(row).over(Window.partitionBy(*keys, SEGMENT))))
        from_end = F.col(_CNT) - F.col(_POS) + F.when(counted, 1).otherwise(2)

    local = apply_stages(seg, w_local, stages)
    new_cols = [c for c in local.columns if c not in seg.columns]
    interior = local.where((F.col(_POS) > look_back) & (from_end > look_ahead))

    reach = look_back + look_ahead
    edges = seg.where((F.col(_POS) <= reach) | (from_end <= reach))
    edges = apply_stages(edges, Window.partitionBy(*keys).orderBy(*order), stages)
    edges = edges.where((F.col(_POS) <= look_back) | (from_end <= look_ahead))

    out_cols = base_cols + new_cols + ([SEGMENT] if had_segment else [])
    return interior.select(*out_cols).unionByName(edges.select(*out_cols))


def series_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    name: str = "position", segment: Column | None = None) -> DataFrame:
    """1-based position of each row in its series, without a per-device task.

    Positions inside a segment come from a local row number; the offset of each
    segment is a running sum over the per-segment counts, a table with one row per
    device and segment. A ``SEGMENT`` column of ``df`` is kept.
    """
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("int"))
    had_segment = SEGMENT in df.columns
    seg = df if had_segment else df.withColumn(SEGMENT, segment)
    w_local = Window.partitionBy(*keys, SEGMENT).orderBy(*order)
    seg = seg.withColumn(_POS, F.row_number().over(w_local))
    counts = seg.groupBy(*keys, SEGMENT).agg(F.count(F.lit(1)).alias(_CNT))
    w_off = (Window.partitionBy(*keys).orderBy(SEGMENT)
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_seg_offset", F.coalesce(F.sum(_CNT).over(w_off), F.lit(0)))
    out = seg.join(offsets.select(*keys, SEGMENT, "_seg_offset"), [*keys, SEGMENT])
    return (out.withColumn(name, (F.col("_seg_offset") + F.col(_POS)).cast("int"))
               .drop("_seg_offset", _POS, *([] if had_segment else [SEGMENT])))


def range_windows(df: DataFrame, keys: Sequence[str], ts: str, stage: Stage, span_micros: int,
                  segment_micros: int,
                  prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Time-framed windows over ``(ts - span, ts]`` without a per-device task.

    Each row is processed in its own time segment and also copied, as context only,
    into the later segments whose rows can still see it (one extra copy when the span
    does not exceed the segment length). ``stage`` receives a window spec already
    framed on epoch microseconds and returns the new columns; only the rows in their
    own segment are kept. ``prepare`` may filter the spread rows first (for example
    de-duplicate them within ``keys`` and ``SEGMENT``); every copy of a row lands in the
    same segments as the row, so such steps share the window's shuffle.
    """
    micros = F.unix_micros(F.col(ts))
    own = F.floor(micros / F.lit(segment_micros))
    last = F.floor((micros + F.lit(span_micros - 1)) / F.lit(segment_micros))
    cols = df.columns
    spread = (df.withColumn("_us", micros).withColumn("_own_seg", own)
                .withColumn(SEGMENT, F.explode(F.sequence(own, last))))
    if prepare is not None:
        spread = prepare(spread)
    w = (Window.partitionBy(*keys, SEGMENT).orderBy("_us")
         .rangeBetween(-(span_micros - 1), 0))
    out = spread.withColumns(stage(w))
    new_cols = [c for c in out.columns if c not in spread.columns]
    return out.where(F.col(SEGMENT) == F.col("_own_seg")).select(*cols, *new_cols)


SEGMENT_ROWS_CONF = "airpulse.series.segmentRows"
DEFAULT_SEGMENT_ROWS = 2_000_000
MAX_SPLITS_PER_DAY = 288  # never shorter than five minutes
MAX_SPLITS_PER_BLOCK = 16


def _busy_series(df: DataFrame, keys: Sequence[str], ts: str, target_rows: int | None, burst_factor: float,
                 most: int, per_day: float = 1) -> DataFrame:
    """``keys`` and ``_splits`` of the few series for which one ``per_day``-th of a day is too much."""
    if target_rows is None:
        target_rows = int(df.sparkSession.conf.get(SEGMENT_ROWS_CONF, str(DEFAULT_SEGMENT_ROWS)))
    rows = F.count(F.lit(1)) / F.greatest(F.approx_count_distinct(tf.day_bucket(ts)), F.lit(1))
    splits = F.least(F.lit(most), F.ceil(rows * F.lit(burst_factor) / F.lit(float(target_rows * per_day))))
    return df.groupBy(*keys).agg(splits.cast("long").alias("_splits")).where(F.col("_splits") > 1)


def with_adaptive_segment(df: DataFrame, keys: Sequence[str], ts: str = "ts",
                          target_rows: int | None = None, burst_factor: float = 4.0) -> DataFrame:
    """Add ``SEGMENT``: fixed-length time buckets per series, one UTC day long unless the
    series reports more than ``target_rows / burst_factor`` rows per active day, in which
    case that series gets proportionally shorter buckets (down to five minutes).

    One map-side-combined aggregation per series (row count and approximate number of
    active days) sizes the buckets; ``burst_factor`` leaves room for days busier than
    the average. The bucket length is fixed per series, so segments never decrease
    along ``ts``. Only series that need splitting are looked up, and there can be at
    most ``rows per day / target_rows * burst_factor`` of them, so that small table is
    broadcast. ``target_rows`` defaults to the session setting
    ``airpulse.series.segmentRows``.
    """
    hot = _busy_series(df, keys, ts, target_rows, burst_factor, MAX_SPLITS_PER_DAY)
    out = df.join(F.broadcast(hot), list(keys), "left")
    bucket = F.lit(tf.MICROS_PER_DAY) / F.coalesce(F.col("_splits"), F.lit(1))
    return (out.withColumn(SEGMENT, F.floor(tf.epoch_micros(ts) / bucket).cast("long"))
               .drop("_splits"))


def rolling_max_count(df: DataFrame, keys: Sequence[str], ts: str, value: str, span_micros: int,
                      block_micros: int, prepare: Callable[[DataFrame], DataFrame] | None = None,
                      max_name: str = "rolling_max", count_name: str = "rolling_count",
                      target_rows: int | None = None, burst_factor: float = 4.0) -> DataFrame:
    """Max and count of ``value`` over ``(ts - span, ts]`` per series, in linear time.

    A sliding RANGE frame re-evaluates ``max`` as rows leave it, costing the frame size
    per row. Here the frame is split at block boundaries (``span`` must be a multiple of
    ``block``): rows of the current block up to ``ts`` (running aggregate), the whole
    blocks in between (a window over one row per block), and the tail of the block one
    span back, whose rows are copied forward by one span into the current block and
    aggregated from the end (reverse running aggregate). Readings and copies share one
    (series, block) partitioning; ``prepare`` may filter both (for example de-duplicate
    within ``keys`` + ``SEGMENT`` + ``_copy``) without another shuffle.

    A series with more than ``target_rows / burst_factor`` rows per block gets blocks of a
    half, a quarter, an eighth or a sixteenth of ``block_micros``, as
    ``with_adaptive_segment`` shortens its segments.
    """
    if span_micros % block_micros or block_micros % MAX_SPLITS_PER_BLOCK:
        raise ValueError(f"span must be whole blocks, and a block {MAX_SPLITS_PER_BLOCK} whole parts")
    busy = _busy_series(df, keys, ts, target_rows, burst_factor, MAX_SPLITS_PER_BLOCK,
                        tf.MICROS_PER_DAY / block_micros)
    parts = F.pow(F.lit(2), F.ceil(F.log2(F.coalesce(F.col("_splits"), F.lit(1)))))
    base = (df.join(F.broadcast(busy), list(keys), "left").withColumn("_us", F.unix_micros(F.col(ts)))
            .withColumn("_block", (F.lit(block_micros) / parts).cast("long")).drop("_splits"))
    own = base.withColumns({"_t": F.col("_us"), "_copy": F.lit(False)})
    copy = base.withColumns({"_t": F.col("_us") + F.lit(span_micros), "_copy": F.lit(True)})
    spread = own.unionByName(copy).withColumn(SEGMENT, F.col("_t") - F.pmod("_t", "_block"))
    if prepare is not None:
        spread = prepare(spread)
    part = Window.partitionBy(*keys, SEGMENT).orderBy("_t")
    upto = part.rangeBetween(Window.unboundedPreceding, 0)
    # Latest first, so that the rows after one form a growing frame as well.
    after = Window.partitionBy(*keys, SEGMENT).orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    v_own = F.when(~F.col("_copy"), F.col(value))
    v_copy = F.when(F.col("_copy"), F.col(value))
    rows = spread.withColumns({
        "_a_max": F.max(v_own).over(upto), "_a_n": F.count(v_own).over(upto),
        "_c_max": F.max(v_copy).over(after), "_c_n": F.count(v_copy).over(after)})
    blocks = (spread.where(~F.col("_copy")).groupBy(*keys, SEGMENT)
              .agg(F.max(value).alias("_bmax"), F.count(F.lit(1)).alias("_bn")))
    # Blocks are named by their start; the one a whole span back is the tail's.
    between = Window.partitionBy(*keys).orderBy(SEGMENT).rangeBetween(-(span_micros - 1), -1)
    blocks = blocks.select(*keys, SEGMENT, F.max("_bmax").over(between).alias("_b_max"),
                           F.sum("_bn").over(between).alias("_b_n"))
    out = rows.where(~F.col("_copy")).join(blocks, [*keys, SEGMENT], "left")
    cols = [c for c in df.columns]
    return out.select(
        *cols,
        F.greatest("_a_max", "_b_max", "_c_max").alias(max_name),
        (F.col("_a_n") + F.coalesce(F.col("_b_n"), F.lit(0)) + F.col("_c_n")).alias(count_name))
