"""How long should readings be buffered before an alert is judged?

A late reading can cause, move or prevent a daily alert. This job judges every device-day
as it was known after several waiting times, and compares the alerts with those from all
readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf
from airpulse.operators.series import SEGMENT, series_windows, with_adaptive_segment
from airpulse.sources.tables import readings

WAITS_MINUTES = (5, 30, 60, 180, 360, 1440)
COMPLETE = "complete"


def known_values(raw: DataFrame, waits: Sequence[int] = WAITS_MINUTES) -> DataFrame:
    """One row per (device_id, ts), with the value that counted after each waiting time.

    The columns are named ``after_<minutes>`` and ``complete``. Each holds the latest
    re-send received by then, or null if there was none or its value is unusable. Rows
    without any value are left out. The readings are shuffled once, by device and
    segment, which the windows that follow reuse.
    """
    delay = tf.epoch_micros("received_at") - tf.epoch_micros("ts")
    newest = F.struct("received_at", "reading_id")
    versions = {f"after_{w}": F.when(delay <= w * tf.MICROS_PER_MINUTE, newest) for w in waits} | {COMPLETE: newest}
    rows = (with_adaptive_segment(raw.where(tf.clock_valid("ts")), ["device_id"])
            .repartition("device_id", SEGMENT).groupBy("device_id", SEGMENT, "ts")
            .agg(*[F.max_by("co2_ppm", order).alias(name) for name, order in versions.items()]))
    usable = {name: F.when(vf.in_range(name), F.col(name)) for name in versions}
    return rows.withColumns(usable).where(F.coalesce(*versions).isNotNull())


def _rising_above(value: str, w, threshold: float) -> Column:
    """Whether the five centred rows that have a ``value`` average above ``threshold`` while rising.

    Rows without one are skipped. The differences between neighbours add up to the last
    value minus the one before the first, so only their sign is needed.
    """
    before = [F.expr(f"lag({value}, {n}) ignore nulls").over(w) for n in (1, 2, 3)]
    after = [F.expr(f"lead({value}, {n}) ignore nulls").over(w) for n in (1, 2)]
    frame = [before[1], before[0], F.col(value), *after]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in frame), F.lit(0.0))
    count = sum((v.isNotNull().cast("int") for v in frame), F.lit(0))
    rising = F.coalesce(*reversed(frame)) > F.coalesce(before[2], *frame)
    return F.col(value).isNotNull() & rising & (total > count * threshold)


def first_alerts_by_wait(known: DataFrame, waits: Sequence[int] = WAITS_MINUTES,
                         threshold: float = 1000.0) -> DataFrame:
    """Per device and UTC day with any alert: its time as judged after each waiting time.

    All waiting times share one sort of the series. Readings known from the start are
    never skipped, so they bound how far a frame reaches into a neighbouring segment.
    """
    versions = [f"after_{w}" for w in waits] + [COMPLETE]
    always = F.lit(True)
    for name in versions:
        always = always & F.col(name).isNotNull()

    def judge(w):
        return {f"_{name}": _rising_above(name, w, threshold) for name in versions}

    judged = series_windows(known.withColumn("day", tf.utc_day("ts")), ["device_id", "day"], [F.col("ts")], [judge],
                            look_back=3, look_ahead=2, segment=F.col(SEGMENT), counted=always)
    hits = judged.where(F.array_contains(F.array(*[f"_{name}" for name in versions]), True))
    return hits.groupBy("device_id", "day").agg(*[F.min(F.when(F.col(f"_{name}"), F.col("ts"))).alias(name)
                                                  for name in versions])


def alert_buffer_study(spark: SparkSession, tables_dir: str, waits: Sequence[int] = WAITS_MINUTES,
                       threshold: float = 1000.0) -> DataFrame:
    """Per waiting time: device-days whose alert is the same, moved, missed or false compared with complete data."""
    raw = readings(spark, tables_dir).select("reading_id", "device_id", "ts", "co2_ppm", "received_at")
    alerts = first_alerts_by_wait(known_values(raw, waits), waits, threshold)
    complete = F.col(COMPLETE)

    def outcomes(wait: int) -> Column:
        early = F.col(f"after_{wait}")
        return F.struct(
            F.lit(wait).alias("buffer_minutes"), F.count(complete).alias("complete_alerts"),
            F.count_if(early == complete).alias("same_alerts"), F.count_if(early != complete).alias("shifted_alerts"),
            F.count_if(early.isNull() & complete.isNotNull()).alias("missed_alerts"),
            F.count_if(early.isNotNull() & complete.isNull()).alias("false_alerts"))

    return alerts.agg(F.array(*map(outcomes, waits)).alias("rows")).select(F.inline("rows"))


ALERT_BUFFER_STUDY_SQL = """
WITH waits AS (SELECT unnest([5, 30, 60, 180, 360, 1440, 1000000000]) AS wait),
clean AS (
  SELECT wait, device_id, ts, CAST(ts AS DATE) AS day, co2_ppm
  FROM (SELECT *, row_number() OVER (PARTITION BY wait, device_id, ts
                                     ORDER BY received_at DESC, reading_id DESC) AS rn
        FROM co2_readings, waits
        WHERE epoch_us(received_at) - epoch_us(ts) <= wait::BIGINT * 60000000)
  WHERE rn = 1 AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm > 0 AND co2_ppm <= 40000
    AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00'),
deltas AS (
  SELECT *, co2_ppm - lag(co2_ppm) OVER (PARTITION BY wait, device_id, day ORDER BY ts) AS delta FROM clean),
trend AS (
  SELECT *, avg(co2_ppm) OVER w AS level, avg(delta) OVER w AS slope FROM deltas
  WINDOW w AS (PARTITION BY wait, device_id, day ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
alerts AS (SELECT wait, device_id, day, min(ts) AS ts FROM trend WHERE level > 1000 AND slope > 0 GROUP BY 1, 2, 3),
complete AS (SELECT device_id, day, ts FROM alerts WHERE wait = 1000000000),
pairs AS (
  SELECT w.wait, c.ts AS complete, a.ts AS early
  FROM (SELECT DISTINCT wait, device_id, day
        FROM waits, (SELECT DISTINCT device_id, day FROM alerts)) w
  LEFT JOIN complete c USING (device_id, day) LEFT JOIN alerts a USING (wait, device_id, day))
SELECT CAST(w.wait AS INT) AS buffer_minutes, count(complete) AS complete_alerts,
       count(*) FILTER (WHERE early = complete) AS same_alerts,
       count(*) FILTER (WHERE early <> complete) AS shifted_alerts,
       count(*) FILTER (WHERE early IS NULL AND complete IS NOT NULL) AS missed_alerts,
       count(*) FILTER (WHERE early IS NOT NULL AND complete IS NULL) AS false_alerts
FROM waits w LEFT JOIN pairs p USING (wait) WHERE w.wait < 1000000000 GROUP BY w.wait"""
