"""Trend and alert jobs: when does a device's CO2 level rise above a threshold?

Every job here reads the clean reading series (latest re-send per device and
timestamp, NaN as NULL) ordered by ``ts`` then ``reading_id`` and applies the row-framed
trend: a centred five-reading average of the level, the first difference, and the
five-reading average of that difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.operators.alerts import first_rising_alerts, tiered_alerts
from airpulse.operators.runs import label_runs
from airpulse.operators.series import SEGMENT, series_position, series_windows
from airpulse.operators.trend import add_trend, trend_stages
from airpulse.plans.common import CLEAN_SQL, SERIES_ORDER, clean_series, clean_series_order

ALERT_COLUMNS = ["device_id", "ts", "reading_id", "co2_ppm", "avg_window_co2_ppm", "avg_slope"]
NOTIFICATION_LEVELS = (1000.0, 1800.0)


def device_trend(spark: SparkSession, tables_dir: str, frame: tuple[int, int] = (-2, 2)) -> DataFrame:
    """Clean series with prev_co2_ppm, delta, avg_window_co2_ppm and avg_slope."""
    series = clean_series(spark, tables_dir)
    return add_trend(series, keys=["device_id"], order=clean_series_order(), frame=frame,
                     segment=F.col(SEGMENT))


def first_rising_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the first reading whose centred average exceeds 1000 ppm while rising."""
    return first_rising_alerts(device_trend(spark, tables_dir), 1000.0).select(*ALERT_COLUMNS)


def reading_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading trend table with each reading's 1-based position in its device series.

    Positions come first: they need the same (device, segment) partitioning as the trend,
    so the finished trend is not shuffled again.
    """
    positioned = series_position(clean_series(spark, tables_dir), ["device_id"], clean_series_order(),
                                 name="position", segment=F.col(SEGMENT))
    trend = add_trend(positioned, keys=["device_id"], order=clean_series_order(), segment=F.col(SEGMENT))
    return trend.select("device_id", "ts", "reading_id", "position", "co2_ppm",
                             "prev_co2_ppm", "delta", "avg_window_co2_ppm", "avg_slope")


def trailing_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rising exceedance judged on the row and its four predecessors only."""
    trend = device_trend(spark, tables_dir, frame=(-4, 0))
    return first_rising_alerts(trend, 1000.0).select(*ALERT_COLUMNS)


def tiered_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rising exceedance per device at each notification level, one trend pass."""
    alerts = tiered_alerts(device_trend(spark, tables_dir), NOTIFICATION_LEVELS)
    return alerts.select("device_id", "threshold_ppm", "ts", "reading_id", "co2_ppm",
                         "avg_window_co2_ppm", "avg_slope")


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend whose frames reset at UTC midnight: one series per device and day."""
    series = clean_series(spark, tables_dir).withColumn("day", tf.utc_day("ts"))
    return series_windows(series, ["device_id", "day"], clean_series_order(),
                          trend_stages(), look_back=3, look_ahead=2, segment=F.col(SEGMENT))


def daily_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rising exceedance of 1000 ppm per device and UTC day."""
    alerts = first_rising_alerts(daily_trend(spark, tables_dir), 1000.0, keys=["device_id", "day"])
    return alerts.select("device_id", "day", "ts", "reading_id", "co2_ppm",
                         "avg_window_co2_ppm", "avg_slope")


def high_co2_episodes(spark: SparkSession, tables_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Maximal runs of consecutive readings whose centred average stays above ``threshold``.

    Run starts and run membership are decided per segment; a run that continues from an
    earlier day picks up its start from a small per-segment table, so no task ever holds
    a device's whole history.
    """
    high = F.coalesce(F.col("avg_window_co2_ppm") > F.lit(threshold), F.lit(False))

    def flags(w):
        return {"_high": high}

    def starts(w):
        return {"_start": F.col("_high") & ~F.coalesce(F.lag("_high", 1).over(w), F.lit(False))}

    # One segmented pass computes the trend and the run starts (one more row of look-back).
    flagged = series_windows(clean_series(spark, tables_dir), ["device_id"], clean_series_order(),
                             [*trend_stages(), flags, starts], look_back=4, look_ahead=2,
                             segment=F.col(SEGMENT))
    runs = label_runs(flagged, ["device_id"], list(SERIES_ORDER), "_high", "_start",
                      out="start_ts")
    return (runs.groupBy("device_id", "start_ts")
            .agg(F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
                 F.max("avg_window_co2_ppm").alias("peak_avg_co2_ppm"))
            .select("device_id", "start_ts", "end_ts", "readings", "peak_avg_co2_ppm"))


TREND_SQL = CLEAN_SQL + """,
deltas AS (
  SELECT *, co2_ppm - lag(co2_ppm) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS delta,
         lag(co2_ppm) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS prev_co2_ppm,
         CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS INT) AS position
  FROM clean
),
trend AS (
  SELECT *, avg(co2_ppm) OVER w AS avg_window_co2_ppm, avg(delta) OVER w AS avg_slope
  FROM deltas
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)"""

READING_TREND_SQL = "WITH " + TREND_SQL + """
SELECT device_id, ts, reading_id, position, co2_ppm, prev_co2_ppm, delta,
       avg_window_co2_ppm, avg_slope FROM trend"""

FIRST_RISING_ALERT_SQL = "WITH " + TREND_SQL + """
SELECT device_id, ts, reading_id, co2_ppm, avg_window_co2_ppm, avg_slope FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS rk
  FROM trend WHERE avg_window_co2_ppm > 1000 AND avg_slope > 0)
WHERE rk = 1"""

TRAILING_ALERT_SQL = "WITH " + CLEAN_SQL + """,
deltas AS (
  SELECT *, co2_ppm - lag(co2_ppm) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS delta
  FROM clean
),
trend AS (
  SELECT *, avg(co2_ppm) OVER w AS avg_window_co2_ppm, avg(delta) OVER w AS avg_slope
  FROM deltas
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT device_id, ts, reading_id, co2_ppm, avg_window_co2_ppm, avg_slope FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS rk
  FROM trend WHERE avg_window_co2_ppm > 1000 AND avg_slope > 0)
WHERE rk = 1"""

TIERED_ALERTS_SQL = "WITH " + TREND_SQL + """
SELECT device_id, threshold_ppm, ts, reading_id, co2_ppm, avg_window_co2_ppm, avg_slope FROM (
  SELECT t.*, l.threshold_ppm,
         row_number() OVER (PARTITION BY device_id, l.threshold_ppm ORDER BY ts, reading_id) AS rk
  FROM trend t, (VALUES (1000.0::DOUBLE), (1800.0::DOUBLE)) l(threshold_ppm)
  WHERE avg_window_co2_ppm > l.threshold_ppm AND avg_slope > 0)
WHERE rk = 1"""

DAILY_ALERTS_SQL = "WITH " + CLEAN_SQL + """,
deltas AS (
  SELECT *, CAST(ts AS DATE) AS day,
         co2_ppm - lag(co2_ppm) OVER (PARTITION BY device_id, CAST(ts AS DATE) ORDER BY ts, reading_id) AS delta
  FROM clean
),
trend AS (
  SELECT *, avg(co2_ppm) OVER w AS avg_window_co2_ppm, avg(delta) OVER w AS avg_slope
  FROM deltas
  WINDOW w AS (PARTITION BY device_id, day ORDER BY ts, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT device_id, day, ts, reading_id, co2_ppm, avg_window_co2_ppm, avg_slope FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, day ORDER BY ts, reading_id) AS rk
  FROM trend WHERE avg_window_co2_ppm > 1000 AND avg_slope > 0)
WHERE rk = 1"""

HIGH_CO2_EPISODES_SQL = "WITH " + TREND_SQL + """,
flags AS (
  SELECT *, coalesce(avg_window_co2_ppm > 1000, false) AS high FROM trend
),
starts AS (
  SELECT *, CASE WHEN high AND NOT coalesce(lag(high) OVER (PARTITION BY device_id ORDER BY ts, reading_id), false)
                 THEN 1 ELSE 0 END AS is_start
  FROM flags
),
runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY device_id ORDER BY ts, reading_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM starts
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
       max(avg_window_co2_ppm) AS peak_avg_co2_ppm
FROM runs WHERE high GROUP BY device_id, run_id"""
