"""Ventilation indicators derived from the readings.

* ``ventilation_decay``: after a room empties, CO2 above the outdoor level decays
  exponentially at a rate equal to the air-change rate. Every falling stretch of a
  device's clean series is fitted with ``ln(co2 - outdoor) = a - ach * hours``.
* ``outdoor_baseline``: the low percentile of night-time readings at a site, in the
  site's own time zone, as an estimate of the outdoor level the room falls back to.
* ``occupant_dissatisfaction``: how many people would find the air unacceptable, by a
  comfort model that callers may replace with their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf
from airpulse.operators.cleaning import valid_readings
from airpulse.operators.runs import label_runs
from airpulse.operators.series import SEGMENT, series_windows, with_adaptive_segment
from airpulse.operators.udfs import series_function
from airpulse.plans.common import SERIES_ORDER, VALID_SQL, clean_series, valid_clean_rows, with_day
from airpulse.sources.tables import devices, sites

OUTDOOR_PPM = 420.0
MAX_STEP_MINUTES = 15.0
MIN_READINGS = 6
MIN_START_PPM = 800.0
MIN_EXCESS_PPM = 50.0


def decay_stretches(series: DataFrame, outdoor_ppm: float = OUTDOOR_PPM,
                    max_step_minutes: float = MAX_STEP_MINUTES) -> DataFrame:
    """Label falling stretches: consecutive readings each lower than the one before, at
    most ``max_step_minutes`` apart and still clearly above the outdoor level.

    ``series`` holds device_id, ts, reading_id and co2_ppm (valid values only). Returns
    the member rows with ``run_start`` (the stretch's first falling reading). A series
    without a segment column gets one.
    """
    if SEGMENT not in series.columns:
        series = with_adaptive_segment(series, ["device_id"])
    excess = F.col("co2_ppm") - F.lit(outdoor_ppm)

    def steps(w):
        prev_v = F.lag("co2_ppm", 1).over(w)
        prev_t = F.lag("ts", 1).over(w)
        falling = (prev_v.isNotNull() & (F.col("co2_ppm") < prev_v)
                   & (tf.minutes_between(prev_t, "ts") <= F.lit(max_step_minutes))
                   & (excess > F.lit(MIN_EXCESS_PPM)))
        return {"_member": F.coalesce(falling, F.lit(False))}

    def starts(w):
        prev_member = F.coalesce(F.lag("_member", 1).over(w), F.lit(False))
        return {"_start": F.col("_member") & ~prev_member}

    flagged = series_windows(series, ["device_id"], list(SERIES_ORDER), [steps, starts], 2, 0,
                             segment=F.col(SEGMENT))
    return label_runs(flagged, ["device_id"], list(SERIES_ORDER), "_member", "_start")


def ventilation_decay(spark: SparkSession, tables_dir: str, outdoor_ppm: float = OUTDOOR_PPM,
                      min_readings: int = MIN_READINGS) -> DataFrame:
    """Air changes per hour fitted on every falling stretch of each device's series."""
    series = valid_readings(clean_series(spark, tables_dir)).select(
        "device_id", "ts", "reading_id", "co2_ppm", SEGMENT)
    runs = decay_stretches(series, outdoor_ppm)
    hours = tf.epoch_micros("ts") / F.lit(float(tf.MICROS_PER_HOUR))
    y = F.log(F.col("co2_ppm") - F.lit(outdoor_ppm))
    fit = (runs.withColumns({"_h": hours, "_y": y})
           .groupBy("device_id", "run_start")
           .agg(F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
                F.max("co2_ppm").alias("start_co2_ppm"), F.min("co2_ppm").alias("end_co2_ppm"),
                F.covar_pop("_h", "_y").alias("_c"), F.var_pop("_h").alias("_vh"),
                F.var_pop("_y").alias("_vy")))
    fit = fit.where((F.col("readings") >= min_readings) & (F.col("start_co2_ppm") >= MIN_START_PPM)
                    & (F.col("_vh") > 0))
    ach = -F.col("_c") / F.col("_vh")
    r2 = F.when(F.col("_vy") > 0, F.col("_c") * F.col("_c") / (F.col("_vh") * F.col("_vy")))
    return fit.select("device_id", F.col("run_start").alias("start_ts"), "end_ts", "readings",
                      "start_co2_ppm", "end_co2_ppm", ach.alias("air_changes_per_hour"), r2.alias("r2"))


def dissatisfied_share(co2_ppm: pd.Series, outdoor_ppm: float = OUTDOOR_PPM) -> pd.Series:
    """Percentage of people entering a room who find its air unacceptable, by the
    published curve ``395 * exp(-15.15 * excess ** -0.25)`` over CO2 above outdoors."""
    excess = (co2_ppm - outdoor_ppm).clip(lower=1e-9)
    return (395.0 * np.exp(-15.15 * excess ** -0.25)).clip(upper=100.0)


def occupant_dissatisfaction(spark: SparkSession, tables_dir: str,
                             model: Callable[..., pd.Series] = dissatisfied_share,
                             **constants) -> DataFrame:
    """Mean and largest score of a comfort model per device and UTC day.

    ``model`` is any function of a Series of ppm values, such as a building's own survey
    fit; ``constants`` are passed on to it.
    """
    score = series_function(model, "double", **constants)
    scored = with_day(valid_clean_rows(spark, tables_dir)).select("device_id", "day", score("co2_ppm").alias("_s"))
    return scored.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("_s").alias("mean_dissatisfied_pct"),
        F.max("_s").alias("max_dissatisfied_pct"))


def outdoor_baseline(spark: SparkSession, tables_dir: str, quantile: float = 0.05,
                     night_hours: tuple[int, int] = (1, 5)) -> DataFrame:
    """Per site and local night: the low ``quantile`` of readings taken between
    ``night_hours`` in the site's own time zone (approximate, mergeable sketch)."""
    valid = valid_clean_rows(spark, tables_dir).select("device_id", "ts", "co2_ppm")
    devs = devices(spark, tables_dir).select("device_id", "site_id").where(F.col("site_id").isNotNull())
    s = sites(spark, tables_dir).select("site_id", "timezone")
    r = valid.join(devs, "device_id").join(s, "site_id")
    local = F.from_utc_timestamp("ts", F.col("timezone"))
    r = r.withColumns({"_hour": tf.utc_hour(local), "night": tf.utc_day(local)})
    r = r.where((F.col("_hour") >= night_hours[0]) & (F.col("_hour") < night_hours[1])
                & vf.in_range("co2_ppm"))
    return r.groupBy("site_id", "night").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("device_id").alias("devices"),
        F.percentile_approx("co2_ppm", quantile, 10_000).alias("outdoor_ppm"))


OCCUPANT_DISSATISFACTION_SQL = "WITH " + VALID_SQL + """,
scored AS (
  SELECT device_id, CAST(ts AS DATE) AS day,
         CASE WHEN co2_ppm <= 420 THEN 0.0
              ELSE least(100.0, 395.0 * exp(-15.15 * pow(co2_ppm - 420, -0.25))) END AS s
  FROM valid
)
SELECT device_id, day, count(*) AS readings, avg(s) AS mean_dissatisfied_pct, max(s) AS max_dissatisfied_pct
FROM scored GROUP BY 1, 2"""
