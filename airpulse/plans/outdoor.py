"""Indoor readings against the measured outdoor level.

* ``ventilation_advice``: when to ventilate which room, and how much more fresh air it needs.
* ``baseline_recalibration``: a weekly calibration offset per device from its cleanest hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf
from airpulse.operators.cleaning import distinct_readings, valid_readings
from airpulse.plans.common import VALID_SQL, clean_series
from airpulse.sources.tables import device_models, devices, outdoor_air, sites

TARGET_PPM = 1000.0
MIN_READINGS_PER_HOUR = 6
MIN_HOURS_PER_WEEK = 24
# Time zones differ from UTC by whole quarters of an hour, so a quarter never spans two local hours.
QUARTER_MICROS = tf.MICROS_PER_HOUR // 4


def levels_per(spark: SparkSession, tables_dir: str, micros: int) -> DataFrame:
    """Clean readings added up per device and stretch of time: ``device_id, at, readings, total``.

    De-duplication leaves a device's readings of one stretch in one task, so they shrink to
    one row each before they are shuffled again.
    """
    return (valid_readings(clean_series(spark, tables_dir))
            .groupBy("device_id", tf.floor_to("ts", micros).alias("at"))
            .agg(F.count("*").alias("readings"), F.sum("co2_ppm").alias("total")))


def add_outdoor_level(df: DataFrame, observations: DataFrame, city: str = "city", at: str = "at") -> DataFrame:
    """``df`` plus ``outdoor_ppm``: the mean measured in its UTC hour in its city.

    Without a measurement there, or without a city, it is the mean over all cities; without
    any measurement in that hour, null.
    """
    hourly = (distinct_readings(observations, "observation_id").where(vf.in_range("co2_ppm"))
              .groupBy(F.col("city").alias("_city"), tf.hour_start("observed_at").alias("_hour"))
              .agg(F.sum("co2_ppm").alias("_total"), F.count("*").alias("_n")))
    here = hourly.select("_city", "_hour", (F.col("_total") / F.col("_n")).alias("_here"))
    anywhere = hourly.groupBy("_hour").agg((F.sum("_total") / F.sum("_n")).alias("_anywhere"))
    hour = tf.hour_start(at)
    return (df.join(here, (F.col(city) == F.col("_city")) & (hour == here["_hour"]), "left").drop(here["_hour"])
            .join(anywhere, hour == anywhere["_hour"], "left")
            .withColumn("outdoor_ppm", F.coalesce("_here", "_anywhere"))
            .drop("_city", "_hour", "_here", "_anywhere"))


def known_zone(zone: str | Column) -> Column:
    """The time zone, or UTC where its name is unknown."""
    name = F.col(zone) if isinstance(zone, str) else zone
    parsed = F.try_to_timestamp(F.concat(F.lit("2020-01-01 00:00:00 "), name), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    return F.when(parsed.isNotNull(), name).otherwise(F.lit("UTC"))


def ventilation_advice(spark: SparkSession, tables_dir: str, target_ppm: float = TARGET_PPM) -> DataFrame:
    """Per room, local weekday and hour that is on average above ``target_ppm``: how much fresh air is missing.

    CO2 above the outdoor level falls in proportion to the fresh air supplied, so
    ``fresh_air_factor`` times the present supply would bring the mean down to the target.
    The weekday is 1 for Monday. Devices without a known site are left out.
    """
    places = (devices(spark, tables_dir).join(sites(spark, tables_dir), "site_id")
              .select("device_id", "site_id", "city", known_zone("timezone").alias("timezone")))
    quarters = levels_per(spark, tables_dir, QUARTER_MICROS).join(places, "device_id")
    local = F.from_utc_timestamp("at", F.col("timezone"))
    measured = F.when(F.col("outdoor_ppm").isNotNull(), F.col("readings"))
    means = (add_outdoor_level(quarters, outdoor_air(spark, tables_dir))
             .groupBy("site_id", "device_id", (F.weekday(tf.utc_day(local)) + 1).alias("weekday"), tf.utc_hour(local).alias("hour"))
             .agg((F.sum("total") / F.sum("readings")).alias("mean_co2_ppm"),
                  F.try_divide(F.sum(F.col("outdoor_ppm") * F.col("readings")), F.sum(measured)).alias("mean_outdoor_ppm")))
    outdoor = F.col("mean_outdoor_ppm")
    factor = F.when(outdoor < target_ppm, (F.col("mean_co2_ppm") - outdoor) / (target_ppm - outdoor))
    return means.where(F.col("mean_co2_ppm") > target_ppm).withColumn("fresh_air_factor", factor)


def baseline_recalibration(spark: SparkSession, tables_dir: str, min_readings: int = MIN_READINGS_PER_HOUR,
                           min_hours: int = MIN_HOURS_PER_WEEK) -> DataFrame:
    """Per device and week: the offset that brings its cleanest hour down to the outdoor level.

    An empty room falls back to the outdoor level, so the lowest excess over it is the
    sensor's drift. ``recalibrate`` says whether the registered offset is off by more than the
    model's accuracy, and is null where that is unknown. Hours with fewer than
    ``min_readings`` readings and weeks with fewer than ``min_hours`` hours are left out.
    """
    registered = (devices(spark, tables_dir).select("device_id", "site_id", "model_code", F.col("calibration_offset_ppm").alias("current_offset_ppm"))
                  .join(sites(spark, tables_dir).select("site_id", "city"), "site_id", "left")
                  .join(device_models(spark, tables_dir).select("model_code", "accuracy_ppm"), "model_code", "left")
                  .select("device_id", "city", "accuracy_ppm", "current_offset_ppm"))
    hours = levels_per(spark, tables_dir, tf.MICROS_PER_HOUR).where(F.col("readings") >= min_readings)
    excess = F.col("total") / F.col("readings") - F.col("outdoor_ppm")
    weeks = (add_outdoor_level(hours.join(registered, "device_id", "left"), outdoor_air(spark, tables_dir))
             .groupBy("device_id", tf.week_start(tf.utc_day("at")).alias("week_start"))
             .agg(F.count(excess).alias("hours"), (-F.min(excess)).alias("proposed_offset_ppm"),
                  F.any_value("current_offset_ppm").alias("current_offset_ppm"), F.any_value("accuracy_ppm").alias("_accuracy")))
    off = F.abs(F.col("proposed_offset_ppm") - F.coalesce("current_offset_ppm", F.lit(0.0)))
    return weeks.where(F.col("hours") >= min_hours).withColumn("recalibrate", off > F.col("_accuracy")).drop("_accuracy")


OUTDOOR_SQL = VALID_SQL + """,
observed AS (
  SELECT city, date_trunc('hour', observed_at) AS hour, co2_ppm
  FROM (SELECT DISTINCT ON (observation_id) * FROM outdoor_air)
  WHERE co2_ppm > 0 AND co2_ppm <= 40000 AND NOT isnan(co2_ppm)),
here AS (SELECT city, hour, avg(co2_ppm) AS here FROM observed GROUP BY 1, 2),
anywhere AS (SELECT hour, avg(co2_ppm) AS anywhere FROM observed GROUP BY 1)"""

VENTILATION_ADVICE_SQL = "WITH " + OUTDOOR_SQL + """,
placed AS (
  SELECT s.site_id, device_id, v.co2_ppm, coalesce(here, anywhere) AS outdoor,
         v.ts AT TIME ZONE CASE WHEN s.timezone IN (SELECT name FROM pg_timezone_names()) THEN s.timezone ELSE 'UTC' END AS local
  FROM valid v JOIN devices d USING (device_id) JOIN sites s ON s.site_id = d.site_id
  LEFT JOIN here h ON h.city = s.city AND h.hour = date_trunc('hour', v.ts)
  LEFT JOIN anywhere a ON a.hour = date_trunc('hour', v.ts)),
means AS (
  SELECT site_id, device_id, CAST(isodow(local) AS INT) AS weekday, CAST(hour(local) AS INT) AS hour,
         avg(co2_ppm) AS mean_co2_ppm, avg(outdoor) AS mean_outdoor_ppm
  FROM placed GROUP BY ALL)
SELECT *, CASE WHEN mean_outdoor_ppm < 1000 THEN (mean_co2_ppm - mean_outdoor_ppm) / (1000 - mean_outdoor_ppm) END
            AS fresh_air_factor
FROM means WHERE mean_co2_ppm > 1000"""

BASELINE_RECALIBRATION_SQL = "WITH " + OUTDOOR_SQL + """,
hours AS (
  SELECT device_id, date_trunc('hour', ts) AS hour, avg(co2_ppm) AS level
  FROM valid GROUP BY 1, 2 HAVING count(*) >= 6),
excess AS (
  SELECT h.device_id, CAST(date_trunc('week', h.hour) AS DATE) AS week_start, level - coalesce(here, anywhere) AS excess,
         calibration_offset_ppm, accuracy_ppm
  FROM hours h LEFT JOIN devices d USING (device_id) LEFT JOIN sites s ON s.site_id = d.site_id
  LEFT JOIN device_models m USING (model_code)
  LEFT JOIN here e ON e.city = s.city AND e.hour = h.hour LEFT JOIN anywhere a ON a.hour = h.hour)
SELECT device_id, week_start, count(excess) AS hours, -min(excess) AS proposed_offset_ppm,
       any_value(calibration_offset_ppm) AS current_offset_ppm,
       abs(-min(excess) - coalesce(any_value(calibration_offset_ppm), 0)) > any_value(accuracy_ppm) AS recalibrate
FROM excess GROUP BY 1, 2 HAVING count(excess) >= 24"""
