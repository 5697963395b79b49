"""Inputs shared by the jobs: the clean reading series and its SQL twin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.operators.cleaning import clean_readings, distinct_readings, valid_readings
from airpulse.operators.series import SEGMENT, with_adaptive_segment
from airpulse.sources.tables import readings

SERIES_ORDER = ("ts", "reading_id")


def clean_series_order() -> list:
    """Order of a clean series, equal to (ts, reading_id) because de-duplication leaves
    one row per device and ts; spelled like the de-duplication order so that the
    series windows reuse its sort instead of sorting the readings again."""
    return [F.col("ts"), F.col("received_at").desc(), F.col("reading_id").desc()]


def clean_series(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Clean readings prepared for per-device series windows.

    De-duplication runs in the same (device, segment) partitioning as the series
    windows that follow, so the whole alert pipeline shuffles the readings once.
    Segments are UTC days, shortened for devices whose busiest day is too large for
    one task (see ``with_adaptive_segment``); the ``SEGMENT`` column is kept.
    """
    cols = ["reading_id", "device_id", "ts", "co2_ppm", "received_at", *extra]
    r = readings(spark, tables_dir).select(*dict.fromkeys(cols))
    return clean_readings(with_adaptive_segment(r, ["device_id"]), partition_by=("device_id", SEGMENT))


def clean_rows(spark: SparkSession, tables_dir: str, *cols: str, nan_as_null: bool = True) -> DataFrame:
    """Clean readings (latest re-send per device and timestamp), any columns."""
    need = list(dict.fromkeys(["reading_id", "device_id", "ts", "received_at", *cols]))
    return clean_readings(readings(spark, tables_dir).select(*need), nan_as_null=nan_as_null)


def valid_clean_rows(spark: SparkSession, tables_dir: str, *cols: str,
                     require_clock: bool = True) -> DataFrame:
    """Clean readings with a value in (0, 40000] and, by default, a trusted clock."""
    return valid_readings(clean_rows(spark, tables_dir, "co2_ppm", *cols), require_clock)


def distinct_rows(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per reading_id (re-sends kept)."""
    need = list(dict.fromkeys(["reading_id", *cols]))
    return distinct_readings(readings(spark, tables_dir).select(*need))


def with_day(df: DataFrame, ts: str = "ts", name: str = "day") -> DataFrame:
    return df.withColumn(name, tf.utc_day(ts))


# SQL twins of the inputs above, for engines reading the same tables (UTC session).
CLEAN_SQL = """
clean AS (
  SELECT reading_id, device_id, ts, "interval",
         CASE WHEN isnan(co2_ppm) THEN NULL ELSE co2_ppm END AS co2_ppm,
         co2_ppm AS raw_co2_ppm, temperature_c, humidity_pct, status, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY device_id, ts
                                     ORDER BY received_at DESC, reading_id DESC) AS rn_
        FROM co2_readings)
  WHERE rn_ = 1
)"""

VALID_SQL = CLEAN_SQL + """,
valid AS (
  SELECT * FROM clean
  WHERE co2_ppm IS NOT NULL AND co2_ppm > 0 AND co2_ppm <= 40000
    AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
)"""

VALID_ANY_CLOCK_SQL = CLEAN_SQL + """,
valid AS (
  SELECT * FROM clean WHERE co2_ppm IS NOT NULL AND co2_ppm > 0 AND co2_ppm <= 40000
)"""

DISTINCT_SQL = """
dist AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn_
    FROM co2_readings)
  WHERE rn_ = 1
)"""
