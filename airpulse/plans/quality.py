"""Data-quality jobs: bad values, outages, stuck sensors, outliers and registry mismatches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf
from airpulse.operators.runs import label_runs
from airpulse.operators.series import SEGMENT, series_windows, with_adaptive_segment
from airpulse.operators.tables import except_rows
from airpulse.plans.common import (CLEAN_SQL, DISTINCT_SQL, SERIES_ORDER, clean_rows, clean_series,
                                   clean_series_order, distinct_rows)
from airpulse.sources.tables import device_models, devices, readings, sites


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def _norm_status() -> F.Column:
    return F.lower(F.trim(F.col("status")))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, counts of every kind of bad or suspicious reading."""
    raw = readings(spark, tables_dir)
    per_id = raw.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.any_value(c).alias(c) for c in
          ("device_id", "ts", "interval", "co2_ppm", "status", "received_at")])
    v = F.col("co2_ppm")
    plain = v.isNotNull() & ~F.isnan(v) & ~vf.is_sentinel(v)
    late = tf.epoch_micros("received_at") - tf.epoch_micros("ts") > F.lit(tf.MICROS_PER_HOUR)
    status = _norm_status()
    return per_id.groupBy("device_id").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        (F.count(F.lit(1)) - F.countDistinct("ts")).alias("resends"),
        _count_if(v.isNull()).alias("null_co2"),
        _count_if(F.isnan(v)).alias("nan_co2"),
        _count_if(vf.is_sentinel(v)).alias("sentinel_co2"),
        _count_if(plain & ((v < 250) | (v > vf.MAX_INCLUSIVE_PPM))).alias("out_of_range"),
        _count_if(F.col("interval").isNull()).alias("null_interval"),
        _count_if(F.col("interval").isNotNull() & (F.col("interval") != tf.slot_of_day("ts")))
        .alias("interval_mismatch"),
        _count_if(~tf.clock_valid("ts")).alias("clock_reset"),
        _count_if(late).alias("late"),
        _count_if(status.isNull() | (status != "ok")).alias("bad_status"),
    )


def reading_gaps(spark: SparkSession, tables_dir: str, min_gap_minutes: float = 15.0) -> DataFrame:
    """Every stretch longer than ``min_gap_minutes`` between consecutive readings of a device."""
    sent = readings(spark, tables_dir).select("device_id", "ts").where(tf.clock_valid("ts"))
    pairs = with_adaptive_segment(sent, ["device_id"]).distinct()

    def stage(w):
        return {"gap_end": F.lead("ts", 1).over(w)}

    nxt = series_windows(pairs, ["device_id"], [F.col("ts")], [stage], 0, 1, segment=F.col(SEGMENT))
    gaps = nxt.withColumn("gap_minutes", tf.minutes_between("ts", "gap_end"))
    return gaps.where(F.col("gap_minutes") > F.lit(min_gap_minutes)).select(
        "device_id", F.col("ts").alias("gap_start"), "gap_end", "gap_minutes")


def stuck_sensor_runs(spark: SparkSession, tables_dir: str, min_readings: int = 12) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive clean readings with exactly the same value.

    Readings that differ from both neighbours, nearly all of them, leave before runs are labelled.
    """
    series = clean_series(spark, tables_dir)
    value = F.col("co2_ppm")

    def stage(w):
        goes_on = F.coalesce(F.lag("co2_ppm", 1).over(w) == value, F.lit(False))
        repeats = F.coalesce(F.lead("co2_ppm", 1).over(w) == value, F.lit(False))
        member = value.isNotNull() & (goes_on | repeats | F.lit(min_readings < 2))
        return {"_member": member, "_start": member & ~goes_on}

    flagged = series_windows(series, ["device_id"], clean_series_order(), [stage], 1, 1,
                             segment=F.col(SEGMENT))
    runs = label_runs(flagged, ["device_id"], list(SERIES_ORDER), "_member", "_start")
    out = runs.groupBy("device_id", F.col("run_start").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
        F.first("co2_ppm").alias("co2_ppm"))
    return out.where(F.col("readings") >= min_readings)


def _device_fit(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    usable = distinct_rows(spark, tables_dir, "device_id", "ts", "co2_ppm").where(vf.has_value("co2_ppm"))
    stats = usable.groupBy("device_id").agg(
        F.avg("co2_ppm").alias("_mu"), F.stddev_samp("co2_ppm").alias("_sigma"))
    # Dealt anew, so that adaptive execution may split a very busy device in the join.
    return usable, stats.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def zscore_anomalies(spark: SparkSession, tables_dir: str, limit: float = 4.0) -> DataFrame:
    """Readings more than ``limit`` sample standard deviations from their device's mean."""
    usable, stats = _device_fit(spark, tables_dir)
    scored = (usable.join(stats.where(F.col("_sigma") > 0), "device_id")
              .withColumn("z", (F.col("co2_ppm") - F.col("_mu")) / F.col("_sigma")))
    return scored.where(F.abs("z") > F.lit(limit)).select(
        "reading_id", "device_id", "ts", "co2_ppm", F.col("_mu").alias("device_mean"),
        F.col("_sigma").alias("device_stddev"), "z")


def reading_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading scored by the normal density fitted to its own device's readings."""
    from airpulse.functions.density import gaussian_density

    usable, stats = _device_fit(spark, tables_dir)
    scored = usable.join(stats, "device_id")
    return scored.select(
        "reading_id", "device_id", "co2_ppm", F.col("_mu").alias("device_mu"),
        F.col("_sigma").alias("device_sigma"),
        gaussian_density("co2_ppm", "_mu", "_sigma").alias("density"))


def devices_never_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered devices with no reading at all."""
    seen = readings(spark, tables_dir).select("device_id").distinct()
    return (devices(spark, tables_dir).join(seen, "device_id", "left_anti")
            .select("device_id", "serial", "site_id", "model_code", "installed_at"))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from device ids that are not in the registry, per device id."""
    per_device = distinct_rows(spark, tables_dir, "device_id", "ts").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_device.join(devices(spark, tables_dir).select("device_id"), "device_id", "left_anti")


def superseded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings that the clean series leaves out because a later re-send replaced them.

    Each is listed once, however often it was delivered.
    """
    cols = ["reading_id", "device_id", "ts", "co2_ppm", "received_at"]
    kept = clean_rows(spark, tables_dir, "co2_ppm", nan_as_null=False)
    return except_rows(readings(spark, tables_dir).select(*cols), kept.select(*cols))


def resend_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded re-sends of a (device, timestamp), each with the winning reading.

    Redeliveries are removed and winners chosen in one partitioning by (device, ts),
    so the job shuffles the readings once.
    """
    r = readings(spark, tables_dir).select("reading_id", "device_id", "ts", "co2_ppm", "received_at")
    newest = Window.partitionBy("device_id", "ts").orderBy(
        F.col("received_at").desc(), F.col("reading_id").desc())
    r = (r.withColumn("_copy", F.lag("reading_id", 1).over(newest) == F.col("reading_id"))
          .where(F.col("_copy").isNull() | ~F.col("_copy")))
    group = Window.partitionBy("device_id", "ts")
    first = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r = (r.withColumn("_n", F.count(F.lit(1)).over(group))
          .withColumn("winner_reading_id", F.first("reading_id").over(first))
          .withColumn("winner_co2_ppm", F.first("co2_ppm").over(first)))
    losers = r.where((F.col("_n") > 1) & (F.col("reading_id") != F.col("winner_reading_id")))
    return losers.select("reading_id", "device_id", "ts", F.col("co2_ppm").alias("superseded_co2_ppm"),
                         "winner_reading_id", "winner_co2_ppm",
                         (F.col("winner_co2_ppm") - F.col("co2_ppm")).alias("diff"))


def firmware_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of unusable readings per device model and firmware."""
    status = _norm_status()
    unusable = (~vf.in_range("co2_ppm")) | F.coalesce(
        (status == "sensor_error") | status.startswith("err"), F.lit(False))
    per_device = distinct_rows(spark, tables_dir, "device_id", "co2_ppm", "status").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), _count_if(unusable).alias("unusable"))
    out = (per_device.join(devices(spark, tables_dir).select("device_id", "model_code", "firmware"), "device_id")
           .groupBy("model_code", "firmware")
           .agg(F.sum("readings").alias("readings"), F.sum("unusable").alias("unusable"), F.count(F.lit(1)).alias("devices")))
    return out.select("model_code", "firmware", "readings", "unusable",
                      (F.col("unusable") / F.col("readings")).alias("unusable_share"), "devices")


def device_last_seen(spark: SparkSession, tables_dir: str, stale_minutes: float = 60.0) -> DataFrame:
    """Each registered device's last reading and how long it has been silent."""
    r = distinct_rows(spark, tables_dir, "device_id", "ts", "co2_ppm").where(tf.clock_valid("ts"))
    last = r.groupBy("device_id").agg(
        F.max("ts").alias("last_ts"),
        F.max_by("co2_ppm", F.struct("ts", "reading_id")).alias("co2_ppm"))
    end = r.agg(F.max("ts").alias("_end_ts"))
    out = (devices(spark, tables_dir).select("device_id").join(last, "device_id", "left")
           .crossJoin(end)
           .withColumn("silent_minutes", tf.minutes_between("last_ts", "_end_ts")))
    stale = F.coalesce(F.col("silent_minutes") > F.lit(stale_minutes), F.lit(True))
    return out.select("device_id", "last_ts", "co2_ppm", "silent_minutes", stale.alias("stale"))


def readings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings with device, model and site attributes from the registry snapshot."""
    r = distinct_rows(spark, tables_dir, "device_id", "ts", "co2_ppm")
    devs = devices(spark, tables_dir).select(
        "device_id", F.upper(F.trim("serial")).alias("serial"), "model_code", "site_id")
    models = device_models(spark, tables_dir).select("model_code", "sensor_kind", "range_max_ppm")
    s = sites(spark, tables_dir).select(
        "site_id", F.lower(F.trim("kind")).alias("kind"), "city", "timezone")
    out = r.join(devs, "device_id", "left").join(models, "model_code", "left").join(s, "site_id", "left")
    return out.select("reading_id", "device_id", "ts", "co2_ppm", "serial", "model_code",
                      "sensor_kind", "range_max_ppm", "site_id", "kind", "city", "timezone")


SQRT_TWO_PI = math.sqrt(2 * math.pi)

DATA_QUALITY_REPORT_SQL = "WITH " + DISTINCT_SQL + """,
counts AS (
  SELECT device_id, count(*) AS rows, count(*) - count(DISTINCT reading_id) AS repeated_rows,
         count(DISTINCT reading_id) - count(DISTINCT ts) AS resends
  FROM co2_readings GROUP BY 1
),
flags AS (
  SELECT device_id,
    count(*) FILTER (WHERE co2_ppm IS NULL) AS null_co2,
    count(*) FILTER (WHERE isnan(co2_ppm)) AS nan_co2,
    count(*) FILTER (WHERE co2_ppm IN (-1, 0, 65535)) AS sentinel_co2,
    count(*) FILTER (WHERE co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm NOT IN (-1, 0, 65535)
                     AND (co2_ppm < 250 OR co2_ppm > 40000)) AS out_of_range,
    count(*) FILTER (WHERE "interval" IS NULL) AS null_interval,
    count(*) FILTER (WHERE "interval" IS NOT NULL
                     AND "interval" <> 1 + floor(epoch_us(ts) % 86400000000 / 300000000)) AS interval_mismatch,
    count(*) FILTER (WHERE ts < TIMESTAMPTZ '2020-01-01 00:00:00+00') AS clock_reset,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
    count(*) FILTER (WHERE status IS NULL OR lower(trim(status)) <> 'ok') AS bad_status
  FROM dist GROUP BY 1
)
SELECT c.device_id, rows, repeated_rows, resends, null_co2, nan_co2, sentinel_co2, out_of_range,
       null_interval, interval_mismatch, clock_reset, late, bad_status
FROM counts c JOIN flags USING (device_id)"""

SUPERSEDED_READINGS_SQL = "WITH " + CLEAN_SQL + """
SELECT reading_id, device_id, ts, co2_ppm, received_at FROM co2_readings
EXCEPT
SELECT reading_id, device_id, ts, raw_co2_ppm, received_at FROM clean"""

READING_GAPS_SQL = """
WITH p AS (SELECT DISTINCT device_id, ts FROM co2_readings WHERE ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00'),
n AS (SELECT device_id, ts AS gap_start, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS gap_end FROM p)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM n WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 15"""

STUCK_SENSOR_RUNS_SQL = "WITH " + CLEAN_SQL + """,
s AS (
  SELECT *, CASE WHEN co2_ppm IS NOT NULL AND coalesce(lag(co2_ppm) OVER w <> co2_ppm, true) THEN 1 ELSE 0 END AS st
  FROM clean WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
),
g AS (
  SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING) AS run
  FROM s
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, any_value(co2_ppm) AS co2_ppm
FROM g WHERE co2_ppm IS NOT NULL GROUP BY device_id, run HAVING count(*) >= 12"""

_FIT_SQL = "WITH " + DISTINCT_SQL + """,
u AS (SELECT * FROM dist WHERE co2_ppm IS NOT NULL AND NOT isnan(co2_ppm)),
f AS (SELECT device_id, avg(co2_ppm) AS mu, stddev_samp(co2_ppm) AS sigma FROM u GROUP BY 1)"""

ZSCORE_ANOMALIES_SQL = _FIT_SQL + """
SELECT reading_id, device_id, ts, co2_ppm, mu AS device_mean, sigma AS device_stddev,
       (co2_ppm - mu) / sigma AS z
FROM u JOIN f USING (device_id) WHERE sigma > 0 AND abs((co2_ppm - mu) / sigma) > 4"""

READING_DENSITY_SQL = _FIT_SQL + f"""
SELECT reading_id, device_id, co2_ppm, mu AS device_mu, sigma AS device_sigma,
       CASE WHEN sigma > 0 THEN exp(-0.5 * ((co2_ppm - mu) / sigma) * ((co2_ppm - mu) / sigma))
                                / (sigma * {SQRT_TWO_PI!r}) END AS density
FROM u JOIN f USING (device_id)"""

DEVICES_NEVER_REPORTING_SQL = """
SELECT device_id, serial, site_id, model_code, installed_at FROM devices
WHERE device_id NOT IN (SELECT device_id FROM co2_readings)"""

ORPHAN_READINGS_SQL = "WITH " + DISTINCT_SQL + """
SELECT device_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM dist WHERE device_id NOT IN (SELECT device_id FROM devices) GROUP BY 1"""

RESEND_CONFLICTS_SQL = "WITH " + DISTINCT_SQL + """,
r AS (
  SELECT *, count(*) OVER g AS n,
         first_value(reading_id) OVER w AS winner_reading_id, first_value(co2_ppm) OVER w AS winner_co2_ppm
  FROM dist
  WINDOW g AS (PARTITION BY device_id, ts),
         w AS (PARTITION BY device_id, ts ORDER BY received_at DESC, reading_id DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT reading_id, device_id, ts, co2_ppm AS superseded_co2_ppm, winner_reading_id, winner_co2_ppm,
       winner_co2_ppm - co2_ppm AS diff
FROM r WHERE n > 1 AND reading_id <> winner_reading_id"""

FIRMWARE_ERROR_RATES_SQL = "WITH " + DISTINCT_SQL + """,
j AS (
  SELECT d.model_code, d.firmware, r.device_id,
         (r.co2_ppm IS NULL OR isnan(r.co2_ppm) OR r.co2_ppm <= 0 OR r.co2_ppm > 40000
          OR coalesce(lower(trim(r.status)) = 'sensor_error' OR starts_with(lower(trim(r.status)), 'err'), false)) AS bad
  FROM dist r JOIN devices d USING (device_id)
)
SELECT model_code, firmware, count(*) AS readings, count(*) FILTER (WHERE bad) AS unusable,
       count(*) FILTER (WHERE bad) / count(*) AS unusable_share, count(DISTINCT device_id) AS devices
FROM j GROUP BY 1, 2"""

DEVICE_LAST_SEEN_SQL = "WITH " + DISTINCT_SQL + """,
r AS (SELECT * FROM dist WHERE ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00'),
l AS (SELECT device_id, max(ts) AS last_ts, arg_max_null(co2_ppm, (ts, reading_id)) AS co2_ppm FROM r GROUP BY 1),
e AS (SELECT max(ts) AS end_ts FROM r)
SELECT d.device_id, l.last_ts, l.co2_ppm, (epoch_us(e.end_ts) - epoch_us(l.last_ts)) / 60e6 AS silent_minutes,
       coalesce((epoch_us(e.end_ts) - epoch_us(l.last_ts)) / 60e6 > 60, true) AS stale
FROM devices d LEFT JOIN l USING (device_id), e"""

READINGS_ENRICHED_SQL = "WITH " + DISTINCT_SQL + """
SELECT r.reading_id, r.device_id, r.ts, r.co2_ppm, upper(trim(d.serial)) AS serial, d.model_code,
       m.sensor_kind, m.range_max_ppm, d.site_id, lower(trim(s.kind)) AS kind, s.city, s.timezone
FROM dist r LEFT JOIN devices d USING (device_id) LEFT JOIN device_models m ON m.model_code = d.model_code
LEFT JOIN sites s ON s.site_id = d.site_id"""
