"""Daily, hourly and per-site summaries of the clean readings.

All of these are plain aggregations: Spark computes partial aggregates before the
shuffle, so a device that reports far more often than others only adds rows to the
map side, never a giant group to one reducer. Joins to the registry tables carry no
broadcast hints; Spark and adaptive execution broadcast them only when their measured
size is below the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf
from airpulse.functions.bands import air_quality_band, band_case_sql, band_rank
from airpulse.operators.cleaning import latest_resends, valid_readings
from airpulse.operators.series import SEGMENT, rolling_max_count, series_windows
from airpulse.plans.common import (CLEAN_SQL, DISTINCT_SQL, SERIES_ORDER, VALID_ANY_CLOCK_SQL,
                                   VALID_SQL, clean_rows, clean_series, clean_series_order, distinct_rows,
                                   valid_clean_rows, with_day)
from airpulse.sources.tables import devices, readings, sites

MINUTES_PER_READING = 5


def _above(threshold: float) -> F.Column:
    return F.count(F.when(F.col("co2_ppm") > F.lit(threshold), True))


def _peak_ts() -> F.Column:
    """Earliest timestamp at which the group's largest value occurs."""
    return F.min_by("ts", F.struct(-F.col("co2_ppm"), F.col("ts")))


def site_readings(readings: DataFrame, spark: SparkSession, tables_dir: str,
                  *site_cols: str) -> DataFrame:
    """Attach site_id (and chosen site columns) through the device registry.

    Readings of devices without a site, or missing from the registry, are dropped.
    ``kind`` is normalised to trimmed lower case.
    """
    devs = devices(spark, tables_dir).select("device_id", "site_id").where(F.col("site_id").isNotNull())
    out = readings.join(devs, "device_id")
    if site_cols:
        s = sites(spark, tables_dir).withColumn("kind", F.lower(F.trim("kind")))
        out = out.join(s.select("site_id", *site_cols), "site_id", "left")
    return out


# ---------------------------------------------------------------- per reading


def air_quality_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading labelled with its air-quality band."""
    r = distinct_rows(spark, tables_dir, "device_id", "ts", "co2_ppm")
    return r.select("reading_id", "device_id", "ts", "co2_ppm",
                    air_quality_band("co2_ppm").alias("band"))


def rolling_24h_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid value and reading count of the same device over the preceding 24 hours.

    Computed in linear time from hourly blocks (``operators.series.rolling_max_count``);
    each task holds one device-hour, or a part of it for a very busy device.
    """
    raw = readings(spark, tables_dir).select("reading_id", "device_id", "ts", "co2_ppm", "received_at")

    def clean_then_valid(spread):
        # A reading, its re-sends and their copies share (device, block, copy), so
        # de-duplicating there is exact and reuses the window's shuffle.
        deduped = latest_resends(spread, partition_by=("device_id", SEGMENT, "_copy"))
        return deduped.where(vf.in_range("co2_ppm"))

    out = rolling_max_count(raw, ["device_id"], "ts", "co2_ppm", span_micros=tf.MICROS_PER_DAY,
                            block_micros=tf.MICROS_PER_HOUR, prepare=clean_then_valid,
                            max_name="max_24h_co2_ppm", count_name="readings_24h")
    return out.select("reading_id", "device_id", "ts", "co2_ppm", "max_24h_co2_ppm", "readings_24h")


# ---------------------------------------------------------------- per device-day


def daily_exceedance(spark: SparkSession, tables_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Device-days whose peak valid reading exceeds ``threshold``."""
    valid = with_day(valid_clean_rows(spark, tables_dir, require_clock=False))
    days = valid.groupBy("device_id", "day").agg(
        F.max("co2_ppm").alias("peak_co2_ppm"), _peak_ts().alias("peak_ts"),
        _above(threshold).alias("readings_above"))
    return days.where(F.col("peak_co2_ppm") > F.lit(threshold))


def band_time_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and minutes per device, UTC day and air-quality band."""
    r = with_day(clean_rows(spark, tables_dir, "co2_ppm").where(vf.has_value("co2_ppm")))
    out = (r.withColumn("band", air_quality_band("co2_ppm"))
           .groupBy("device_id", "day", "band").agg(F.count(F.lit(1)).alias("readings")))
    return out.withColumn("minutes", F.col("readings") * F.lit(MINUTES_PER_READING))


def band_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: band changes between consecutive readings, and upward ones."""
    series = clean_series(spark, tables_dir).where(F.col("co2_ppm").isNotNull())
    series = series.withColumn("_band", band_rank("co2_ppm"))

    def stage(w):
        prev = F.lag("_band", 1).over(w)
        return {"_changed": (prev.isNotNull() & (prev != F.col("_band"))).cast("int"),
                "_up": (prev.isNotNull() & (F.col("_band") > prev)).cast("int")}

    out = series_windows(with_day(series), ["device_id", "day"], clean_series_order(), [stage], 1, 0,
                         segment=F.col(SEGMENT))
    out = out.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_changed").cast("long").alias("transitions"),
        F.sum("_up").cast("long").alias("upward"))
    return out


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: count, min, max, mean, sample deviation, peak time, minutes > 1000."""
    valid = with_day(valid_clean_rows(spark, tables_dir, require_clock=False))
    return valid.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.min("co2_ppm").alias("min_co2_ppm"),
        F.max("co2_ppm").alias("max_co2_ppm"), F.avg("co2_ppm").alias("mean_co2_ppm"),
        F.stddev_samp("co2_ppm").alias("stddev_co2_ppm"), _peak_ts().alias("peak_ts"),
        (_above(1000.0) * F.lit(MINUTES_PER_READING)).alias("minutes_above_1000"))


def device_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the day's 288 five-minute slots with at least one usable reading."""
    r = distinct_rows(spark, tables_dir, "device_id", "ts", "co2_ppm")
    usable = valid_readings(r).withColumn("slot", tf.slot_of_day("ts"))
    out = with_day(usable).groupBy("device_id", "day").agg(
        F.countDistinct("slot").cast("int").alias("slots_covered"),
        F.count(F.lit(1)).alias("readings"))
    return out.withColumn("uptime", F.col("slots_covered") / F.lit(float(tf.SLOTS_PER_DAY)))


def time_weighted_daily_mean(spark: SparkSession, tables_dir: str, cap_s: float = 900.0,
                             last_s: float = 300.0) -> DataFrame:
    """Time-weighted daily mean: each reading holds until the next one, at most ``cap_s``.

    A device's last reading has no next one and weighs ``last_s``.
    """
    valid = valid_readings(clean_series(spark, tables_dir))

    def stage(w):
        gap = tf.seconds_between("ts", F.lead("ts", 1).over(w))
        return {"_w": F.when(gap.isNull(), F.lit(last_s)).otherwise(F.least(gap, F.lit(cap_s)))}

    weighted = series_windows(valid, ["device_id"], clean_series_order(), [stage], 0, 1,
                              segment=F.col(SEGMENT))
    out = with_day(weighted).groupBy("device_id", "day").agg(
        F.sum("_w").alias("covered_s"), F.sum(F.col("_w") * F.col("co2_ppm")).alias("_wv"))
    return out.select("device_id", "day", "covered_s",
                      (F.col("_wv") / F.col("covered_s")).alias("twa_co2_ppm"))


def hourly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per device and UTC day with the mean of each UTC hour in columns h00..h23."""
    valid = with_day(valid_clean_rows(spark, tables_dir)).withColumn("hour", tf.utc_hour("ts"))
    wide = valid.groupBy("device_id", "day").pivot("hour", list(range(24))).agg(F.avg("co2_ppm"))
    return wide.select("device_id", "day",
                       *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


# ---------------------------------------------------------------- slots


def slot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid value per device, UTC day and five-minute slot of the day."""
    valid = with_day(valid_clean_rows(spark, tables_dir)).withColumn("slot", tf.slot_of_day("ts"))
    return valid.groupBy("device_id", "day", "slot").agg(
        F.avg("co2_ppm").alias("co2_ppm"), F.count(F.lit(1)).alias("readings"))


def slot_grid_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 288 slots of every reported device-day, last slot value carried forward within the day.

    Slot values of one device-day (at most 288) are gathered into a map, expanded over
    the full slot sequence, and filled with a window on the same grouping, so the grid
    costs one extra shuffle of slot values and none of readings.
    """
    slots = slot_readings(spark, tables_dir)
    per_day = slots.groupBy("device_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "co2_ppm"))).alias("_values"))
    grid = per_day.select("device_id", "day", "_values",
                          F.explode(F.sequence(F.lit(1), F.lit(tf.SLOTS_PER_DAY))).alias("slot"))
    grid = grid.select("device_id", "day", "slot",
                       F.element_at("_values", F.col("slot")).alias("_own"),
                       F.map_contains_key("_values", F.col("slot")).alias("observed"))
    w = (Window.partitionBy("device_id", "day").orderBy("slot")
         .rowsBetween(Window.unboundedPreceding, 0))
    return grid.select("device_id", "day", "slot",
                       F.last("_own", ignorenulls=True).over(w).alias("co2_ppm"), "observed")


# ---------------------------------------------------------------- per device / fleet


def device_reading_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: clean readings, valued readings, mean, sample deviation, first and last time."""
    r = clean_rows(spark, tables_dir, "co2_ppm")
    return r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count("co2_ppm").alias("valued"),
        F.avg("co2_ppm").alias("mean_co2_ppm"), F.stddev_samp("co2_ppm").alias("stddev_co2_ppm"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def fleet_reading_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-fleet figures in one row."""
    r = clean_rows(spark, tables_dir, "co2_ppm")
    v = F.when(vf.in_range("co2_ppm"), F.col("co2_ppm"))
    return r.agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("device_id").alias("devices"),
        F.count(v).alias("valid"), F.avg(v).alias("mean_co2_ppm"),
        F.stddev_samp(v).alias("stddev_co2_ppm"), F.max(v).alias("max_co2_ppm"))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's typical day: mean per UTC hour across all days."""
    valid = with_day(valid_clean_rows(spark, tables_dir)).withColumn("hour", tf.utc_hour("ts"))
    return valid.groupBy("device_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("co2_ppm").alias("mean_co2_ppm"),
        F.countDistinct("day").alias("days"))


def worst_devices_topk(spark: SparkSession, tables_dir: str, k: int = 20,
                       level: float = 2000.0) -> DataFrame:
    """The ``k`` devices with the most minutes above ``level``; a top-k report."""
    valid = valid_clean_rows(spark, tables_dir, require_clock=False)
    per_device = (valid.where(F.col("co2_ppm") > F.lit(level)).groupBy("device_id")
                  .agg((F.count(F.lit(1)) * F.lit(MINUTES_PER_READING)).alias("minutes_above_2000")))
    top = per_device.orderBy(F.desc("minutes_above_2000"), "device_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.desc("minutes_above_2000"), "device_id")).cast("int"))
    return ranked.select("rank", "device_id", "minutes_above_2000")


# ---------------------------------------------------------------- per site


def _device_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, peak and readings above 1000 ppm per device and UTC day: what the site
    reports join with the registry in place of single readings."""
    valid = with_day(valid_clean_rows(spark, tables_dir, require_clock=False))
    return valid.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.max("co2_ppm").alias("max_co2_ppm"),
        _above(1000.0).alias("above_1000"))


def site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: reporting devices, readings, peak and share above 1000 ppm."""
    r = site_readings(_device_days(spark, tables_dir), spark, tables_dir, "kind")
    out = r.groupBy("site_id", "day").agg(
        F.first("kind").alias("kind"), F.countDistinct("device_id").alias("devices"),
        F.sum("readings").alias("readings"), F.max("max_co2_ppm").alias("max_co2_ppm"),
        F.sum("above_1000").alias("_above"))
    return out.select("site_id", "day", "kind", "devices", "readings", "max_co2_ppm",
                      (F.col("_above") / F.col("readings")).alias("share_above_1000"))


def site_kind_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 95th percentile per establishment kind and UTC hour.

    ``percentile`` keeps a value->count map per group; readings are whole ppm within
    (0, 40000], so the map is bounded however many readings a group holds.
    """
    valid = valid_clean_rows(spark, tables_dir).withColumn("hour", tf.utc_hour("ts"))
    values = valid.groupBy("device_id", "hour", "co2_ppm").agg(F.count(F.lit(1)).alias("_n"))
    r = site_readings(values, spark, tables_dir, "kind")
    return r.groupBy("kind", "hour").agg(
        F.sum("_n").alias("readings"),
        (F.sum(F.col("co2_ppm") * F.col("_n")) / F.sum("_n")).alias("mean_co2_ppm"),
        F.percentile("co2_ppm", 0.5, F.col("_n")).alias("p50_co2_ppm"),
        F.percentile("co2_ppm", 0.95, F.col("_n")).alias("p95_co2_ppm"))


def weekday_weekend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute-slot profile per establishment kind, weekdays and weekends apart."""
    valid = with_day(valid_clean_rows(spark, tables_dir))
    valid = valid.withColumn("slot", tf.slot_of_day("ts")).withColumn("weekend", tf.is_weekend("day"))
    slots = valid.groupBy("device_id", "weekend", "slot").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("co2_ppm").alias("_sum"))
    r = site_readings(slots, spark, tables_dir, "kind")
    return r.groupBy("kind", "weekend", "slot").agg(
        F.sum("_n").alias("readings"), (F.sum("_sum") / F.sum("_n")).alias("mean_co2_ppm"))


def site_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings, peak and exceedances rolled up site -> kind -> city -> all."""
    r = site_readings(_device_days(spark, tables_dir), spark, tables_dir, "kind", "city")
    g = r.groupingSets(
        [["day", "city", "kind", "site_id"], ["day", "city", "kind"], ["day", "city"], ["day"]],
        "day", "city", "kind", "site_id",
    ).agg(F.sum("readings").alias("readings"), F.max("max_co2_ppm").alias("max_co2_ppm"),
          F.sum("above_1000").alias("above_1000"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "site").when(F.col("_gid") == 1, "kind")
             .when(F.col("_gid") == 3, "city").otherwise("all"))
    return g.select("day", level.alias("level"), "city", "kind", "site_id", "readings",
                    "max_co2_ppm", "above_1000")


def top_sites_exceedance(spark: SparkSession, tables_dir: str, k: int = 10,
                         min_readings: int = 100) -> DataFrame:
    """Each week's ``k`` sites with the highest share of readings above 1000 ppm."""
    valid = with_day(valid_clean_rows(spark, tables_dir)).withColumn("week_start", tf.week_start("day"))
    weeks = valid.groupBy("device_id", "week_start").agg(
        F.count(F.lit(1)).alias("_n"), _above(1000.0).alias("_n_above"))
    r = site_readings(weeks, spark, tables_dir)
    per_site = (r.groupBy("week_start", "site_id")
                .agg(F.sum("_n").alias("readings"), F.sum("_n_above").alias("_above"))
                .where(F.col("readings") >= min_readings)
                .withColumn("share_above_1000", F.col("_above") / F.col("readings")))
    w = Window.partitionBy("week_start").orderBy(F.desc("share_above_1000"), "site_id")
    ranked = per_site.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("week_start", "rank", "site_id", "readings", "share_above_1000")


def weekly_site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly per-site hours above 1000 and 2000 ppm, worst device and notification days."""
    valid = with_day(valid_clean_rows(spark, tables_dir)).withColumn("week_start", tf.week_start("day"))
    device_days = site_readings(valid.groupBy("week_start", "device_id", "day").agg(
        _above(1000.0).alias("a1000"), _above(2000.0).alias("a2000"), F.max("co2_ppm").alias("peak")),
        spark, tables_dir)
    device_weeks = device_days.groupBy("site_id", "week_start", "device_id").agg(
        F.sum("a1000").alias("a1000"), F.sum("a2000").alias("a2000"),
        F.collect_set(F.when(F.col("peak") > 1000, F.col("day"))).alias("_days"))
    weeks = device_weeks.groupBy("site_id", "week_start").agg(
        F.sum("a1000").alias("a1000"), F.sum("a2000").alias("a2000"),
        F.max_by(F.when(F.col("a1000") > 0, F.col("device_id")),
                 F.struct(F.col("a1000"), -F.col("device_id"))).alias("worst_device_id"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_days")))).cast("long").alias("notify_days"))
    names = sites(spark, tables_dir).select("site_id", "site_name")
    hours = F.lit(MINUTES_PER_READING / 60.0)
    return weeks.join(names, "site_id", "left").select(
        "site_id", "week_start", "site_name",
        (F.col("a1000") * hours).alias("hours_above_1000"),
        (F.col("a2000") * hours).alias("hours_above_2000"),
        "worst_device_id", "notify_days")


# ---------------------------------------------------------------- arrival


LATE_BUCKETS = (("under_1m", tf.MICROS_PER_MINUTE), ("1m_10m", 10 * tf.MICROS_PER_MINUTE),
                ("10m_1h", tf.MICROS_PER_HOUR), ("1h_1d", tf.MICROS_PER_DAY))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of measurement, readings per arrival-delay bucket and the largest delay."""
    r = distinct_rows(spark, tables_dir, "ts", "received_at")
    delay = tf.epoch_micros("received_at") - tf.epoch_micros("ts")
    bucket = F.when(delay < LATE_BUCKETS[0][1], LATE_BUCKETS[0][0])
    for name, limit in LATE_BUCKETS[1:]:
        bucket = bucket.when(delay < limit, name)
    bucket = bucket.otherwise("over_1d")
    out = with_day(r).withColumn("_delay", delay).withColumn("bucket", bucket)
    return out.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("readings"),
        F.floor(F.max("_delay") / F.lit(tf.MICROS_PER_SECOND)).cast("long").alias("max_delay_s"))


# ---------------------------------------------------------------- SQL twins

_BAND = band_case_sql("co2_ppm")

AIR_QUALITY_BAND_SQL = "WITH " + DISTINCT_SQL + f"""
SELECT reading_id, device_id, ts, co2_ppm, {_BAND} AS band FROM dist"""

DAILY_EXCEEDANCE_SQL = "WITH " + VALID_ANY_CLOCK_SQL + """
SELECT device_id, CAST(ts AS DATE) AS day, max(co2_ppm) AS peak_co2_ppm,
       arg_min(ts, (-co2_ppm, ts)) AS peak_ts, count(*) FILTER (WHERE co2_ppm > 1000) AS readings_above
FROM valid GROUP BY 1, 2 HAVING max(co2_ppm) > 1000"""

BAND_TIME_PER_DAY_SQL = "WITH " + CLEAN_SQL + f"""
SELECT device_id, CAST(ts AS DATE) AS day, {_BAND} AS band, count(*) AS readings, 5 * count(*) AS minutes
FROM clean WHERE co2_ppm IS NOT NULL GROUP BY 1, 2, 3"""

BAND_TRANSITIONS_SQL = "WITH " + CLEAN_SQL + f""",
b AS (
  SELECT device_id, CAST(ts AS DATE) AS day, ts, reading_id,
         CASE {_BAND} WHEN 'below_range' THEN 0 WHEN 'background' THEN 1 WHEN 'occupied_good' THEN 2
           WHEN 'drowsy' THEN 3 WHEN 'stale' THEN 4 WHEN 'unusual' THEN 5 ELSE 6 END AS r
  FROM clean WHERE co2_ppm IS NOT NULL
),
l AS (SELECT *, lag(r) OVER (PARTITION BY device_id, day ORDER BY ts, reading_id) AS p FROM b)
SELECT device_id, day, count(*) AS readings,
       count(*) FILTER (WHERE p IS NOT NULL AND p <> r) AS transitions,
       count(*) FILTER (WHERE p IS NOT NULL AND r > p) AS upward
FROM l GROUP BY 1, 2"""

DEVICE_DAILY_SUMMARY_SQL = "WITH " + VALID_ANY_CLOCK_SQL + """
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS readings, min(co2_ppm) AS min_co2_ppm,
       max(co2_ppm) AS max_co2_ppm, avg(co2_ppm) AS mean_co2_ppm, stddev_samp(co2_ppm) AS stddev_co2_ppm,
       arg_min(ts, (-co2_ppm, ts)) AS peak_ts, 5 * count(*) FILTER (WHERE co2_ppm > 1000) AS minutes_above_1000
FROM valid GROUP BY 1, 2"""

DEVICE_UPTIME_DAILY_SQL = "WITH " + DISTINCT_SQL + """
SELECT device_id, CAST(ts AS DATE) AS day,
       CAST(count(DISTINCT 1 + floor(epoch_us(ts) % 86400000000 / 300000000)) AS INT) AS slots_covered,
       count(*) AS readings,
       count(DISTINCT 1 + floor(epoch_us(ts) % 86400000000 / 300000000)) / 288.0 AS uptime
FROM dist
WHERE co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm > 0 AND co2_ppm <= 40000
  AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
GROUP BY 1, 2"""

TIME_WEIGHTED_DAILY_MEAN_SQL = "WITH " + VALID_SQL + """,
gaps AS (
  SELECT *, (epoch_us(lead(ts) OVER (PARTITION BY device_id ORDER BY ts, reading_id)) - epoch_us(ts)) / 1e6 AS gap
  FROM valid
),
w AS (
  SELECT device_id, ts, co2_ppm, CASE WHEN gap IS NULL THEN 300 ELSE least(gap, 900) END AS w FROM gaps
)
SELECT device_id, CAST(ts AS DATE) AS day, sum(w) AS covered_s, sum(w * co2_ppm) / sum(w) AS twa_co2_ppm
FROM w GROUP BY 1, 2"""

HOURLY_PIVOT_SQL = "WITH " + VALID_SQL + """
SELECT device_id, CAST(ts AS DATE) AS day, """ + ", ".join(
    f"avg(co2_ppm) FILTER (WHERE hour(ts) = {h}) AS h{h:02d}" for h in range(24)) + """
FROM valid GROUP BY 1, 2"""

SLOT_READINGS_SQL = "WITH " + VALID_SQL + """
SELECT device_id, CAST(ts AS DATE) AS day,
       CAST(1 + floor(epoch_us(ts) % 86400000000 / 300000000) AS INT) AS slot,
       avg(co2_ppm) AS co2_ppm, count(*) AS readings
FROM valid GROUP BY 1, 2, 3"""

SLOT_GRID_FILLED_SQL = "WITH " + VALID_SQL + """,
s AS (
  SELECT device_id, CAST(ts AS DATE) AS day,
         CAST(1 + floor(epoch_us(ts) % 86400000000 / 300000000) AS INT) AS slot, avg(co2_ppm) AS v
  FROM valid GROUP BY 1, 2, 3
),
g AS (
  SELECT d.device_id, d.day, CAST(r.slot AS INT) AS slot
  FROM (SELECT DISTINCT device_id, day FROM s) d, range(1, 289) r(slot)
)
SELECT g.device_id, g.day, g.slot,
       last_value(s.v IGNORE NULLS) OVER (PARTITION BY g.device_id, g.day ORDER BY g.slot
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS co2_ppm,
       s.v IS NOT NULL AS observed
FROM g LEFT JOIN s USING (device_id, day, slot)"""

DEVICE_READING_STATS_SQL = "WITH " + CLEAN_SQL + """
SELECT device_id, count(*) AS readings, count(co2_ppm) AS valued, avg(co2_ppm) AS mean_co2_ppm,
       stddev_samp(co2_ppm) AS stddev_co2_ppm, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean GROUP BY 1"""

FLEET_READING_STATS_SQL = "WITH " + CLEAN_SQL + """,
v AS (SELECT *, CASE WHEN co2_ppm > 0 AND co2_ppm <= 40000 THEN co2_ppm END AS v FROM clean)
SELECT count(*) AS readings, count(DISTINCT device_id) AS devices, count(v) AS valid,
       avg(v) AS mean_co2_ppm, stddev_samp(v) AS stddev_co2_ppm, max(v) AS max_co2_ppm FROM v"""

HOURLY_PROFILE_SQL = "WITH " + VALID_SQL + """
SELECT device_id, CAST(hour(ts) AS INT) AS hour, count(*) AS readings, avg(co2_ppm) AS mean_co2_ppm,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM valid GROUP BY 1, 2"""

WORST_DEVICES_TOPK_SQL = "WITH " + VALID_ANY_CLOCK_SQL + """,
d AS (SELECT device_id, 5 * count(*) AS minutes_above_2000 FROM valid WHERE co2_ppm > 2000 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY minutes_above_2000 DESC, device_id) AS INT) AS rank,
       device_id, minutes_above_2000
FROM d QUALIFY rank <= 20"""

_SITE_JOIN = """
  JOIN devices dv ON dv.device_id = r.device_id AND dv.site_id IS NOT NULL
  LEFT JOIN sites st ON st.site_id = dv.site_id"""

SITE_DAILY_SUMMARY_SQL = "WITH " + VALID_ANY_CLOCK_SQL + """
SELECT dv.site_id, CAST(r.ts AS DATE) AS day, any_value(lower(trim(st.kind))) AS kind,
       count(DISTINCT r.device_id) AS devices, count(*) AS readings, max(r.co2_ppm) AS max_co2_ppm,
       count(*) FILTER (WHERE r.co2_ppm > 1000) / count(*) AS share_above_1000
FROM valid r""" + _SITE_JOIN + """
GROUP BY 1, 2"""

SITE_KIND_HOURLY_PROFILE_SQL = "WITH " + VALID_SQL + """
SELECT lower(trim(st.kind)) AS kind, CAST(hour(r.ts) AS INT) AS hour, count(*) AS readings,
       avg(r.co2_ppm) AS mean_co2_ppm, quantile_cont(r.co2_ppm, 0.5) AS p50_co2_ppm,
       quantile_cont(r.co2_ppm, 0.95) AS p95_co2_ppm
FROM valid r""" + _SITE_JOIN + """
GROUP BY 1, 2"""

WEEKDAY_WEEKEND_PROFILE_SQL = "WITH " + VALID_SQL + """
SELECT lower(trim(st.kind)) AS kind, dayofweek(r.ts) IN (0, 6) AS weekend,
       CAST(1 + floor(epoch_us(r.ts) % 86400000000 / 300000000) AS INT) AS slot,
       count(*) AS readings, avg(r.co2_ppm) AS mean_co2_ppm
FROM valid r""" + _SITE_JOIN + """
GROUP BY 1, 2, 3"""

SITE_ROLLUP_SQL = "WITH " + VALID_ANY_CLOCK_SQL + """
SELECT CAST(r.ts AS DATE) AS day,
       CASE grouping(st.city, lower(trim(st.kind)), dv.site_id)
         WHEN 0 THEN 'site' WHEN 1 THEN 'kind' WHEN 3 THEN 'city' ELSE 'all' END AS level,
       st.city, lower(trim(st.kind)) AS kind, dv.site_id, count(*) AS readings,
       max(r.co2_ppm) AS max_co2_ppm, count(*) FILTER (WHERE r.co2_ppm > 1000) AS above_1000
FROM valid r""" + _SITE_JOIN + """
GROUP BY GROUPING SETS ((1, st.city, lower(trim(st.kind)), dv.site_id), (1, st.city, lower(trim(st.kind))),
                        (1, st.city), (1))"""

TOP_SITES_EXCEEDANCE_SQL = "WITH " + VALID_SQL + """,
w AS (
  SELECT CAST(date_trunc('week', CAST(r.ts AS DATE)) AS DATE) AS week_start, dv.site_id,
         count(*) AS readings, count(*) FILTER (WHERE r.co2_ppm > 1000) / count(*) AS share_above_1000
  FROM valid r JOIN devices dv ON dv.device_id = r.device_id AND dv.site_id IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 100
)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY share_above_1000 DESC, site_id) AS INT) AS rank,
       site_id, readings, share_above_1000
FROM w QUALIFY rank <= 10"""

WEEKLY_SITE_REPORT_SQL = "WITH " + VALID_SQL + """,
r AS (
  SELECT dv.site_id, CAST(date_trunc('week', CAST(v.ts AS DATE)) AS DATE) AS week_start,
         v.device_id, CAST(v.ts AS DATE) AS day, v.co2_ppm
  FROM valid v JOIN devices dv ON dv.device_id = v.device_id AND dv.site_id IS NOT NULL
),
dd AS (SELECT site_id, week_start, device_id, day, max(co2_ppm) AS peak FROM r GROUP BY ALL),
dw AS (
  SELECT site_id, week_start, device_id, count(*) FILTER (WHERE co2_ppm > 1000) AS a1000
  FROM r GROUP BY ALL
),
worst AS (
  SELECT site_id, week_start, arg_max(device_id, (a1000, -device_id)) FILTER (WHERE a1000 > 0) AS worst_device_id
  FROM dw GROUP BY ALL
),
wk AS (
  SELECT site_id, week_start, count(*) FILTER (WHERE co2_ppm > 1000) * 5 / 60.0 AS hours_above_1000,
         count(*) FILTER (WHERE co2_ppm > 2000) * 5 / 60.0 AS hours_above_2000
  FROM r GROUP BY ALL
),
nd AS (
  SELECT site_id, week_start, count(DISTINCT day) FILTER (WHERE peak > 1000) AS notify_days FROM dd GROUP BY ALL
)
SELECT wk.site_id, wk.week_start, st.site_name, hours_above_1000, hours_above_2000, worst_device_id, notify_days
FROM wk JOIN worst USING (site_id, week_start) JOIN nd USING (site_id, week_start)
LEFT JOIN sites st ON st.site_id = wk.site_id"""

ROLLING_24H_MAX_SQL = "WITH " + VALID_ANY_CLOCK_SQL + """
SELECT reading_id, device_id, ts, co2_ppm,
       max(co2_ppm) OVER w AS max_24h_co2_ppm, count(*) OVER w AS readings_24h
FROM (SELECT *, epoch_us(ts) AS us FROM valid)
WINDOW w AS (PARTITION BY device_id ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + DISTINCT_SQL + """,
d AS (SELECT CAST(ts AS DATE) AS day, epoch_us(received_at) - epoch_us(ts) AS us FROM dist)
SELECT day, CASE WHEN us < 60000000 THEN 'under_1m' WHEN us < 600000000 THEN '1m_10m'
                 WHEN us < 3600000000 THEN '10m_1h' WHEN us < 86400000000 THEN '1h_1d' ELSE 'over_1d' END AS bucket,
       count(*) AS readings, CAST(floor(max(us) / 1e6) AS BIGINT) AS max_delay_s
FROM d GROUP BY 1, 2"""
