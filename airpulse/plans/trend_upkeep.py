"""Keeping a finished trend table right while late and re-sent readings arrive.

A reading changes the trend of at most three readings after it and two before it. So each
day's arrivals are merged with their neighbours only, and only rows that come out different
are written, as new versions. The table grows by its corrections and is never rewritten.
A run that has several arrival days to catch up with works out their versions together.

Below the table's folder, ``rows`` holds the versions by day of measurement and arrival day,
``counts`` how many readings each arrival day brought at least per device and day, and
``applied`` the last arrival day that is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.operators.cleaning import clean_readings
from airpulse.operators.series import SEGMENT, series_windows
from airpulse.operators.trend import trend_stages
from airpulse.plans.common import clean_series_order, with_day
from airpulse.session import new_work_dir
from airpulse.sources.store import read_if_exists
from airpulse.sources.tables import readings

BEFORE, AFTER = 3, 2  # rows that the trend of a row depends on
DAYS_AT_ONCE = 35  # arrival days worked out together; a stopped run repeats no more than these
TREND = ["avg_window_co2_ppm", "avg_slope"]
READING = ["device_id", "ts", "day", "reading_id", "received_at", "co2_ppm"]
VERSION = ("device_id long, ts timestamp, reading_id long, received_at timestamp, co2_ppm double, "
           "avg_window_co2_ppm double, avg_slope double, known boolean, old_avg_window_co2_ppm double, "
           "old_avg_slope double, day date, arrival_day date")
COUNTS = "device_id long, day date, added long, arrival_day date"


def arrival_counts(arrived: DataFrame) -> DataFrame:
    """``device_id, day, arrival_day, added``: at least so many different times were measured.

    Hours with a reading are counted instead of times: more than a few make no difference
    to ``neighbouring_days``, and hours add up without a shuffle of the readings.
    """
    hour = F.call_function("shiftleft", F.lit(1), tf.utc_hour("ts"))
    return arrived.groupBy("device_id", "day", "arrival_day").agg(F.bit_count(F.bit_or(hour)).cast("long").alias("added"))


def neighbouring_days(counts: DataFrame, arrival_days: Sequence[dt.date]) -> DataFrame:
    """``(device_id, day, batch)``: the days that the arrivals of ``batch`` fall in or next to.

    ``counts`` holds ``device_id, day, arrival_day, added``, and ``batch`` is each of the
    ``arrival_days``. A day counts as next to another while fewer readings lie between them
    than a change can reach and its trend can depend on. Only readings that had arrived by
    then count, and of each day only those of its fullest arrival day, as re-sends repeat others.
    """
    reach = BEFORE + AFTER
    batch = F.explode(F.filter(F.array(*[F.lit(d) for d in arrival_days]), lambda d: d >= F.col("arrival_day")))
    days = (counts.select("*", batch.alias("batch")).groupBy("device_id", "batch", "day")
            .agg(F.max("added").alias("n"), F.max(F.col("arrival_day") == F.col("batch")).alias("hit")))
    device = Window.partitionBy("device_id", "batch").orderBy("day")
    days = days.withColumn("end", F.sum("n").over(device)).withColumn("start", F.col("end") - F.col("n"))
    later = F.min(F.when(F.col("hit"), F.col("start"))).over(device.rowsBetween(1, Window.unboundedFollowing))
    earlier = F.max(F.when(F.col("hit"), F.col("end"))).over(device.rowsBetween(Window.unboundedPreceding, -1))
    return (days.withColumns({"later": later, "earlier": earlier})
            .where(F.col("hit") | (F.col("later") - F.col("end") < reach) | (F.col("start") - F.col("earlier") < reach))
            .select("device_id", "day", "batch"))


def latest_versions(rows: DataFrame) -> DataFrame:
    """The trend table itself: of each reading, the version of the last arrival day."""
    return (rows.groupBy("device_id", "ts").agg(F.max_by(F.struct("*"), "arrival_day").alias("v")).select("v.*"))


def with_last_use(known: DataFrame) -> DataFrame:
    """Add ``_last_use``: no arrival after that day can reach the reading; null where any may.

    An arrival reaches a reading past fewer than ``BEFORE + AFTER`` other times. So it is one of
    the next few rows, or one of those arrived later still. One of them may repeat a time; with
    more repeats, and at the ends of a day, nothing is ruled out.
    """
    day = Window.partitionBy("device_id", "day").orderBy("ts")
    rows = BEFORE + AFTER + 2
    nearby = day.rowsBetween(-rows, rows)
    times = F.count_if(~F.col("_repeats")).over(nearby)
    return (known.withColumn("_repeats", F.lag("ts").over(day).eqNullSafe(F.col("ts")))
            .withColumn("_last_use", F.when(times >= 2 * rows, F.max(tf.utc_day("received_at")).over(nearby))).drop("_repeats"))


def reached_rows(known: DataFrame, near: DataFrame) -> DataFrame:
    """Per batch of ``near``, the rows whose trend its arrivals can change, with the trend after it.

    ``known`` readings take part in the batches from their own arrival day on that can reach them.
    """
    batches = near.groupBy("device_id", "day").agg(F.collect_list("batch").alias("_batches"))
    arrival_day = tf.utc_day("received_at")
    last_use = F.coalesce("_last_use", F.array_max("_batches"))
    # Copies for the batches are made after the shuffle by device and day, which the windows share.
    views = (with_last_use(known.select(*READING)).join(batches.hint("merge"), ["device_id", "day"])
             .withColumn("arrival_day", F.explode(F.filter("_batches", lambda b: b.between(arrival_day, last_use))))
             .drop("_batches", "_last_use").withColumn(SEGMENT, F.col("day")))
    keys = ["device_id", "arrival_day"]
    latest = clean_readings(views, partition_by=(*keys, SEGMENT)).withColumn("_wins", arrival_day == F.col("arrival_day"))

    def reached(w) -> dict[str, Column]:
        return {"_reached": F.max("_wins").over(w.rowsBetween(-BEFORE, AFTER))}

    trend = series_windows(latest, keys, clean_series_order(), [*trend_stages(), reached],
                           look_back=BEFORE, look_ahead=AFTER, segment=F.col(SEGMENT))
    return trend.where("_reached").select(*READING, *TREND, "arrival_day", "_wins")


def new_versions(old: DataFrame, reached: DataFrame) -> DataFrame:
    """Of the ``reached`` rows, those that differ from the version before, ``old`` ones included."""
    rows = reached.withColumn("_stored", F.lit(False)).unionByName(
        old.select(*READING, *TREND, "arrival_day", F.lit(False).alias("_wins"), F.lit(True).alias("_stored")))
    before = F.lag(F.struct(*TREND)).over(Window.partitionBy("device_id", "ts").orderBy("arrival_day"))
    same = F.col("_before").isNotNull() & ~F.col("_wins")
    for c in TREND:
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    return rows.withColumn("_before", before).where(~F.col("_stored") & ~same).select(
        *READING, *TREND, F.col("_before").isNotNull().alias("known"), *[F.col(f"_before.{c}").alias(f"old_{c}") for c in TREND],
        "arrival_day")


def apply_arrivals(spark: SparkSession, raw: DataFrame, table_dir: str, days: Sequence[dt.date], last: dt.date | None) -> None:
    """Bring the trend table at ``table_dir``, complete up to ``last``, up to the arrivals of the next ``days``."""
    first, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (days[0], days[-1] + dt.timedelta(days=1)))
    arrived = with_day(raw.where((F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(end))))
    rows, counts = (spark.createDataFrame([], schema) for schema in (VERSION, COUNTS))
    if last is not None:
        rows, counts = (spark.read.schema(schema).parquet(f"{table_dir}/{name}").where(F.col("arrival_day") <= F.lit(last))
                        for name, schema in (("rows", VERSION), ("counts", COUNTS)))
    added = arrival_counts(with_day(arrived, "received_at", "arrival_day")).checkpoint()
    near = neighbouring_days(counts.unionByName(added), days).checkpoint()
    old = rows
    if last is not None:
        # The few days themselves reach the driver, so that the others' folders are not read.
        near_days = [r["day"] for r in near.select("day").distinct().collect()]
        old = latest_versions(rows.where(F.col("day").isin(near_days)).join(near, ["device_id", "day"], "left_semi"))
    changed = new_versions(old, reached_rows(old.select(*READING).unionByName(arrived.select(*READING)), near))
    for table, name, parts in ((changed, "rows", ["day", "arrival_day"]), (added, "counts", ["arrival_day"])):
        (table.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(f"{table_dir}/{name}"))
    spark.createDataFrame([(days[-1],)], "last_day date").coalesce(1).write.mode("append").parquet(f"{table_dir}/applied")


def run_trend_upkeep(spark: SparkSession, tables_dir: str, table_dir: str) -> int:
    """Apply every arrival day after the last applied one, in order; returns how many there were.

    A run that was stopped goes on with the days it did not finish. Days are expected
    to be complete.
    """
    raw = readings(spark, tables_dir).select("reading_id", "device_id", "ts", "co2_ppm", "received_at")
    applied = read_if_exists(spark, f"{table_dir}/applied")
    last = applied.agg(F.max("last_day")).first()[0] if applied is not None else None
    days = sorted(r[0] for r in raw.select(tf.utc_day("received_at")).distinct().collect() if r[0] and (last is None or r[0] > last))
    for i in range(0, len(days), DAYS_AT_ONCE):
        batch = days[i:i + DAYS_AT_ONCE]
        apply_arrivals(spark, raw, table_dir, batch, last)
        last = batch[-1]
    return len(days)


def trend_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trend table as it stands: one row per reading."""
    return latest_versions(spark.read.schema(VERSION).parquet(f"{table_dir}/rows")).select(*READING, *TREND)


def trend_corrections(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every published trend value that a later arrival day corrected, old and new."""
    rows = spark.read.schema(VERSION).parquet(f"{table_dir}/rows").where("known")
    differs = F.lit(False)
    for c in TREND:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    pairs = [column for c in TREND for column in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))]
    return rows.where(differs).select("arrival_day", "device_id", "ts", *pairs)


def trend_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a fresh trend table arrival day by arrival day; returns all corrections on the way."""
    table_dir = new_work_dir(spark, "trend_table")
    run_trend_upkeep(spark, tables_dir, table_dir)
    return trend_corrections(spark, table_dir)


TREND_TABLE_UPKEEP_SQL = """
WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS arrival_day FROM co2_readings),
clean AS (
  SELECT arrival_day, device_id, ts, CASE WHEN isnan(co2_ppm) THEN NULL ELSE co2_ppm END AS co2_ppm
  FROM (SELECT arrival_day, r.*, row_number() OVER (PARTITION BY arrival_day, device_id, ts
                                                    ORDER BY received_at DESC, reading_id DESC) AS rn
        FROM co2_readings r JOIN days ON CAST(received_at AS DATE) <= arrival_day)
  WHERE rn = 1),
deltas AS (
  SELECT *, co2_ppm - lag(co2_ppm) OVER (PARTITION BY arrival_day, device_id ORDER BY ts) AS delta FROM clean),
trend AS (
  SELECT arrival_day, device_id, ts, avg(co2_ppm) OVER w AS level, avg(delta) OVER w AS slope FROM deltas
  WINDOW w AS (PARTITION BY arrival_day, device_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
versions AS (
  SELECT *, lag(level) OVER v AS old_level, lag(slope) OVER v AS old_slope, row_number() OVER v AS version FROM trend
  WINDOW v AS (PARTITION BY device_id, ts ORDER BY arrival_day))
SELECT arrival_day, device_id, ts, old_level AS old_avg_window_co2_ppm, level AS new_avg_window_co2_ppm,
       old_slope AS old_avg_slope, slope AS new_avg_slope
FROM versions WHERE version > 1 AND (level IS DISTINCT FROM old_level OR slope IS DISTINCT FROM old_slope)"""
