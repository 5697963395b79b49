"""Jobs over the order in which readings arrived.

* ``readings_reconciliation``: what has changed in the clean readings since an earlier day.
* ``new_reading_scores``: each day's new readings, judged by all that their device sent before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf
from airpulse.functions.density import gaussian_density
from airpulse.operators.cleaning import distinct_readings
from airpulse.operators.reconcile import reconcile_tables
from airpulse.plans.common import DISTINCT_SQL
from airpulse.plans.jobs import export_by_day
from airpulse.session import new_work_dir
from airpulse.sources.store import read_if_exists
from airpulse.sources.tables import readings

EARLIER = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def readings_reconciliation(spark: SparkSession, tables_dir: str, earlier: dt.datetime = EARLIER) -> DataFrame:
    """Every clean reading that was added, removed or changed since ``earlier``.

    The clean table is written as it stood then and as it stands now, by day. Most days
    are equal in both, and their readings are not compared one by one.
    """
    folder, raw = new_work_dir(spark, "readings_reconciliation"), readings(spark, tables_dir)
    export_by_day(raw.where(F.col("received_at") < F.lit(earlier)), f"{folder}/before")
    export_by_day(raw, f"{folder}/after")
    schema = raw.schema.add("day", "date")
    before, after = (spark.read.schema(schema).parquet(f"{folder}/{name}") for name in ("before", "after"))
    return reconcile_tables(before, after, ["device_id", "ts"], "day")


def grown_fits(stored: DataFrame | None, daily: DataFrame) -> DataFrame:
    """Each device's fit after and before every day of ``daily``, which continue the ``stored`` ones.

    Fits and days hold ``device_id, arrival_day, readings, mean, squares``: a count, a mean and the
    sum of squared deviations from it, which add up without the readings themselves. Columns
    of the fit before the day are named ``before_*`` and null on a device's first day.
    """
    rows = daily.withColumn("_new", F.lit(True))
    if stored is not None:
        last = stored.groupBy("device_id").agg(F.max_by(F.struct("*"), "arrival_day").alias("f")).select("f.*")
        rows = rows.unionByName(last.withColumn("_new", F.lit(False)))
    device = Window.partitionBy("device_id").orderBy("arrival_day")
    # Distances from the device's first mean keep the squares small, and so exact.
    rows = rows.withColumn("_from", F.first("mean").over(device))
    away = F.col("mean") - F.col("_from")

    def fit(prefix: str, last: int) -> dict[str, F.Column]:
        span = device.rowsBetween(Window.unboundedPreceding, last)
        n, total = F.sum("readings").over(span), F.sum(F.col("readings") * away).over(span)
        squares = F.sum(F.col("squares") + F.col("readings") * away * away).over(span) - total * total / n
        return {f"{prefix}readings": n, f"{prefix}mean": F.col("_from") + total / n, f"{prefix}squares": F.greatest(squares, F.lit(0.0))}

    grown = rows.select("device_id", "arrival_day", "_new", *[c.alias(name) for name, c in (fit("", 0) | fit("before_", -1)).items()])
    return grown.where("_new").drop("_new")


def run_new_reading_scores(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Score the readings of all arrival days that are new, and extend the stored fits by them.

    Each day has its own folder of scores and of fits below ``out_dir``, and a log names the last
    day applied. Only later days are read, so a repeated run changes nothing, and a run
    that was stopped writes its days anew. Days are expected to be complete. Returns
    the number of new days.
    """
    log, fits_dir, scores_dir = (f"{out_dir}/{name}" for name in ("applied", "fits", "scores"))
    applied, raw = read_if_exists(spark, log), readings(spark, tables_dir)
    stored = None
    if applied is not None:
        last = applied.agg(F.max("last_day")).first()[0]
        raw = raw.where(F.col("received_at") >= F.lit(dt.datetime.combine(last, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)))
        stored = spark.read.parquet(fits_dir).where(F.col("arrival_day") <= F.lit(last))
    value = F.col("co2_ppm")
    new = (distinct_readings(raw.select("reading_id", "device_id", "co2_ppm", tf.utc_day("received_at").alias("arrival_day")))
           .where(vf.has_value(value) & (F.abs(value) < float("inf"))).checkpoint())
    daily = new.groupBy("device_id", "arrival_day").agg(
        F.count("*").alias("readings"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count("*")).alias("squares"))
    days, end = daily.agg(F.countDistinct("arrival_day"), F.max("arrival_day")).first()
    if not days:
        return 0
    fits = grown_fits(stored, daily).checkpoint()
    sigma = F.when(F.col("before_readings") > 1, F.sqrt(F.col("before_squares") / (F.col("before_readings") - 1)))
    # Dealt anew, so that adaptive execution may split a very busy device in the join.
    before = (fits.select("device_id", "arrival_day", F.col("before_mean").alias("device_mu"), sigma.alias("device_sigma"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    scores = new.join(before, ["device_id", "arrival_day"]).withColumn("density", gaussian_density("co2_ppm", "device_mu", "device_sigma"))
    for table, folder in ((scores, scores_dir), (fits.select("device_id", "arrival_day", "readings", "mean", "squares"), fits_dir)):
        (table.hint("rebalance", "arrival_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day").parquet(folder))
    spark.createDataFrame([(end,)], "last_day date").write.mode("append").parquet(log)
    return days


def new_reading_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all readings, day by day of arrival, in a fresh folder and return the scores."""
    out_dir = new_work_dir(spark, "new_reading_scores")
    run_new_reading_scores(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/scores").select(
        "reading_id", "device_id", "arrival_day", "co2_ppm", "device_mu", "device_sigma", "density")


READINGS_RECONCILIATION_SQL = """
WITH before AS (
  SELECT DISTINCT ON (device_id, ts) * FROM co2_readings WHERE received_at < TIMESTAMPTZ '2026-03-23 00:00:00+00'
  ORDER BY device_id, ts, received_at DESC, reading_id DESC),
after AS (
  SELECT DISTINCT ON (device_id, ts) * FROM co2_readings ORDER BY device_id, ts, received_at DESC, reading_id DESC),
both_sides AS (
  SELECT coalesce(b.device_id, a.device_id) AS device_id, coalesce(b.ts, a.ts) AS ts,
         CASE WHEN b.device_id IS NULL THEN 'added' WHEN a.device_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN b.device_id IS NULL OR a.device_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN b.co2_ppm IS DISTINCT FROM a.co2_ppm THEN 'co2_ppm' END,
           CASE WHEN b.humidity_pct IS DISTINCT FROM a.humidity_pct THEN 'humidity_pct' END,
           CASE WHEN b."interval" IS DISTINCT FROM a."interval" THEN 'interval' END,
           CASE WHEN b.reading_id IS DISTINCT FROM a.reading_id THEN 'reading_id' END,
           CASE WHEN b.received_at IS DISTINCT FROM a.received_at THEN 'received_at' END,
           CASE WHEN b.status IS DISTINCT FROM a.status THEN 'status' END,
           CASE WHEN b.temperature_c IS DISTINCT FROM a.temperature_c THEN 'temperature_c' END], lambda x: x IS NOT NULL)
         END AS changed_columns
  FROM before b FULL OUTER JOIN after a ON a.device_id = b.device_id AND a.ts = b.ts)
SELECT * FROM both_sides WHERE change <> 'changed' OR len(changed_columns) > 0"""

NEW_READING_SCORES_SQL = "WITH " + DISTINCT_SQL + """,
u AS (SELECT reading_id, device_id, CAST(received_at AS DATE) AS arrival_day, co2_ppm FROM dist
      WHERE co2_ppm IS NOT NULL AND isfinite(co2_ppm)),
days AS (SELECT DISTINCT device_id, arrival_day FROM u),
fits AS (
  SELECT d.device_id, d.arrival_day, avg(e.co2_ppm) AS device_mu, stddev_samp(e.co2_ppm) AS device_sigma
  FROM days d LEFT JOIN u e ON e.device_id = d.device_id AND e.arrival_day < d.arrival_day GROUP BY 1, 2),
s AS (SELECT reading_id, device_id, arrival_day, co2_ppm, device_mu, device_sigma FROM u JOIN fits USING (device_id, arrival_day))
SELECT *, CASE WHEN device_sigma > 0 THEN exp(-0.5 * ((co2_ppm - device_mu) / device_sigma) * ((co2_ppm - device_mu) / device_sigma))
                                          / (device_sigma * sqrt(2 * pi())) END AS density
FROM s"""
