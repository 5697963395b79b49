"""Jobs that write tables: alert job with quarantine, clean readings, day-partitioned
export, incremental upsert by arrival day, ingestion and the notification outbox.

Each ``run_*`` function takes its output folder as an argument. Table outputs are
published as new runs (see ``airpulse.sources.store``); the day-partitioned export
and the upsert target replace only the day partitions a run touches (Spark's dynamic
partition overwrite), which is the behaviour those tables promise.
The ``(spark, tables_dir)`` functions run a job into a fresh folder below the
session's checkpoint root and return the table it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.operators.alerts import first_rising_alerts
from airpulse.operators.cleaning import clean_readings, invalid_reason, latest_resends
from airpulse.operators.registry import current_devices, initial_state, merge_changes, normalise_changes
from airpulse.operators.series import SEGMENT, with_adaptive_segment
from airpulse.operators.trend import add_trend
from airpulse.plans.alerts import ALERT_COLUMNS
from airpulse.plans.common import clean_series_order
from airpulse.plans.ingest import parsed_messages
from airpulse.plans.registry import RECIPIENT_KEY, device_history_scd2, notification_outbox
from airpulse.session import new_work_dir
from airpulse.sources.messages import quarantined_messages, valid_messages
from airpulse.sources.store import latest_run, publish, read_if_exists, read_latest
from airpulse.sources.tables import CO2_READINGS, device_changes, devices, readings

# ---------------------------------------------------------------- fleet alerts


def fleet_alert_tables(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(alerts, quarantine) from raw readings.

    Invalid readings (no value, NaN, not in (0, 40000], reset clock) are set aside
    with a reason before de-duplication, so they never shadow a valid re-send and are
    never counted as gaps in a series.
    """
    tagged = raw.withColumn("reason", invalid_reason())
    quarantine = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    series = clean_readings(with_adaptive_segment(valid, ["device_id"]), partition_by=("device_id", SEGMENT))
    trend = add_trend(series, keys=["device_id"], order=clean_series_order(), segment=F.col(SEGMENT))
    return first_rising_alerts(trend, 1000.0).select(*ALERT_COLUMNS), quarantine


def run_fleet_alerts(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Read readings with the declared schema, quarantine invalid rows, write alerts."""
    alerts, quarantine = fleet_alert_tables(readings(spark, tables_dir))
    return {"quarantine": publish(quarantine, f"{out_dir}/quarantine"),
            "alerts": publish(alerts, f"{out_dir}/alerts")}


def fleet_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "fleet_alerts")
    run_fleet_alerts(spark, tables_dir, out)
    return read_latest(spark, f"{out}/alerts")


# ---------------------------------------------------------------- clean readings


def dedup_readings(raw: DataFrame) -> DataFrame:
    """One row per physical reading: redeliveries dropped, latest re-send kept, values unchanged."""
    return latest_resends(raw).select(*CO2_READINGS.fieldNames())


def run_reading_dedup(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return publish(dedup_readings(readings(spark, tables_dir)), f"{out_dir}/readings_clean")


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "reading_dedup")
    run_reading_dedup(spark, tables_dir, out)
    return read_latest(spark, f"{out}/readings_clean")


# ---------------------------------------------------------------- day-partitioned export


def latest_by_day(rows: DataFrame) -> DataFrame:
    """One row per physical reading as in ``dedup_readings``, with its UTC ``day``, laid out by day.

    Written by day, it is not shuffled again. A day is cut into slices by device and time, so
    that a busy one is spread over several tasks.
    """
    slices = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    sliced = rows.withColumns({"day": tf.utc_day("ts"), "_slice": F.pmod(F.xxhash64("device_id", "ts"), F.lit(slices))})
    return latest_resends(sliced, partition_by=("day", "_slice")).drop("_slice")


def write_days(rows: DataFrame, table_dir: str) -> None:
    """Write rows to the partitions of their ``day``, replacing only the days present."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_dir)


def export_by_day(landed: DataFrame, export_dir: str) -> None:
    """Write the clean readings partitioned by UTC day, replacing only the days present."""
    write_days(latest_by_day(landed), export_dir)


def run_daily_partition_export(spark: SparkSession, tables_dir: str, export_dir: str) -> None:
    export_by_day(readings(spark, tables_dir), export_dir)


def daily_partition_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    export_dir = new_work_dir(spark, "daily_partition_export") + "/readings_by_day"
    run_daily_partition_export(spark, tables_dir, export_dir)
    back = spark.read.parquet(export_dir)
    return back.select(*CO2_READINGS.fieldNames(), F.col("day").cast("date").alias("day"))


# ---------------------------------------------------------------- incremental upsert


DAYS_AT_ONCE = 35  # arrival days merged together; a stopped run repeats no more than these


def merge_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the (device_id, ts)-keyed target: a later arrival (then a larger
    reading_id) replaces the stored row; anything else leaves it. Idempotent."""
    return latest_by_day(batch if target is None else target.unionByName(batch)).select(*batch.columns)


def run_readings_upsert(spark: SparkSession, tables_dir: str, target_dir: str) -> list[str]:
    """Merge every arrival day (UTC date of received_at) in order; resumable and idempotent.

    The target is partitioned by the UTC day of ``ts``; each merge rewrites only the day
    partitions its rows fall in. Days that wait to be merged are merged up to
    ``DAYS_AT_ONCE`` together, which gives the same rows as one after another, because the
    latest arrival wins. A log holds how many rows of each arrival day were merged:
    a stopped run resumes after the last merged day, and a day that has grown since is
    merged again, which leaves the rows merged before unchanged.
    """
    raw = readings(spark, tables_dir)
    log_dir = f"{target_dir}/_merged_days"
    data_dir = f"{target_dir}/data"
    done_log = read_if_exists(spark, log_dir)
    done = set() if done_log is None else {(r["arrival_day"], r["arrived"]) for r in done_log.collect()}
    arrival_day = tf.utc_day("received_at")
    days = (raw.where("received_at is not null").groupBy(arrival_day.alias("arrival_day"))
            .agg(F.count("*").alias("arrived")).orderBy("arrival_day").collect())
    waiting = [(day, arrived) for day, arrived in days if (day, arrived) not in done]
    for i in range(0, len(waiting), DAYS_AT_ONCE):
        merging = waiting[i:i + DAYS_AT_ONCE]
        first, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc)
                      for d in (merging[0][0], merging[-1][0] + dt.timedelta(days=1)))
        batch = raw.where((F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(end))
                          & arrival_day.isin([day for day, _ in merging])).withColumn("day", tf.utc_day("ts"))
        current = read_if_exists(spark, data_dir)
        touched = None
        if current is not None:
            # The few days themselves reach the driver, so that the others' folders are not read.
            batch_days = [r[0] for r in batch.select("day").distinct().collect()]
            hit = F.col("day").isin([d for d in batch_days if d is not None])
            touched = current.where(hit | F.col("day").isNull() if None in batch_days else hit).select(*batch.columns)
        # The days' old files are replaced when all new ones are written, so they can be read until then.
        write_days(merge_batch(touched, batch), data_dir)
        spark.createDataFrame(merging, "arrival_day date, arrived long").coalesce(1).write.mode("append").parquet(log_dir)
    return [day.isoformat() for day, _ in waiting]


def readings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_work_dir(spark, "readings_upsert")
    run_readings_upsert(spark, tables_dir, target)
    return spark.read.parquet(f"{target}/data").select(*CO2_READINGS.fieldNames())


# ---------------------------------------------------------------- ingestion


def run_reading_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Parse gateway messages; write valid readings and quarantined messages with reasons."""
    parsed = parsed_messages(spark, tables_dir).checkpoint(eager=True)
    return {"readings": publish(valid_messages(parsed), f"{out_dir}/readings"),
            "quarantine": publish(quarantined_messages(parsed), f"{out_dir}/quarantine")}


def written_reading_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest gateway messages into fresh tables and return the valid readings written."""
    paths = run_reading_ingest(spark, tables_dir, new_work_dir(spark, "reading_ingest"))
    return spark.read.parquet(paths["readings"])


# ---------------------------------------------------------------- registry tables


def written_device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the registry history table and return it."""
    return spark.read.parquet(publish(device_history_scd2(spark, tables_dir),
                                      new_work_dir(spark, "device_history")))


def run_registry_merge(spark: SparkSession, tables_dir: str, table_dir: str) -> bool:
    """Merge the change feed into the registry table at ``table_dir``, which starts from the snapshot.

    The table remembers each device's last change, so changes merged before do nothing. A
    merge without news leaves the table as it is and returns False.
    """
    done = latest_run(spark, table_dir)
    state = initial_state(devices(spark, tables_dir)) if done is None else spark.read.parquet(done)
    merged = merge_changes(state, normalise_changes(device_changes(spark, tables_dir))).checkpoint()
    if done is not None and merged.select("device_id", "applied_id").exceptAll(state.select("device_id", "applied_id")).isEmpty():
        return False
    publish(merged, table_dir)
    return True


def written_registry_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all changes into a fresh registry table and return its devices."""
    table_dir = new_work_dir(spark, "device_registry")
    run_registry_merge(spark, tables_dir, table_dir)
    return current_devices(read_latest(spark, table_dir))


# ---------------------------------------------------------------- notification outbox


def append_outbox(outbox: DataFrame, outbox_dir: str) -> int:
    """Append notifications whose (recipient, day) is not in the outbox yet.

    Re-running for days already notified appends nothing. Returns rows appended.
    """
    spark = outbox.sparkSession
    existing = read_if_exists(spark, outbox_dir)
    fresh = outbox if existing is None else outbox.join(
        existing.select(*RECIPIENT_KEY, "day"), [*RECIPIENT_KEY, "day"], "left_anti")
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(outbox_dir)
    return n


def run_notification_outbox(spark: SparkSession, tables_dir: str, outbox_dir: str) -> int:
    return append_outbox(notification_outbox(spark, tables_dir), outbox_dir)


def written_notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the notifications of all days to a fresh outbox and return what it holds."""
    outbox_dir = new_work_dir(spark, "notification_outbox")
    due = notification_outbox(spark, tables_dir)
    return spark.read.schema(due.schema).parquet(outbox_dir) if append_outbox(due, outbox_dir) else due


# ---------------------------------------------------------------- SQL twins

READING_DEDUP_SQL = """
SELECT reading_id, device_id, ts, "interval", co2_ppm, temperature_c, humidity_pct, status, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn
      FROM co2_readings)
WHERE rn = 1"""

READINGS_UPSERT_SQL = READING_DEDUP_SQL

DAILY_PARTITION_EXPORT_SQL = """
SELECT reading_id, device_id, ts, "interval", co2_ppm, temperature_c, humidity_pct, status, received_at,
       CAST(ts AS DATE) AS day
FROM (SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn
      FROM co2_readings)
WHERE rn = 1"""

FLEET_ALERTS_SQL = """
WITH valid AS (
  SELECT * FROM co2_readings
  WHERE co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND co2_ppm > 0 AND co2_ppm <= 40000
    AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
),
clean AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn
                 FROM valid) WHERE rn = 1
),
deltas AS (
  SELECT *, co2_ppm - lag(co2_ppm) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS delta FROM clean
),
trend AS (
  SELECT *, avg(co2_ppm) OVER w AS avg_window_co2_ppm, avg(delta) OVER w AS avg_slope
  FROM deltas WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT device_id, ts, reading_id, co2_ppm, avg_window_co2_ppm, avg_slope FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS rk
  FROM trend WHERE avg_window_co2_ppm > 1000 AND avg_slope > 0)
WHERE rk = 1"""
