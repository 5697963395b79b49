"""Recovering readings that gateways delivered but the readings table lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.operators.cleaning import latest_resends, valid_readings
from airpulse.plans.common import with_day
from airpulse.plans.ingest import PARSED_SQL, reading_ingest
from airpulse.session import new_work_dir
from airpulse.sources.store import read_if_exists
from airpulse.sources.tables import readings

# The 288 slots of a day as bits of five long integers.
WORDS = [f"slots_{n}" for n in range(5)]
RECOVERED = ["message_id", "device_id", "ts", "day", "interval", "co2_ppm", "received_at"]


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (slot - 1) % 64)


def slot_bitmaps(rows: DataFrame) -> DataFrame:
    """One row per device_id and day of ``rows``: which five-minute slots hold a reading.

    Bits are combined before the shuffle, so a busy device costs no more than any other.
    """
    slot = tf.slot_of_day("ts")
    word = F.floor((slot - 1) / 64)
    return with_day(rows).groupBy("device_id", "day").agg(
        *[F.bit_or(F.when(word == n, _bit(slot)).otherwise(F.lit(0).cast("long"))).alias(w) for n, w in enumerate(WORDS)])


def missing_slots(delivered: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct ``(device_id, day, interval)`` that ``delivered`` holds and ``landed`` lacks."""
    ours = slot_bitmaps(landed).withColumnsRenamed({w: f"landed_{w}" for w in WORDS})
    both = slot_bitmaps(delivered).join(ours, ["device_id", "day"], "left")
    left = [F.col(w).bitwiseAND(F.bitwise_not(F.coalesce(f"landed_{w}", F.lit(0).cast("long")))) for w in WORDS]
    slots = F.filter(F.sequence(F.lit(1), F.lit(tf.SLOTS_PER_DAY)), lambda slot: F.get(
        F.array(*[f"left_{w}" for w in WORDS]), F.floor((slot - 1) / 64).cast("int")).bitwiseAND(_bit(slot)) != 0)
    lacking = both.select("device_id", "day", *[c.alias(f"left_{w}") for c, w in zip(left, WORDS)])
    return (lacking.where(" or ".join(f"left_{w} <> 0" for w in WORDS))
            .select("device_id", "day", F.explode(slots).alias("interval")))


def lost_readings(delivered: DataFrame, landed: DataFrame) -> DataFrame:
    """The readings of ``delivered`` in five-minute slots for which ``landed`` has none.

    Both hold usable readings only. Of re-sends, the latest counts.
    """
    slots = missing_slots(delivered, landed)
    newest = latest_resends(delivered, newest_first=(F.col("received_at").desc(), F.col("message_id").desc()))
    return (with_day(newest).withColumn("interval", tf.slot_of_day("ts"))
            .join(slots, ["device_id", "day", "interval"], "left_semi").select(*RECOVERED))


def run_gateway_backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Append lost readings to the table at ``out_dir``; returns how many were new.

    A reading whose device and time are in the table already is not added again.
    """
    delivered = valid_readings(reading_ingest(spark, tables_dir)).select("message_id", "device_id", "ts", "co2_ppm", "received_at")
    # Parsed once: the slots and the readings both come from here.
    delivered = delivered.checkpoint()
    landed = valid_readings(readings(spark, tables_dir).select("device_id", "ts", "co2_ppm"))
    lost, before = lost_readings(delivered, landed), read_if_exists(spark, out_dir)
    if before is not None:
        lost = lost.join(before.select("device_id", "ts"), ["device_id", "ts"], "left_anti").select(*RECOVERED)
    lost = lost.checkpoint()
    if before is None or not lost.isEmpty():
        lost.write.mode("append").parquet(out_dir)
    return lost.count()


def gateway_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all lost readings to a fresh table and return it."""
    out_dir = new_work_dir(spark, "gateway_backfill")
    run_gateway_backfill(spark, tables_dir, out_dir)
    return spark.read.parquet(out_dir)


GATEWAY_BACKFILL_SQL = "WITH " + PARSED_SQL + """,
usable AS (
  SELECT *, CAST(ts AS DATE) AS day, CAST(1 + floor(epoch_us(ts) % 86400000000 / 300000000) AS INT) AS slot
  FROM (SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY received_at DESC, message_id DESC) AS rn
        FROM v
        WHERE ok AND co2_ppm > 0 AND co2_ppm <= 40000 AND NOT isnan(co2_ppm) AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00')
  WHERE rn = 1),
landed AS (
  SELECT DISTINCT device_id, CAST(ts AS DATE) AS day, CAST(1 + floor(epoch_us(ts) % 86400000000 / 300000000) AS INT) AS slot
  FROM co2_readings
  WHERE co2_ppm > 0 AND co2_ppm <= 40000 AND NOT isnan(co2_ppm) AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00')
SELECT message_id, device_id, ts, day, slot AS "interval", co2_ppm, received_at
FROM usable ANTI JOIN landed USING (device_id, day, slot)"""
