"""Ingestion jobs for gateway messages: typed readings, both feeds combined, edge health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.sources.messages import parse_payload, valid_messages
from airpulse.sources.tables import raw_messages, readings


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message_id with the parsed reading and a quarantine reason."""
    return parse_payload(raw_messages(spark, tables_dir).dropDuplicates(["message_id"]))


def reading_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from every valid gateway message, redeliveries dropped."""
    return valid_messages(parsed_messages(spark, tables_dir))


def combined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings and gateway readings in one table, aligned by column name."""
    landed = (readings(spark, tables_dir).dropDuplicates(["reading_id"])
              .select(F.lit("readings").alias("source"), F.col("reading_id").alias("source_id"),
                      "device_id", "ts", "co2_ppm", "received_at"))
    gateway = (reading_ingest(spark, tables_dir)
               .select("received_at", "co2_ppm", "ts", "device_id",
                       F.col("message_id").alias("source_id"), F.lit("gateway").alias("source")))
    return landed.unionByName(gateway)


def gateway_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway and UTC day of arrival: volume, redeliveries, malformed and late messages."""
    raw = raw_messages(spark, tables_dir).withColumn("day", tf.utc_day("received_at"))
    volume = raw.groupBy("gateway_id", "day").agg(F.count(F.lit(1)).alias("messages"))
    parsed = parse_payload(raw.dropDuplicates(["message_id"]))
    late = (F.col("reason").isNull()
            & (tf.epoch_micros("received_at") - tf.epoch_micros("ts") > F.lit(tf.MICROS_PER_HOUR)))
    quality = parsed.groupBy("gateway_id", "day").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("invalid"),
        F.count(F.when(late, True)).alias("late"))
    return volume.join(quality, ["gateway_id", "day"]).select(
        "gateway_id", "day", "messages", (F.col("messages") - F.col("_distinct")).alias("redelivered"),
        "invalid", "late", (F.col("invalid") / F.col("_distinct")).alias("invalid_share"))


PARSED_SQL = """
m AS (SELECT DISTINCT ON (message_id) * FROM raw_messages),
j AS (
  SELECT m.*, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   THEN payload END AS obj
  FROM m
),
p AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.device') IN ('BIGINT', 'UBIGINT') THEN CAST(obj->>'device' AS BIGINT) END AS device_id,
    CASE WHEN regexp_matches(obj->>'ts', '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})$')
         THEN TRY_CAST(obj->>'ts' AS TIMESTAMPTZ) END AS ts,
    CASE WHEN json_type(obj, '$.interval') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(obj->>'interval' AS INTEGER) END AS "interval",
    CASE WHEN json_type(obj, '$.co2_ppm') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(obj->>'co2_ppm' AS DOUBLE)
         WHEN json_type(obj, '$.co2_ppm') = 'VARCHAR' THEN TRY_CAST(trim(obj->>'co2_ppm') AS DOUBLE) END AS co2_ppm,
    CASE WHEN json_type(obj, '$.temp_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(obj->>'temp_c' AS DOUBLE) END AS temperature_c,
    CASE WHEN json_type(obj, '$.rh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(obj->>'rh' AS DOUBLE) END AS humidity_pct
  FROM j
),
v AS (SELECT *, device_id IS NOT NULL AND ts IS NOT NULL AND co2_ppm IS NOT NULL AS ok FROM p)"""

READING_INGEST_SQL = "WITH " + PARSED_SQL + """
SELECT message_id, device_id, ts, "interval", co2_ppm, temperature_c, humidity_pct, received_at, gateway_id
FROM v WHERE ok"""

COMBINED_READINGS_SQL = "WITH " + PARSED_SQL + """
SELECT 'readings' AS source, reading_id AS source_id, device_id, ts, co2_ppm, received_at
FROM (SELECT DISTINCT ON (reading_id) * FROM co2_readings)
UNION ALL
SELECT 'gateway', message_id, device_id, ts, co2_ppm, received_at FROM v WHERE ok"""

GATEWAY_HEALTH_SQL = "WITH " + PARSED_SQL + """,
vol AS (SELECT gateway_id, CAST(received_at AS DATE) AS day, count(*) AS messages FROM raw_messages GROUP BY 1, 2),
q AS (
  SELECT gateway_id, CAST(received_at AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE NOT ok) AS invalid,
         count(*) FILTER (WHERE ok AND epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late
  FROM v GROUP BY 1, 2
)
SELECT gateway_id, day, messages, messages - n AS redelivered, invalid, late, invalid / n AS invalid_share
FROM vol JOIN q USING (gateway_id, day)"""
