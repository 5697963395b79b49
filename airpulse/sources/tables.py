"""Declared schemas and readers for the sensor tables.

Every job reads with a declared schema, so a drifting file fails loudly instead of
silently changing types, and only the columns a job selects reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CO2_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("interval", T.IntegerType()),
    T.StructField("co2_ppm", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("serial", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("model_code", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("calibration_offset_ppm", T.DoubleType()),
])

DEVICE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("model_code", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("calibration_offset_ppm", T.DoubleType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("floor_area_m2", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
])

ALERT_SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("threshold_ppm", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

DEVICE_MODELS = T.StructType([
    T.StructField("model_code", T.StringType()),
    T.StructField("sensor_kind", T.StringType()),
    T.StructField("range_max_ppm", T.DoubleType()),
    T.StructField("accuracy_ppm", T.DoubleType()),
    T.StructField("report_every_s", T.IntegerType()),
    T.StructField("released_on", T.DateType()),
])

OUTDOOR_AIR = T.StructType([
    T.StructField("observation_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("co2_ppm", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("wind_speed_ms", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "co2_readings": CO2_READINGS,
    "raw_messages": RAW_MESSAGES,
    "devices": DEVICES,
    "device_changes": DEVICE_CHANGES,
    "sites": SITES,
    "alert_subscriptions": ALERT_SUBSCRIPTIONS,
    "device_models": DEVICE_MODELS,
    "outdoor_air": OUTDOOR_AIR,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one sensor table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "co2_readings")


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_messages")


def devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "devices")


def device_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_changes")


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_subscriptions")


def device_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_models")


def outdoor_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outdoor_air")
