"""Sharing readings with outsiders without revealing which device sent them."""

from __future__ import annotations

import hmac
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.operators.cleaning import latest_resends
from airpulse.operators.udfs import value_function
from airpulse.session import new_work_dir
from airpulse.sources.tables import readings


def keyed_pseudonym(value: int, secret: bytes) -> str:
    """A name that depends only on ``value`` and ``secret``, and tells neither (HMAC-SHA-256, 32 hex digits)."""
    return hmac.digest(secret, str(value).encode(), "sha256").hex()[:32]


def run_pseudonymised_export(spark: SparkSession, tables_dir: str, export_dir: str, links_dir: str, secret: bytes) -> None:
    """Write the readings under pseudonyms to ``export_dir``, and who is who to ``links_dir``.

    Exports with the same secret use the same pseudonyms. The secret stays in the Python
    function: as a column it would appear in query plans and event logs. Rows are sorted by
    what the export shows, so their order tells nothing either. Neither folder may exist yet.
    """
    pseudonym = value_function(keyed_pseudonym, "string", secret=secret)
    clean = latest_resends(readings(spark, tables_dir).select("reading_id", "device_id", "ts", "co2_ppm", "received_at"))
    columns = [tf.utc_day("ts").alias("day"), tf.slot_of_day("ts").alias("interval"), "co2_ppm"]
    (clean.select(pseudonym("device_id").alias("device"), *columns)
     .repartitionByRange("day", "device", "interval").sortWithinPartitions("day", "device", "interval", "co2_ppm")
     .write.parquet(export_dir))
    (readings(spark, tables_dir).select("device_id").distinct()
     .select("device_id", pseudonym("device_id").alias("device")).write.parquet(links_dir))


def pseudonymised_export(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Export all readings to a fresh folder and return what it holds.

    Without a ``secret``, a random one is used once, and no later export will match.
    """
    export_dir = new_work_dir(spark, "pseudonymised_export")
    run_pseudonymised_export(spark, tables_dir, export_dir, new_work_dir(spark, "pseudonym_links"), secret or secrets.token_bytes(32))
    return spark.read.parquet(export_dir)
