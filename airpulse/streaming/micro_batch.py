"""``foreachBatch`` writers: streaming dedup with a late table, the device status table,
gateway ingestion and the registry merge.

Every writer is exactly-once across failures and restarts: a micro-batch writes into
its own ``batch=<id>`` folder (a replay of the same batch rewrites only that folder)
and is recorded in a commit log last; readers only see committed batches, and a batch
found in the log is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.functions import time as tf
from airpulse.functions import values as vf
from airpulse.operators.registry import current_devices, initial_state, merge_changes, normalise_changes
from airpulse.sources.messages import parse_payload, quarantined_messages, valid_messages
from airpulse.sources.store import read_if_exists
from airpulse.streaming.readers import CommitLog

LATENESS = dt.timedelta(hours=1)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_committed(spark: SparkSession, root: str, commits: CommitLog) -> DataFrame | None:
    """Rows of all committed batches under ``root`` (with ``batch`` and partition columns)."""
    log = commits.entries()
    data = read_if_exists(spark, root)
    if log is None or data is None:
        return None
    return data.join(log.select(F.col("batch_id").alias("batch")), "batch", "left_semi")


# ---------------------------------------------------------------- dedup with late table

DEDUP_COLUMNS = ["reading_id", "device_id", "ts", "co2_ppm", "received_at"]


class DedupWriter:
    """Drop redeliveries and repeated (device, ts) within the lateness bound; rows behind
    the watermark (largest ts of earlier batches minus one hour) go to the late table.

    A late reading is set aside even if its key was written before: it may correct the
    value that was written. Readings in time can only repeat rows from the watermark
    on, so only those are read again.
    """

    def __init__(self, out_dir: str, late_dir: str, commits_dir: str, lateness: dt.timedelta = LATENESS):
        self.out_dir, self.late_dir, self.commits_dir, self.lateness = out_dir, late_dir, commits_dir, lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = CommitLog(spark, self.commits_dir)
        if commits.committed(batch_id):
            return
        prev_max = commits.max_ts()
        latest = Observation()
        new = (batch.select(*DEDUP_COLUMNS).dropDuplicates(["reading_id"]).withColumn("day", tf.utc_day("ts"))
               .observe(latest, F.max("ts").alias("ts")).checkpoint(eager=True))
        ontime, late = new, new.limit(0)
        if prev_max is not None:
            watermark = prev_max - self.lateness
            ontime, late = new.where(F.col("ts") >= F.lit(watermark)), new.where(F.col("ts") < F.lit(watermark))
        first = Window.partitionBy("device_id", "ts").orderBy("received_at", "reading_id")
        ontime = ontime.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")
        written = read_committed(spark, self.out_dir, commits)
        if written is not None:
            if prev_max is not None:
                written = written.where((F.col("day") >= F.lit(watermark.date())) & (F.col("ts") >= F.lit(watermark)))
            ontime = (ontime.join(written.select("device_id", "ts"), ["device_id", "ts"], "left_anti")
                      .join(written.select("reading_id"), "reading_id", "left_anti"))
        ontime.write.mode("overwrite").partitionBy("day").parquet(_batch_dir(self.out_dir, batch_id))
        late.write.mode("overwrite").partitionBy("day").parquet(_batch_dir(self.late_dir, batch_id))
        commits.commit(batch_id, latest.get["ts"])


# ---------------------------------------------------------------- device status


class StatusWriter:
    """Upsert each device's latest accepted reading (by event time) after every batch.

    A device's row is only replaced by a later ``ts`` (then larger reading_id), so late
    arrivals never overwrite newer state; ``readings_seen`` counts accepted readings.
    Each batch publishes a full new version of the (one row per device) table.
    """

    def __init__(self, status_dir: str):
        self.status_dir = status_dir

    def current(self, spark: SparkSession) -> DataFrame | None:
        last = CommitLog(spark, f"{self.status_dir}/_commits").last()
        return spark.read.parquet(last["version_path"]) if last is not None else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = CommitLog(spark, f"{self.status_dir}/_commits")
        if commits.committed(batch_id):
            return
        acc = (batch.where(vf.has_value("co2_ppm") & tf.clock_valid("ts"))
               .select("device_id", "ts", "reading_id", "co2_ppm").dropDuplicates(["reading_id"]))
        agg = acc.groupBy("device_id").agg(
            F.max_by(F.struct("ts", "reading_id", "co2_ppm"), F.struct("ts", "reading_id")).alias("_b"),
            F.count(F.lit(1)).alias("_n"))
        old = self.current(spark)
        if old is None:
            merged = agg.select("device_id", F.col("_b.ts").alias("last_ts"),
                                F.col("_b.reading_id").alias("reading_id"),
                                F.col("_b.co2_ppm").alias("co2_ppm"), F.col("_n").alias("readings_seen"))
        else:
            j = old.join(agg, "device_id", "full_outer")
            newer = F.col("_b").isNotNull() & (
                F.col("last_ts").isNull()
                | (F.struct(F.col("_b.ts"), F.col("_b.reading_id")) > F.struct("last_ts", "reading_id")))
            merged = j.select(
                "device_id",
                F.when(newer, F.col("_b.ts")).otherwise(F.col("last_ts")).alias("last_ts"),
                F.when(newer, F.col("_b.reading_id")).otherwise(F.col("reading_id")).alias("reading_id"),
                F.when(newer, F.col("_b.co2_ppm")).otherwise(F.col("co2_ppm")).alias("co2_ppm"),
                (F.coalesce("readings_seen", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("readings_seen"))
        path = f"{self.status_dir}/version={batch_id}"
        merged.write.mode("overwrite").parquet(path)
        commits.commit(batch_id, None, path)


# ---------------------------------------------------------------- ingestion


class IngestWriter:
    """Land parsed gateway messages: valid readings and quarantined messages per batch."""

    def __init__(self, readings_dir: str, quarantine_dir: str, commits_dir: str):
        self.readings_dir, self.quarantine_dir, self.commits_dir = readings_dir, quarantine_dir, commits_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = CommitLog(spark, self.commits_dir)
        if commits.committed(batch_id):
            return
        parsed = parse_payload(batch).checkpoint(eager=True)
        valid_messages(parsed).write.mode("overwrite").parquet(_batch_dir(self.readings_dir, batch_id))
        quarantined_messages(parsed).write.mode("overwrite").parquet(_batch_dir(self.quarantine_dir, batch_id))
        commits.commit(batch_id)


def dedup_arrivals(readings: DataFrame, window: str = "1 hour") -> DataFrame:
    """Drop redelivered readings across micro-batches.

    A redelivery repeats the whole row, arrival time included, and the stream arrives in
    arrival-time order, so a watermark on ``received_at`` keeps only an hour of ids as
    state and never drops a first delivery.
    """
    return readings.withWatermark("received_at", window).dropDuplicatesWithinWatermark(["reading_id"])


def dedup_messages(messages: DataFrame, window: str = "24 hours") -> DataFrame:
    """Drop a message_id seen before within ``window`` of arrival time."""
    return messages.withWatermark("received_at", window).dropDuplicatesWithinWatermark(["message_id"])


# ---------------------------------------------------------------- registry


class RegistryWriter:
    """Merge each batch of the change feed into the registry state (with tombstones)."""

    def __init__(self, state_dir: str, snapshot: DataFrame):
        self.state_dir = state_dir
        self.snapshot = snapshot

    def state(self, spark: SparkSession) -> DataFrame:
        last = CommitLog(spark, f"{self.state_dir}/_commits").last()
        if last is None:
            return initial_state(self.snapshot)
        return spark.read.parquet(last["version_path"])

    def devices(self, spark: SparkSession) -> DataFrame:
        return current_devices(self.state(spark))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = CommitLog(spark, f"{self.state_dir}/_commits")
        if commits.committed(batch_id):
            return
        new_state = merge_changes(self.state(spark), normalise_changes(batch))
        path = f"{self.state_dir}/version={batch_id}"
        new_state.write.mode("overwrite").parquet(path)
        commits.commit(batch_id, None, path)
