"""Device registry: normalising the change feed, merging it, and its history.

The registry state is the device table plus, per device, the position
``(changed_at, change_id)`` of the last change applied and a tombstone flag for
deleted devices. Merging only applies changes later than a device's position, so
re-applying a feed, or receiving its rows out of order, never undoes newer state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("site_id", "model_code", "room", "firmware", "calibration_offset_ppm")
DEVICE_COLUMNS = ("device_id", "serial", "site_id", "model_code", "room", "firmware",
                  "installed_at", "calibration_offset_ppm")
UPSERT = "upsert"
DELETE = "delete"


def normalise_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; op trimmed and lower-cased, ``update`` read as upsert."""
    op = F.lower(F.trim("op"))
    return (changes.dropDuplicates(["change_id"])
            .withColumn("op", F.when(op == "update", F.lit(UPSERT)).otherwise(op)))


def initial_state(devices: DataFrame) -> DataFrame:
    """Registry state from a snapshot: every device present, nothing applied yet."""
    return devices.select(*DEVICE_COLUMNS).withColumns({
        "applied_at": F.lit(None).cast("timestamp"),
        "applied_id": F.lit(None).cast("long"),
        "deleted": F.lit(False),
    })


def _position(at: str, cid: str) -> Column:
    return F.struct(F.col(at).alias("at"), F.col(cid).alias("id"))


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of normalised changes to a registry state; idempotent.

    Per device the last change counts, and only if it is later than the device's position.
    An upsert sets the five attributes, nulls included; a delete leaves a tombstone that
    remembers the position. Serial and installation time come from the first snapshot
    alone: a device keeps them when it is deleted and created again.
    """
    last = changes.groupBy("device_id").agg(
        F.max_by(F.struct("op", "changed_at", "change_id", *ATTRIBUTES), _position("changed_at", "change_id")).alias("_last"))
    joined = state.join(last, "device_id", "full_outer")
    newer = F.col("_last").isNotNull() & (
        F.col("applied_at").isNull() | (_position("_last.changed_at", "_last.change_id") > _position("applied_at", "applied_id")))

    def pick(old: str, new: Column) -> Column:
        return F.when(newer, new).otherwise(F.col(old)).alias(old)

    values = {a: pick(a, F.col(f"_last.{a}")) for a in ATTRIBUTES}
    return joined.select(
        *[values.get(c, F.col(c)) for c in DEVICE_COLUMNS],
        pick("applied_at", F.col("_last.changed_at")), pick("applied_id", F.col("_last.change_id")),
        pick("deleted", F.col("_last.op") == DELETE))


def current_devices(state: DataFrame) -> DataFrame:
    """The device table of a registry state: live devices only."""
    return state.where(~F.col("deleted")).select(*DEVICE_COLUMNS)


def registry_history(devices: DataFrame, changes: DataFrame, snapshot_at: Column) -> DataFrame:
    """Validity intervals of each device's attributes (type-2 slowly changing history).

    The snapshot is version 0 from ``snapshot_at``. Changes sharing a ``changed_at``
    collapse to the last by change_id; each remaining upsert opens a version, numbered
    1, 2, ... per device, and every change closes the open one. Zero-length versions
    are dropped.
    """
    collapsed = (changes.groupBy("device_id", "changed_at")
                 .agg(F.max_by(F.struct("op", *ATTRIBUTES), F.col("change_id")).alias("_c"))
                 .select("device_id", F.col("changed_at").alias("valid_from"),
                         F.col("_c.op").alias("op"), *[F.col(f"_c.{a}").alias(a) for a in ATTRIBUTES],
                         F.lit(1).alias("_src")))
    snap = devices.select("device_id", snapshot_at.alias("valid_from"), F.lit(UPSERT).alias("op"),
                          *ATTRIBUTES, F.lit(0).alias("_src"))
    events = snap.unionByName(collapsed)
    w = Window.partitionBy("device_id").orderBy("valid_from", "_src")
    events = events.withColumn("valid_to", F.lead("valid_from", 1).over(w))
    versions = events.where(F.col("op") == UPSERT)
    w_num = Window.partitionBy("device_id", "_src").orderBy("valid_from")
    versions = versions.withColumn(
        "version", F.when(F.col("_src") == 0, F.lit(0)).otherwise(F.row_number().over(w_num)).cast("int"))
    versions = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    return versions.select("device_id", "version", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *ATTRIBUTES)


def calibration_timeline(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Per device: ``at_first``, its state in the snapshot, and ``later``, its few changes in time order.

    A state says whether the device is ``registered`` and its ``offset``.
    """
    upsert = F.col("op") == UPSERT
    later = changes.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct(
        "changed_at", "change_id", upsert.alias("registered"),
        F.when(upsert, F.col("calibration_offset_ppm")).alias("offset")))).alias("later"))
    first = devices.select("device_id", F.struct(F.lit(True).alias("registered"), F.col("calibration_offset_ppm").alias("offset")).alias("at_first"))
    return first.join(later, "device_id", "full_outer")
