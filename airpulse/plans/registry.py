"""Registry jobs: current device table, attribute history, reconciliation, calibration,
and alert subscriptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.functions import values as vf
from airpulse.operators.alerts import first_per_group
from airpulse.operators.registry import (ATTRIBUTES, calibration_timeline, current_devices, initial_state,
                                         merge_changes, normalise_changes, registry_history)
from airpulse.plans.alerts import daily_trend, device_trend
from airpulse.plans.common import CLEAN_SQL, DISTINCT_SQL, distinct_rows
from airpulse.sources.tables import device_changes, devices, subscriptions

# The registry snapshot describes the fleet as of the start of the reading span.
SNAPSHOT_AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DEFAULT_THRESHOLD = 1000.0


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalise_changes(device_changes(spark, tables_dir))


def device_registry_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current device table: the snapshot with the whole change feed applied."""
    state = merge_changes(initial_state(devices(spark, tables_dir)), _changes(spark, tables_dir))
    return current_devices(state)


def device_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity-interval history of every device's registry attributes."""
    return registry_history(devices(spark, tables_dir), _changes(spark, tables_dir),
                            F.lit(SNAPSHOT_AT).cast("timestamp"))


def registry_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices added, removed and changed by the change feed, with the changed columns."""
    before = devices(spark, tables_dir).select("device_id", *ATTRIBUTES)
    after = device_registry_merge(spark, tables_dir).select("device_id", *ATTRIBUTES)
    b = before.select("device_id", F.lit(True).alias("_in_b"), *[F.col(a).alias(f"b_{a}") for a in ATTRIBUTES])
    a = after.select("device_id", F.lit(True).alias("_in_a"), *[F.col(x).alias(f"a_{x}") for x in ATTRIBUTES])
    j = b.join(a, "device_id", "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")), F.lit(c))
                               for c in sorted(ATTRIBUTES)]), lambda x: x.isNotNull())
    change = (F.when(F.col("_in_b").isNull(), F.lit("added"))
              .when(F.col("_in_a").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    out = j.select("device_id", change.alias("change"),
                   F.when(F.col("_in_b").isNull() | F.col("_in_a").isNull(),
                          F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"))
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def calibrated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the calibration offset registered for its device at that moment.

    A device has a handful of changes, so they travel as one sorted array and each reading
    picks the last one at or before its time. The readings are joined once.
    """
    r = distinct_rows(spark, tables_dir, "device_id", "ts", "co2_ppm").where(vf.has_value("co2_ppm"))
    timeline = calibration_timeline(devices(spark, tables_dir), _changes(spark, tables_dir))
    # Dealt anew, so that adaptive execution may split a very busy device in the join.
    timeline = timeline.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    so_far = F.filter("later", lambda change: change["changed_at"] <= F.col("ts"))
    changed = F.try_element_at(so_far, F.lit(-1))
    state = F.when(changed.isNotNull(), F.struct(changed["registered"], changed["offset"])).otherwise(F.col("at_first"))
    out = r.join(timeline, "device_id", "left").withColumn("_state", state)
    registered = F.coalesce("_state.registered", F.lit(False))
    offset = F.col("_state.offset")
    return out.select("reading_id", "device_id", "ts", "co2_ppm", offset.alias("offset_ppm"), registered.alias("registered"),
                      (F.col("co2_ppm") + F.coalesce(offset, F.lit(0.0))).alias("co2_calibrated"))


# ---------------------------------------------------------------- subscriptions


def normalised_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active subscriptions with channel and contact normalised and the default threshold."""
    s = subscriptions(spark, tables_dir).where(F.col("active"))
    channel = F.lower(F.trim("channel"))
    contact = F.when(channel == "email", F.lower(F.trim("contact"))).otherwise(F.trim("contact"))
    return s.select("subscription_id", "site_id",
                    F.coalesce("threshold_ppm", F.lit(DEFAULT_THRESHOLD)).alias("threshold_ppm"),
                    channel.alias("channel"), contact.alias("contact"), "created_at")


RECIPIENT_KEY = ["site_id", "threshold_ppm", "channel", "contact"]


def subscription_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One active recipient per repeated sign-up, with its first id and time and copies."""
    s = normalised_subscriptions(spark, tables_dir)
    return s.groupBy(*RECIPIENT_KEY).agg(
        F.min("subscription_id").alias("subscription_id"), F.min("created_at").alias("created_at"),
        F.count(F.lit(1)).alias("copies"))


def _device_thresholds(spark: SparkSession, tables_dir: str, site_thresholds: DataFrame) -> DataFrame:
    devs = devices(spark, tables_dir).select("device_id", "site_id").where(F.col("site_id").isNotNull())
    return devs.join(site_thresholds, "site_id")


def _above_lowest(trend: DataFrame, levels: DataFrame) -> DataFrame:
    """Rising rows above the lowest threshold of all; only these can raise an alert."""
    lowest = levels.agg(F.min("threshold_ppm").alias("_lowest"))
    return (trend.where(F.col("avg_slope") > 0).crossJoin(F.broadcast(lowest))
            .where(F.col("avg_window_co2_ppm") > F.col("_lowest")).drop("_lowest"))


def subscription_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each active subscription and device of its site, the first rising exceedance
    of the subscription's threshold.

    The trend is computed once per device; each rising row is compared with the few
    distinct thresholds subscribed at its site, and only then joined back to the
    subscriptions.
    """
    subs = normalised_subscriptions(spark, tables_dir)
    levels = _device_thresholds(spark, tables_dir, subs.select("site_id", "threshold_ppm").distinct())
    rising = _above_lowest(device_trend(spark, tables_dir), subs)
    hits = rising.join(levels.select("device_id", "threshold_ppm"), "device_id").where(
        F.col("avg_window_co2_ppm") > F.col("threshold_ppm"))
    first = first_per_group(hits, ["device_id", "threshold_ppm"])
    devs = devices(spark, tables_dir).select("device_id", "site_id")
    pairs = subs.select("subscription_id", "site_id", "threshold_ppm").join(devs, "site_id")
    return pairs.join(first.select("device_id", "threshold_ppm", "ts", "avg_window_co2_ppm", "avg_slope"),
                      ["device_id", "threshold_ppm"]).select(
        "subscription_id", "site_id", "device_id", "threshold_ppm", "ts", "avg_window_co2_ppm", "avg_slope")


def notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notification per recipient and UTC day: the site's earliest daily alert at the
    recipient's threshold, the device that raised it and how many devices alerted."""
    recipients = subscription_cleanup(spark, tables_dir).select(*RECIPIENT_KEY)
    levels = _device_thresholds(spark, tables_dir, recipients.select("site_id", "threshold_ppm").distinct())
    rising = _above_lowest(daily_trend(spark, tables_dir), recipients)
    hits = rising.join(levels, "device_id").where(F.col("avg_window_co2_ppm") > F.col("threshold_ppm"))
    first = hits.groupBy("site_id", "threshold_ppm", "device_id", "day").agg(F.min("ts").alias("ts"))
    per_day = first.groupBy("site_id", "threshold_ppm", "day").agg(
        F.min("ts").alias("first_ts"),
        F.min_by("device_id", F.struct("ts", "device_id")).alias("device_id"),
        F.countDistinct("device_id").alias("devices"))
    return recipients.join(per_day, ["site_id", "threshold_ppm"]).select(
        *RECIPIENT_KEY, "day", "first_ts", "device_id", "devices")


# ---------------------------------------------------------------- SQL twins

CHANGES_SQL = """
ch AS (
  SELECT DISTINCT ON (change_id) change_id, device_id, changed_at,
         CASE WHEN lower(trim(op)) = 'update' THEN 'upsert' ELSE lower(trim(op)) END AS op,
         site_id, model_code, room, firmware, calibration_offset_ppm
  FROM device_changes
)"""

DEVICE_REGISTRY_MERGE_SQL = "WITH " + CHANGES_SQL + """,
last AS (
  SELECT device_id, arg_max(ch, (changed_at, change_id)) AS c FROM ch GROUP BY 1
)
SELECT coalesce(d.device_id, l.device_id) AS device_id,
       d.serial,
       CASE WHEN l.c IS NULL THEN d.site_id ELSE l.c.site_id END AS site_id,
       CASE WHEN l.c IS NULL THEN d.model_code ELSE l.c.model_code END AS model_code,
       CASE WHEN l.c IS NULL THEN d.room ELSE l.c.room END AS room,
       CASE WHEN l.c IS NULL THEN d.firmware ELSE l.c.firmware END AS firmware,
       d.installed_at,
       CASE WHEN l.c IS NULL THEN d.calibration_offset_ppm ELSE l.c.calibration_offset_ppm END AS calibration_offset_ppm
FROM devices d FULL OUTER JOIN last l ON d.device_id = l.device_id
WHERE l.c IS NULL OR l.c.op = 'upsert'"""

DEVICE_HISTORY_SCD2_SQL = "WITH " + CHANGES_SQL + """,
col AS (
  SELECT device_id, changed_at AS valid_from, arg_max(ch, change_id) AS c FROM ch GROUP BY 1, 2
),
ev AS (
  SELECT device_id, TIMESTAMPTZ '2026-03-02 00:00:00+00' AS valid_from, 'upsert' AS op, 0 AS src,
         site_id, model_code, room, firmware, calibration_offset_ppm FROM devices
  UNION ALL
  SELECT device_id, valid_from, c.op, 1, c.site_id, c.model_code, c.room, c.firmware, c.calibration_offset_ppm FROM col
),
nx AS (SELECT *, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from, src) AS valid_to FROM ev),
v AS (
  SELECT *, CAST(CASE WHEN src = 0 THEN 0 ELSE row_number() OVER (PARTITION BY device_id, src ORDER BY valid_from) END AS INT) AS version
  FROM nx WHERE op = 'upsert'
)
SELECT device_id, version, valid_from, valid_to, valid_to IS NULL AS is_current,
       site_id, model_code, room, firmware, calibration_offset_ppm
FROM v WHERE valid_to IS NULL OR valid_to > valid_from"""

REGISTRY_DIFF_SQL = "WITH after AS (" + DEVICE_REGISTRY_MERGE_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT coalesce(b.device_id, a.device_id) AS device_id,
       CASE WHEN b.device_id IS NULL THEN 'added' WHEN a.device_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN b.device_id IS NULL OR a.device_id IS NULL THEN []::VARCHAR[] ELSE
         list_filter([CASE WHEN b.calibration_offset_ppm IS DISTINCT FROM a.calibration_offset_ppm THEN 'calibration_offset_ppm' END,
                      CASE WHEN b.firmware IS DISTINCT FROM a.firmware THEN 'firmware' END,
                      CASE WHEN b.model_code IS DISTINCT FROM a.model_code THEN 'model_code' END,
                      CASE WHEN b.room IS DISTINCT FROM a.room THEN 'room' END,
                      CASE WHEN b.site_id IS DISTINCT FROM a.site_id THEN 'site_id' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM devices b FULL OUTER JOIN after a ON a.device_id = b.device_id
WHERE b.device_id IS NULL OR a.device_id IS NULL
   OR b.calibration_offset_ppm IS DISTINCT FROM a.calibration_offset_ppm OR b.firmware IS DISTINCT FROM a.firmware
   OR b.model_code IS DISTINCT FROM a.model_code OR b.room IS DISTINCT FROM a.room OR b.site_id IS DISTINCT FROM a.site_id"""

CALIBRATED_READINGS_SQL = "WITH " + DISTINCT_SQL + ", " + CHANGES_SQL + """,
r AS (SELECT * FROM dist WHERE co2_ppm IS NOT NULL AND NOT isnan(co2_ppm)),
pit AS (
  SELECT r.reading_id,
         (SELECT arg_max({'reg': c.op = 'upsert', 'off': CASE WHEN c.op = 'upsert' THEN c.calibration_offset_ppm END},
                         (c.changed_at, c.change_id))
          FROM ch c WHERE c.device_id = r.device_id AND c.changed_at <= r.ts) AS st
  FROM r
),
s AS (
  SELECT r.*, CASE WHEN p.st IS NOT NULL THEN p.st.reg ELSE d.device_id IS NOT NULL END AS registered,
         CASE WHEN p.st IS NOT NULL THEN p.st.off ELSE d.calibration_offset_ppm END AS off
  FROM r JOIN pit p USING (reading_id) LEFT JOIN devices d ON d.device_id = r.device_id
)
SELECT reading_id, device_id, ts, co2_ppm, CASE WHEN registered THEN off END AS offset_ppm, registered,
       CASE WHEN registered AND off IS NOT NULL THEN co2_ppm + off ELSE co2_ppm END AS co2_calibrated
FROM s"""

_RECIPIENTS_SQL = """
subs AS (
  SELECT subscription_id, site_id, coalesce(threshold_ppm, 1000.0) AS threshold_ppm,
         lower(trim(channel)) AS channel,
         CASE WHEN lower(trim(channel)) = 'email' THEN lower(trim(contact)) ELSE trim(contact) END AS contact,
         created_at
  FROM alert_subscriptions WHERE active
)"""

SUBSCRIPTION_CLEANUP_SQL = "WITH " + _RECIPIENTS_SQL + """
SELECT site_id, threshold_ppm, channel, contact, min(subscription_id) AS subscription_id,
       min(created_at) AS created_at, count(*) AS copies
FROM subs GROUP BY 1, 2, 3, 4"""

_SUB_TREND_SQL = """
deltas AS (
  SELECT *, co2_ppm - lag(co2_ppm) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS delta FROM clean
),
trend AS (
  SELECT *, avg(co2_ppm) OVER w AS avg_window_co2_ppm, avg(delta) OVER w AS avg_slope
  FROM deltas WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)"""

SUBSCRIPTION_ALERTS_SQL = "WITH " + CLEAN_SQL + ", " + _RECIPIENTS_SQL + "," + _SUB_TREND_SQL + """,
pairs AS (SELECT s.subscription_id, s.site_id, d.device_id, s.threshold_ppm FROM subs s JOIN devices d USING (site_id))
SELECT subscription_id, site_id, device_id, threshold_ppm, ts, avg_window_co2_ppm, avg_slope FROM (
  SELECT p.*, t.ts, t.avg_window_co2_ppm, t.avg_slope,
         row_number() OVER (PARTITION BY p.subscription_id, p.device_id ORDER BY t.ts, t.reading_id) AS rk
  FROM pairs p JOIN trend t ON t.device_id = p.device_id
  WHERE t.avg_window_co2_ppm > p.threshold_ppm AND t.avg_slope > 0)
WHERE rk = 1"""

NOTIFICATION_OUTBOX_SQL = "WITH " + CLEAN_SQL + ", " + _RECIPIENTS_SQL + """,
rec AS (SELECT DISTINCT site_id, threshold_ppm, channel, contact FROM subs),
deltas AS (
  SELECT *, CAST(ts AS DATE) AS day,
         co2_ppm - lag(co2_ppm) OVER (PARTITION BY device_id, CAST(ts AS DATE) ORDER BY ts, reading_id) AS delta
  FROM clean
),
trend AS (
  SELECT *, avg(co2_ppm) OVER w AS lvl, avg(delta) OVER w AS slope
  FROM deltas WINDOW w AS (PARTITION BY device_id, day ORDER BY ts, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
),
hits AS (
  SELECT r.site_id, r.threshold_ppm, r.channel, r.contact, t.day, t.ts, t.device_id
  FROM rec r JOIN devices d ON d.site_id = r.site_id JOIN trend t ON t.device_id = d.device_id
  WHERE t.lvl > r.threshold_ppm AND t.slope > 0
)
SELECT site_id, threshold_ppm, channel, contact, day, min(ts) AS first_ts,
       arg_min(device_id, (ts, device_id)) AS device_id, count(DISTINCT device_id) AS devices
FROM hits GROUP BY 1, 2, 3, 4, 5"""
