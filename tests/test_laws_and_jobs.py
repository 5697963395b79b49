"""Laws of the jobs without one exact answer, idempotency of the writing jobs, and the
skew-safe window operators against plain per-series windows."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from airpulse.operators.series import range_windows, series_position, series_windows
from airpulse.operators.tables import literal_table
from airpulse.operators.trend import trend_stages
from airpulse.plans import alerts, jobs, quality, registry
from airpulse.sources.messages import parse_payload


def scratch() -> str:
    return tempfile.mkdtemp(prefix="airpulse-job-")


# ---------------------------------------------------------------- segmented windows

series_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 60),
              st.one_of(st.none(), st.floats(0, 3000, allow_nan=False))),
    min_size=0, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series_strategy, seg_len=st.integers(1, 7))
def test_segmented_trend_equals_plain_windows(spark, rows, seg_len):
    """Any segment length gives exactly the per-series window values, for any series."""
    data = [(d, t, i, v) for i, (d, t, v) in enumerate(rows)]
    df = literal_table(spark, data, "device int, t int, rid int, v double")
    order = [F.col("t"), F.col("rid")]
    stages = trend_stages("v")
    plain = series_windows(df, ["device"], order, stages, 3, 2).toPandas()
    seg = series_windows(df, ["device"], order, stages, 3, 2,
                         segment=F.floor(F.col("t") / seg_len).cast("int")).toPandas()
    key = ["device", "t", "rid"]
    a = plain.sort_values(key).reset_index(drop=True)
    b = seg.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    pd.testing.assert_frame_equal(a[b.columns], b, check_exact=False, rtol=1e-12)
    pos = series_position(df, ["device"], order, segment=F.floor(F.col("t") / seg_len).cast("int"))
    w = Window.partitionBy("device").orderBy(*order)
    expect = df.withColumn("p", F.row_number().over(w)).select("rid", "p").toPandas()
    got = pos.select("rid", "position").toPandas().merge(expect, on="rid")
    assert (got["position"] == got["p"]).all()


def test_range_windows_equal_plain_range_frame(spark):
    rng = np.random.default_rng(3)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(int(d), t0 + dt.timedelta(minutes=int(m)), float(v))
            for d, m, v in zip(rng.integers(0, 3, 400), rng.integers(0, 60 * 24 * 4, 400),
                               rng.uniform(300, 3000, 400))]
    df = literal_table(spark, rows, "device int, ts timestamp, v double").dropDuplicates(["device", "ts"])
    day = 86_400_000_000

    def stage(w):
        return {"mx": F.max("v").over(w), "n": F.count(F.lit(1)).over(w)}

    got = range_windows(df, ["device"], "ts", stage, day, day).toPandas()
    w = Window.partitionBy("device").orderBy(F.unix_micros("ts")).rangeBetween(-(day - 1), 0)
    exp = df.withColumns(stage(w)).toPandas()
    m = got.merge(exp, on=["device", "ts"], suffixes=("_g", "_e"))
    assert len(m) == len(exp) == len(got)
    assert (m["mx_g"] == m["mx_e"]).all() and (m["n_g"] == m["n_e"]).all()


# ---------------------------------------------------------------- laws


# ---------------------------------------------------------------- made-up inputs


def test_payload_parsing_rules(spark):
    # Made-up gateway payloads, each breaking one rule.
    payloads = [
        ('{"device":5,"ts":"2026-03-02T10:00:00Z","co2_ppm":500,"temp_c":20.5,"rh":40}', None),
        ('{"ts":"2026-03-02T10:00:00+01:00","co2_ppm":"512.5","device":6,"fw":"x","note":"ü"}', None),
        ('{"device":7,"ts":"2026-03-02T10:00:00","co2_ppm":500}', "bad_ts"),
        ('{"device":8,"ts":"2026-03-02T10:00:00Z","co2_ppm":null}', "missing_co2"),
        ('{"device":9,"ts":"2026-03-02T10:00:00Z","co2_ppm":"high"}', "bad_co2"),
        ('{"ts":"2026-03-02T10:00:00Z","co2_ppm":500}', "missing_device"),
        ('{"device":10,"ts":"2026-03-02T10:0', "malformed_json"),
        ("", "empty_payload"),
        (None, "null_payload"),
        ("[1, 2]", "malformed_json"),
    ]
    df = literal_table(spark, [(i, p) for i, (p, _) in enumerate(payloads)], "message_id long, payload string")
    got = {r.message_id: r for r in parse_payload(df).collect()}
    for i, (_, reason) in enumerate(payloads):
        assert got[i].reason == reason, (i, got[i].reason)
    assert got[1].ts == dt.datetime(2026, 3, 2, 9, 0) and got[1].co2_ppm == 512.5
    assert got[0].temperature_c == 20.5 and got[0].humidity_pct == 40.0


def test_never_reporting_and_orphans_on_made_up_rows(spark):
    base = scratch()
    t = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
    devices = pd.DataFrame({"device_id": [1, 2], "serial": ["AQ-1", "AQ-2"], "site_id": [10, None],
                            "model_code": ["M", None], "room": [None, "x"], "firmware": ["1", "2"],
                            "installed_at": [pd.NaT, pd.NaT], "calibration_offset_ppm": [1.0, None]})
    readings = pd.DataFrame({"reading_id": [1, 1, 2], "device_id": [1, 1, 3], "ts": [t, t, t],
                             "interval": [97, 97, 97], "co2_ppm": [500.0, 500.0, 600.0],
                             "temperature_c": [None] * 3, "humidity_pct": [None] * 3,
                             "status": ["ok"] * 3, "received_at": [t, t, t]})
    from airpulse.sources.tables import CO2_READINGS, DEVICES
    spark.createDataFrame(devices, DEVICES).write.parquet(os.path.join(base, "devices.parquet"))
    spark.createDataFrame(readings, CO2_READINGS).write.parquet(os.path.join(base, "co2_readings.parquet"))
    assert [r.device_id for r in quality.devices_never_reporting(spark, base).collect()] == [2]
    orphans = quality.orphan_readings(spark, base).collect()
    assert [(r.device_id, r.readings) for r in orphans] == [(3, 1)]


# ---------------------------------------------------------------- writing jobs


def test_fleet_alerts_rerun_is_identical(spark, sf0001):
    out1, out2 = scratch(), scratch()
    jobs.run_fleet_alerts(spark, sf0001, out1)
    jobs.run_fleet_alerts(spark, sf0001, out1)
    jobs.run_fleet_alerts(spark, sf0001, out2)
    from airpulse.sources.store import read_latest
    a = read_latest(spark, f"{out1}/alerts")
    b = read_latest(spark, f"{out2}/alerts")
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    q = read_latest(spark, f"{out1}/quarantine")
    assert q.where("reason IS NULL").count() == 0 and q.count() > 0


def test_partition_export_replaces_only_days_in_run(spark, sf0001):
    target = os.path.join(scratch(), "by_day")
    clean = jobs.dedup_readings(spark.read.parquet(f"{sf0001}/co2_readings.parquet"))
    jobs.export_by_day(clean, target)
    full = spark.read.parquet(target).count()
    one_day = clean.where(F.to_date("ts") == F.lit(dt.date(2026, 3, 3)))
    jobs.export_by_day(one_day, target)
    assert spark.read.parquet(target).count() == full
    jobs.export_by_day(clean, target)
    assert spark.read.parquet(target).count() == full == clean.count()


def test_readings_upsert_resume_and_reapply(spark, odd):
    target = scratch()
    jobs.run_readings_upsert(spark, odd, target)
    again = jobs.run_readings_upsert(spark, odd, target)
    assert again == []  # every arrival day is already merged: resuming does nothing
    data = spark.read.parquet(f"{target}/data")
    expected = jobs.dedup_readings(spark.read.parquet(f"{odd}/co2_readings.parquet"))
    cols = expected.columns
    assert data.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(data.select(*cols)).count() == 0
    # Re-applying one arrival day through the merge leaves the target unchanged.
    one = (spark.read.parquet(f"{odd}/co2_readings.parquet")
           .where(F.to_date("received_at") == F.lit(dt.date(2026, 3, 10))))
    merged = jobs.merge_batch(data.select(*cols), one.select(*cols))
    assert merged.exceptAll(data.select(*cols)).count() == 0


def test_outbox_rerun_adds_nothing(spark, sf0001):
    out = os.path.join(scratch(), "outbox")
    first = jobs.run_notification_outbox(spark, sf0001, out)
    second = jobs.run_notification_outbox(spark, sf0001, out)
    assert first > 0 and second == 0
    assert spark.read.parquet(out).count() == first


def test_registry_merge_is_idempotent(spark, odd):
    from airpulse.operators.registry import current_devices, initial_state, merge_changes, normalise_changes
    from airpulse.sources.tables import device_changes, devices
    changes = normalise_changes(device_changes(spark, odd))
    once = merge_changes(initial_state(devices(spark, odd)), changes)
    twice = merge_changes(once, changes)
    assert current_devices(once).exceptAll(current_devices(twice)).count() == 0
    assert current_devices(twice).exceptAll(current_devices(once)).count() == 0
    assert current_devices(once).count() == registry.device_registry_merge(spark, odd).count()


def test_flagship_plan_stays_in_the_jvm(spark, sf0001):
    plan = alerts.first_rising_alert(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = alerts.first_rising_alert(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "temperature_c" not in scan and "status" not in scan  # only needed columns are read


# ---------------------------------------------------------------- ventilation


def test_decay_fit_recovers_a_known_air_change_rate(spark):
    from airpulse.plans.ventilation import decay_stretches
    # Made-up decay: 420 ppm outdoors plus 1000 ppm excess decaying at 2 air changes per
    # hour, sampled every five minutes, after a flat occupied hour.
    t0 = dt.datetime(2026, 3, 2, 22, 0, tzinfo=dt.timezone.utc)
    rows = [(1, t0 + dt.timedelta(minutes=5 * i), i, 1420.0) for i in range(12)]
    rows += [(1, t0 + dt.timedelta(minutes=60 + 5 * i), 12 + i, 420 + 1000 * math.exp(-2 * (5 * i) / 60))
             for i in range(1, 13)]
    df = literal_table(spark, rows, "device_id long, ts timestamp, reading_id long, co2_ppm double")
    runs = decay_stretches(df).toPandas()
    assert len(runs) == 12 and runs["run_start"].nunique() == 1
    h = np.array([(t - runs["ts"].min()).total_seconds() / 3600 for t in runs["ts"]])
    slope = np.polyfit(h, np.log(runs["co2_ppm"] - 420), 1)[0]
    assert abs(-slope - 2.0) < 1e-9


def test_ventilation_and_baseline_run_on_tables(spark, sf0001):
    from airpulse.plans.ventilation import outdoor_baseline, ventilation_decay
    v = ventilation_decay(spark, sf0001).toPandas()
    assert len(v) > 0 and (v["readings"] >= 6).all() and (v["start_co2_ppm"] >= 800).all()
    b = outdoor_baseline(spark, sf0001).toPandas()
    assert len(b) > 0 and (b["outdoor_ppm"] > 0).all()


def test_registry_merge_in_any_arrival_order_equals_time_order(spark):
    from airpulse.operators.registry import current_devices, initial_state, merge_changes, normalise_changes
    # Made-up registry: device 1 is deleted and recreated; device 2 only changes site;
    # device 3 is created by the feed.
    t = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    devices = literal_table(spark, [(1, "AQ-1", 10, "M", None, "1.0", t, 1.0), (2, "AQ-2", 10, "M", None, "1.0", t, None)],
                            "device_id long, serial string, site_id long, model_code string, room string, "
                            "firmware string, installed_at timestamp, calibration_offset_ppm double")
    schema = ("change_id long, device_id long, changed_at timestamp, op string, site_id long, "
              "model_code string, room string, firmware string, calibration_offset_ppm double")
    rows = [(1, 1, t + dt.timedelta(hours=2), "UPSERT", 11, "M", "r", "2.0", 2.0),
            (2, 1, t + dt.timedelta(hours=1), " delete", None, None, None, None, None),
            (3, 2, t + dt.timedelta(hours=1), "update", 12, "M", None, "1.0", None),
            (4, 3, t + dt.timedelta(hours=3), "upsert", 13, None, None, "3.0", None)]
    snapshot = initial_state(devices)
    batch = current_devices(merge_changes(snapshot, normalise_changes(literal_table(spark, rows, schema))))
    state = snapshot
    for row in rows:  # one change per micro-batch, in arrival (change_id) order
        state = merge_changes(state, normalise_changes(literal_table(spark, [row], schema)))
    streamed = current_devices(state)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0
    got = {r.device_id: r for r in batch.collect()}
    assert got[1].serial == "AQ-1" and got[1].site_id == 11 and got[2].serial == "AQ-2" and got[3].serial is None


def test_registry_merge_repeated_on_its_table_changes_nothing(spark, sf0001):
    from airpulse.sources.store import latest_run
    table = os.path.join(scratch(), "registry")
    assert jobs.run_registry_merge(spark, sf0001, table)
    before = latest_run(spark, table)
    assert not jobs.run_registry_merge(spark, sf0001, table) and latest_run(spark, table) == before


def test_late_resend_goes_to_the_late_table(spark):
    from airpulse.streaming.micro_batch import DedupWriter
    base, t = scratch(), dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
    write = DedupWriter(f"{base}/out", f"{base}/late", f"{base}/commits")
    hours = lambda *rows: literal_table(spark, [(i, 1, t + dt.timedelta(hours=h), v, t + dt.timedelta(hours=a)) for i, h, v, a in rows],
                                        "reading_id long, device_id long, ts timestamp, co2_ppm double, received_at timestamp")
    write(hours((1, 0, 500.0, 0), (2, 3, 510.0, 3), (2, 3, 510.0, 3), (3, 3, 511.0, 3)), 0)
    write(hours((4, 0, 501.0, 4), (2, 3, 510.0, 4), (5, 3, 512.0, 4), (6, 4, 520.0, 4)), 1)
    write(hours((4, 0, 501.0, 4)), 1)  # a batch that was written before is skipped
    ids = lambda name: sorted(r["reading_id"] for r in spark.read.parquet(f"{base}/{name}").collect())
    assert ids("out") == [1, 2, 6] and ids("late") == [4]


def test_each_batch_logs_its_largest_time(spark):
    from airpulse.streaming.micro_batch import DedupWriter
    base, t = scratch(), dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
    write = DedupWriter(f"{base}/out", f"{base}/late", f"{base}/commits")
    batches = [[], [(1, None)], [(2, 5), (3, 4), (3, 4), (4, None)], [(5, 1)], []]  # nothing, no time, repeats, only late, nothing
    for i, rows in enumerate(batches):
        write(spark.createDataFrame([(k, 1, None if h is None else t + dt.timedelta(hours=h), 500.0, t) for k, h in rows],
                                    "reading_id long, device_id long, ts timestamp, co2_ppm double, received_at timestamp"), i)
    logged = spark.read.parquet(f"{base}/commits").select("batch_id", ((F.unix_seconds("max_ts") - int(t.timestamp())) / 3600).alias("h"))
    assert {r["batch_id"]: r["h"] for r in logged.collect()} == {0: None, 1: None, 2: 5, 3: 1, 4: None}
    ids = lambda name: sorted(r["reading_id"] for r in spark.read.parquet(f"{base}/{name}").collect())
    assert ids("out") == [1, 2, 3, 4] and ids("late") == [5]


@pytest.mark.parametrize("target_rows", [None, 4, 1])  # blocks of an hour, a quarter and a sixteenth of it
def test_rolling_max_count_equals_sliding_range_frame(spark, target_rows):
    from airpulse.operators.series import rolling_max_count
    rng = np.random.default_rng(11)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(int(d), t0 + dt.timedelta(seconds=int(s)), float(v))
            for d, s, v in zip(rng.integers(0, 3, 600), rng.integers(0, 3 * 86400, 600),
                               rng.uniform(300, 3000, 600))]
    df = literal_table(spark, rows, "device int, ts timestamp, v double").dropDuplicates(["device", "ts"])
    day, hour = 86_400_000_000, 3_600_000_000
    got = rolling_max_count(df, ["device"], "ts", "v", day, hour, max_name="mx", count_name="n",
                            target_rows=target_rows).toPandas()
    w = Window.partitionBy("device").orderBy(F.unix_micros("ts")).rangeBetween(-(day - 1), 0)
    exp = df.withColumns({"mx": F.max("v").over(w), "n": F.count(F.lit(1)).over(w)}).toPandas()
    m = got.merge(exp, on=["device", "ts"], suffixes=("_g", "_e"))
    assert len(m) == len(exp) == len(got)
    assert (m["mx_g"] == m["mx_e"]).all() and (m["n_g"] == m["n_e"]).all()


def test_outdoor_baseline_against_local_time_brute_force(spark, sf0001):
    from airpulse.plans.common import valid_clean_rows
    from airpulse.plans.ventilation import outdoor_baseline
    got = outdoor_baseline(spark, sf0001).toPandas()
    rows = (valid_clean_rows(spark, sf0001).select("device_id", F.unix_micros("ts").alias("us"), "co2_ppm")
            .join(spark.read.parquet(f"{sf0001}/devices.parquet").select("device_id", "site_id"), "device_id")
            .join(spark.read.parquet(f"{sf0001}/sites.parquet").select("site_id", "timezone"), "site_id")
            .toPandas())
    local = [pd.Timestamp(u, unit="us", tz="UTC").tz_convert(z) for u, z in zip(rows["us"], rows["timezone"])]
    rows["hour"] = [t.hour for t in local]
    rows["night"] = [t.date() for t in local]
    night = rows[(rows["hour"] >= 1) & (rows["hour"] < 5)]
    exact = night.groupby(["site_id", "night"])["co2_ppm"].apply(lambda v: sorted(v)).reset_index()
    m = got.merge(exact, on=["site_id", "night"])
    assert len(m) == len(got) == len(exact) > 0
    for r in m.itertuples():
        v, n = r.co2_ppm, len(r.co2_ppm)
        assert r.readings == n
        lo, hi = v[max(0, math.floor(0.04 * n) - 1)], v[min(n - 1, math.ceil(0.06 * n))]
        assert lo <= r.outdoor_ppm <= hi


def test_ventilation_decay_against_brute_force(spark, sf0001):
    from airpulse.plans.common import valid_clean_rows
    from airpulse.plans.ventilation import ventilation_decay
    got = ventilation_decay(spark, sf0001).toPandas()
    rows = (valid_clean_rows(spark, sf0001).select("device_id", F.unix_micros("ts").alias("us"),
                                                  "reading_id", "co2_ppm").toPandas())
    expected = []
    for dev, g in rows.sort_values(["device_id", "us", "reading_id"]).groupby("device_id"):
        us, v = g["us"].to_numpy(), g["co2_ppm"].to_numpy()
        member = np.zeros(len(g), dtype=bool)
        member[1:] = (v[1:] < v[:-1]) & ((us[1:] - us[:-1]) <= 15 * 60_000_000) & (v[1:] - 420 > 50)
        i = 0
        while i < len(g):
            if not member[i]:
                i += 1
                continue
            j = i
            while j + 1 < len(g) and member[j + 1]:
                j += 1
            h, y = us[i:j + 1] / 3.6e9, np.log(v[i:j + 1] - 420)
            if j - i + 1 >= 6 and v[i:j + 1].max() >= 800 and h.var() > 0:
                slope = ((h - h.mean()) * (y - y.mean())).mean() / h.var()
                expected.append((dev, us[i], j - i + 1, -slope))
            i = j + 1
    assert len(got) == len(expected) > 0
    got_us = got.assign(us=got["start_ts"].astype("datetime64[us]").astype("int64"))
    m = got_us.merge(pd.DataFrame(expected, columns=["device_id", "us", "n", "ach"]), on=["device_id", "us"])
    assert len(m) == len(expected)
    assert (m["readings"] == m["n"]).all()
    assert np.allclose(m["air_changes_per_hour"], m["ach"], rtol=1e-9, atol=1e-9)
