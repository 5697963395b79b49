"""Waiting times, recovered readings, user functions, outdoor levels and pseudonyms on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airpulse.operators.udfs import series_function, value_function
from airpulse.plans import backfill, buffering, outdoor, sharing, user_columns
from airpulse.sources.tables import SCHEMAS

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def write(spark, folder, name, rows):
    """Write ``rows`` (dicts; missing columns are null) as the table ``name``."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def series(values, device=1, start=MONDAY, minutes=5, late=None, first_id=0):
    """Readings five minutes apart; ``late`` gives the delay in minutes by position."""
    for i, value in enumerate(values):
        at = start + dt.timedelta(minutes=minutes * i)
        delay = dt.timedelta(minutes=(late or {}).get(i, 0))
        yield {"reading_id": first_id + i, "device_id": device, "ts": at, "co2_ppm": value, "received_at": at + delay}


def test_alerts_after_each_waiting_time(spark, tmp_path):
    # The third value lifts the average of the second row above 1000. Without it the alert moves
    # to a later row; without the whole rise there is none. Device 3 only seems to rise, as a
    # re-send an hour later lowers its peak.
    rising = [900.0, 950.0, 1900.0, 1100.0, 1100.0, 1100.0, 1200.0]
    write(spark, tmp_path, "co2_readings", [
        *series(rising, 1, late={2: 20}), *series(rising, 2, late={i: 100 for i in range(2, 7)}, first_id=100),
        *series([800.0, 900.0, 2000.0], 3, first_id=200),
        {"reading_id": 300, "device_id": 3, "ts": MONDAY + dt.timedelta(minutes=10), "co2_ppm": 850.0,
         "received_at": MONDAY + dt.timedelta(minutes=70)}])
    found = {r["buffer_minutes"]: tuple(r)[1:] for r in buffering.alert_buffer_study(spark, str(tmp_path)).collect()}
    assert found == {5: (2, 0, 1, 1, 1), 30: (2, 1, 0, 1, 1), 60: (2, 1, 0, 1, 0),
                     180: (2, 2, 0, 0, 0), 360: (2, 2, 0, 0, 0), 1440: (2, 2, 0, 0, 0)}


def test_lost_readings_are_recovered_once(spark, tmp_path):
    def message(n, minute, value, device=1, arrived=0):
        at = MONDAY + dt.timedelta(minutes=minute)
        return {"message_id": n, "received_at": at + dt.timedelta(minutes=arrived), "gateway_id": "g", "topic": "t",
                "payload": json.dumps({"device": device, "ts": at.isoformat(), "co2_ppm": value})}
    write(spark, tmp_path, "co2_readings", [*series([500.0, None, 65535.0], 1), *series([500.0] * 288, 2, first_id=10)])
    write(spark, tmp_path, "raw_messages", [
        message(1, 2, 510), message(2, 5, 520), message(2, 5, 520), message(3, 5, 530, arrived=9),  # 3 is a re-send of 2
        message(4, 9, "540"), message(5, 12, -1), message(6, 1439, 550), message(7, 1439, 560, device=2),
        message(8, 0, 570, device=9)])
    target = f"{tmp_path}/recovered"
    assert backfill.run_gateway_backfill(spark, str(tmp_path), target) == 4
    found = spark.read.parquet(target).orderBy("message_id").collect()
    assert [(r["message_id"], r["interval"], r["co2_ppm"]) for r in found] == [(3, 2, 530.0), (4, 2, 540.0), (6, 288, 550.0), (8, 1, 570.0)]
    assert backfill.run_gateway_backfill(spark, str(tmp_path), target) == 0
    assert spark.read.parquet(target).count() == 4


def test_user_functions_never_receive_null(spark):
    def plain(value):
        return value + 1 if isinstance(value, int) else 1 / 0

    def whole(values: pd.Series, offset):
        assert len(values) and values.dtype == "int64" and values.notna().all()
        return values.where(values > 1) + offset

    df = spark.createDataFrame([(None,), (1,), (2,), (None,), (2 ** 60 + 1,)], "a long")
    found = df.select("a", value_function(plain, "long")("a").alias("b"), series_function(whole, "double", offset=0.5)("a").alias("c"))
    assert [tuple(r) for r in found.collect()][:4] == [(None, None, None), (1, 2, None), (2, 3, 2.5), (None, None, None)]
    assert found.where("a > 2").first()["b"] == 2 ** 60 + 2
    nothing = spark.createDataFrame([(None,)] * 3, "a long").select(value_function(plain, "long")("a").alias("b"))
    assert [r["b"] for r in nothing.collect()] == [None] * 3


def test_density_of_ten_intervals(spark):
    df = spark.createDataFrame([(i,) for i in [None, *range(1, 11)]], "interval int")
    columns = {"density": (user_columns.normal_density, "double")}
    found = user_columns.add_user_columns(df, "interval", {}, columns).orderBy("interval").collect()
    expected = [0.04366227396405137, 0.0675486493639003, 0.09370211835810706, 0.11654793120530371, 0.12998168086968445]
    assert found[0]["density"] is None
    assert [r["density"] for r in found[1:]] == pytest.approx(expected + expected[::-1], rel=1e-12)
    for same in ([(4,)], [(4,), (4,)], [(None,)]):  # no spread, no density
        one = user_columns.add_user_columns(spark.createDataFrame(same, "interval int"), "interval", {}, columns)
        assert {r["density"] for r in one.collect()} == {None}


@pytest.fixture(scope="module")
def rooms(spark, tmp_path_factory):
    """Three rooms above 1000 ppm; only one of their cities has outdoor measurements."""
    folder = str(tmp_path_factory.mktemp("rooms"))
    zones = {1: ("Paris", "Europe/Paris"), 2: ("Delhi", "Asia/Kolkata"), 3: ("Paris", "Mars/Base")}
    write(spark, folder, "sites", [{"site_id": s, "site_name": "x", "kind": "office", "city": c, "timezone": z}
                                   for s, (c, z) in zones.items()])
    write(spark, folder, "device_models", [{"model_code": "m", "accuracy_ppm": 50.0}])
    write(spark, folder, "devices", [
        {"device_id": 1, "site_id": 1, "model_code": "m", "calibration_offset_ppm": -90.0}, {"device_id": 2, "site_id": 2, "model_code": "m"},
        {"device_id": 3, "site_id": 3, "model_code": "?"}, {"device_id": 4}])
    noon = MONDAY + dt.timedelta(hours=12)
    write(spark, folder, "co2_readings", [row for d in (1, 2, 3, 4) for row in series([1200.0] * 12, d, noon, first_id=100 * d)]
          + [row for d in (1, 9) for h in range(24) for row in
             series([500.0 + h] * 6, d, MONDAY + dt.timedelta(days=8, hours=h), first_id=1000 * d + 10 * h)])
    outside = [(noon, "Paris", 400.0), (noon, "Rome", 500.0), (noon, "Rome", 600.0), (noon, "Rome", -1.0)]
    outside += [(MONDAY + dt.timedelta(days=8, hours=h), "Paris", 400.0) for h in range(24)]
    write(spark, folder, "outdoor_air", [{"observation_id": i, "station_id": 1, "city": c, "observed_at": t, "co2_ppm": v}
                                         for i, (t, c, v) in enumerate(outside)])
    return folder


def test_advice_uses_local_time_and_falls_back_to_all_cities(spark, rooms):
    found = {(r["device_id"], r["weekday"], r["hour"]): (r["mean_outdoor_ppm"], r["fresh_air_factor"])
             for r in outdoor.ventilation_advice(spark, rooms).collect()}
    paris, delhi = (400.0, 800 / 600), (500.0, 700 / 500)  # 500 is the mean of all three measurements
    assert found == {(1, 1, 13): paris, (2, 1, 17): delhi, (2, 1, 18): delhi, (3, 1, 12): paris}


def test_cleanest_hour_gives_the_offset(spark, rooms):
    found = {r["device_id"]: tuple(r)[1:] for r in outdoor.baseline_recalibration(spark, rooms).collect()}
    second = (MONDAY + dt.timedelta(days=7)).date()
    assert found == {1: (second, 24, -100.0, -90.0, False), 9: (second, 24, -100.0, None, None)}


def test_pseudonyms_depend_on_device_and_secret_only(spark, tmp_path):
    write(spark, tmp_path, "co2_readings", [*series([500.0, None, math.nan, 510.0], 1), *series([500.0, 600.0], 2, first_id=50)])
    exports = {}
    # Made-up secrets.
    for name, secret in {"a": b"one", "b": b"one", "c": b"two"}.items():
        sharing.run_pseudonymised_export(spark, str(tmp_path), f"{tmp_path}/{name}", f"{tmp_path}/{name}-links", secret)
        exports[name] = dict(map(tuple, spark.read.parquet(f"{tmp_path}/{name}-links").collect()))
    assert exports["a"] == exports["b"] and len(set(exports["a"].values()) | set(exports["c"].values())) == 4
    shared = spark.read.parquet(f"{tmp_path}/a")
    assert shared.columns == ["device", "day", "interval", "co2_ppm"]
    assert [(r["interval"], r["co2_ppm"]) for r in shared.where(F.col("device") == exports["a"][2]).orderBy("interval").collect()] == [(1, 500.0), (2, 600.0)]
    assert shared.where(F.col("device") == exports["a"][1]).count() == 4
