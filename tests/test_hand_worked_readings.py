"""Jobs checked against results worked out by hand on a few invented readings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from airpulse.operators.cleaning import distinct_readings
from airpulse.plans import ingest, jobs, quality, summaries, ventilation
from airpulse.sources.tables import CO2_READINGS
from airpulse.streaming import stateful

START = dt.datetime(2026, 3, 3, 10, tzinfo=dt.timezone.utc)


def reading(i, device, minute, co2, arrives=None):
    ts = START + dt.timedelta(minutes=minute)
    values = {"reading_id": i, "device_id": device, "ts": ts, "co2_ppm": float(co2), "status": "ok",
              "received_at": START + dt.timedelta(minutes=minute if arrives is None else arrives)}
    return tuple(values.get(f.name) for f in CO2_READINGS.fields)


def land(spark, folder, rows):
    spark.createDataFrame(rows, CO2_READINGS).write.mode("append").parquet(f"{folder}/co2_readings.parquet")
    return str(folder)


def test_last_reading_weighs_five_minutes(spark, tmp_path):
    # 10:00 holds 5 minutes, 10:05 holds 15 (capped), 11:00 is the last: 300, 900 and 300 s.
    tables = land(spark, tmp_path, [reading(1, 7, 0, 400), reading(2, 7, 5, 600), reading(3, 7, 60, 1000)])
    (row,) = summaries.time_weighted_daily_mean(spark, tables).collect()
    assert row["covered_s"] == 1500
    assert row["twa_co2_ppm"] == (300 * 400 + 900 * 600 + 300 * 1000) / 1500


def test_upsert_merges_rows_that_land_after_their_day_was_merged(spark, tmp_path):
    tables, target = tmp_path / "tables", str(tmp_path / "target")
    land(spark, tables, [reading(1, 7, 0, 400)])
    assert len(jobs.run_readings_upsert(spark, str(tables), target)) == 1
    land(spark, tables, [reading(2, 7, 120, 500), reading(3, 7, 0, 450, arrives=130)])
    assert len(jobs.run_readings_upsert(spark, str(tables), target)) == 1
    assert jobs.run_readings_upsert(spark, str(tables), target) == []
    held = spark.read.parquet(f"{target}/data").select("reading_id").collect()
    assert sorted(r[0] for r in held) == [2, 3]


def test_upsert_catches_up_on_several_days_in_one_merge(spark, tmp_path):
    tables, target, day = tmp_path / "tables", str(tmp_path / "target"), 24 * 60
    land(spark, tables, [reading(1, 7, 0, 400), reading(2, 7, day, 500), reading(3, 7, 0, 450, arrives=2 * day)])
    assert len(jobs.run_readings_upsert(spark, str(tables), target)) == 3
    log = spark.read.parquet(f"{target}/_merged_days")
    assert log.count() == 3 and len(log.inputFiles()) == 1
    held = spark.read.parquet(f"{target}/data").select("reading_id").collect()
    assert sorted(r[0] for r in held) == [2, 3]


def test_clean_readings_are_shuffled_once_and_end_up_by_day(spark, tmp_path):
    land(spark, tmp_path, [reading(i, 7, 700 * i, 400) for i in range(9)] + [reading(9, 7, 0, 450, arrives=5)])
    by_day = jobs.latest_by_day(spark.read.parquet(f"{tmp_path}/co2_readings.parquet"))
    plan = by_day._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(day") == plan.count("Exchange") == 1
    assert sorted(r["reading_id"] for r in by_day.collect()) == list(range(1, 10))


def test_copies_are_looked_for_only_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "reading_id long, status string")
    distinct = distinct_readings(rows)
    below_shuffle = distinct._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert "Aggregate" not in below_shuffle and "Sort" not in below_shuffle
    assert sorted(r["status"] for r in distinct.collect()) == ["a", "b", "c"]


def test_rolling_maximum_has_no_frame_that_looks_ahead(spark, tmp_path):
    tables = land(spark, tmp_path, [reading(i, 7, 50 * i, 400 + i % 9) for i in range(60)])
    result = summaries.rolling_24h_max(spark, tables)
    assert "unboundedfollowing" not in result._jdf.queryExecution().toString().lower()
    assert result.count() == 60


def test_superseded_readings_are_listed_once(spark, tmp_path):
    # Reading 1 is delivered twice and then re-sent as 2; reading 3 stands.
    first = reading(1, 7, 0, 400)
    tables = land(spark, tmp_path, [first, first, reading(2, 7, 0, 410, arrives=9), reading(3, 7, 5, 420)])
    assert [r["reading_id"] for r in quality.superseded_readings(spark, tables).collect()] == [1]


def test_comfort_model_can_be_replaced(spark, tmp_path):
    tables = land(spark, tmp_path, [reading(1, 7, 0, 1080), reading(2, 7, 5, 420)])
    (row,) = ventilation.occupant_dissatisfaction(spark, tables).collect()
    # 660 ppm above outdoors leaves about a fifth of people dissatisfied, outdoor air nobody.
    assert 19.5 < row["max_dissatisfied_pct"] < 20.5
    assert abs(row["mean_dissatisfied_pct"] - row["max_dissatisfied_pct"] / 2) < 1e-9
    (row,) = ventilation.occupant_dissatisfaction(spark, tables, lambda ppm, slope: ppm * slope, slope=0.5).collect()
    assert (row["mean_dissatisfied_pct"], row["max_dissatisfied_pct"]) == (375.0, 540.0)


def test_payloads_are_parsed_once(spark, sf0001):
    for job in (ingest.reading_ingest, ingest.combined_readings, ingest.gateway_health):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1


def test_decay_stretches_do_not_depend_on_segments(spark, odd):
    from airpulse.operators.series import SEGMENT_ROWS_CONF
    whole = {tuple(r) for r in ventilation.ventilation_decay(spark, odd, min_readings=2).collect()}
    spark.conf.set(SEGMENT_ROWS_CONF, "3")
    try:
        split = ventilation.ventilation_decay(spark, odd, min_readings=2).collect()
    finally:
        spark.conf.unset(SEGMENT_ROWS_CONF)
    assert {(r["device_id"], r["start_ts"], r["readings"]) for r in split} == {(r[0], r[1], r[3]) for r in whole}


class HeldState:
    """Stands in for the state that a stream keeps per device."""

    exists, watermark_ms = False, 0

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms


def test_silences_with_readings_out_of_order():
    minute = lambda m: pd.Timestamp("2026-03-03 10:00") + pd.Timedelta(minutes=m)
    state, find = HeldState(), stateful.silence_state_fn(30 * 60 * 1_000_000)

    def batch(watermark, *minutes):
        state.watermark_ms = minute(watermark).value // 1_000_000
        rows = pd.DataFrame({"ts": pd.Series([minute(m) for m in minutes], dtype="datetime64[us]")})
        return [(r.silent_since, r.resumed_at) for part in find((7,), iter([rows]), state) for r in part.itertuples()]

    assert batch(-60, 0, 20, 0) == []
    # The reading of minute 45 comes after that of minute 100 and counts: no silence after minute 20.
    assert batch(-40, 100) == [] and batch(40, 45, 45) == []
    # The next reading after minute 45 is known; after minute 100 none came in time.
    assert batch(80) == [(minute(45), minute(100))]
    ((since, resumed),) = batch(131)
    assert since == minute(100) and pd.isna(resumed)
    # A reading behind the watermark is ignored.
    assert batch(140, 110) == [] and state.get == ([],)


def test_busy_device_keeps_few_times_to_find_its_silences():
    second = lambda s: pd.Timestamp("2026-03-03 10:00") + pd.Timedelta(seconds=s)
    state, find = HeldState(), stateful.silence_state_fn(30 * 60 * 1_000_000)
    times = [second(s) for s in [*range(7_000), *range(9_000, 12_000)]]
    rows = pd.DataFrame({"ts": pd.Series(times[::-1], dtype="datetime64[us]")})
    assert list(find((7,), iter([rows]), state)) == []
    assert len(state.get[0]) < 20
    state.watermark_ms = second(11_000).value // 1_000_000
    (found,) = find((7,), iter([]), state)
    assert [(r.silent_since, r.resumed_at) for r in found.itertuples()] == [(second(6_999), second(9_000))]


@pytest.mark.parametrize("before,after", [(2, 2), (4, 0)])
def test_streamed_alerts_equal_those_of_the_whole_series(before, after):
    rng = np.random.default_rng(before)
    alerts = 0
    for _ in range(60):
        n = int(rng.integers(3, 60))
        levels = np.where(rng.random(n) < 0.1, np.nan, rng.uniform(600, 1_250, n).round())
        rows = pd.DataFrame({"ts": (pd.Timestamp("2026-03-03") + pd.to_timedelta(np.arange(n), "min")).astype("datetime64[us]"),
                             "reading_id": np.arange(n), "co2_ppm": levels})
        means = lambda x: [x.iloc[max(0, i - before):i + after + 1].mean() for i in range(n)]
        level, slope = np.array(means(rows["co2_ppm"])), np.array(means(rows["co2_ppm"].diff()))
        first = np.flatnonzero((level > 1_000) & (slope > 0))[:1]
        # Readings arrive up to ten places late, some twice; the watermark stays behind them.
        rows["received_at"] = rows["ts"] + pd.to_timedelta(rng.integers(0, 10, n), "min")
        rows = pd.concat([rows, rows.sample(frac=0.2, random_state=1)]).sort_values("received_at")
        state, find, found = HeldState(), stateful.alert_state_fn(1_000.0, before, after), []
        for part in np.array_split(np.arange(len(rows)), 6):
            batch = rows.iloc[part]
            found += [r for out in find((7,), iter([batch]), state) for r in out.itertuples()]
            if len(batch):
                state.watermark_ms = (batch["received_at"].max() - pd.Timedelta("10min")).value // 1_000_000
        state.watermark_ms += 86_400_000
        found += [r for out in find((7,), iter([]), state) for r in out.itertuples()]
        expected = [i for i in first if i < n - after]  # the last rows never get all their successors
        assert [r.reading_id for r in found] == expected
        assert [r.avg_window_co2_ppm for r in found] == pytest.approx(level[expected])
        alerts += len(found)
    assert alerts > 10


@pytest.mark.parametrize("before,after", [(2, 2), (4, 0)])
def test_devices_share_a_group_that_holds_only_the_last_hour(before, after):
    rng = np.random.default_rng(5)
    n, devices = 2_000, np.arange(1, 9)
    rows = pd.concat([pd.DataFrame({
        "device_id": d, "ts": (pd.Timestamp("2026-03-03") + pd.to_timedelta(np.arange(n), "min")).astype("datetime64[us]"),
        "reading_id": d * n + np.arange(n), "co2_ppm": rng.uniform(600, 1_000 + 40 * d, n).round()}) for d in devices])
    rows["received_at"] = rows["ts"]
    parts = [rows[rows["ts"] < "2026-03-03 20:00"], rows[rows["ts"] >= "2026-03-03 20:00"]]

    def alerts(lateness_us, parts):
        state, find, found = HeldState(), stateful.alert_state_fn(1_000.0, before, after, lateness_us), []
        for part in parts:
            found += find((0,), iter([part.iloc[1::2], part.iloc[::2]]), state)
            held = np.frombuffer(state.get[0], stateful.HELD)
            state.watermark_ms = (part["ts"].max() - pd.Timedelta("1h")).value // 1_000_000
            if lateness_us:
                assert len(held) <= len(devices) * (61 + before + after + 1)
        found += find((0,), iter([]), state)
        return sorted(r for out in found for r in out.itertuples(index=False, name=None))

    together = alerts(3_600_000_000, parts)
    alone = [r for d in devices for r in alerts(None, [part[part["device_id"] == d] for part in parts])]
    assert together == alone and 0 < len(alone) < len(devices)


@pytest.mark.parametrize("before,after", [(2, 2), (4, 0)])
def test_packed_readings_give_the_same_alerts_in_far_fewer_rows(before, after):
    rng = np.random.default_rng(3)
    n = 9_000  # most of them from device 1
    rows = pd.DataFrame({
        "device_id": np.where(rng.random(n) < 0.7, 1, rng.integers(2, 9, n)),
        "ts": (pd.Timestamp("2026-03-03", tz="UTC") + pd.to_timedelta(np.arange(n) // 2 * 20, "s")).astype("datetime64[us, UTC]"),
        "reading_id": np.arange(n), "co2_ppm": np.where(rng.random(n) < 0.1, np.nan, rng.uniform(600, 1_190, n).round())})
    rows["received_at"] = rows["ts"] + pd.to_timedelta(rng.integers(0, 3, n), "s")
    rows["device_group"] = (rows["device_id"] % 2).astype("int32")
    plain = pa.RecordBatch.from_pandas(rows, preserve_index=False)  # NaN becomes null
    (packed,) = stateful.pack_readings(iter([plain.slice(0, 4_000), plain.slice(4_000, 0), plain.slice(4_000)]))
    packed = packed.to_pandas()
    assert len(packed) <= n / stateful.READINGS_PER_ROW + 2
    assert packed["ts"].max() == rows["ts"].max()

    def alerts(frame, group):
        state, find = HeldState(), stateful.alert_state_fn(1_000.0, before, after, 3_600_000_000)
        mine = frame[frame["device_group"] == group]
        times = mine.select_dtypes("datetimetz").apply(lambda x: x.dt.tz_localize(None))  # as Spark hands them over
        (found,) = find((group,), iter([mine.assign(**times)]), state)
        return found

    for group in (0, 1):
        pd.testing.assert_frame_equal(alerts(packed, group), alerts(rows, group))
