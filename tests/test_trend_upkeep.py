"""A trend table kept up day by day equals one built anew, whatever arrives late."""

from __future__ import annotations

import datetime as dt
import random

from airpulse.plans import alerts, trend_upkeep
from airpulse.plans.common import with_day
from airpulse.sources.tables import CO2_READINGS
from compare import assert_frames_match, duck


START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def late_and_repeated_readings():
    """Made-up readings that arrive on four days."""
    rnd, start, rows = random.Random(9), START, []
    for i in range(500):
        # Device 2 sends a few readings a day, so a change reaches over several days.
        device = rnd.choice([1, 1, 1, 1, 1, 2, 3])
        at = start + dt.timedelta(minutes=5 * rnd.randint(0, 700 if device == 1 else 40) * (1 if device == 1 else 20))
        arrived = min(at + dt.timedelta(hours=rnd.choice([0, 0, 0, 1, 30, 50])), start + dt.timedelta(days=3, hours=20))
        value = rnd.choice([None, float("nan")] + [float(rnd.randint(400, 1500)) for _ in range(12)])
        rows.append((i, device, at, None, value, None, None, None, max(at, arrived)))
    return rows


def steady_readings():
    """Made-up readings every five minutes of three days, of which few arrive late, again or once more with a new value."""
    rnd, rows = random.Random(4), []
    for i in range(3 * 288):
        at = START + dt.timedelta(minutes=5 * i)
        late = at + dt.timedelta(hours=rnd.choice([20, 30, 50]))
        row = (i, 1, at, None, float(rnd.randint(400, 1500)), None, None, None, late if rnd.random() < 0.03 else at)
        rows.append(row)
        if rnd.random() < 0.03:
            rows.append(rnd.choice([row, (10_000 + i, 1, at, None, 999.0, None, None, None, late)]))
    return rows


def test_late_arrivals_correct_a_steady_series(spark, tmp_path):
    tables, table = str(tmp_path / "tables"), str(tmp_path / "trend")
    spark.createDataFrame(steady_readings(), CO2_READINGS).coalesce(1).write.parquet(f"{tables}/co2_readings.parquet")
    trend_upkeep.run_trend_upkeep(spark, tables, table)
    found = trend_upkeep.trend_corrections(spark, table).toPandas()
    expected = duck(trend_upkeep.TREND_TABLE_UPKEEP_SQL.replace("co2_readings", f"'{tables}/co2_readings.parquet/*.parquet'"), tables)
    assert len(found) > 100
    assert_frames_match(found, expected)


def test_only_readings_near_a_late_one_wait_for_it(spark):
    late, repeated = 100, 200
    arrived = [(START + dt.timedelta(minutes=5 * i), START + dt.timedelta(days=2) if i == late else START) for i in range(288)]
    arrived += [arrived[repeated]] * 2
    days = with_day(spark.createDataFrame([(1, *r) for r in arrived], "device_id long, ts timestamp, received_at timestamp"))
    last = {round((r.ts - arrived[0][0].replace(tzinfo=None)).total_seconds() / 300): r["_last_use"]
            for r in trend_upkeep.with_last_use(days).collect()}
    near_late = {i for i, day in last.items() if day == dt.date(2026, 3, 4)}
    unbounded = {i for i, day in last.items() if day is None}
    assert {*range(late - 5, late + 6)} <= near_late <= {*range(late - 10, late + 11)}
    assert {*range(5), *range(repeated - 5, repeated + 6), *range(283, 288)} <= unbounded
    assert len(unbounded) < 50


def test_days_caught_up_together_equal_days_applied_alone(spark, tmp_path, monkeypatch):
    tables, found = str(tmp_path / "tables"), []
    spark.createDataFrame(late_and_repeated_readings(), CO2_READINGS).coalesce(1).write.parquet(f"{tables}/co2_readings.parquet")
    for at_once, runs in ((trend_upkeep.DAYS_AT_ONCE, 1), (3, 2)):
        monkeypatch.setattr(trend_upkeep, "DAYS_AT_ONCE", at_once)
        table = str(tmp_path / f"trend_{at_once}")
        assert trend_upkeep.run_trend_upkeep(spark, tables, table) == 4
        assert spark.read.parquet(f"{table}/applied").count() == runs
        found.append(trend_upkeep.trend_corrections(spark, table).toPandas())
    assert len(found[0]) > 100
    assert_frames_match(*found)


def test_table_and_corrections_equal_a_full_rebuild(spark, tmp_path):
    rows, start = late_and_repeated_readings(), START
    tables, table = str(tmp_path / "tables"), str(tmp_path / "trend")

    def land(part):
        spark.createDataFrame(part, CO2_READINGS).coalesce(1).write.mode("append").parquet(f"{tables}/co2_readings.parquet")

    cut = start + dt.timedelta(days=2)
    land([r for r in rows if r[-1] < cut])
    assert trend_upkeep.run_trend_upkeep(spark, tables, table) == 2
    land([r for r in rows if r[-1] >= cut])
    assert trend_upkeep.run_trend_upkeep(spark, tables, table) == 2
    assert trend_upkeep.run_trend_upkeep(spark, tables, table) == 0

    columns = ["device_id", "ts", "reading_id", "avg_window_co2_ppm", "avg_slope"]
    kept = trend_upkeep.trend_table(spark, table).select(*columns).toPandas()
    assert_frames_match(kept, alerts.reading_trend(spark, tables).select(*columns).toPandas())
    found = trend_upkeep.trend_corrections(spark, table).toPandas()
    expected = duck(trend_upkeep.TREND_TABLE_UPKEEP_SQL.replace("co2_readings", f"'{tables}/co2_readings.parquet/*.parquet'"), tables)
    assert len(found) > 100
    assert_frames_match(found, expected)
