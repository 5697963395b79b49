"""Reconciling versions of a table, and fits that grow by the day, on small random rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airpulse.operators.reconcile import reconcile_tables
from airpulse.plans.history import run_new_reading_scores
from airpulse.sources.tables import CO2_READINGS

SCHEMA = "k long, day int, a double, b string, c long"


def test_reconciliation_finds_exactly_the_changes(spark):
    nan = float("nan")
    before = [(i, i % 5, nan if i % 7 == 0 else float(i), "x" if i % 3 else None, None) for i in range(100)]
    # A value that moves from one column to another leaves a plain hash that skips nulls unchanged.
    before[11] = (11, 1, None, None, 5)
    after = {r[0]: r for r in before}
    after[11] = (11, 1, 5.0, None, None)
    after[22] = (22, 2, 22.0, "x ", 3)
    del after[31]
    after[200] = (200, 1, 1.0, None, None)
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (before, list(after.values())[::-1]))
    found = {r["k"]: (r["change"], r["changed_columns"]) for r in reconcile_tables(old, new, ["k"], "day").collect()}
    assert found == {11: ("changed", ["a", "c"]), 22: ("changed", ["b", "c"]), 31: ("removed", []), 200: ("added", [])}
    swapped = {r["k"]: r["change"] for r in reconcile_tables(new, old, ["k"], "day").collect()}
    assert swapped == {11: "changed", 22: "changed", 31: "added", 200: "removed"}
    assert reconcile_tables(old, old.orderBy(F.desc("a")), ["k"], "day").count() == 0
    with pytest.raises(ValueError):
        reconcile_tables(old, new.select("k", "day", "b", "a", "c"), ["k"], "day")


def test_reconciliation_reads_only_differing_parts_again(spark, tmp_path):
    rows = [(i, day, float(i), None, None) for i, day in enumerate([1, 1, 2, 2, 3, None, None])]
    tables = []
    for name, kept in (("old", rows), ("new", [r for r in rows if r[0] not in (2, 5)])):
        spark.createDataFrame(kept, SCHEMA).write.partitionBy("day").parquet(f"{tmp_path}/{name}")
        tables.append(spark.read.schema(SCHEMA).parquet(f"{tmp_path}/{name}"))
    found = reconcile_tables(*tables, ["k"], "day")
    assert {(r["k"], r["change"]) for r in found.collect()} == {(2, "removed"), (5, "removed")}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == plan.count("PartitionFilters: [xxhash64(day") == 2
    assert reconcile_tables(tables[0], tables[0], ["k"], "day").isEmpty()


def test_fits_grown_by_the_day_equal_the_full_fit(spark, tmp_path):
    rnd, start = random.Random(5), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        at = start + dt.timedelta(days=rnd.randint(0, 5), hours=rnd.randint(0, 23))
        value = rnd.choice([None, float("nan"), float("inf"), 65535.0] + [float(rnd.randint(400, 900)) for _ in range(20)])
        rows.append((i, rnd.choice([1, 1, 1, 2, 3]), at, None, value, None, None, None, at))
    rows += [(1000 + d, 4, start, None, 500.0, None, None, None, start + dt.timedelta(days=d)) for d in range(6)]  # constant
    table, out = f"{tmp_path}/tables", f"{tmp_path}/out"

    def land(part):
        spark.createDataFrame(part, CO2_READINGS).write.mode("append").parquet(f"{table}/co2_readings.parquet")

    third = start + dt.timedelta(days=3)
    early = [r for r in rows if r[-1] < third]
    land(early + early[:1])
    assert run_new_reading_scores(spark, table, out) == 3
    land([r for r in rows if r[-1] >= third])
    assert run_new_reading_scores(spark, table, out) == 3
    fits = spark.read.parquet(f"{out}/fits").toPandas()
    scores = spark.read.parquet(f"{out}/scores").toPandas()
    assert run_new_reading_scores(spark, table, out) == 0 and spark.read.parquet(f"{out}/scores").count() == len(scores)

    usable = spark.createDataFrame(rows, CO2_READINGS).where("co2_ppm < double('inf')").toPandas()
    usable["day"] = usable["received_at"].dt.date
    assert sorted(scores["reading_id"]) == sorted(usable["reading_id"])
    for fit in fits.itertuples():
        known = usable[(usable["device_id"] == fit.device_id) & (usable["day"] <= fit.arrival_day)]["co2_ppm"]
        assert fit.readings == len(known) and fit.mean == pytest.approx(known.mean(), rel=1e-12)
        assert fit.squares == pytest.approx(((known - known.mean()) ** 2).sum(), rel=1e-9, abs=1e-9)
    for row in scores.itertuples():
        known = usable[(usable["device_id"] == row.device_id) & (usable["day"] < row.arrival_day)]["co2_ppm"]
        assert row.device_mu == pytest.approx(known.mean(), rel=1e-12, nan_ok=True)
        assert row.device_sigma == pytest.approx(known.std(), rel=1e-9, nan_ok=True)
    assert scores[scores["device_id"] == 4]["density"].isna().all()
