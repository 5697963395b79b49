"""Step-by-step checks of the profile and trend operators against known values.

The expected numbers are the published results of the bell-curve profile recipe on a
ten-slot grid (mean 5.5, sample deviation 3.0276503540974917) and of the trend rules on
a two-device, ten-reading series.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from airpulse.functions.density import gaussian_density
from airpulse.functions.noise import gaussian_noise
from airpulse.operators.alerts import first_rising_alerts
from airpulse.operators.tables import except_rows, interval_grid, literal_table, table_diff
from airpulse.operators.trend import add_trend, moving_average, moving_slope, reading_rank
from airpulse.operators.udfs import series_function

# Density, x 10^5 and x 3.8 of slots 1..5 (slots 6..10 mirror them).
DENSITY = [0.04366227396405137, 0.0675486493639003, 0.09370211835810706,
           0.11654793120530371, 0.12998168086968445]
X5 = [4366.2273964051365, 6754.86493639003, 9370.211835810705, 11654.793120530372, 12998.168086968446]
GAIN = [16591.66410633952, 25668.486758282113, 35606.80497608068, 44288.21385801541, 49393.03873048009]
# Gain column plus randn(seed=1) noise with sigma 10 on one partition, slots 1..10.
NOISE = [16608.509717593963, 25680.76282837649, 35614.165608987576, 44292.72211550427,
         49389.04597101324, 49387.297109300096, 44272.33939452365, 35621.57160584409,
         25670.13828771209, 16580.24487593498]
# Two devices, slots 1..3, seed 1: the same curve for both.
FLEET = [91965.72092852893, 151610.3426226388, 91956.23595018136]

# (device, interval, co2_ppm, avg_window_co2_ppm, avg_slope)
TREND = [
    (1, 1, 417.3553288484079, 675.9734897379145, 290.0854565230307),
    (1, 2, 613.0388984708665, 808.2877105517177, 262.6250147149065),
    (1, 3, 997.5262418944693, 945.8408107506523, 269.6744706744957),
    (1, 4, 1205.2303729931275, 1161.280842604991, 215.44003185433866),
    (1, 5, 1496.0532115463907, 1275.5660491171955, 114.2852065122045),
    (1, 6, 1494.5554881201012, 1277.1284478598013, 1.5623987426055919),
    (1, 7, 1184.464931031889, 1156.4403366895888, -120.6881111702123),
    (1, 8, 1005.3382356074973, 934.994823486399, -221.4455132031898),
    (1, 9, 601.789817142066, 795.1046573279735, -276.43246064741487),
    (1, 10, 388.8256455304417, 665.3178994266683, -265.21309516714905),
    (2, 1, 403.147400280263, 657.3686750394259, 291.5873262328457),
    (2, 2, 582.6365720920602, 785.507099491592, 255.5916575226092),
    (2, 3, 986.3220527459545, 930.1668278499885, 276.4145852508278),
    (2, 4, 1169.9223728480906, 1148.9706380461419, 218.8038101961532),
    (2, 5, 1508.8057412835744, 1269.7811799539938, 120.81054190785201),
    (2, 6, 1497.1664512610291, 1266.244293270555, -3.53688668343882),
    (2, 7, 1186.6892816313202, 1153.1113889815829, -113.13290428897214),
    (2, 8, 968.6376193287604, 928.137968239269, -224.97342074231386),
    (2, 9, 604.2578514032299, 785.8808474838289, -278.306953422256),
    (2, 10, 383.93863757200506, 652.2780361013318, -267.58354801977174),
]

REL = 1e-12


def close(a, b):
    return math.isclose(a, b, rel_tol=REL, abs_tol=0.0)


def mirrored(values):
    return values + values[::-1]


@pytest.fixture()
def grid(spark):
    return literal_table(spark, [(i,) for i in range(1, 11)], "interval int").coalesce(1)


def test_density_of_slots(spark, grid):
    out = grid.select("interval", gaussian_density("interval", 5.5, 3.0276503540974917).alias("d"))
    got = [r.d for r in out.orderBy("interval").collect()]
    assert all(close(g, e) for g, e in zip(got, mirrored(DENSITY)))


def fitted(df):
    """Density of each interval under the normal law fitted to all intervals."""
    fit = df.agg(F.avg("interval").alias("mu"), F.stddev_samp("interval").alias("sigma"))
    return df.crossJoin(fit).select("interval", gaussian_density("interval", "mu", "sigma").alias("d"))


def test_fitted_density_scaled_to_ppm(spark, grid):
    rows = fitted(grid).select("d", (F.col("d") * 1e5).alias("x5"), (F.col("d") * 1e5 * 3.8).alias("gain"))
    for r, d, x, g in zip(rows.orderBy("interval").collect(), mirrored(DENSITY), mirrored(X5), mirrored(GAIN)):
        assert close(r.d, d) and close(r.x5, x) and close(r.gain, g)


def test_seeded_noise_on_one_partition(spark, grid):
    out = fitted(grid).select("interval", gaussian_noise(F.col("d") * 1e5 * 3.8, seed=1).alias("co2_ppm"))
    assert dict(out.dtypes) == {"interval": "int", "co2_ppm": "double"}
    got = [r.co2_ppm for r in out.orderBy("interval").collect()]
    assert all(close(g, e) for g, e in zip(got, NOISE))


def test_every_device_repeats_the_seeded_curve(spark):
    g3 = literal_table(spark, [(i,) for i in range(1, 4)], "interval int").coalesce(1)
    curve = fitted(g3).select("interval", gaussian_noise(F.col("d") * 1e5 * 3.8, seed=1).alias("co2_ppm"))
    devices = literal_table(spark, [(1,), (2,)], "device int")
    rows = devices.crossJoin(F.broadcast(curve)).collect()
    assert len(rows) == 6
    assert all(close(r.co2_ppm, FLEET[r.interval - 1]) for r in rows)


def trend_input(spark):
    return literal_table(spark, [(d, i, v) for d, i, v, _, _ in TREND],
                         "device int, interval int, co2_ppm double")


def test_moving_average_and_slope(spark):
    df = trend_input(spark)
    out = (df.transform(moving_average, keys=["device"], order=["interval"])
             .transform(moving_slope, keys=["device"], order=["interval"]))
    got = {(r.device, r.interval): r for r in out.collect()}
    for d, i, _, avg, slope in TREND:
        assert close(got[(d, i)].avg_window_co2_ppm, avg)
        assert close(got[(d, i)].avg_slope, slope)


@pytest.mark.parametrize("segment", [None, "tiny"])
def test_threshold_alert_is_interval_four(spark, segment):
    df = trend_input(spark)
    seg = (F.floor(F.col("interval") / 3).cast("int") if segment else None)
    trend = add_trend(df, keys=["device"], order=["interval"], segment=seg)
    alerts = first_rising_alerts(trend, 1000.0, keys=["device"], order=["interval"])
    assert sorted((r.device, r.interval) for r in alerts.collect()) == [(1, 4), (2, 4)]


def test_rank(spark):
    df = trend_input(spark).transform(reading_rank, keys=["device"], order=["interval"])
    assert [r.row_index for r in df.where("device = 1").orderBy("interval").collect()] == list(range(1, 11))


def test_user_functions_get_whole_series(spark):
    double = series_function(lambda x: x * 2, "long")
    src = literal_table(spark, [(1,), (None,), (21,)], "x int")
    assert [r.y for r in src.select(double("x").alias("y")).orderBy("x").collect()] == [None, 2, 42]

    def density(x, mu, sigma):
        return np.exp(-((x - mu) / sigma) ** 2 / 2) / (sigma * math.sqrt(2 * math.pi))

    fit = series_function(density, mu=5.5, sigma=3.0276503540974917)
    assert close(literal_table(spark, [(1,)], "x int").select(fit("x").alias("d")).first().d, DENSITY[0])


def test_grid_except_and_reconcile(spark):
    g = interval_grid(spark, 288)
    assert g.count() == 288 and g.dtypes == [("interval", "int")]
    a = literal_table(spark, [(1,), (1,), (2,), (None,)], "x int")
    b = literal_table(spark, [(2,), (None,)], "x int")
    assert [r.x for r in except_rows(a, b).collect()] == [1]
    diff = table_diff(a, b).first()
    assert (diff.unexpected_rows, diff.missing_rows, diff.same_schema) == (2, 0, True)
    other = literal_table(spark, [(1,)], "x long")
    assert table_diff(a, other).first().same_schema is False


def test_fit_of_intervals_without_deviation(spark, grid):
    stats = grid.agg(F.avg("interval"), F.stddev_samp("interval")).first()
    assert stats[0] == 5.5 and close(stats[1], 3.0276503540974917)
    for rows in ([(3,)], [(3,), (3,)]):
        assert fitted(literal_table(spark, rows, "interval int")).first().d is None


# Edge series: (name, values, expected alert position or None). Values are made up to
# pin down each rule; positions are 1-based; a tuple value is (interval, reading).
EDGES = [
    ("falling", [1500, 1400, 1300, 1200, 1100, 1050], None),
    ("flat", [1200, 1200, 1200, 1200], None),
    ("on_threshold", [900, 1000, 1100], None),
    ("spike", [400, 400, 400, 1500, 400, 400, 400], None),
    ("single", [2000], None),
    ("starts_high", [1100, 1200, 1300, 1400], 1),
    ("look_ahead", [400, 400, 400, 400, 400, 4000], 4),
    ("two_episodes", [400, 800, 1200, 1600, 1200, 800, 400, 400, 400, 800, 1200, 1600, 2000], 3),
    ("null_reading", [1100, None, 1300, 1400, 1500], 2),
    ("gap", [(1, 900), (2, 1000), (100, 1400)], 1),
]


@pytest.mark.parametrize("segment", [None, "tiny"])
def test_edge_series(spark, segment):
    rows = []
    for d, (_, values, _) in enumerate(EDGES):
        for pos, v in enumerate(values, start=1):
            interval, value = v if isinstance(v, tuple) else (pos, v)
            rows.append((d, interval, None if value is None else float(value)))
    df = literal_table(spark, rows, "device int, interval int, co2_ppm double")
    seg = F.floor(F.col("interval") / 2).cast("int") if segment else None
    trend = add_trend(df, keys=["device"], order=["interval"], segment=seg)
    got = {r.device: r.interval for r in
           first_rising_alerts(trend, 1000.0, keys=["device"], order=["interval"]).collect()}
    for d, (name, values, expected) in enumerate(EDGES):
        if expected is None:
            assert d not in got, name
        else:
            first = values[expected - 1]
            want = first[0] if isinstance(first, tuple) else expected
            assert got.get(d) == want, name


def test_empty_input_gives_no_alert(spark):
    df = literal_table(spark, [], "device int, interval int, co2_ppm double")
    assert first_rising_alerts(add_trend(df, keys=["device"], order=["interval"]), 1000.0,
                               keys=["device"], order=["interval"]).count() == 0


def test_preview_is_ordered_and_bounded(spark):
    from airpulse.operators.tables import preview_rows
    df = trend_input(spark)
    rows = preview_rows(df, ["device", "interval"], 3).collect()
    assert [(r.device, r.interval) for r in rows] == [(1, 1), (1, 2), (1, 3)]


def test_assert_frame_helpers_available(spark):
    df = literal_table(spark, [(1, 2.0)], "a int, b double")
    assertDataFrameEqual(df, literal_table(spark, [(1, 2.0)], "a int, b double"))


# Each device's series before jitter; with randn seeded by the device id on one
# partition it becomes the co2_ppm column of TREND.
BASE = [400.509717593963, 600.76282837649, 990.165608987576, 1200.72211550427, 1500.04597101324,
        1500.297109300096, 1200.33939452365, 990.57160584409, 600.13828771209, 400.24487593498]


@pytest.mark.parametrize("device", [1, 2])
def test_per_device_jitter_reproduces_series(spark, device):
    base = literal_table(spark, list(zip(range(1, 11), BASE)), "interval int, co2_ppm double").coalesce(1)
    out = base.withColumn("co2_ppm", gaussian_noise("co2_ppm", seed=device))
    got = [r.co2_ppm for r in out.orderBy("interval").collect()]
    want = [v for d, _, v, _, _ in TREND if d == device]
    assert all(close(g, w) for g, w in zip(got, want))


def test_lag_delta_arithmetic_and_filter(spark):
    from airpulse.operators.alerts import filter_equals, rising_above_threshold
    from airpulse.operators.trend import previous_reading, reading_delta
    df = trend_input(spark).where("device = 1")
    out = (df.transform(previous_reading, keys=["device"], order=["interval"])
             .transform(reading_delta, keys=["device"], order=["interval"])
             .withColumns({"x10": F.col("interval") * 10, "p5": F.col("interval") + 5}))
    rows = out.orderBy("interval").collect()
    assert rows[0].prev_co2_ppm is None and rows[0].delta is None
    assert close(rows[1].delta, rows[1].co2_ppm - rows[0].co2_ppm) and rows[1].x10 == 20 and rows[1].p5 == 7
    assert filter_equals(out, "interval", 3).count() == 1 and "interval" not in filter_equals(out, "interval", 3).columns
    trend = out.withColumns({"avg_window_co2_ppm": F.col("co2_ppm"), "avg_slope": F.col("delta")})
    assert {r.interval for r in rising_above_threshold(trend, 1000.0).collect()} == {4, 5}
