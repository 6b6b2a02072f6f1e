"""Column functions: feed times, tiers, energy, time grains, cursor text, distances."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quakelens.functions import geo, tiers, times


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_feed_timestamp_reads_every_feed_shape(spark):
    texts = [
        "2026-01-05T10:11:12Z", "2026-01-05T10:11:12+03:00", "2026-01-05 10:11:12",
        "2026-01-05T10:11:12.5Z", "2026-01-05T10:11:12.123456789Z", "2026-01-05T10:11:12.123-02:00",
        "", "unknown", None, "2026-13-05T10:11:12Z", "2026-01-05", "2026-01-05T10:11:12Zjunk",
    ]
    got = _values(spark, [(t,) for t in texts], "t string",
                  times.feed_timestamp(F.col("t")))
    assert got == [
        dt.datetime(2026, 1, 5, 10, 11, 12), dt.datetime(2026, 1, 5, 10, 11, 12),
        dt.datetime(2026, 1, 5, 10, 11, 12), dt.datetime(2026, 1, 5, 10, 11, 12, 500000),
        dt.datetime(2026, 1, 5, 10, 11, 12, 123456), dt.datetime(2026, 1, 5, 10, 11, 12, 123000),
        None, None, None, None, None, None,
    ]


def test_depth_tiers_are_upper_inclusive(spark):
    depths = [-6.0, 0.0, 0.5, 5.0, 5.01, 10.0, 25.0, 50.0, 100.0, 250.0, 600.0, 600.5, None]
    got = _values(spark, [(d,) for d in depths], "d double", tiers.depth_tier(F.col("d")))
    assert got == ["1. 0 or less km", "1. 0 or less km", "2. 1-5 km", "2. 1-5 km", "3. 6-10 km",
                   "3. 6-10 km", "4. 11-25 km", "5. 26-50 km", "6. 51-100 km", "7. 101-250 km",
                   "8. 251-600 km", "9. 601+ km", None]


def test_mag_tiers_are_lower_inclusive(spark):
    mags = [-0.5, 0.0, 0.99, 1.0, 4.5, 8.0, 8.99, 9.0, 9.1, None]
    got = _values(spark, [(m,) for m in mags], "m double", tiers.mag_tier(F.col("m")))
    assert got == ["0 mag", "0 mag", "0 mag", "1 mag", "4 mag", "8 mag", "8 mag",
                   "Unknown", "Unknown", "Unknown"]


def test_seismic_energy(spark):
    got = _values(spark, [(5.0,), (None,)], "m double", tiers.seismic_energy(F.col("m")))
    assert got[0] == pytest.approx(10 ** (4.8 + 7.5))
    assert got[1] is None


def test_time_grains(spark):
    ts = dt.datetime(2026, 1, 7, 13, 45, 30, 250000)  # a Wednesday
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(*[times.time_grain(F.col("t"), g).alias(g) for g in times.TIME_GRAINS]).first()
    assert row["day"] == dt.datetime(2026, 1, 7)
    assert row["week"] == dt.datetime(2026, 1, 5)
    assert row["month"] == dt.datetime(2026, 1, 1)
    assert row["quarter_name"] == "Q1"
    assert row["day_of_week_name"] == "Wednesday"
    assert row["day_of_week_index"] == 3
    assert row["month_name"] == "January"
    assert row["hour_of_day_num"] == 13 and row["minute_of_hour_num"] == 45
    assert row["millisecond"] == dt.datetime(2026, 1, 7, 13, 45, 30, 250000)
    assert row["second"] == dt.datetime(2026, 1, 7, 13, 45, 30)
    assert row["day_of_year_num"] == 7 and row["week_num"] == 2 and row["year_num"] == 2026


def test_cursor_text(spark):
    rows = [(dt.datetime(2026, 1, 5, 3, 4, 5),), (dt.datetime(2026, 11, 25, 13, 0, 9, 120000),)]
    got = _values(spark, rows, "t timestamp_ntz", times.cursor_text(F.col("t")))
    assert got == ["2026,1,5,03,4,5", "2026,11,25,13,0,9,12"]


def _vincenty(lat1, lon1, lat2, lon2):
    """Textbook inverse Vincenty, iterated to convergence, for comparison."""
    a, f = geo.WGS84_A, geo.WGS84_F
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(1000):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        if ss == 0:
            return 0.0
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sU1 * sU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) <= 1e-12:
            break
    else:
        return None
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                   - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * A * (sig - ds)


def test_geodesic_distance_known_value(spark):
    # Flinders Peak to Buninyong, the textbook example for the inverse problem.
    df = spark.createDataFrame([(-37.95103342, 144.42486789, -37.65282114, 143.92649554)],
                               "a1 double, o1 double, a2 double, o2 double")
    row = geo.with_geodesic_distance(df, "a1", "o1", "a2", "o2").first()
    assert row["metres"] == pytest.approx(54972.271, abs=1e-3)
    assert row["fallback"] is False


def test_geodesic_distance_matches_converged_iteration(spark):
    rng = random.Random(7)
    rows = [(rng.uniform(-89, 89), rng.uniform(-180, 180), rng.uniform(-89, 89),
             rng.uniform(-180, 180)) for _ in range(300)]
    rows += [(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 0.0), (None, 1.0, 2.0, 3.0),
             (0.0, 0.0, 0.5, 179.7)]
    df = spark.createDataFrame(rows, "a1 double, o1 double, a2 double, o2 double")
    got = geo.with_geodesic_distance(df, "a1", "o1", "a2", "o2").collect()
    for r in got:
        if r["a1"] is None:
            assert r["metres"] is None and r["fallback"] is None
            continue
        want = _vincenty(r["a1"], r["o1"], r["a2"], r["o2"])
        if r["fallback"]:
            sphere = _values(spark, [(r["a1"], r["o1"], r["a2"], r["o2"])],
                             "a1 double, o1 double, a2 double, o2 double",
                             geo.great_circle_m(F.col("a1"), F.col("o1"), F.col("a2"), F.col("o2")))[0]
            assert r["metres"] == pytest.approx(sphere)
        else:
            assert want is not None
            assert r["metres"] == pytest.approx(want, rel=1e-9, abs=1e-6)
    assert sum(1 for r in got if r["fallback"]) <= 2


def test_week_grains_at_year_edges(spark):
    rows = [(dt.datetime(2023, 1, 1, 8, 0),), (dt.datetime(2024, 12, 30, 8, 0),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    grains = ["day_of_week_index", "week", "week_num", "year_num"]
    got = [tuple(r) for r in
           df.select(*[times.time_grain(F.col("t"), g).alias(g) for g in grains]).collect()]
    assert got == [(0, dt.datetime(2022, 12, 26), 52, 2023), (1, dt.datetime(2024, 12, 30), 1, 2024),
                   (None, None, None, None)]


def test_display_round_is_half_away_from_zero(spark):
    got = _values(spark, [(2.5,), (-2.5,), (0.45,), (None,)], "x double",
                  tiers.display_round(F.col("x"), 0))
    assert got == [3.0, -3.0, 0.0, None]
