"""The distributed nearest-place search equals a brute-force search."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quakelens.operators import nearest
from quakelens.operators.enrich import enriched_events
from quakelens.operators.nearest import grid_depth, nearest_points, place_cells, place_points


def _places(rng: random.Random) -> list[tuple]:
    rows = []
    gid = 1
    # Spread over the globe.
    for _ in range(300):
        rows.append((gid, f"p{gid}", rng.uniform(-80, 80), rng.uniform(-180, 180), "AA"))
        gid += 1
    # A dense cluster: a third of all places in one small square.
    for _ in range(200):
        rows.append((gid, f"c{gid}", 41 + rng.random() * 0.3, 27 + rng.random() * 0.3, "BB"))
        gid += 1
    # Shared coordinates: the lowest id must speak for the point.
    rows.append((gid, "shared-high", 10.0, 10.0, "CC"))
    rows.append((3, "shared-low", 10.0, 10.0, "CC"))
    # Odd rows: null coordinates, null name, a repeated row.
    rows.append((gid + 1, "no-point", None, 5.0, "DD"))
    rows.append((gid + 2, None, -45.0, 100.0, None))
    rows.append(rows[0])
    return rows


def _brute(events, places):
    pts = [p for p in places if p[2] is not None and p[3] is not None]
    out = {}
    for eid, lat, lon in events:
        if lat is None or lon is None:
            continue
        best = min(pts, key=lambda p: ((lon - p[3]) ** 2 + (lat - p[2]) ** 2, p[0],
                                       p[1] is None, p[1] or ""))
        out[eid] = best[0]
    return out


def test_nearest_points_equals_brute_force(spark):
    rng = random.Random(11)
    places = _places(rng)
    events = [(f"e{i}", rng.uniform(-85, 85), rng.uniform(-179, 179)) for i in range(300)]
    events += [(f"h{i}", 41 + rng.random() * 0.3, 27 + rng.random() * 0.3) for i in range(100)]
    events += [("exact", 10.0, 10.0), ("far", 89.9, -179.9), ("nolat", None, 3.0),
               ("dup1", 20.0, 20.0), ("dup2", 20.0, 20.0), ("tie", 0.0, 0.0)]
    # Two places at the same distance from the 'tie' event: the lower id wins.
    places += [(100001, "tie-b", 0.0, 1.0, "EE"), (100000, "tie-a", 0.0, -1.0, "EE")]
    pdf = spark.createDataFrame(places, "geonameid long, name string, latitude double, "
                                        "longitude double, country string")
    pdf = pdf.withColumn("alternatenames", F.lit(None).cast("string"))
    edf = spark.createDataFrame(events, "event_id string, lat double, lon double")
    ev_pts = (edf.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select(F.col("lon").alias("ex"), F.col("lat").alias("ey")).distinct())
    got_pts = {(r["ex"], r["ey"]): r["gid"]
               for r in nearest_points(ev_pts, place_points(pdf)).collect()}
    got = {eid: got_pts[(lon, lat)] for eid, lat, lon in events if lat is not None}
    want = _brute(events, places)
    assert got == want
    assert got["exact"] == 3 and got["tie"] == 100000


def test_places_of_the_own_cell_bound_the_search_from_the_start(spark):
    points = spark.createDataFrame([(10.2, 20.2), (12.0, 22.0), (100.0, 50.0)], "px double, py double")
    grid = nearest._Grid()
    events = spark.createDataFrame([(10.5, 20.5), (15.0, 23.0), (-60.0, -10.0)], "ex double, ey double")
    found = nearest._first_bounds(events, nearest._with_cells(points, "px", "py", grid), grid).collect()
    bounds = {r["ex"]: round(r["bound"], 6) for r in found}
    # A place in the same cell of one degree, one in the same cell of eight degrees, and none in either.
    assert bounds == {10.5: 0.18, 15.0: 30.88, -60.0: float("inf")}


def test_deeper_grid_for_a_packed_cluster_equals_brute_force(spark):
    rng = random.Random(5)
    # 400 distinct places packed into about 1 km, plus a sparse background.
    places = [(i, f"k{i}", 38.0 + rng.random() * 0.01, 20.0 + rng.random() * 0.01, "AA")
              for i in range(1, 401)]
    places += [(1000 + i, f"b{i}", rng.uniform(-60, 60), rng.uniform(-170, 170), "BB")
               for i in range(100)]
    events = [(f"e{i}", 38.0 + rng.random() * 0.012, 20.0 + rng.random() * 0.012)
              for i in range(150)]
    events += [(f"f{i}", rng.uniform(-70, 70), rng.uniform(-175, 175)) for i in range(50)]
    pdf = spark.createDataFrame(places, "geonameid long, name string, latitude double, "
                                        "longitude double, country string")
    pdf = pdf.withColumn("alternatenames", F.lit(None).cast("string"))
    pts = place_points(pdf)
    assert grid_depth(pts, max_per_cell=16) >= 2
    assert grid_depth(pts) == 0
    edf = spark.createDataFrame(events, "event_id string, lat double, lon double")
    ev_pts = edf.select(F.col("lon").alias("ex"), F.col("lat").alias("ey")).distinct()
    want = _brute(events, places)
    for extra in (0, grid_depth(pts, max_per_cell=16), 5):
        got_pts = {(r["ex"], r["ey"]): r["gid"]
                   for r in nearest_points(ev_pts, pts, extra_levels=extra).collect()}
        assert {eid: got_pts[(lon, lat)] for eid, lat, lon in events} == want


def test_enriched_events_keeps_every_event(spark):
    places = [(1, "Alpha", 10.0, 10.0, "AA", "a,b"), (2, "Beta", -10.0, -10.0, "ZZ", None)]
    countries = [("AA", "Aland"), ("BB", "Bland")]
    events = [("e1", 9.0, 9.5), ("e2", -9.0, -9.0), ("e3", None, None)]
    pdf = spark.createDataFrame(places, "geonameid long, name string, latitude double, "
                                        "longitude double, country string, alternatenames string")
    cdf = spark.createDataFrame(countries, "iso_alpha2 string, name string")
    edf = spark.createDataFrame(events, "event_id string, lat double, lon double").select(
        "event_id", F.lit(None).cast("timestamp_ntz").alias("otime"),
        F.lit(None).cast("timestamp_ntz").alias("updated"), "lat", "lon",
        F.lit("ag").alias("agency"), F.lit("r").alias("region"), F.lit("mb").alias("mag_type"),
        F.lit(None).cast("timestamp_ntz").alias("etldate"), F.lit(10.0).alias("depth"),
        F.lit(4.5).alias("mag"))
    rows = {r["event_id"]: r for r in enriched_events(edf, pdf, cdf).collect()}
    assert set(rows) == {"e1", "e2", "e3"}
    assert rows["e1"]["nearest_place"] == "Alpha" and rows["e1"]["country_name"] == "Aland"
    assert rows["e1"]["alternate_names"] == "a,b"
    assert rows["e2"]["nearest_place"] == "Beta" and rows["e2"]["country_name"] is None
    assert rows["e3"]["nearest_place"] is None and rows["e3"]["distance_km"] is None
    assert 100 < rows["e1"]["distance_km"] < 130


def test_place_cells_counts_distinct_places(spark):
    rows = [(1, 1.0, 1.0), (1, 1.0, 1.0), (2, 2.0, 3.0), (3, -1.0, 1.0), (4, None, 1.0)]
    df = spark.createDataFrame(rows, "geonameid long, latitude double, longitude double")
    got = {(r["cell_x"], r["cell_y"]): (r["places"], r["rep_geonameid"])
           for r in place_cells(df).collect()}
    assert got == {(0, 0): (2, 1), (0, -1): (1, 3)}


coord = st.tuples(st.integers(-900, 900).map(lambda v: v / 10.0),
                  st.integers(-1800, 1800).map(lambda v: v / 10.0))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(places=st.lists(coord, min_size=1, max_size=25), events=st.lists(coord, min_size=1,
                                                                        max_size=15),
       extra=st.integers(0, 3))
def test_nearest_equals_brute_force_for_any_grid_depth(spark, places, events, extra):
    rows = [(i + 1, f"n{i % 3}", lat, lon, "AA") for i, (lat, lon) in enumerate(places)]
    pdf = spark.createDataFrame(rows, "geonameid long, name string, latitude double, "
                                      "longitude double, country string")
    pdf = pdf.withColumn("alternatenames", F.lit(None).cast("string"))
    evs = [(f"e{i}", lat, lon) for i, (lat, lon) in enumerate(events)]
    ev_pts = spark.createDataFrame(sorted({(lon, lat) for _, lat, lon in evs}), "ex double, ey double")
    got = {(r["ex"], r["ey"]): r["gid"]
           for r in nearest_points(ev_pts, place_points(pdf), extra_levels=extra).collect()}
    want = _brute(evs, rows)
    assert {eid: got[(lon, lat)] for eid, lat, lon in evs} == want
