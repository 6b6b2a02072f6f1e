"""People near events, and earthquake sequences, against comparisons of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quakelens.functions.geo import with_geodesic_distance
from quakelens.operators.exposure import population_exposure
from quakelens.operators.sequences import aftershock_sequences

PLACES = "geonameid long, name string, fclass string, latitude double, longitude double, population long"
QUAKES = "event_id string, otime timestamp_ntz, mag double, lat double, lon double"


def spots(rng: random.Random, n: int) -> list[tuple[float, float]]:
    """Points in crowds at the 180th meridian, both poles and elsewhere."""
    crowds = [(10.0, 179.9), (10.0, -179.9), (89.6, 20.0), (89.7, -160.0), (-89.9, 0.0), (43.0, 29.0), (0.0, 0.0)]
    return [(max(-90.0, min(90.0, lat + rng.gauss(0, 0.6))), lon + rng.gauss(0, 0.6))
            for lat, lon in (rng.choice(crowds) for _ in range(n))]


def distances(spark, events, places) -> dict[tuple, float]:
    pairs = events.select("event_id", "lat", "lon").crossJoin(places)
    return {(r[0], r[1]): r[2] and r[2] / 1000 for r in with_geodesic_distance(pairs, "lat", "lon", "p_lat", "p_lon").select(
        "event_id", "p_id", "metres").collect()}


def test_exposure_equals_all_distances_also_at_the_date_line_and_poles(spark):
    rng = random.Random(2)
    places = [(i, f"p{i}", "P", lat, lon, rng.choice([None, 0, 10, 1000])) for i, (lat, lon) in enumerate(spots(rng, 400))]
    known = spark.createDataFrame(places, PLACES)
    # Rows that don't count: another class, an id with two versions, no position; and one exact repeat.
    odd = [(900, "land", "A", 43.0, 29.0, 5), (901, "old", "P", 43.0, 29.0, 5), (901, "new", "P", 43.0, 29.0, 5),
           (902, None, "P", None, 29.0, 5), (903, "two", "P", 43.0, 29.0, None), (903, None, "P", 43.0, 29.0, None), places[0]]
    events = spark.createDataFrame([(f"e{i}", lat, lon) for i, (lat, lon) in enumerate(spots(rng, 120))] + [
        ("none", None, 1.0), ("far", -45.0, -120.0)], "event_id string, lat double, lon double")
    apart = distances(spark, events, known.selectExpr("geonameid p_id", "latitude p_lat", "longitude p_lon"))
    wanted = {r["event_id"]: (0, 0) for r in events.collect()} | {"none": (None, None)}
    for (event, place), km in apart.items():
        if km is not None and km <= 100:
            wanted[event] = (wanted[event][0] + 1, wanted[event][1] + (places[place][5] or 0))
    found = population_exposure(events, known.union(spark.createDataFrame(odd, PLACES)))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == wanted
    assert len(set(wanted.values())) > 20


def test_exposure_writes_no_row_per_event_and_cube(spark, monkeypatch):
    rng = random.Random(5)
    # Settled all over two degrees, so that each event has a hundred small cubes within reach; one cube has many places.
    places = [(i, "p", "P", rng.uniform(42, 44), rng.uniform(28, 30), 1) for i in range(2000)] + [
        (5000 + i, "p", "P", 43 + i / 1e5, 29.0, 1) for i in range(600)]
    events = spark.createDataFrame([(f"e{i}", 43 + i / 1e4, 29.0) for i in range(300)], "event_id string, lat double, lon double")
    kind, written = type(events), []
    checkpoint = kind.checkpoint

    def counted(self, *args, **named):
        done = checkpoint(self, *args, **named)
        written.append(done.count())
        return done

    monkeypatch.setattr(kind, "checkpoint", counted)
    found = population_exposure(events, spark.createDataFrame(places, PLACES)).collect()
    assert len(found) == 300 and all(r["places_near"] == r["people_near"] > 1500 for r in found)
    assert written and max(written) <= len(places)


def settled_one_by_one(rows: list[tuple], apart: dict[tuple, float]) -> dict[str, tuple[str, str]]:
    """Mainshock and role of each event, decided from the highest rank down."""
    mains, result = [], {}
    for event, at, mag, _, _ in sorted(rows, key=lambda r: (-r[2], r[1], r[0])):
        for main, main_at, main_mag in mains:
            days = 10 ** (0.032 * main_mag + 2.7389) if main_mag >= 6.5 else 10 ** (0.5409 * main_mag - 0.547)
            if apart[main, event] <= 10 ** (0.1238 * main_mag + 0.983) and abs(at - main_at) <= dt.timedelta(days=days):
                result[event] = (main, "foreshock" if at < main_at else "aftershock")
                break
        else:
            mains.append((event, at, mag))
            result[event] = (event, "mainshock")
    return result


def test_sequences_equal_a_fold_by_rank(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    rows = [(f"q{i:03}", start + dt.timedelta(hours=rng.choice([0, rng.randrange(9000), rng.randrange(300)])),
             round(min(9.1, 0.5 + rng.expovariate(0.6)), 1), lat, lon) for i, (lat, lon) in enumerate(spots(rng, 300))]
    # Many events of one place and time.
    rows += [(f"s{i:02}", start, 1.0, 0.0, 0.0) for i in range(20)]
    events = spark.createDataFrame(rows, QUAKES)
    apart = distances(spark, events, events.selectExpr("event_id p_id", "lat p_lat", "lon p_lon"))
    wanted = settled_one_by_one(rows, apart)
    odd = spark.createDataFrame([("x", None, 9.9, 0.0, 0.0), ("y", start, None, 0.0, 0.0), ("z", start, 9.9, None, 0.0)], QUAKES)
    found = aftershock_sequences(events.union(odd)).collect()
    assert len(found) == len(rows) and {r[0]: (r[1], r[2]) for r in found} == wanted
    assert {role for _, role in wanted.values()} == {"mainshock", "foreshock", "aftershock"}
    assert aftershock_sequences(events.limit(0)).count() == 0
