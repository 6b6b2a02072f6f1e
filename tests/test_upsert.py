"""The upsert fold equals applying arrivals one by one in arrival order."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quakelens.operators.upsert import (EVENT_COLUMNS, fold_arrivals, ntz_literal,
                                        stale_overwrites, state_changes, upsert)

NOW = dt.datetime(2026, 2, 1)
T0 = dt.datetime(2026, 1, 5)
COLUMNS = ["event_id", "otime", "updated", "mag", "mag_type", "lat", "lon", "depth", "agency",
           "status", "estatus", "emode", "felt", "region"]
SCHEMA = ("event_id string, otime timestamp_ntz, updated timestamp_ntz, mag double, "
          "mag_type string, lat double, lon double, depth double, agency string, status string, "
          "estatus string, emode string, felt boolean, region string")
ORDER = ["received_at", "poll_id", "pos"]


def _event(rng, eid, k):
    return (eid, T0 + dt.timedelta(seconds=rng.randint(0, 5)),
            T0 + dt.timedelta(minutes=rng.randint(0, 50)), round(rng.uniform(0, 9.5), 1), "mb",
            rng.uniform(-5, 5), rng.uniform(-5, 5), 10.0, "XX", "A", "C", "a",
            rng.choice([True, None]), f"r{k}")


def _sequential(stored: dict, arrivals: list[tuple]) -> dict:
    """Apply arrivals one at a time, as the poller's row-by-row writes do."""
    out = {k: dict(v) for k, v in stored.items()}
    for arr in sorted(arrivals, key=lambda a: a[:3]):
        rec = dict(zip(COLUMNS, arr[3:]))
        eid = rec["event_id"]
        otime = out[eid]["otime"] if eid in out else rec["otime"]
        out[eid] = dict(rec, otime=otime, etldate=NOW)
    return out


def _inputs(spark):
    rng = random.Random(3)
    stored_rows = [_event(rng, f"s{i}", i) + (dt.datetime(2026, 1, 4),) for i in range(20)]
    ids = [f"s{i}" for i in range(10)] + [f"n{i}" for i in range(10)] + ["hot"] * 30
    arrivals = []
    for k, eid in enumerate(ids * 3):
        received = T0 + dt.timedelta(minutes=rng.randint(0, 100))
        arrivals.append((received, rng.randint(1, 5), rng.randint(0, 3)) + _event(rng, eid, k))
    # One row per arrival key: equal keys are exact copies in the feed.
    arrivals = list({a[:3]: a for a in arrivals}.values())
    current = spark.createDataFrame(stored_rows, SCHEMA + ", etldate timestamp_ntz")
    arr = spark.createDataFrame(
        arrivals + arrivals[:5], "received_at timestamp_ntz, poll_id int, pos int, " + SCHEMA)
    stored = {r[0]: dict(zip(COLUMNS + ["etldate"], r)) for r in stored_rows}
    return current, arr, stored, arrivals, set(ids)


def test_fold_equals_sequential_application(spark):
    current, arr, stored, arrivals, ids = _inputs(spark)
    result = upsert(current, arr, ntz_literal(NOW), ORDER)
    got = {r["event_id"]: {c: r[c] for c in EVENT_COLUMNS} for r in result.collect()}
    assert got == _sequential(stored, arrivals)
    changes = {r["event_id"]: r["change"] for r in
               state_changes(current, result, fold_arrivals(arr, ORDER)).collect()}
    assert set(changes) == ids
    assert {k for k, v in changes.items() if v == "inserted"} == \
        {f"n{i}" for i in range(10)} | {"hot"}


def test_stale_overwrites_are_final_revisions_older_than_the_newest(spark):
    current, arr, stored, arrivals, _ = _inputs(spark)
    folded = fold_arrivals(arr, ORDER)
    result = upsert(current, arr, ntz_literal(NOW), ORDER)
    got = {r["event_id"]: (r["current_updated"], r["newest_updated"], r["newer_arrivals"])
           for r in stale_overwrites(arr, result, folded, ORDER).collect()}
    final = _sequential(stored, arrivals)
    want = {}
    for eid in {a[3] for a in arrivals}:
        mine = [a for a in arrivals if a[3] == eid]
        newest = max(a[5] for a in mine)
        cur = final[eid]["updated"]
        if cur < newest:
            want[eid] = (cur, newest, sum(1 for a in mine if a[5] > cur))
    assert got == want


arrival = st.tuples(st.integers(0, 40), st.integers(1, 4), st.integers(0, 3),
                    st.sampled_from(["a", "b", "c", "s1", "s2"]), st.integers(0, 9),
                    st.integers(0, 59))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=st.lists(arrival, min_size=1, max_size=30))
def test_fold_equals_sequential_for_any_arrivals(spark, raw):
    stored_rows = [(eid, T0, T0, 1.0, "mb", 0.0, 0.0, 5.0, "XX", "A", "C", "a", None, "old",
                    dt.datetime(2026, 1, 4)) for eid in ("s1", "s2", "s3")]
    arrivals = {}
    for minute, poll, pos, eid, mag, second in raw:
        key = (T0 + dt.timedelta(minutes=minute), poll, pos)
        arrivals[key] = key + (eid, T0 + dt.timedelta(seconds=second),
                               T0 + dt.timedelta(minutes=minute // 2), float(mag), "ml", 1.0,
                               2.0, 3.0, "YY", "M", "R", "m", True, f"r{minute}")
    rows = list(arrivals.values())
    current = spark.createDataFrame(stored_rows, SCHEMA + ", etldate timestamp_ntz")
    arr = spark.createDataFrame(rows, "received_at timestamp_ntz, poll_id int, pos int, " + SCHEMA)
    result = upsert(current, arr, ntz_literal(NOW), ORDER)
    got = {r["event_id"]: {c: r[c] for c in EVENT_COLUMNS} for r in result.collect()}
    stored = {r[0]: dict(zip(COLUMNS + ["etldate"], r)) for r in stored_rows}
    assert got == _sequential(stored, rows)
