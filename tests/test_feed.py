"""Feed decoding: whole-body validation and array-order explode, against Python's json."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from quakelens.sources.feed import (
    BYTES_AT_ONCE, BYTES_HANDED, EVENT_FIELDS, body_decoder, decode_responses, feed_events, portions, response_rejects)

NUMERIC = {"mag", "lat", "lon", "depth"}

# Made-up feed bodies for the test, covering the dirty shapes the feed sends.
GOOD_EVENT = {"eventID": "ev1", "otime": "2026-01-05T01:02:03Z", "updated": "2026-01-05T01:05:00Z",
              "mag": 4.2, "magType": "mb", "lat": 38.1, "lon": 27.5, "depth": 10, "agency": "XX",
              "status": "A", "estatus": "C", "emode": "a", "felt": True, "region": "WESTERN TURKEY"}
BODIES = [
    json.dumps({"seiscomp": {"events": [GOOD_EVENT, dict(GOOD_EVENT, eventID="ev2", felt=None)],
                             "lastUpdate": "x"}}),
    json.dumps({"seiscomp": {"events": [dict(GOOD_EVENT, originID="o1")]}}),
    json.dumps({"seiscomp": {"events": [{k: v for k, v in GOOD_EVENT.items() if k != "mag"}]}}),
    json.dumps({"seiscomp": {"events": [dict(GOOD_EVENT, mag="4.2")]}}),
    json.dumps({"seiscomp": {"events": []}}),
    "{}",
    json.dumps({"seiscomp": {"events": [GOOD_EVENT]}})[:-7],
    json.dumps({"seiscomp": {"events": [GOOD_EVENT]}}) + " trailing",
    json.dumps({"seiscomp": {"events": [GOOD_EVENT]}}) + "  \n",
    "<html><body>502 Bad Gateway</body></html>",
    "Service unavailable",
    json.dumps({"error": "rate limited"}),
    json.dumps({"seiscomp": {"events": [dict(GOOD_EVENT, region="Ege Denizi çğ 東京")]}}),
    json.dumps({"seiscomp": {"events": [dict(GOOD_EVENT, lat=None, felt=False)]}}),
    json.dumps({"seiscomp": {"events": [1, 2]}}),
    json.dumps([GOOD_EVENT]),
    # Unknown keys may hold anything, also deeply nested or twice the same key.
    json.dumps({"seiscomp": {"events": [dict(GOOD_EVENT, trace="@")]}}).replace('"@"', "[" * 40 + "]" * 40),
    json.dumps({"seiscomp": {"events": [GOOD_EVENT]}, "x": "@"}).replace('"x"', '"x": 1, "x"'),
    json.dumps({"seiscomp": {"events": [GOOD_EVENT]}}) + "{}",
    json.dumps({"seiscomp": {"events": [GOOD_EVENT], "lastUpdate": None}}),
    json.dumps({"seiscomp": {"events": [dict(GOOD_EVENT, felt=1)]}}),
    json.dumps({"seiscomp": {"events": [None]}}),
    json.dumps({"seiscomp": []}),
    "null",
]


def _expected(bodies, statuses):
    rejects, rows = {}, []
    for rid, (body, status) in enumerate(zip(bodies, statuses)):
        if status != 200:
            rejects[rid] = "http_status"
            continue
        try:
            value = json.loads(body)
        except ValueError:
            rejects[rid] = "malformed"
            continue
        ok = isinstance(value, dict)
        events = []
        if ok:
            seis = value.get("seiscomp")
            ok = seis is None or isinstance(seis, dict)
            events = (seis or {}).get("events") if ok else None
            ok = ok and (events is None or isinstance(events, list))
            events = events or []
            for e in events:
                if not isinstance(e, dict):
                    ok = False
                    continue
                for name, _ in EVENT_FIELDS:
                    v = e.get(name)
                    if v is None:
                        continue
                    if name in NUMERIC:
                        ok &= isinstance(v, (int, float)) and not isinstance(v, bool)
                    elif name == "felt":
                        ok &= isinstance(v, bool)
                    else:
                        ok &= isinstance(v, str)
        if not ok:
            rejects[rid] = "malformed"
            continue
        for pos, e in enumerate(events):
            rows.append((rid, pos, e.get("eventID"), e.get("mag"), e.get("felt"), e.get("region"),
                         e.get("lat")))
    return rejects, sorted(rows, key=repr)


def test_feed_decoding_matches_python_json(spark):
    statuses = [200] * len(BODIES) + [500, None]
    bodies = BODIES + [BODIES[0], None]
    rows = [(i, 1000 + i, s, b) for i, (b, s) in enumerate(zip(bodies, statuses))]
    df = spark.createDataFrame(rows, "response_id long, poll_id long, http_status int, body string")
    df = df.selectExpr("*", "TIMESTAMP'2026-01-05 00:00:00' AS received_at")
    want_rejects, want_rows = _expected(bodies, statuses)
    got_rejects = {r["response_id"]: r["reason"] for r in response_rejects(decode_responses(df)).collect()}
    assert got_rejects == want_rejects
    got_rows = sorted(((r["response_id"], r["pos"], r["eventID"], r["mag"], r["felt"], r["region"],
                        r["lat"]) for r in feed_events(df).collect()), key=repr)
    assert got_rows == want_rows


def test_no_infinite_numbers_and_no_half_characters(spark):
    decode = body_decoder()
    body = '{"seiscomp": {"events": [{"mag": %s, "region": "a\\ud83d"}]}}'
    assert decode(body % "1") == [{"mag": 1.0, "region": "a\ufffd"}]
    assert [decode(body % value) for value in ("NaN", "1e999", "Infinity", "1" * 400, "true")] == [None] * 5


def test_a_very_long_body_is_decoded(spark):
    # A made-up body of 40 MB.
    text = json.dumps({"seiscomp": {"events": [GOOD_EVENT, {"region": "@"}]}})
    rows = spark.createDataFrame([(1, 1, 200)], "response_id long, poll_id long, http_status int").withColumns({
        "received_at": F.lit("2026-01-05").cast("timestamp"),
        "body": F.concat(F.lit(text.split("@")[0]), F.repeat(F.lit("x"), 40_000_000), F.lit(text.split("@")[1]))})
    found = feed_events(rows).select("pos", F.length("region")).collect()
    assert [tuple(r) for r in found] == [(0, len(GOOD_EVENT["region"])), (1, 40_000_000)]


def test_large_bodies_reach_python_in_small_batches(spark):
    # Made-up bodies of 200 kB, 40 MB in all, in one partition.
    body = json.dumps({"seiscomp": {"events": [GOOD_EVENT] * 700}})
    responses = spark.range(0, 200, 1, 1).select(
        F.col("id").alias("response_id"), F.col("id").alias("poll_id"), F.current_timestamp().alias("received_at"),
        F.lit(200).alias("http_status"), F.lit(body).alias("body"))
    assert feed_events(responses).count() == 200 * 700
    handed = responses.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r["size"] for r in handed.collect()) < BYTES_HANDED + 2 * len(body)


def test_bodies_are_parsed_in_portions_of_bounded_size():
    sizes = [0, 3, BYTES_AT_ONCE // 2, BYTES_AT_ONCE // 2, 5, None, BYTES_AT_ONCE * 2, 1, 1]
    bodies = pa.array([None if size is None else "x" * size for size in sizes])
    found = list(portions(bodies))
    assert [i for start, length in found for i in range(start, start + length)] == list(range(len(sizes)))
    assert all(length == 1 or sum(size or 0 for size in sizes[start + 1:start + length]) <= BYTES_AT_ONCE for start, length in found)
    assert list(portions(bodies.slice(0, 0))) == []
