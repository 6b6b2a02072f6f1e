"""The sliced feed source: one partition per slice, answers decoded like archived responses."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest

from quakelens.sources import backfill, feed
from quakelens.sources.store import TableStore


def test_slice_windows_cover_the_span():
    start, end = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 5, 30)
    got = backfill.slice_windows(start, end, dt.timedelta(hours=2))
    assert got == [(0, start, dt.datetime(2026, 1, 1, 2)),
                   (1, dt.datetime(2026, 1, 1, 2), dt.datetime(2026, 1, 1, 4)),
                   (2, dt.datetime(2026, 1, 1, 4), end)]
    assert backfill.cursor_text_py(dt.datetime(2026, 1, 5, 3, 4, 5, 120000)) == "2026,1,5,03,4,5,12"


def test_file_transport_reads_one_answer_per_slice(spark):
    folder = tempfile.mkdtemp(prefix="slices-")
    # Made-up provider answers for the test: plain, gzip, malformed; slice 3 is missing.
    event = {"eventID": "ev1", "otime": "2026-01-01T00:30:00Z", "updated": "2026-01-01T00:40:00Z",
             "mag": 3.1, "lat": 1.0, "lon": 2.0}
    bodies = {0: json.dumps({"seiscomp": {"events": [event, dict(event, eventID="ev2")]}}).encode(),
              1: gzip.compress(json.dumps({"seiscomp": {"events": [event]}}).encode()),
              2: b'{"seiscomp": {"events": [{"eventID": "x"'}
    for slice_id, raw in bodies.items():
        with open(os.path.join(folder, f"slice-{slice_id}.json"), "wb") as fh:
            fh.write(raw)
    backfill.register(spark)
    raw = (spark.read.format("quakefeed")
           .option("start", "2026-01-01T00:00:00").option("end", "2026-01-01T04:00:00")
           .option("step_minutes", "60").option("transport", "files").option("path", folder)
           .load())
    assert raw.rdd.getNumPartitions() == 4
    rows = {r["slice_id"]: r for r in raw.collect()}
    assert rows[1]["content_encoding"] == "gzip"
    assert rows[3]["transport_error"] == "missing" and rows[3]["http_status"] is None
    assert rows[0]["predicate"] == "(updated>=2026,1,1,00,0,0) and updated<=2026,1,1,01,0,0"
    decoded = feed.decode_responses(backfill.slice_responses(raw))
    rejects = {r["response_id"]: r["reason"] for r in feed.response_rejects(decoded).collect()}
    assert rejects == {2: "malformed", 3: "http_status"}
    events = sorted((r["response_id"], r["pos"], r["eventID"])
                    for r in feed.explode_events(decoded).collect())
    assert events == [(0, 0, "ev1"), (0, 1, "ev2"), (1, 0, "ev1")]


def test_a_slice_is_asked_for_again_after_a_failure(monkeypatch):
    answers = iter([(None, None, None, "reset"), (503, None, "busy", None), (200, "identity", "{}", None)])
    monkeypatch.setattr(backfill, "_fetch_http", lambda *args: next(answers))
    reader = backfill.FeedSliceReader({"start": "2026-01-01T00:00:00", "end": "2026-01-01T01:00:00", "url": "none",
                                       "wait_seconds": "0"})
    (row,) = reader.read(reader.partitions()[0])
    assert row[4:] == (200, "identity", "{}", None)


def test_a_slice_without_an_answer_fails_the_job_by_name(spark, tmp_path):
    backfill.register(spark)
    (tmp_path / "slice-0.json").write_text("{}")
    raw = (spark.read.format("quakefeed").option("start", "2026-01-01T00:00:00").option("end", "2026-01-01T02:00:00")
           .option("transport", "files").option("path", str(tmp_path)).option("wait_seconds", "0").load())
    store = TableStore(spark, f"{tmp_path}/tables")
    with pytest.raises(backfill.SlicesFailed, match="slice 1 .*2026,1,1,01.*missing"):
        backfill.fetched_responses(store, raw)
    (tmp_path / "slice-1.json").write_text("{}")
    assert backfill.fetched_responses(store, raw).count() == 2
