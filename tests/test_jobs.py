"""Whole jobs over the input folders: equal results by different routes, and brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from quakelens.operators import enrich, metrics
from quakelens.plans import jobs
from quakelens.sources import backfill

FOLDERS = ["sf0.001", "odd"]


def _rows_without(df, *drop):
    return spark_rows(df.drop(*drop))


def test_sliced_backfill_equals_batch_upsert(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    _, batch = _rows_without(jobs.event_upsert(spark, source), "etldate")
    _, sliced = _rows_without(backfill.feed_backfill_job(spark, source), "etldate")
    assert sliced == batch, diff(sliced, batch)


def test_metrics_by_country_equal_plain_aggregation(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    mart = jobs.mart_rows(spark, source).toPandas()
    got = {r["country_name"]: r for r in jobs.metrics_by_country(spark, source).collect()}
    assert len(got) == mart["country_name"].nunique(dropna=False)
    for name, group in mart.groupby("country_name", dropna=False):
        key = None if isinstance(name, float) and math.isnan(name) else name
        row = got[key]
        assert row["event_count"] == group["event_id"].nunique()
        assert row["mag_max"] == pytest.approx(float(group["mag"].astype(float).max()))
        assert row["depth_avg"] == pytest.approx(float(group["depth"].astype(float).mean()))
        dist = group["distance_km"].dropna()
        if len(dist):
            assert row["distance_min"] == pytest.approx(float(dist.min()))


def test_explore_caps_rows_and_orders(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    mart = jobs.mart_rows(spark, source)
    out = metrics.explore(mart, ["event_id"], ["mag_max"], order=[("mag_max", True)], limit=7)
    rows = out.collect()
    assert len(rows) == 7
    mags = [r["mag_max"] for r in rows]
    assert mags == sorted(mags, reverse=True)


def test_first_rows_are_the_head_of_the_published_order(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    full = [tuple(r) for r in jobs.newest_first(spark, source).orderBy("rn").collect()]
    head = [tuple(r) for r in jobs.catalogue_first_rows(spark, source).orderBy("rn").collect()]
    assert head == full[:metrics.MAX_RESULT_ROWS]
    assert [r[0] for r in full] == list(range(1, len(full) + 1))


def test_recent_events_in_box_equal_plain_filter(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    # Recent: at or after midnight UTC at the start of the day before the as-of time.
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    lat_min, lat_max, lon_min, lon_max = jobs.DEFAULT_BOX
    mart = jobs.mart_rows(spark, source).select("event_id", "otime", "lat", "lon").collect()
    want = {r["event_id"] for r in mart
            if None not in (r["otime"], r["lat"], r["lon"])
            and r["otime"].astimezone(dt.timezone.utc) >= start
            and lat_min <= r["lat"] <= lat_max and lon_min <= r["lon"] <= lon_max}
    got = [r["event_id"] for r in jobs.recent_events_in_box(spark, source).collect()]
    assert sorted(got) == sorted(want)


def test_incremental_refresh_replaces_only_recent_events(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    now = jobs.CATALOGUE_AS_OF
    staged_cols, staged = spark_rows(jobs.enriched_events(spark, source))
    rebuilt = jobs.catalogue_rebuild(spark, source, now)
    places, countries = (spark.read.parquet(os.path.join(source, f"{n}.parquet"))
                         for n in ("places", "countries"))
    recent = rebuilt.filter(F.col("updated") >= F.lit(now).cast("timestamp_ntz")
                            - F.expr("INTERVAL 1 HOUR"))
    _, changes = spark_rows(enrich.enriched_events(recent, places, countries))
    changed_ids = {r[0] for r in changes}
    want = sorted([r for r in staged if r[0] not in changed_ids] + changes, key=repr)
    cols, got = spark_rows(jobs.enriched_refresh_incremental(spark, source, now))
    assert cols == staged_cols
    assert got == want, diff(got, want)
    assert changed_ids


def test_country_activity_by_week_equals_plain_grouping(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = jobs.mart_rows(spark, source).select("event_id", "country_name", "otime", "mag").collect()
    want = {}
    for r in rows:
        if r["otime"] is None:
            week = None
        else:
            t = r["otime"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            day = dt.datetime(t.year, t.month, t.day)
            week = day - dt.timedelta(days=day.weekday())
        ids, best = want.get((r["country_name"], week), (set(), None))
        ids.add(r["event_id"])
        mag = None if r["mag"] is None else float(r["mag"])
        best = mag if best is None else (best if mag is None else max(best, mag))
        want[(r["country_name"], week)] = (ids, best)
    got = {}
    for r in jobs.country_activity_by_week(spark, source).collect():
        week = None if r["week"] is None else \
            r["week"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        got[(r["country_name"], week)] = (r["event_count"], r["mag_max"])
    assert got == {k: (len(ids), best) for k, (ids, best) in want.items()}


def test_export_writes_one_json_object_per_recent_event(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    recent = {r["event_id"]: r for r in jobs.recent_events_in_box(spark, source).collect()}
    exported = jobs.recent_events_export(spark, source).collect()
    assert sorted(r["event_id"] for r in exported) == sorted(recent)
    keys = ["event_id", "otime", "lat", "lon", "mag", "depth", "region", "country_name",
            "nearest_place"]
    for r in exported:
        obj = json.loads(r["json"])
        assert list(obj) == keys
        want = recent[obj["event_id"]]
        t = want["otime"].astimezone(dt.timezone.utc)
        assert obj["otime"] == t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        for k in ("lat", "lon", "mag", "depth"):
            assert isinstance(obj[k], (int, float)) and obj[k] == pytest.approx(float(want[k]))
        for k in ("region", "country_name", "nearest_place"):
            assert obj[k] == want[k]
