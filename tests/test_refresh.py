"""Refreshes: they see new inputs, survive runs without changes, and keep empty tables readable."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelens.operators.metrics import Explorer, explore
from quakelens.plans import jobs
from quakelens.sources.store import TableStore


def test_a_refresh_sees_deliveries_that_came_since_the_last_one(spark, data_root, tmp_path):
    source = tmp_path / "tables"
    source.mkdir()
    for table in Path(data_root, "sf0.001").iterdir():
        # Contents only: the input tables may be read-only.
        shutil.copyfile(table, source / table.name)
    before = jobs.mart_refresh(spark, str(source)).count()
    path = f"{source}/quake_deliveries.parquet"
    one = spark.read.parquet(path).where("otime like '2026%Z' and updated like '2026%Z'").limit(1)
    # An invented event, delivered after the first refresh.
    more = spark.read.parquet(path).unionByName(one.withColumn("eventID", F.lit("made-up-event")))
    more.write.parquet(f"{tmp_path}/more.parquet")
    (source / "quake_deliveries.parquet").unlink()
    shutil.copytree(f"{tmp_path}/more.parquet", path)
    after = jobs.mart_refresh(spark, str(source))
    assert after.count() == before + 1
    assert after.where("event_id = 'made-up-event'").count() == 1


def test_filters_and_expressions_can_use_declared_dimensions(spark, data_root):
    mart = jobs.mart_rows(spark, f"{data_root}/sf0.001")
    tier = explore(mart, ["mag_tier"], []).orderBy("mag_tier").first()[0]
    ex = Explorer().with_dimension("label", "concat('tier ', mag_tier)")
    found = explore(mart, ["label"], ["event_count"], filters=[f"mag_tier = '{tier}'"], explorer=ex).collect()
    expected = mart.select(Explorer().dimensions["mag_tier"].alias("t")).where(
        F.col("t") == tier).count()
    assert [tuple(r) for r in found] == [(f"tier {tier}", expected)]


def stored_events(spark, store, code="7"):
    """A table of invented events on three dates and one without a date."""
    rows = spark.sql("select * from values ('a', '2026-01-01', 1.5), ('b', '2026-01-02', 2.5), ('c', '2026-01-02', 3.5), "
                     "('d', '2026-01-03', 4.5), ('e', null, 5.5) as t(event_id, day, mag)").selectExpr(
        "event_id", "cast(day as timestamp_ntz) otime", "'r' region", "cast(mag as decimal(25,15)) mag", f"'{code}' code",
        "cast(day as date) otime_date")
    return store.publish(rows, "events", partition_by=["otime_date"])


def test_late_revisions_are_repaired_once(spark, data_root):
    source = f"{data_root}/sf0.001"
    found = jobs.staging_gap_repair(spark, source)
    store = jobs._store(spark, source)
    true = {r["event_id"]: r for r in jobs.mart_rows(spark, source).collect()}
    stored = {r["event_id"]: r for r in jobs.enriched_refresh_incremental(spark, source).collect()}
    compared = [c for c in jobs.mart_rows(spark, source).columns if c != "etl_date"]
    wanted = {e: "missing" if e not in stored else "stale" for e, row in true.items()
              if e not in stored or any(row[c] != stored[e][c] for c in compared)}
    assert wanted and {r["event_id"]: r["problem"] for r in found.collect()} == wanted
    repaired = {r["event_id"]: r for r in store.read("mart_repaired").collect()}
    assert repaired.keys() == true.keys() and all(repaired[e][c] == true[e][c] for e in true for c in compared)
    assert all(repaired[e]["etl_date"] == (true if e in wanted else stored)[e]["etl_date"] for e in true)
    second = jobs.repair_staged(spark, store, "staged_repaired", "mart_repaired", store.read("staged_repaired"),
                                jobs.mart_rows(spark, source))
    assert second.count() == 0


def test_a_model_change_reaches_stored_rows_and_changes(spark, data_root):
    source = f"{data_root}/sf0.001"
    merged = {r["event_id"]: r for r in jobs.model_change_merge(spark, source).collect()}
    plain = {r["event_id"]: r for r in jobs.enriched_refresh_incremental(spark, source).collect()}
    kept = {r["event_id"] for r in jobs.enriched_events(spark, source).collect() if plain[r["event_id"]] == r}
    rebuilt = {r["event_id"]: r for r in jobs.catalogue_rebuild(spark, source).collect()}
    assert merged.keys() == plain.keys() and kept and kept != set(plain)
    for event, row in merged.items():
        assert row["nearest_place"] == plain[event]["nearest_place"] and "alternate_names" not in row
        assert row["mag"] == (None if plain[event]["mag"] is None else float(plain[event]["mag"]))
        assert (row["status"], row["felt"]) == ((None, None) if event in kept else (
            rebuilt[event]["status"], rebuilt[event]["felt"]))


def test_a_switch_reports_changed_places_and_a_stopped_one_keeps_the_mart(spark, data_root, monkeypatch):
    source = f"{data_root}/sf0.001"
    changed = {r["event_id"]: r for r in jobs.gazetteer_switch(spark, source).collect()}
    store = jobs._store(spark, source)
    new = {r["event_id"]: r for r in store.read("mart_switched").collect()}
    old = {r["event_id"]: r for r in jobs.mart_rows(spark, source).collect()}
    assert changed
    for event, row in old.items():
        if event in changed:
            assert (changed[event]["old_nearest_place"], changed[event]["new_nearest_place"]) == (
                row["nearest_place"], new[event]["nearest_place"])
            assert changed[event]["old_geonameid"] != changed[event]["new_geonameid"] or (
                row["country_name"] != new[event]["country_name"])
        else:
            assert row["country_name"] == new[event]["country_name"]
    monkeypatch.setattr(TableStore, "commit", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.publish(store.read("mart_switched").limit(1), "mart_switched")
    monkeypatch.undo()
    assert store.read("mart_switched").count() == len(new)
