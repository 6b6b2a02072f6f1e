"""Physical plans: no events-by-places product, no Python in the catalogue, filters at the scan."""

from __future__ import annotations

import os

from quakelens.operators import enrich
from quakelens.operators.lookup import recent_in_box, utc_literal
from quakelens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_has_no_product_and_no_python(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    events, places, countries = (spark.read.parquet(os.path.join(source, f"{n}.parquet"))
                                 for n in ("quake_events", "places", "countries"))
    plan = _plan(enrich.enriched_events(events, places, countries))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
               "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan, op


def test_recent_lookup_pushes_its_filters_to_the_scan(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    mart = jobs.mart_rows(spark, source)
    rows = recent_in_box(mart, utc_literal("2026-02-02 12:00:00"), -30, 60, -20, 150)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(rows)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "PushedFilters: [IsNotNull(otime)" in scan[0]
    assert "GreaterThanOrEqual(lat,-30.0)" in scan[0] and "LessThanOrEqual(lon,150.0)" in scan[0]
