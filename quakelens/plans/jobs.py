"""Catalogue jobs: each reads the input tables under one folder and returns a DataFrame.

Every job takes ``(spark, source_dir)`` and optional parameters. Jobs whose
work includes publishing a table (the event table, the staged catalogue, the
mart, quarantines and reports) write it through :class:`TableStore` under the
shared folder before returning the published rows. Event tables are keyed by
``event_id``: one row per id, files holding hash ranges of ids in sorted
order, so a lookup by id reads few row groups.

``now`` is the as-of time of a run, as UTC wall-clock text; it defaults to
:data:`CATALOGUE_AS_OF`, the end of the archived polling span, or to the
``spark.quakelens.now`` setting when that is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quakelens.functions.tiers import depth_tier, mag_tier, seismic_energy
from quakelens.functions.times import TIME_GRAINS, time_grain
from quakelens.operators import deliveries as dl
from quakelens.operators import (
    enrich, exposure, frequency, gaps, history, languages, lookup, metrics, nearest, polls, quality, sequences, upsert)
from quakelens.operators.dashboard import Tile, dashboard
from quakelens.operators.schema import schema_sync as align
from quakelens.plans import catalogue
from quakelens.plans.gazetteer import build_gazetteer, build_release, publish_if_valid
from quakelens.plans.ranking import global_row_number
from quakelens.plans.refresh import change_model, differing_rows, incremental_merge
from quakelens.session import dataset_tag, use_utc
from quakelens.sources import dumps, feed
from quakelens.sources.store import TableStore
from quakelens.sources.tables import read_table

# As-of time of the archived catalogue: the end of its polling span (UTC).
CATALOGUE_AS_OF = "2026-02-02 12:00:00"
# The lookup box used by the recent-events jobs unless another is given.
DEFAULT_BOX = (-30.0, 60.0, -20.0, 150.0)  # lat_min, lat_max, lon_min, lon_max
# Grid cell size of the published place-cell summary, in degrees.
PLACE_CELL_DEG = 5.0


def _now(spark: SparkSession, now: str | None) -> str:
    return now or spark.conf.get("spark.quakelens.now", None) or CATALOGUE_AS_OF


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    use_utc(spark)
    return TableStore.for_dataset(spark, dataset_tag(source_dir))


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, source_dir, n) for n in names]


def _stamp(now: str) -> str:
    return "".join(ch for ch in now if ch.isdigit())


# --------------------------------------------------------------------------
# Feed decoding and the event table
# --------------------------------------------------------------------------

def feed_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived responses decoded to one row per delivered event, in array order."""
    (responses,) = _tables(spark, source_dir, "feed_responses")
    return feed.feed_events(responses)


def response_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived responses that contribute no events, with the reason."""
    (responses,) = _tables(spark, source_dir, "feed_responses")
    store = _store(spark, source_dir)
    decoded = store.publish(feed.decode_responses(responses), "feed_decoded")
    return feed.response_rejects(decoded)


def event_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries with a missing or unreadable time, written to a quarantine table."""
    (deliveries,) = _tables(spark, source_dir, "quake_deliveries")
    store = _store(spark, source_dir)
    return store.publish(dl.event_rejects(deliveries), "quarantine_deliveries")


def deliveries_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted deliveries as typed event rows with the poller's defaults."""
    (deliveries,) = _tables(spark, source_dir, "quake_deliveries")
    return dl.deliveries_typed(deliveries)


def event_upsert(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """The event table after all decoded deliveries, published keyed by event_id."""
    current, deliveries = _tables(spark, source_dir, "quake_events", "quake_deliveries")
    store = _store(spark, source_dir)
    store.publish(dl.event_rejects(deliveries), "quarantine_deliveries")
    result = upsert.upsert(current, catalogue.delivery_arrivals(deliveries),
                           upsert.ntz_literal(_now(spark, now)), catalogue.DELIVERY_ORDER)
    return store.publish(result, "events_upserted", sort_within=["event_id"])


def feed_ingest(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """Archived raw responses decoded and upserted into the stored event table."""
    current, responses = _tables(spark, source_dir, "quake_events", "feed_responses")
    store = _store(spark, source_dir)
    decoded = store.publish(feed.decode_responses(responses), "feed_decoded")
    store.publish(feed.response_rejects(decoded), "quarantine_responses")
    events = feed.explode_events(decoded)
    store.publish(dl.event_rejects(events, ("response_id", "pos")), "quarantine_feed_events")
    arrivals = dl.typed_events(dl.with_parsed_times(events),
                               ["received_at", "response_id", "poll_id", "pos"])
    result = upsert.upsert(current, arrivals, upsert.ntz_literal(_now(spark, now)),
                           catalogue.RESPONSE_ORDER)
    return store.publish(result, "events_ingested", sort_within=["event_id"])


def catalogue_rebuild(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """The current event table from the stored table and the whole feed history.

    The raw responses are checked and parsed once into a written table, which
    the quarantines and the rebuild then read.
    """
    now = _now(spark, now)
    current, responses, deliveries = _tables(spark, source_dir, "quake_events",
                                             "feed_responses", "quake_deliveries")
    store = _store(spark, source_dir)
    decoded = store.publish(feed.decode_responses(responses), "feed_decoded")
    store.publish(feed.response_rejects(decoded), "quarantine_responses")
    events = feed.explode_events(decoded)
    rejects = (dl.event_rejects(events, ("response_id", "pos"))
               .withColumn("poll_id", F.lit(None).cast("bigint"))
               .unionByName(dl.event_rejects(deliveries)
                            .withColumn("response_id", F.lit(None).cast("bigint"))))
    store.publish(rejects, "quarantine_events")
    rebuilt = catalogue.rebuild_events(current, decoded, deliveries, upsert.ntz_literal(now))
    return store.publish(rebuilt, f"events_{_stamp(now)}", sort_within=["event_id"])


def state_changes(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """Change feed of the delivery upsert: inserted, updated or redelivered per event."""
    current, deliveries = _tables(spark, source_dir, "quake_events", "quake_deliveries")
    arrivals = catalogue.delivery_arrivals(deliveries)
    folded = upsert.fold_arrivals(arrivals, catalogue.DELIVERY_ORDER)
    result = upsert.apply_fold(current, folded, upsert.ntz_literal(_now(spark, now)))
    return upsert.state_changes(current, result, folded)


def stale_overwrites(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """Events whose current state came from a stale revision that arrived late."""
    current, deliveries = _tables(spark, source_dir, "quake_events", "quake_deliveries")
    arrivals = catalogue.delivery_arrivals(deliveries)
    folded = upsert.fold_arrivals(arrivals, catalogue.DELIVERY_ORDER)
    result = upsert.apply_fold(current, folded, upsert.ntz_literal(_now(spark, now)))
    return upsert.stale_overwrites(arrivals, result, folded, ["poll_id", "pos"])


def event_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every accepted revision of each event in arrival order, with what it changed."""
    current, deliveries = _tables(spark, source_dir, "quake_events", "quake_deliveries")
    return history.revision_history(current, catalogue.delivery_arrivals(deliveries), catalogue.DELIVERY_ORDER).select(
        "event_id", "revision", "poll_id", "pos", "received_at", "deliveries", "changed", *dl.VALUE_COLUMNS)


def delivery_redundancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often overlapping polls re-send each event and revision."""
    (deliveries,) = _tables(spark, source_dir, "quake_deliveries")
    return polls.delivery_redundancy(catalogue.delivery_arrivals(deliveries))


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries received more than the poll overlap after their revision time."""
    (deliveries,) = _tables(spark, source_dir, "quake_deliveries")
    return polls.late_deliveries(dl.deliveries_typed(deliveries))


# --------------------------------------------------------------------------
# Enrichment, staged catalogue and mart
# --------------------------------------------------------------------------

def enriched_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged catalogue over the stored events, written in full."""
    events, places, countries = _tables(spark, source_dir, "quake_events", "places",
                                        "countries")
    store = _store(spark, source_dir)
    return store.publish(enrich.enriched_events(events, places, countries), "staged")


def nearest_place_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id of and squared planar distance to the nearest place of each stored event."""
    events, places = _tables(spark, source_dir, "quake_events", "places")
    found = enrich.nearest_for_events(events.select("event_id", "lat", "lon"), places)
    return found.select("event_id", "geonameid", "d2")


def geodesic_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """WGS84 distance from each stored event to its nearest place."""
    events, places = _tables(spark, source_dir, "quake_events", "places")
    found = enrich.nearest_for_events(events.select("event_id", "lat", "lon"), places)
    return found.select("event_id", "geonameid", "metres", "fallback")


def place_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places summarised per occupied 5-degree cell."""
    (places,) = _tables(spark, source_dir, "places")
    return nearest.place_cells(places, PLACE_CELL_DEG)


def events_without_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored events whose nearest place has no known country."""
    events, places, countries = _tables(spark, source_dir, "quake_events", "places",
                                        "countries")
    return enrich.events_without_country(events, places, countries)


def mart_refresh(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """Publish the analytics catalogue: the enriched event state after all deliveries there are now."""
    now = _now(spark, now)
    places, countries = _tables(spark, source_dir, "places", "countries")
    store = _store(spark, source_dir)
    staged = enrich.enriched_events(catalogue_rebuild(spark, source_dir, now), places, countries)
    return store.publish(staged, f"mart_{_stamp(now)}")


def mart_rows(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """The published mart for ``now``, refreshing it when none is published yet."""
    now = _now(spark, now)
    store = _store(spark, source_dir)
    table = store.read(f"mart_{_stamp(now)}")
    return table if table is not None else mart_refresh(spark, source_dir, now)


def midnight_check(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """The catalogue's data test: staged events exactly at today's midnight (UTC)."""
    now = _now(spark, now)
    return quality.midnight_check(mart_rows(spark, source_dir, now), lookup.utc_literal(now))


def events_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged catalogue written by origin date, sorted by region and magnitude in files."""
    events, places, countries = _tables(spark, source_dir, "quake_events", "places",
                                        "countries")
    store = _store(spark, source_dir)
    staged = enrich.enriched_events(events, places, countries)
    laid = staged.withColumn("otime_date", F.to_date("otime"))
    return store.publish(laid, "staged_by_date", partition_by=["otime_date"],
                         sort_within=["region", "mag"])


def enriched_refresh_incremental(spark: SparkSession, source_dir: str,
                                 now: str | None = None,
                                 lookback: str = "INTERVAL 1 HOUR") -> DataFrame:
    """Re-enrich events updated within the lookback and merge them into the staged table.

    The staged table is stored by origin date; only the dates that hold a changed
    event are written again, in a new version that takes over all others.
    """
    now = _now(spark, now)
    places, countries = _tables(spark, source_dir, "places", "countries")
    store = _store(spark, source_dir)
    target = store.read("staged_by_date")
    if target is None:
        target = events_layout(spark, source_dir)
    changes_src = catalogue_rebuild(spark, source_dir, now).filter(
        F.col("updated") >= upsert.ntz_literal(now) - F.expr(lookback))
    changes = enrich.enriched_events(changes_src, places, countries)
    merged = incremental_merge(spark, store, "staged_by_date", target, changes)
    return merged.drop("otime_date")


#: Columns that the staging model gains when it carries how an event was confirmed; numbers become doubles.
CONFIRMED_MODEL = (
    "event_id string, otime timestamp, updated_date timestamp, lat double, lon double, agency string, region string, "
    "mag_type string, etl_date timestamp_ntz, country_name string, nearest_place string, distance_km double, "
    "depth double, mag double, status string, felt boolean, otime_date date")


def model_change_merge(spark: SparkSession, source_dir: str, now: str | None = None,
                       lookback: str = "INTERVAL 1 HOUR") -> DataFrame:
    """An incremental staging run after the model changed: the stored table first takes on the new columns.

    Rows that the run doesn't touch get nulls in the added columns. A stored
    value that doesn't fit its new type fails the run and leaves the old table.
    """
    now = _now(spark, now)
    events, places, countries = _tables(spark, source_dir, "quake_events", "places", "countries")
    store = _store(spark, source_dir)
    staged = enrich.enriched_events(events, places, countries).withColumn("otime_date", F.to_date("otime"))
    store.publish(staged, "staged_confirmed", partition_by=["otime_date"], sort_within=["region", "mag"])
    target = change_model(store, "staged_confirmed", T._parse_datatype_string(CONFIRMED_MODEL))
    recent = catalogue_rebuild(spark, source_dir, now).where(
        F.col("updated") >= upsert.ntz_literal(now) - F.expr(lookback))
    changes = enrich.enriched_events(recent, places, countries).join(recent.select("event_id", "status", "felt"), "event_id")
    changes = changes.withColumns({c: F.col(c).cast("double") for c in ("depth", "mag")})
    return incremental_merge(spark, store, "staged_confirmed", target, changes).drop("otime_date")


def staging_gap_repair(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """Repair staged events that incremental runs missed since their revisions came late; returns what was wrong.

    The repaired copy of the staged table is ``staged_repaired`` and its mart
    ``mart_repaired``. Rows that differ in their load time alone stay.
    """
    now = _now(spark, now)
    store = _store(spark, source_dir)
    stored = enriched_refresh_incremental(spark, source_dir, now).withColumn("otime_date", F.to_date("otime"))
    stored = store.publish(stored, "staged_repaired", partition_by=["otime_date"], sort_within=["region", "mag"])
    return repair_staged(spark, store, "staged_repaired", "mart_repaired", stored, mart_refresh(spark, source_dir, now))


def repair_staged(spark: SparkSession, store: TableStore, name: str, mart: str, stored: DataFrame,
                  true: DataFrame) -> DataFrame:
    """Replace the rows of table ``name`` that differ from ``true``, publish ``mart`` from it and return the differences."""
    compared = ["otime", "updated_date", "lat", "lon", "agency", "region", "mag_type", "depth", "mag"]
    found = store.publish(differing_rows(stored, true, "event_id", compared, "updated_date"), f"{name}_differences")
    repaired = incremental_merge(spark, store, name, stored, true.join(found, "event_id", "left_semi"))
    store.publish(repaired.drop("otime_date"), mart)
    return found.withColumnsRenamed({"stored": "stored_updated", "true": "true_updated"})


def gazetteer_switch(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """Enrich all current events from a new gazetteer release; returns events whose place or country changes.

    The release's lookup tables are published first and the mart is enriched
    from them. The table ``mart_switched`` takes the new mart only when it is
    complete, so a run that stops leaves the one before.
    """
    now = _now(spark, now)
    places, countries, lines = _tables(spark, source_dir, "places", "countries", "dump_lines")
    store = _store(spark, source_dir)
    build_release(store, lines)
    events = catalogue_rebuild(spark, source_dir, now)
    new = store.publish(enrich.located_events(events, store.read("release_places"), store.read("release_countries")), "mart_switched")
    old = enrich.located_events(events, places, countries)
    columns = ["geonameid", "nearest_place", "country_name", "distance_km"]
    sides = [rows.select("event_id", *[F.col(c).alias(f"{side}_{c}") for c in columns]) for side, rows in (("old", old), ("new", new))]
    both = events.where("lat is not null and lon is not null").select("event_id").join(sides[0], "event_id", "left").join(
        sides[1], "event_id", "left")
    return both.where("not (old_geonameid <=> new_geonameid and old_country_name <=> new_country_name)").select(
        "event_id", *[f"{side}_{c}" for c in columns for side in ("old", "new")])


def population_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Populated places and their inhabitants within 100 km of every current event."""
    (places,) = _tables(spark, source_dir, "places")
    return exposure.population_exposure(catalogue_rebuild(spark, source_dir), places)


def aftershock_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current events told apart as mainshocks, foreshocks and aftershocks."""
    found = sequences.aftershock_sequences(catalogue_rebuild(spark, source_dir))
    return _store(spark, source_dir).publish(found, "sequences")


def magnitude_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete the catalogue is per country, and how quickly quakes get rarer with magnitude."""
    return frequency.magnitude_frequency(mart_rows(spark, source_dir))


def localized_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest place of every current event, named in each language that the gazetteer knows."""
    places, countries, names = _tables(spark, source_dir, "places", "countries", "alternate_names")
    located = enrich.located_events(catalogue_rebuild(spark, source_dir), places, countries)
    return languages.localized_places(located, names)


# --------------------------------------------------------------------------
# Derived attributes, ordering and time grains over the mart
# --------------------------------------------------------------------------

def event_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth tier and magnitude tier of every catalogue event."""
    mart = mart_rows(spark, source_dir)
    return mart.select("event_id", depth_tier(F.col("depth")).alias("depth_tier"),
                       mag_tier(F.col("mag")).alias("mag_tier"))


def seismic_energy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Radiated seismic energy of every catalogue event."""
    mart = mart_rows(spark, source_dir)
    mag = F.col("mag").cast("double")
    return mart.select("event_id", mag.alias("mag"), seismic_energy(mag).alias("energy_joules"))


def _published_order() -> list:
    """Newest origin time first, null origin times first of all, then event id."""
    return [F.col("otime").desc_nulls_first(), F.col("event_id").asc()]


def newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue in published order with 1-based positions."""
    mart = mart_rows(spark, source_dir).select(
        "event_id", "otime", F.col("mag").cast("double").alias("mag"), "region")
    return global_row_number(mart, _published_order(), "rn").select(
        "rn", "event_id", "otime", "mag", "region")


def catalogue_first_rows(spark: SparkSession, source_dir: str,
                         limit: int | None = None) -> DataFrame:
    """The first rows of the published order, capped at the service's row limit."""
    cap = metrics.MAX_RESULT_ROWS if limit is None else min(limit, metrics.MAX_RESULT_ROWS)
    mart = mart_rows(spark, source_dir).select(
        "event_id", "otime", F.col("mag").cast("double").alias("mag"), "region")
    top = mart.orderBy(*_published_order()).limit(cap)
    # The cap bounds this ranking to at most MAX_RESULT_ROWS rows.
    rn = F.row_number().over(Window.orderBy(*_published_order())).cast("bigint")
    return top.select(rn.alias("rn"), "event_id", "otime", "mag", "region")


def time_grains(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 22 time grains of each catalogue event's origin time."""
    mart = mart_rows(spark, source_dir)
    return mart.select("event_id", *[time_grain(F.col("otime"), g).alias(g)
                                     for g in TIME_GRAINS])


# --------------------------------------------------------------------------
# Metrics
# --------------------------------------------------------------------------

def _metrics(spark: SparkSession, source_dir: str, by: list[str],
             names: list[str] | None = None) -> DataFrame:
    return metrics.metrics_by(mart_rows(spark, source_dir), by, names)


def metrics_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten catalogue metrics over all events."""
    return _metrics(spark, source_dir, [])


def metrics_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per country of the nearest place."""
    return _metrics(spark, source_dir, ["country_name"])


def metrics_by_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per reporting agency."""
    return _metrics(spark, source_dir, ["agency"])


def metrics_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per feed region text."""
    return _metrics(spark, source_dir, ["region"])


def metrics_by_nearest_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per nearest place and country."""
    return _metrics(spark, source_dir, ["nearest_place", "country_name"])


def metrics_by_mag_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per magnitude type."""
    return _metrics(spark, source_dir, ["mag_type"])


def depth_stats_by_depth_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per depth tier."""
    return _metrics(spark, source_dir, ["depth_tier"])


def mag_stats_by_mag_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per magnitude tier."""
    return _metrics(spark, source_dir, ["mag_tier"])


def depth_mag_tier_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per combination of depth tier and magnitude tier."""
    return _metrics(spark, source_dir, ["depth_tier", "mag_tier"])


def distance_stats_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten metrics per country and calendar month of origin time."""
    mart = mart_rows(spark, source_dir).withColumn("month", time_grain(F.col("otime"), "month"))
    ex = metrics.Explorer().with_dimension("month", "month")
    return metrics.metrics_by(mart, ["country_name", "month"], explorer=ex)


def display_metrics_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-country metrics rounded for display: distance and depth whole, magnitude 0.1."""
    return metrics.display_metrics(metrics_by_country(spark, source_dir))


def _counts_by(spark: SparkSession, source_dir: str, grain: str, name: str,
               extra: list[str] | None = None) -> DataFrame:
    mart = mart_rows(spark, source_dir)
    grouped = mart.groupBy(time_grain(F.col("otime"), grain).alias(name), *(extra or []))
    return grouped.agg(metrics.METRICS_BY_NAME["event_count"].aggregate(),
                       metrics.METRICS_BY_NAME["mag_avg"].aggregate(),
                       metrics.METRICS_BY_NAME["mag_max"].aggregate())


def counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per UTC day with mean and greatest magnitude."""
    return _counts_by(spark, source_dir, "day", "day")


def counts_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per week starting on Monday."""
    return _counts_by(spark, source_dir, "week", "week")


def counts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per calendar month."""
    return _counts_by(spark, source_dir, "month", "month")


def counts_by_quarter_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per quarter name, pooled across years."""
    return _counts_by(spark, source_dir, "quarter_name", "quarter_name")


def counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per calendar year."""
    return _counts_by(spark, source_dir, "year_num", "year_num")


def counts_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per UTC hour of day, pooled across days."""
    return _counts_by(spark, source_dir, "hour_of_day_num", "hour_of_day_num")


def counts_by_day_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per weekday name, pooled across weeks."""
    return _counts_by(spark, source_dir, "day_of_week_name", "day_of_week_name")


def agency_weekly_magnitudes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agency and week: event count and magnitude mean, least and greatest."""
    mart = mart_rows(spark, source_dir)
    m = metrics.METRICS_BY_NAME
    return mart.groupBy("agency", time_grain(F.col("otime"), "week").alias("week")).agg(
        m["event_count"].aggregate(), m["mag_avg"].aggregate(), m["mag_min"].aggregate(),
        m["mag_max"].aggregate())


def country_activity_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country of the nearest place and week (from Monday): event count, greatest magnitude.

    Compares how active regions are over time; events without a country form
    their own group.
    """
    mart = mart_rows(spark, source_dir)
    m = metrics.METRICS_BY_NAME
    return mart.groupBy("country_name", time_grain(F.col("otime"), "week").alias("week")).agg(
        m["event_count"].aggregate(), m["mag_max"].aggregate())


def mag_tier_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly event counts per magnitude tier."""
    mart = mart_rows(spark, source_dir)
    return mart.groupBy(mag_tier(F.col("mag")).alias("mag_tier"),
                        time_grain(F.col("otime"), "month").alias("month")).agg(
        metrics.METRICS_BY_NAME["event_count"].aggregate())


def explore(spark: SparkSession, source_dir: str) -> DataFrame:
    """An example exploration: monthly magnitude metrics per country for events of M2+,
    busiest first, capped at the service's row limit."""
    return metrics.explore(
        mart_rows(spark, source_dir),
        dimensions=["country_name", "otime_month"],
        metrics=["event_count", "mag_avg", "mag_max", "depth_avg"],
        filters=["mag >= 2"], metric_filters=["event_count >= 1"],
        order=[("event_count", True), ("country_name", False), ("otime_month", False)])


def custom_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """An exploration over a user-defined dimension: hemisphere and depth class."""
    ex = (metrics.Explorer()
          .with_dimension("hemisphere", "CASE WHEN lat >= 0 THEN 'north' ELSE 'south' END")
          .with_dimension("shallow", "depth <= 70"))
    return metrics.explore(mart_rows(spark, source_dir), ["hemisphere", "shallow"],
                           ["event_count", "mag_avg", "depth_max"], explorer=ex,
                           order=[("hemisphere", False), ("shallow", False)])


def custom_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explorations with user-declared metrics (label, group, rounding, hidden flag)."""
    ex = (metrics.Explorer()
          .with_metric(metrics.custom_metric("lat_avg", "average", "lat", "Latitude (Average)",
                                             ("Position",), 2))
          .with_metric(metrics.custom_metric("agencies", "count_distinct", "agency",
                                             "Agencies (Count)", ("Sources",)))
          .with_metric(metrics.custom_metric("distance_max_km", "max", "distance_km",
                                             "Distance (Maximum)", ("Distance Metrics",), 0,
                                             True)))
    out = metrics.explore(mart_rows(spark, source_dir), ["mag_tier"],
                          ["event_count", "lat_avg", "agencies", "distance_max_km"],
                          explorer=ex, order=[("mag_tier", False)])
    return metrics.display_metrics(out, ex)


#: The saved explorations of the catalogue's dashboard.
DASHBOARD = [
    Tile("overview", (), ("event_count", "mag_max", "depth_avg")),
    Tile("strongest by country", ("country_name",), ("mag_max", "event_count"), ("mag_tier is not null", "mag >= 4"), 20),
    Tile("events by month", ("otime_month",), ("event_count", "mag_avg")),
    Tile("shallow events by tier", ("mag_tier",), ("event_count", "distance_min"), ("depth <= 70",)),
    Tile("busiest agencies", ("agency", "mag_type"), ("event_count", "mag_avg"), ("otime_year_num >= 2026",), 10),
]


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All saved explorations of the dashboard, computed in one pass and published together."""
    return _store(spark, source_dir).publish(dashboard(mart_rows(spark, source_dir), DASHBOARD), "dashboard")


# --------------------------------------------------------------------------
# Recent-event lookups
# --------------------------------------------------------------------------

def _recent(spark: SparkSession, source_dir: str, now: str | None, box) -> DataFrame:
    now = _now(spark, now)
    lat_min, lat_max, lon_min, lon_max = box or DEFAULT_BOX
    return lookup.recent_in_box(mart_rows(spark, source_dir, now), lookup.utc_literal(now),
                                lat_min, lat_max, lon_min, lon_max)


def recent_events_in_box(spark: SparkSession, source_dir: str, now: str | None = None,
                         box: tuple | None = None) -> DataFrame:
    """Recent events inside the box, as the public lookup returns them."""
    return lookup.api_records(_recent(spark, source_dir, now, box))


def recent_events_export(spark: SparkSession, source_dir: str, now: str | None = None,
                         box: tuple | None = None) -> DataFrame:
    """The recent-events records written as JSON Lines files; returns id and JSON text."""
    records = lookup.api_json(lookup.api_records(_recent(spark, source_dir, now, box)))
    store = _store(spark, source_dir)
    version, path = store.new_version_path("recent_events_json")
    records.select("json").write.mode("errorifexists").text(path)
    store.commit("recent_events_json", version, path)
    written = spark.read.text(path)
    return written.select(F.get_json_object("value", "$.event_id").alias("event_id"),
                          F.col("value").alias("json"))


def recent_box_by_mag_tier(spark: SparkSession, source_dir: str, now: str | None = None,
                           box: tuple | None = None) -> DataFrame:
    """Recent events inside the box counted per magnitude tier."""
    rows = _recent(spark, source_dir, now, box)
    return rows.groupBy(mag_tier(F.col("mag")).alias("mag_tier")).agg(
        F.count_distinct("event_id").alias("event_count"),
        F.max(F.col("mag").cast("double")).alias("mag_max"))


# --------------------------------------------------------------------------
# Poll log
# --------------------------------------------------------------------------

def poll_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The updated-time window each poll asked for."""
    (log,) = _tables(spark, source_dir, "feed_polls")
    return polls.poll_windows(log)


def window_predicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each poll's request predicate text."""
    (log,) = _tables(spark, source_dir, "feed_polls")
    return polls.window_predicates(polls.poll_windows(log))


def poll_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored events each successful poll window would have returned."""
    log, events = _tables(spark, source_dir, "feed_polls", "quake_events")
    return polls.poll_replay(polls.poll_windows(log), events)


def poll_outcomes_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily poller health per endpoint."""
    (log,) = _tables(spark, source_dir, "feed_polls")
    return polls.poll_outcomes_by_day(log)


def poll_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of revision time that no successful request of the older poller asked for."""
    (requests,) = _tables(spark, source_dir, "poll_requests")
    return gaps.poll_gaps(requests)


# --------------------------------------------------------------------------
# Gazetteer and quality checks
# --------------------------------------------------------------------------

def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated keys in the stored events and the three gazetteer tables."""
    events, places, names, countries = _tables(spark, source_dir, "quake_events", "places",
                                               "alternate_names", "countries")
    return quality.key_violations({
        "quake_events": (events, "event_id"), "places": (places, "geonameid"),
        "alternate_names": (names, "alternatenameid"), "countries": (countries, "iso_alpha2")})


def country_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose place id names no known place."""
    countries, places = _tables(spark, source_dir, "countries", "places")
    return quality.country_orphans(countries, places)


def alternate_name_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternate names whose place id names no known place."""
    names, places = _tables(spark, source_dir, "alternate_names", "places")
    return quality.alternate_name_orphans(names, places)


def dump_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gazetteer dump line that would abort the bulk load."""
    (lines,) = _tables(spark, source_dir, "dump_lines")
    return dumps.all_violations(lines)


def _load_dump(spark: SparkSession, source_dir: str, file: str, table: str) -> DataFrame:
    (lines,) = _tables(spark, source_dir, "dump_lines")
    return publish_if_valid(_store(spark, source_dir), lines, file, table)


def places_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the place dump; published only when no line is invalid."""
    return _load_dump(spark, source_dir, "places.tsv", "release_places")


def alternate_names_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the alternate-name dump; published only when no line is invalid."""
    return _load_dump(spark, source_dir, "alternate_names.tsv", "release_alternate_names")


def countries_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the country file; published only when no line is invalid."""
    return _load_dump(spark, source_dir, "countries.tsv", "release_countries")


def gazetteer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked lookup tables from the gazetteer as loaded; returns the places table."""
    places, names, countries = _tables(spark, source_dir, "places", "alternate_names",
                                       "countries")
    return build_gazetteer(_store(spark, source_dir), "gazetteer", places, names, countries)


def gazetteer_release_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked lookup tables from the raw lines of a new release; returns the places table."""
    (lines,) = _tables(spark, source_dir, "dump_lines")
    return build_release(_store(spark, source_dir), lines)



# A revised event model: adds the point and the depth tier, drops ``felt``
# and stores magnitude and depth as decimals of 15 significant digits.
REVISED_EVENT_MODEL = (
    "event_id string, otime timestamp_ntz, updated timestamp_ntz, "
    "mag decimal(25,15), mag_type string, lat double, lon double, depth decimal(25,15), "
    "agency string, status string, estatus string, emode string, region string, "
    "etldate timestamp_ntz, the_geom struct<x:double,y:double>, depth_tier string")


def schema_sync(spark: SparkSession, source_dir: str, model: str = REVISED_EVENT_MODEL
                ) -> DataFrame:
    """The stored event table aligned with a changed model before a merge.

    The aligned table is published; the model's own values for added columns
    are filled by the next merge of changed rows.
    """
    (events,) = _tables(spark, source_dir, "quake_events")
    target = T._parse_datatype_string(model) if isinstance(model, str) else model
    return _store(spark, source_dir).publish(align(events, target), "events_aligned")
