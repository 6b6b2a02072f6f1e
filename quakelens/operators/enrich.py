"""Reverse geocoding of events: nearest place, distance to it and its country.

The staged catalogue row of an event carries the name and alternate names of
the nearest place (planar degrees, see :mod:`quakelens.operators.nearest`), the
WGS84 ellipsoid distance to that place in km, and the name of the country
whose code equals the place's country code. An event without coordinates
keeps its row with empty place columns; when the gazetteer has no usable
place at all there are no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelens.functions.geo import with_geodesic_distance
from quakelens.functions.tiers import numeric15
from quakelens.functions.times import utc_instant
from quakelens.operators.nearest import grid_depth, nearest_points, place_points
from quakelens.session import shared_dir

# A country file lists one row per country; beyond this many rows the lookup
# is joined by shuffle instead of broadcast.
COUNTRY_BROADCAST_LIMIT = 10_000

STAGED_COLUMNS = ["event_id", "otime", "updated_date", "lat", "lon", "agency", "region",
                  "mag_type", "etl_date", "country_name", "nearest_place", "alternate_names",
                  "distance_km", "depth", "mag"]


def country_names(countries: DataFrame) -> DataFrame:
    """One name per country code (the lowest, should a code repeat)."""
    return countries.groupBy(F.col("iso_alpha2").alias("code")).agg(
        F.min("name").alias("country_name"))


def _small_lookup(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast a lookup table only after checking its size."""
    return F.broadcast(df) if df.count() <= limit else df


def search_points(places: DataFrame) -> tuple[DataFrame, int]:
    """The distinct place points and the grid depth that a search among them needs.

    The points feed the grid sizing, the search and the attribute join; they are
    written once to the shared checkpoint folder rather than aggregated from the
    places each time.
    """
    shared_dir(places.sparkSession)
    points = place_points(places).checkpoint(eager=True)
    return points, grid_depth(points)


def nearest_for_events(events: DataFrame, places: DataFrame,
                       points: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Nearest place of every event with coordinates, with distance.

    Returns the event columns plus ``geonameid, place_name, place_country,
    place_alternatenames, place_lat, place_lon, d2, metres, fallback``.
    The search and the distance run once per distinct event point. ``points``
    are the :func:`search_points` of ``places``, for callers that search often.
    """
    pts, depth = points or search_points(places)
    ev_pts = (events.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select(F.col("lon").alias("ex"), F.col("lat").alias("ey")).distinct())
    nn = nearest_points(ev_pts, pts, depth)
    nn = with_geodesic_distance(nn, "ey", "ex", "py", "px")
    attrs = pts.select("px", "py", F.col("country").alias("place_country"),
                       F.col("alternatenames").alias("place_alternatenames"))
    nn = nn.join(attrs, ["px", "py"])
    ev = events.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return ev.join(nn, (ev["lon"] == nn["ex"]) & (ev["lat"] == nn["ey"])).select(
        *[ev[c] for c in ev.columns], F.col("gid").alias("geonameid"),
        F.col("gname").alias("place_name"), "place_country", "place_alternatenames",
        F.col("py").alias("place_lat"), F.col("px").alias("place_lon"), "d2", "metres",
        "fallback")


def _events_without_point(events: DataFrame, places: DataFrame) -> DataFrame:
    """Events with a null coordinate, kept only when some place is usable.

    Whether any place has both coordinates is one scalar, found by a job that
    stops at the first such place.
    """
    usable = places.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    without = events.filter(F.col("lat").isNull() | F.col("lon").isNull())
    return without if usable.limit(1).count() > 0 else without.limit(0)


def enriched_events(events: DataFrame, places: DataFrame, countries: DataFrame,
                    points: tuple[DataFrame, int] | None = None) -> DataFrame:
    """The staged catalogue: one enriched row per event (15 columns).

    ``events`` is the stored event table (``event_id, otime, updated, lat, lon,
    agency, region, mag_type, etldate, depth, mag``); ``points`` are as in
    :func:`nearest_for_events`.
    """
    return located_events(events, places, countries, points).select(*STAGED_COLUMNS)


def located_events(events: DataFrame, places: DataFrame, countries: DataFrame,
                   points: tuple[DataFrame, int] | None = None) -> DataFrame:
    """The rows of :func:`enriched_events` with the ``geonameid`` of the nearest place."""
    base = events.select("event_id", "otime", "updated", "lat", "lon", "agency", "region",
                         "mag_type", "etldate", "depth", "mag")
    with_point = nearest_for_events(base, places, points)
    no_point = _events_without_point(base, places)
    for c, t in [("geonameid", "bigint"), ("place_name", "string"), ("place_country", "string"),
                 ("place_alternatenames", "string"), ("metres", "double")]:
        no_point = no_point.withColumn(c, F.lit(None).cast(t))
    rows = with_point.select(*no_point.columns).unionByName(no_point)
    names = _small_lookup(country_names(countries), COUNTRY_BROADCAST_LIMIT)
    rows = rows.join(names, rows["place_country"] == names["code"], "left")
    return rows.select(
        "event_id",
        utc_instant(F.col("otime")).alias("otime"),
        utc_instant(F.col("updated")).alias("updated_date"),
        "lat", "lon", "agency", "region", "mag_type",
        F.col("etldate").alias("etl_date"),
        "country_name",
        F.col("place_name").alias("nearest_place"),
        F.col("place_alternatenames").alias("alternate_names"),
        (F.col("metres") / 1000).alias("distance_km"),
        numeric15(F.col("depth")).alias("depth"),
        numeric15(F.col("mag")).alias("mag"),
        "geonameid",
    )


def events_without_country(events: DataFrame, places: DataFrame,
                           countries: DataFrame) -> DataFrame:
    """Events whose nearest place has a null country code or one not in the country file."""
    found = nearest_for_events(events.select("event_id", "lat", "lon"), places)
    codes = countries.select(F.col("iso_alpha2").alias("code")).distinct()
    return (found.join(codes, found["place_country"] == codes["code"], "left_anti")
            .select("event_id", F.col("place_name").alias("nearest_place"),
                    "place_country"))
