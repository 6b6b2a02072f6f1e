"""How many people live near each event.

Places are summed up per small cube of space, and each event point looks at the
cubes that its reach touches. A cube that lies wholly within reach counts with
its sums; only the places of cubes at the edge are compared one by one. So the
work grows with the length of the circle's edge and not with all places in it.

Events meet whole cubes with their places, and what they find is summed up where
they meet. So neither the cubes nor the places near an event are ever written as
rows of their own, however densely the globe is settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelens.operators.nearby import cube, longest_way, spot, straight_km, touched_cubes, within
from quakelens.session import shared_dir

REACH_KM = 100.0
#: Cubes whose sums are used as a whole, and the larger ones by which events find them.
SUMMED_KM, FOUND_KM = 12.5, 100.0
#: Places of a small cube that are kept in one row, about.
PLACES_AT_ONCE = 256


def populated_places(places: DataFrame) -> DataFrame:
    """Distinct populated places with coordinates; ids with differing rows are left out.

    Other classes, such as whole countries, would count people twice.
    """
    # Equal rows have equal hashes; hashing skips nulls, so which columns are null is hashed too.
    content = [*places.columns, *[F.col(c).isNull() for c in places.columns]]
    hashes = [F.xxhash64(F.lit(seed), *content) for seed in (0, 1)]
    rows = places.select("geonameid", (F.col("fclass") == "P").alias("populated"), "latitude", "longitude", "population",
                         hashes[0].alias("h0"), hashes[1].alias("h1"))
    clear = rows.groupBy("geonameid").agg(
        *[F.first(c).alias(c) for c in ("populated", "latitude", "longitude", "population")],
        *[(F.min(h) == F.max(h)).alias(h) for h in ("h0", "h1")]).where("h0 and h1")
    return clear.where("populated and latitude is not null and longitude is not null")


def settled_cubes(places: DataFrame) -> DataFrame:
    """``large, small, places, people, spots``: the populated places of each small cube and their sums.

    A cube of many places has several rows.
    """
    sums = [F.count(F.lit(1)).alias("places"), F.sum(F.coalesce("population", F.lit(0))).alias("people")]
    # Places with equal coordinates are near or far together.
    points = populated_places(places).groupBy("latitude", "longitude").agg(*sums).withColumn(
        "spot", spot(F.col("latitude"), F.col("longitude"))).withColumns(
        {"small": cube(F.col("spot"), SUMMED_KM), "large": cube(F.col("spot"), FOUND_KM)}).checkpoint()
    rows = points.groupBy("small").agg(F.ceil(F.count(F.lit(1)) / PLACES_AT_ONCE).alias("rows"))
    part = F.pmod(F.xxhash64("latitude", "longitude"), F.col("rows")).alias("part")
    return points.join(rows, "small").groupBy("large", "small", part).agg(
        F.sum("places").alias("places"), F.sum("people").alias("people"),
        F.collect_list(F.struct("latitude", "longitude", "spot", "places", "people")).alias("spots")).drop("part").checkpoint()


def population_exposure(events: DataFrame, places: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """``event_id, places_near, people_near``: populated places within ``reach_km`` of each event, and their people.

    Both are 0 if no place is that near and null if a coordinate of the event
    is. Unknown populations count as 0. Distances run over the globe, so the
    180th meridian and the poles are no border.
    """
    shared_dir(events.sparkSession)
    cubes = settled_cubes(places)
    asked = events.where("lat is not null and lon is not null").select("lat", "lon").distinct().withColumn(
        "at", spot(F.col("lat"), F.col("lon")))
    # The globe's surface touches few large cubes, so every task can know which of them have places.
    reached = asked.select("lat", "lon", "at", F.explode(touched_cubes(F.col("at"), F.lit(reach_km), FOUND_KM)).alias("large")).join(
        F.broadcast(cubes.select("large").distinct()), "large", "left_semi")
    middle = F.struct(*[((F.col("small")[axis] + 0.5) * SUMMED_KM).alias(axis) for axis in ("x", "y", "z")])
    half = SUMMED_KM * 3 ** 0.5 / 2
    met = reached.join(cubes, "large").withColumn("away", straight_km(F.col("at"), middle)).where(
        F.col("away") <= reach_km + half + 1e-6)
    # A cube within reach counts like a single place at the event itself.
    whole = F.array(F.struct(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.col("at").alias("spot"),
                             "places", "people"))
    inside = longest_way(F.col("away") + half) <= reach_km - 1e-6
    found = met.select("lat", "lon", "at", F.inline(F.when(inside, whole).otherwise(F.col("spots"))))
    near = found.withColumn("straight", straight_km(F.col("at"), F.col("spot"))).where(F.col("straight") <= reach_km + 1e-6)
    # Only the few places within metres of the limit stay apart until their exact distance is known.
    sure = longest_way(F.col("straight")) <= reach_km - 1e-6
    summed = near.groupBy("lat", "lon", *[F.when(~sure, F.col(c)).alias(c) for c in ("latitude", "longitude")]).agg(
        F.sum("places").alias("places"), F.sum("people").alias("people")).withColumn("sure", F.col("latitude").isNull())
    counted = within(summed, F.lit(reach_km), ("lat", "lon"), ("latitude", "longitude")).groupBy("lat", "lon").agg(
        F.sum("places").alias("places"), F.sum("people").alias("people"))
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return events.select("event_id", "lat", "lon").join(counted, ["lat", "lon"], "left").select(
        "event_id", F.when(known, F.coalesce("places", F.lit(0))).cast("bigint").alias("places_near"),
        F.when(known, F.coalesce("people", F.lit(0))).cast("bigint").alias("people_near"))
