"""Mainshocks and the foreshocks and aftershocks that belong to them.

Every event has a window in space and time that grows with its magnitude (Gardner
and Knopoff, 1974). Events are ranked by magnitude; one that lies in the window of
a mainshock ranked above it is dependent, any other is a mainshock itself.

Magnitudes are settled from the greatest down, one band at a time, since what a
great quake explains need not be looked at again. Within a band, rounds settle who
is a mainshock. Events in one small cell lie in each other's windows, so only the
highest of each cell can be one, and it is once no undecided event above it has it
in its window. This way events are compared with few others, also where thousands
lie in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.operators.nearby import cube, judged, spot, touched_cubes, within
from quakelens.session import shared_dir

#: Magnitudes at which a new band begins.
BANDS = (6.5, 5.0, 4.0, 3.0, 2.0)
DAY_S = 86_400.0


def reach_km(mag: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    return F.when(mag >= 6.5, F.pow(F.lit(10.0), 0.032 * mag + 2.7389)).otherwise(F.pow(F.lit(10.0), 0.5409 * mag - 0.547))


def ranked_events(events: DataFrame) -> DataFrame:
    """Events with a time, place and magnitude, their ``rank`` (the least is the highest) and window."""
    usable = " and ".join(f"{c} is not null" for c in ("otime", "mag", "lat", "lon"))
    seconds = F.unix_micros(F.col("otime").cast("timestamp")) / 1e6
    mag = F.col("mag")
    return events.where(usable).where(~F.isnan("mag") & ~F.isnan("lat") & ~F.isnan("lon")).select(
        "event_id", "lat", "lon", mag.alias("mag"), seconds.alias("at_s"), spot(F.col("lat"), F.col("lon")).alias("spot"),
        F.struct((-mag).alias("less"), "otime", "event_id").alias("rank"),
        reach_km(mag).alias("km"), (reach_days(mag) * DAY_S).alias("span_s"))


def in_windows(owners: DataFrame, events: DataFrame, km: float, span_s: float) -> DataFrame:
    """``event_id, owner``: the rank of every one of ``owners`` that is above an event and has it in its window.

    ``km`` and ``span_s`` are the greatest reach of ``owners``; a window touches
    at most two cubes and slots of twice that size on each side.
    """
    km, span_s = 2 * km, 2 * span_s
    slot = F.floor(F.col("at_s") / span_s)
    slots = F.sequence(F.floor((F.col("at_s") - F.col("span_s") - 1e-3) / span_s), F.floor((F.col("at_s") + F.col("span_s") + 1e-3) / span_s))
    asking = owners.select(
        F.col("rank").alias("owner"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), F.col("spot").alias("o_spot"),
        F.col("at_s").alias("o_s"), F.col("span_s").alias("o_span"), F.col("km").alias("o_km"),
        F.explode(touched_cubes(F.col("spot"), F.col("km"), km)).alias("cube"), slots.alias("slots"),
    ).withColumn("slot", F.explode("slots")).drop("slots")
    placed = events.select("event_id", "rank", "lat", "lon", "spot", "at_s", cube(F.col("spot"), km).alias("cube"), slot.alias("slot"))
    pairs = asking.join(placed, ["cube", "slot"]).where("owner < rank and abs(at_s - o_s) <= o_span")
    found = judged(pairs, F.col("o_km"), "o_spot", "spot").select(
        "event_id", "owner", "sure", "o_km", "o_lat", "o_lon", "lat", "lon").checkpoint()
    sure, close = found.where("sure").select("event_id", "owner"), found.where("not sure")
    if close.isEmpty():  # hardly any pair is that close to the limit
        return sure
    return sure.union(within(close, F.col("o_km"), ("o_lat", "o_lon"), ("lat", "lon")).select("event_id", "owner"))


def band_mainshocks(band: DataFrame, km: float, span_s: float, least_km: float, least_s: float) -> DataFrame:
    """The mainshocks among events of similar magnitude, none of which lies in a greater one's window."""
    # Two events in such a cell are less than the least reach apart.
    cell = [cube(F.col("spot"), least_km / 2).alias("cube"), F.floor(F.col("at_s") / (least_s / 2)).alias("slot")]
    found, undecided = None, band
    while not undecided.isEmpty():
        highest = undecided.groupBy(*cell).agg(F.min("rank").alias("rank")).select("rank.event_id")
        candidates = undecided.join(highest, "event_id", "left_semi").checkpoint()
        held = in_windows(undecided, candidates, km, span_s).select("event_id").distinct()
        settled = candidates.join(held, "event_id", "left_anti").checkpoint()
        found = settled if found is None else found.union(settled)
        gone = in_windows(settled, undecided, km, span_s).select("event_id").union(settled.select("event_id")).distinct()
        undecided = undecided.join(gone, "event_id", "left_anti").checkpoint()
    return found if found is not None else band


def aftershock_sequences(events: DataFrame) -> DataFrame:
    """``event_id, mainshock_id, role`` of every event with a time, place and magnitude.

    ``mainshock_id`` is the highest-ranked mainshock whose window holds the event
    (a mainshock's own id); ``role`` is 'mainshock', 'foreshock' (dependent and
    earlier than its mainshock) or 'aftershock'. Windows of dependent events count
    for nothing, so sequences don't chain. Events rank by greater magnitude, then
    earlier time, then id. ``event_id`` must be unique.
    """
    shared_dir(events.sparkSession)
    left = ranked_events(events).checkpoint()
    results = left.limit(0).select("event_id", F.col("event_id").alias("mainshock_id"), F.lit("").alias("role"))
    for least in (*BANDS, float("-inf")):
        band = left.where(F.col("mag") >= least)
        km, span_s, least_km, least_s = band.agg(F.max("km"), F.max("span_s"), F.min("km"), F.min("span_s")).first()
        if km is None:
            continue
        mains = band_mainshocks(band, km, span_s, least_km, least_s)
        # All events below, also those of later bands, get the highest mainshock of this one.
        owned = in_windows(mains, left, km, span_s).groupBy("event_id").agg(F.min("owner").alias("owner")).checkpoint()
        role = F.when(F.col("rank.otime") < F.col("owner.otime"), "foreshock").otherwise("aftershock")
        results = results.union(mains.select("event_id", "event_id", F.lit("mainshock"))).union(
            left.join(owned, "event_id").select("event_id", "owner.event_id", role))
        left = left.where(F.col("mag") < least).join(owned, "event_id", "left_anti").checkpoint()
    return results
