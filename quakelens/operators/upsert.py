"""Keyed upsert of event revisions into the stored event table.

Per event id, in arrival order: the origin time is frozen at the stored row's
value (or, for a new id, at its first accepted arrival's), every other column
comes from the last accepted arrival, even when that revision is older than
one seen before, and the load time is stamped on every id that had an
accepted arrival. Stored rows without arrivals stay as they are.

The fold is an aggregation, not a per-row loop: ``min``/``max`` over a struct
led by the arrival key pick the first and last arrival of each id. Both are
combined map-side before the shuffle, so an id that holds a large share of
all deliveries costs one row per map partition, not one task's worth of rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.functions.geo import point
from quakelens.operators.deliveries import VALUE_COLUMNS

EVENT_COLUMNS = ["event_id", "otime", "updated", "mag", "mag_type", "lat", "lon", "depth",
                 "agency", "status", "estatus", "emode", "felt", "region", "etldate"]


def ntz_literal(now: str | _dt.datetime) -> Column:
    """A zoneless timestamp literal from text or a naive datetime (UTC wall clock)."""
    text = now if isinstance(now, str) else now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def fold_arrivals(arrivals: DataFrame, order: list[str]) -> DataFrame:
    """First and last accepted arrival per event id.

    ``arrivals`` holds typed rows (see ``typed_events``) plus the ``order``
    columns, which rank arrivals; equal keys are exact copies.
    Returns ``event_id``, ``first_otime``, ``last`` (struct of the arrival key
    and the value columns) and ``newest_updated``.
    """
    return arrivals.groupBy("event_id").agg(
        F.min(F.struct(*[F.col(c) for c in order], F.col("otime"))).getField("otime")
        .alias("first_otime"),
        F.max(F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)],
                       *[F.col(c) for c in VALUE_COLUMNS])).alias("last"),
        F.max("updated").alias("newest_updated"),
    )


def apply_fold(current: DataFrame, folded: DataFrame, now: Column) -> DataFrame:
    """Merge folded arrivals into the stored table (full outer join on event_id)."""
    cur = current.select(*EVENT_COLUMNS).withColumn("_stored", F.lit(True))
    new = folded.select("event_id", "first_otime", "last").withColumn("_arrived", F.lit(True))
    j = cur.join(new, "event_id", "full_outer")
    arrived = F.col("_arrived").isNotNull()
    stored = F.col("_stored").isNotNull()
    out = j.select(
        "event_id",
        F.when(stored, F.col("otime")).otherwise(F.col("first_otime")).alias("otime"),
        *[F.when(arrived, F.col("last").getField(c)).otherwise(F.col(c)).alias(c)
          for c in VALUE_COLUMNS],
        F.when(arrived, now).otherwise(F.col("etldate")).alias("etldate"),
    )
    return out.withColumn("the_geom", point(F.col("lon"), F.col("lat")))


def upsert(current: DataFrame, arrivals: DataFrame, now: Column, order: list[str]) -> DataFrame:
    """The event table after applying ``arrivals`` in ``order`` to ``current``."""
    return apply_fold(current, fold_arrivals(arrivals, order), now)


def state_changes(current: DataFrame, result: DataFrame, folded: DataFrame) -> DataFrame:
    """Per id with an accepted arrival: 'inserted', 'updated' or 'redelivered'.

    A row counts as updated when any column but the load time and the point
    differs from the stored one, null equal to null.
    """
    cur = current.select(*[F.col(c).alias(f"_old_{c}") for c in EVENT_COLUMNS])
    res = result.join(folded.select("event_id"), "event_id", "left_semi")
    j = res.join(cur, F.col("event_id") == F.col("_old_event_id"), "left")
    same = None
    for c in EVENT_COLUMNS:
        if c in ("event_id", "etldate"):
            continue
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else same & eq
    return j.select(
        "event_id",
        F.when(F.col("_old_event_id").isNull(), F.lit("inserted"))
        .when(~same, F.lit("updated")).otherwise(F.lit("redelivered")).alias("change"))


def stale_overwrites(arrivals: DataFrame, result: DataFrame, folded: DataFrame,
                     arrival_key: list[str]) -> DataFrame:
    """Ids whose final revision time is older than the newest accepted revision.

    ``newer_arrivals`` counts the distinct arrivals carrying a revision newer
    than the final one.
    """
    stale = (result.join(folded.select("event_id", "newest_updated"), "event_id")
             .filter(F.col("updated") < F.col("newest_updated"))
             .select("event_id", F.col("updated").alias("current_updated"),
                     "newest_updated"))
    newer = (arrivals.select("event_id", "updated", *arrival_key)
             .join(stale.select("event_id", "current_updated"), "event_id")
             .filter(F.col("updated") > F.col("current_updated"))
             .groupBy("event_id")
             .agg(F.count_distinct(*[F.col(c) for c in arrival_key]).alias("newer_arrivals")))
    return stale.join(newer, "event_id", "left").select(
        "event_id", "current_updated", "newest_updated",
        F.coalesce(F.col("newer_arrivals"), F.lit(0)).cast("bigint").alias("newer_arrivals"))
