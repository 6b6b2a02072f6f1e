"""The audit trail of the upsert: what each delivery changed in its event.

An event that is revised constantly can hold a large share of all deliveries.
So deliveries are compared within one event and hour, and only one row per
event and hour carries the state and the counts from one hour to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelens.operators.deliveries import VALUE_COLUMNS


def revision_history(current: DataFrame, arrivals: DataFrame, order: list[str]) -> DataFrame:
    """One row per arrival that creates an event or changes any of its values.

    An event starts from its row in ``current``, if any. ``order`` ranks
    arrivals, led by a timestamp; equal keys count once. ``revision`` numbers an
    event's rows from 1, ``changed`` names the changed columns (null for a new
    event), and ``deliveries`` counts the arrival and those after it that
    changed nothing.
    """
    values = F.struct(*VALUE_COLUMNS)
    span = ["event_id", "hour"]
    within = Window.partitionBy(*span).orderBy(*order)
    across = Window.partitionBy("event_id").orderBy("hour")

    rows = arrivals.groupBy("event_id", *order).agg(F.max(values).alias("state")).withColumn(
        "hour", F.date_trunc("hour", order[0]))
    hours = rows.groupBy(*span).agg(
        F.max(F.struct(*order, "state")).getField("state").alias("last"), F.count(F.lit(1)).alias("n"))
    carried = hours.select(
        *span, F.lag("last").over(across).alias("before"), (F.sum("n").over(across) - F.col("n")).alias("earlier"),
        F.sum("n").over(Window.partitionBy("event_id")).alias("total"))
    carried = carried.join(current.select("event_id", values.alias("stored")), "event_id", "left").select(
        *span, F.coalesce("before", "stored").alias("before"), "earlier", "total")

    placed = rows.join(carried, span).select(
        *span, *order, "state", "total", F.coalesce(F.lag("state").over(within), "before").alias("previous"),
        (F.col("earlier") + F.row_number().over(within)).alias("place"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in VALUE_COLUMNS]))
    changes = placed.withColumn("changed", F.when(F.col("previous").isNotNull(), differing)).where(
        F.col("changed").isNull() | (F.size("changed") > 0))

    counts = changes.groupBy(*span).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    numbered = counts.select(*span, (F.sum("n").over(across) - F.col("n")).alias("earlier"),
                             F.lead("first").over(across).alias("next"))
    following = F.coalesce(F.lead("place").over(within), "next", F.col("total") + 1)
    return changes.join(numbered, span).select(
        "event_id", (F.col("earlier") + F.row_number().over(within)).alias("revision"), *order,
        (following - F.col("place")).alias("deliveries"), "changed", "state.*")
