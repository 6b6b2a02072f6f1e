"""Typing delivered feed events: time parsing, rejects and the poller's defaults.

A delivery is one event as a poll returned it, still with text times. It can
be stored only when both its origin time and its revision time read as ISO
8601 date-times; otherwise it is rejected and changes nothing, even for a
known event. Accepted deliveries take the poller's zero-value defaults: a
missing text becomes "", a missing number 0.0 and a missing ``felt`` false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelens.functions.times import feed_timestamp

# Stored event columns taken from each revision, in table order (all but otime).
VALUE_COLUMNS = ["updated", "mag", "mag_type", "lat", "lon", "depth", "agency", "status",
                 "estatus", "emode", "felt", "region"]
TEXT_COLUMNS = ["mag_type", "agency", "status", "estatus", "emode", "region"]
NUMBER_COLUMNS = ["mag", "lat", "lon", "depth"]


def with_parsed_times(deliveries: DataFrame) -> DataFrame:
    """Add ``otime_ts``, ``updated_ts`` and ``reason`` ('otime', 'updated' or null)."""
    return (deliveries
            .withColumn("otime_ts", feed_timestamp(F.col("otime")))
            .withColumn("updated_ts", feed_timestamp(F.col("updated")))
            .withColumn("reason",
                        F.when(F.col("otime_ts").isNull(), F.lit("otime"))
                        .when(F.col("updated_ts").isNull(), F.lit("updated"))))


def event_rejects(deliveries: DataFrame, key: tuple[str, ...] = ("poll_id", "pos")) -> DataFrame:
    """Deliveries that cannot be stored, one per arrival key, with the failing time."""
    return (with_parsed_times(deliveries)
            .filter(F.col("reason").isNotNull())
            .select(*key, "eventID", "reason")
            .dropDuplicates(list(key)))


def typed_events(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Accepted deliveries as typed event rows with the poller's defaults.

    ``parsed`` comes from :func:`with_parsed_times`; ``keep`` names the
    arrival columns to carry along (poll id, position, receipt time...).
    """
    ok = parsed.filter(F.col("reason").isNull())
    return ok.select(
        *keep,
        F.coalesce(F.col("eventID"), F.lit("")).alias("event_id"),
        F.col("otime_ts").alias("otime"),
        F.col("updated_ts").alias("updated"),
        F.coalesce(F.col("mag"), F.lit(0.0)).alias("mag"),
        F.coalesce(F.col("magType"), F.lit("")).alias("mag_type"),
        F.coalesce(F.col("lat"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("lon"), F.lit(0.0)).alias("lon"),
        F.coalesce(F.col("depth"), F.lit(0.0)).alias("depth"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c)
          for c in ("agency", "status", "estatus", "emode")],
        F.coalesce(F.col("felt"), F.lit(False)).alias("felt"),
        F.coalesce(F.col("region"), F.lit("")).alias("region"),
    )


def deliveries_typed(deliveries: DataFrame) -> DataFrame:
    """Accepted deliveries, one per (poll_id, pos), as typed rows before any upsert."""
    parsed = with_parsed_times(deliveries.dropDuplicates(["poll_id", "pos"]))
    return typed_events(parsed, ["poll_id", "pos", "received_at"])
