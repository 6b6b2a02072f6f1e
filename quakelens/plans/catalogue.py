"""The catalogue pipeline as DataFrame plans: feed history to current events to mart.

These functions take DataFrames and return DataFrames; reading inputs and
writing outputs is left to :mod:`quakelens.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.operators.deliveries import typed_events, with_parsed_times
from quakelens.operators.upsert import fold_arrivals, apply_fold
from quakelens.sources.feed import explode_events

# Arrival order of decoded deliveries: receipt time, poll, position in the response.
DELIVERY_ORDER = ["received_at", "poll_id", "pos"]
# Arrival order of archived responses alone: receipt time, response, array position.
RESPONSE_ORDER = ["received_at", "response_id", "pos"]
# Arrival order across both sources; the source rank only separates exact ties.
HISTORY_ORDER = ["received_at", "poll_id", "pos", "source_rank", "response_id"]


def delivery_arrivals(deliveries: DataFrame) -> DataFrame:
    """Accepted, typed deliveries with their arrival columns."""
    return typed_events(with_parsed_times(deliveries), DELIVERY_ORDER)


def response_arrivals(decoded: DataFrame) -> DataFrame:
    """Accepted, typed events of decoded responses with their arrival columns.

    ``decoded`` comes from :func:`quakelens.sources.feed.decode_responses`.
    """
    events = explode_events(decoded)
    return typed_events(with_parsed_times(events), ["received_at", "response_id", "poll_id",
                                                    "pos"])


def history_arrivals(decoded: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Both delivery sources in one arrival order."""
    from_responses = response_arrivals(decoded).withColumn("source_rank", F.lit(0))
    from_deliveries = (delivery_arrivals(deliveries)
                       .withColumn("source_rank", F.lit(1))
                       .withColumn("response_id", F.lit(None).cast("bigint")))
    return from_responses.unionByName(from_deliveries)


def rebuild_events(current: DataFrame, decoded: DataFrame, deliveries: DataFrame,
                   now: Column) -> DataFrame:
    """The current event table after the whole feed history (decoded responses and deliveries)."""
    arrivals = history_arrivals(decoded, deliveries)
    return apply_fold(current, fold_arrivals(arrivals, HISTORY_ORDER), now)
