"""Decoding archived feed responses into delivered events.

A feed response body is one JSON object ``{"seiscomp": {"events": [...],
"lastUpdate": "..."}}``. A response contributes events only when its HTTP
status is 200 and its body decodes wholly: one valid JSON object with nothing
after it, in which every known field has the right JSON type (text for the
text fields, numbers for ``mag``/``lat``/``lon``/``depth``, a boolean for
``felt``). Keys match with exact case and unknown keys are ignored. A body
that fails anywhere is rejected whole, so none of its events apply. A body
without ``seiscomp.events``, or with an empty array, is valid and gives no
events.

Spark's own JSON functions turn numbers into text where text is asked for, refuse
repeated keys, or stop at a depth or size, so bodies are parsed in Arrow batches by
Python's JSON parser. :func:`decode_responses` does this once; its result holds the
events as a typed array, so it can be written once and read by every later step
(rejects, explode, upsert) without parsing the text again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelens.session import hand_over_at_most

# The fixed feed event schema: field name and Spark type, in feed order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("eventID", T.StringType()), ("otime", T.StringType()), ("updated", T.StringType()),
    ("mag", T.DoubleType()), ("magType", T.StringType()), ("lat", T.DoubleType()),
    ("lon", T.DoubleType()), ("depth", T.DoubleType()), ("agency", T.StringType()),
    ("status", T.StringType()), ("estatus", T.StringType()), ("emode", T.StringType()),
    ("felt", T.BooleanType()), ("region", T.StringType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

_DECODED = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("poll_id", T.LongType()),
                         T.StructField("received_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
                         T.StructField("reason", T.StringType()), T.StructField("events", T.ArrayType(EVENT_SCHEMA))])


def body_decoder() -> Callable[[str | None], list[dict] | None]:
    """A function that gives the events of a body, or None when it does not decode wholly.

    Of a key that is repeated the last value counts. Numbers beyond the range of
    a double don't decode, nor do bodies nested deeper than the parser can follow.
    """
    kinds = {T.StringType(): (str,), T.DoubleType(): (int, float), T.BooleanType(): (bool,)}
    allowed = {name: kinds[kind] for name, kind in EVENT_FIELDS}

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON value")

    def known(event: dict) -> dict:
        found = {}
        for name, kind in allowed.items():
            value = event.get(name)
            if value is not None:
                if type(value) not in kind:
                    raise TypeError(name)
                if kind[0] is int:
                    value = float(value)
                    if value in (math.inf, -math.inf):
                        raise OverflowError(name)
                elif kind[0] is str and not value.isascii():
                    # Half a surrogate pair stands for no character.
                    value = value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
                found[name] = value
        return found

    def decode(body: str | None) -> list[dict] | None:
        try:
            answer = json.loads(body, parse_constant=refuse)
            inner = answer.get("seiscomp") or {}
            events = inner.get("events") or []
            fits = (isinstance(answer.get("seiscomp"), dict | None) and isinstance(inner.get("events"), list | None)
                    and isinstance(inner.get("lastUpdate"), str | None))
            return [known(event) for event in events] if fits else None
        except (ValueError, TypeError, AttributeError, OverflowError, RecursionError):
            return None

    return decode


#: Bytes of bodies that are handed to Python at a time, unless one body has more.
BYTES_HANDED = 16 << 20
#: Bytes of bodies whose parsed form is held at a time, unless one body has more.
BYTES_AT_ONCE = 2 << 20


def portions(bodies: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of stretches of ``bodies`` that are parsed together."""
    if len(bodies):
        ends = np.cumsum(pc.fill_null(pc.binary_length(bodies), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        starts = [0, *(np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1).tolist(), len(bodies)]
        yield from ((start, end - start) for start, end in zip(starts, starts[1:]))


def _spread(responses: DataFrame) -> DataFrame:
    """Spread the bodies over all cores when the input has very few splits.

    Parsing is CPU-bound and bodies can be large, so a handful of input files
    would otherwise leave most cores idle. An input with at least a quarter
    as many splits as there are cores already keeps the cluster busy and is
    left as it is: shuffling a large archive would cost more than it gains.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() * 4 <= cores:
        return responses.repartition(cores)
    return responses


def decode_responses(responses: DataFrame) -> DataFrame:
    """Check and parse every response once.

    Returns ``response_id, poll_id, received_at, http_status, reason, events``
    where ``reason`` is null for an accepted response and ``events`` is its
    typed event array (null for a rejected one).
    """
    decode = body_decoder()
    hand_over_at_most(responses.sparkSession, BYTES_HANDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in portions(batch.column("body")):
                part = batch.slice(start, length)
                statuses = part.column("http_status").to_pylist()
                events = [decode(body) if status == 200 else None
                          for status, body in zip(statuses, part.column("body").to_pylist())]
                reasons = ["http_status" if status != 200 else "malformed" if found is None else None
                           for status, found in zip(statuses, events)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(reasons, pa.string()), pa.array(events, event_type)],
                    [*kept, "reason", "events"])

    kept = ["response_id", "poll_id", "received_at", "http_status"]
    event_type = pa.list_(pa.struct([(name, {"string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}[
        kind.simpleString()]) for name, kind in EVENT_FIELDS]))
    return _spread(responses.select(*kept, "body")).mapInArrow(run, _DECODED)


def response_rejects(decoded: DataFrame) -> DataFrame:
    """Responses rejected whole, with the reason: (response_id, poll_id, http_status, reason).

    ``decoded`` comes from :func:`decode_responses`. Read it from a written
    table on large inputs: the optimizer pushes this filter below the
    decoding, which would then run again in the filter.
    """
    return (decoded.filter(F.col("reason").isNotNull())
            .select("response_id", "poll_id", "http_status", "reason"))


def explode_events(decoded: DataFrame) -> DataFrame:
    """One row per event of each accepted response, in array order (``pos`` from 0).

    ``decoded`` comes from :func:`decode_responses`; fields keep their JSON
    values, with null for a missing or null key. A rejected response has a
    null array and so gives no rows. The outer form of the generator is used
    and its empty rows are dropped after it: for the plain form the optimizer
    would infer a non-empty-array filter and push it, with the whole decoding,
    below the repartition that spreads the bodies.
    """
    exploded = (decoded.select("response_id", "poll_id", "received_at",
                               F.posexplode_outer("events").alias("pos", "event"))
                .filter(F.col("pos").isNotNull()))
    return exploded.select(
        "response_id", "poll_id", "received_at", F.col("pos").cast("int").alias("pos"),
        *[F.col("event").getField(n).alias(n) for n in EVENT_COLUMNS])


def feed_events(responses: DataFrame) -> DataFrame:
    """Decoded events of all accepted raw responses (see :func:`explode_events`)."""
    return explode_events(decode_responses(responses))
