"""Parallel backfill of the feed by revision-time slices, one slice per task.

The poller asks the provider for revisions with ``updated`` in a window. A
backfill cuts a long span into slices and asks for every slice at once:

* :class:`FeedSliceSource` is a Python data source (``format("quakefeed")``)
  with one input partition per slice. Each task sends its slice's predicate
  through a transport and returns the raw response (status, encoding, body);
  decoding then runs in Spark with :mod:`quakelens.sources.feed`, exactly as
  for archived responses. The transport is chosen by option: ``http`` posts
  to the provider's query endpoint, ``files`` reads one stored response per
  slice from a folder (for replays and tests).
* :func:`feed_backfill_job` replays a backfill over the archived deliveries:
  the archive plays the provider, answering each slice with the deliveries
  whose revision time falls in it, and the answers are upserted into the
  stored event table.
"""

from __future__ import annotations

import datetime as _dt
import gzip
import os
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quakelens.operators.deliveries import typed_events, with_parsed_times
from quakelens.operators.upsert import ntz_literal, upsert
from quakelens.session import use_utc
from quakelens.sources.store import TableStore
from quakelens.sources.tables import read_table

RAW_SCHEMA = ("slice_id int, lo timestamp, hi timestamp, predicate string, "
              "http_status int, content_encoding string, body string, transport_error string")


def cursor_text_py(t: _dt.datetime) -> str:
    """A time as the poller writes it: y,M,d,HH,m,s[,fraction without trailing zeros]."""
    base = f"{t.year},{t.month},{t.day},{t.hour:02d},{t.minute},{t.second}"
    frac = f"{t.microsecond:06d}".rstrip("0")
    return f"{base},{frac}" if frac else base


def slice_windows(start: _dt.datetime, end: _dt.datetime, step: _dt.timedelta):
    """Consecutive (slice_id, lo, hi) windows covering [start, end]."""
    out, lo, i = [], start, 0
    while lo < end:
        hi = min(lo + step, end)
        out.append((i, lo, hi))
        lo, i = hi, i + 1
    return out


class _Slice(InputPartition):
    def __init__(self, slice_id: int, lo: _dt.datetime, hi: _dt.datetime):
        self.slice_id, self.lo, self.hi = slice_id, lo, hi


def _fetch_http(url: str, predicate: str, timeout: float):
    req = urllib.request.Request(url, data=predicate.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "text/plain"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            raw = resp.read()
            enc = resp.headers.get("Content-Encoding")
            body = gzip.decompress(raw) if enc == "gzip" else raw
            return resp.status, enc, body.decode("utf-8", "replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Encoding"), \
            err.read().decode("utf-8", "replace"), None
    except OSError as err:
        return None, None, None, str(err)


def _fetch_file(folder: str, slice_id: int):
    path = os.path.join(folder, f"slice-{slice_id}.json")
    if not os.path.exists(path):
        return None, None, None, "missing"
    with open(path, "rb") as fh:
        raw = fh.read()
    if raw[:2] == b"\x1f\x8b":
        return 200, "gzip", gzip.decompress(raw).decode("utf-8", "replace"), None
    return 200, "identity", raw.decode("utf-8", "replace"), None


class FeedSliceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.start = _dt.datetime.fromisoformat(options["start"])
        self.end = _dt.datetime.fromisoformat(options["end"])
        self.step = _dt.timedelta(minutes=float(options.get("step_minutes", "60")))

    def partitions(self):
        return [_Slice(i, lo, hi) for i, lo, hi in slice_windows(self.start, self.end, self.step)]

    def read(self, partition: _Slice):
        predicate = (f"(updated>={cursor_text_py(partition.lo)}) and "
                     f"updated<={cursor_text_py(partition.hi)}")
        for attempt in range(int(self.options.get("attempts", "3"))):
            if attempt:
                time.sleep(float(self.options.get("wait_seconds", "1")) * 2 ** (attempt - 1))
            status, enc, body, err = self.ask(partition, predicate)
            if status is not None and status < 500 and status != 429:
                break
        utc = _dt.timezone.utc
        yield (partition.slice_id, partition.lo.replace(tzinfo=utc),
               partition.hi.replace(tzinfo=utc), predicate, status, enc, body, err)

    def ask(self, partition: _Slice, predicate: str):
        if self.options.get("transport", "http") == "files":
            return _fetch_file(self.options["path"], partition.slice_id)
        return _fetch_http(self.options["url"], predicate, float(self.options.get("timeout", "60")))


class FeedSliceSource(DataSource):
    """``spark.read.format("quakefeed")``: one row per revision-time slice.

    Options: ``start`` and ``end`` (ISO UTC times), ``step_minutes``,
    ``transport`` (``http`` with ``url``, or ``files`` with ``path``). A slice
    without an answer, or with a server's error, is asked for ``attempts`` times
    (3), first after ``wait_seconds`` (1) and then after twice as long each time.
    """

    @classmethod
    def name(cls) -> str:
        return "quakefeed"

    def schema(self) -> str:
        return RAW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedSliceReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedSliceSource)


def slice_responses(raw: DataFrame) -> DataFrame:
    """Slice answers in the shape of archived responses, ready for decoding.

    Each slice is one response: its id is the slice number and it counts as
    received at the slice's upper bound. A transport error leaves the status
    null, so decoding rejects it like a poll that got no response.
    """
    return raw.select(
        F.col("slice_id").cast("bigint").alias("response_id"),
        F.col("slice_id").cast("bigint").alias("poll_id"),
        F.col("hi").alias("received_at"), "http_status", "content_encoding", "body")


class SlicesFailed(RuntimeError):
    """Some slices of a backfill got no answer."""


def fetched_responses(store: TableStore, raw: DataFrame) -> DataFrame:
    """Ask for every slice of ``raw``, write the answers, and return them as responses.

    If slices are left without an answer, the job fails and names the first of them.
    """
    answers = store.publish(raw, "backfill_answers")
    failed = answers.where("http_status is null or http_status <> 200").orderBy("slice_id").limit(20).collect()
    if failed:
        raise SlicesFailed("No answer for " + "; ".join(
            f"slice {r['slice_id']} {r['predicate']}: {r['transport_error'] or r['http_status']}" for r in failed))
    return slice_responses(answers)


def archive_slices(spark: SparkSession, deliveries: DataFrame, step_minutes: int) -> DataFrame:
    """The archived deliveries answering each slice, plus the slice they answer.

    Slices are aligned to the epoch; a delivery falls in the slice holding
    its parsed ``updated``.
    """
    parsed = typed_events(with_parsed_times(deliveries), ["received_at", "poll_id", "pos"])
    step = step_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col("updated").cast("timestamp"))
    return parsed.withColumn("slice_id", F.floor(micros / F.lit(step)))


def feed_backfill_job(spark: SparkSession, source_dir: str, step_minutes: int = 360,
                      now: str | None = None) -> DataFrame:
    """The stored event table after a sliced backfill answered from the archive."""
    use_utc(spark)
    current = read_table(spark, source_dir, "quake_events")
    deliveries = read_table(spark, source_dir, "quake_deliveries")
    answers = archive_slices(spark, deliveries, step_minutes)
    stamp = now or spark.conf.get("spark.quakelens.now", None) or "2026-02-02 12:00:00"
    return upsert(current, answers, ntz_literal(stamp), ["received_at", "poll_id", "pos"])
