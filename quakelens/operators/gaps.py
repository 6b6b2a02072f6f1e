"""Spans of revision time that no successful request asked for.

The windows of an endpoint overlap by far, so they are merged by a running
maximum of their ends. It is taken within days first and then carried from day to
day, so that a long log of one endpoint is not sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_TIME = r"(\d{4}(?:,\d{1,2}){5}(?:,\d+)?)"
PREDICATE = rf"^\(updated>={_TIME}\) and updated<={_TIME}$"


def request_time(text: Column) -> Column:
    """A time written as ``year,month,day,hour,minute,second`` and, unless zero, the fraction's digits."""
    year, *others, fraction = [F.get(F.split(text, ","), F.lit(i)) for i in range(7)]
    plain = F.format_string("%s-%s-%s %s:%s:%s.%s", year, *[F.lpad(part, 2, "0") for part in others],
                            F.rpad(F.coalesce(fraction, F.lit("0")), 6, "0"))
    return F.try_to_timestamp(plain, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))


def request_windows(requests: DataFrame) -> DataFrame:
    """``endpoint, lo, hi, succeeded`` of the requests whose predicate can be read and isn't reversed."""
    low, high = (request_time(F.regexp_extract("predicate", PREDICATE, i)) for i in (1, 2))
    read = requests.where(F.col("predicate").rlike(PREDICATE)).select(
        "endpoint", low.alias("lo"), high.alias("hi"),
        F.coalesce((F.col("http_status") == 200) & F.col("events").isNotNull(), F.lit(False)).alias("succeeded"))
    return read.where("lo <= hi")


def covered_until(windows: DataFrame) -> DataFrame:
    """``windows`` with ``until``: the latest end of all windows that come before it, null for the first."""
    day = F.date_trunc("day", "lo")
    rows = windows.select("endpoint", "lo", "hi", day.alias("day"))
    before = Window.partitionBy("endpoint", "day").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("endpoint", "day").agg(F.max("hi").alias("latest"))
    earlier = Window.partitionBy("endpoint").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("endpoint", "day", F.max("latest").over(earlier).alias("carried"))
    return rows.withColumn("within", F.max("hi").over(before)).join(carried, ["endpoint", "day"]).select(
        "endpoint", "lo", "hi", F.greatest("within", "carried").alias("until"))


def poll_gaps(requests: DataFrame) -> DataFrame:
    """``endpoint, gap_start, gap_end, failed_requests``: what lies between all requests but in no successful one.

    Only spans longer than an instant count. ``failed_requests`` is the number of
    failed requests that asked for more than an instant of the gap.
    """
    windows = request_windows(requests)
    # The first and last instant that any request asked for close the line on both sides.
    ends = windows.groupBy("endpoint").agg(F.min("lo").alias("first"), F.max("hi").alias("last"))
    edges = ends.select("endpoint", F.col("first").alias("lo"), F.col("first").alias("hi")).union(
        ends.select("endpoint", "last", "last"))
    covered = covered_until(windows.where("succeeded").select("endpoint", "lo", "hi").distinct().union(edges))
    gaps = covered.where("until < lo").select("endpoint", F.col("until").alias("gap_start"), F.col("lo").alias("gap_end")).distinct()
    failed = windows.where("not succeeded and lo < hi")
    # Both are spread over the days they touch; a pair counts on the first day that it shares.
    def days(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.to_date(low), F.to_date(high))).alias("day")
    shared = gaps.select("*", days("gap_start", "gap_end")).join(failed.select("endpoint", "lo", "hi", days("lo", "hi")), ["endpoint", "day"])
    counts = shared.where("lo < gap_end and hi > gap_start and day = to_date(greatest(lo, gap_start))").groupBy(
        "endpoint", "gap_start").agg(F.count(F.lit(1)).alias("n"))
    return gaps.join(counts, ["endpoint", "gap_start"], "left").select(
        "endpoint", "gap_start", "gap_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("failed_requests"))
