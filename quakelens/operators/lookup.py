"""Recent events inside a latitude/longitude box, as the public lookup serves them.

"Recent" means an origin time at or after midnight UTC at the start of the
day before ``now``: between 24 and 48 hours back, with no upper bound. The box
is inclusive on every side; reversed bounds match nothing, so a box cannot
cross the antimeridian. Records carry nine fields with the service's zero
values for missing data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

API_TEXT_COLUMNS = ["region", "country_name", "nearest_place"]
API_COLUMNS = ["event_id", "otime", "lat", "lon", "mag", "depth", "region", "country_name",
               "nearest_place"]


def utc_literal(now: str | _dt.datetime) -> Column:
    """An instant literal from UTC wall-clock text or a naive UTC datetime."""
    text = now if isinstance(now, str) else now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz").cast("timestamp")


def recent_start(now: Column) -> Column:
    """Midnight UTC at the start of the day before ``now``."""
    return F.date_sub(F.to_date(now), 1).cast("timestamp")


def box_filter(df: DataFrame, lat_min, lat_max, lon_min, lon_max) -> DataFrame:
    """Keep rows with lat and lon inside the inclusive box; a missing bound is an error."""
    bounds = {"lat_min": lat_min, "lat_max": lat_max, "lon_min": lon_min, "lon_max": lon_max}
    missing = [k for k, v in bounds.items() if v is None or v == ""]
    if missing:
        raise ValueError(f"missing box bound(s): {', '.join(missing)}")
    vals = {k: float(v) for k, v in bounds.items()}
    return df.filter(F.col("lat").between(vals["lat_min"], vals["lat_max"])
                     & F.col("lon").between(vals["lon_min"], vals["lon_max"]))


def recent_in_box(mart: DataFrame, now: Column, lat_min, lat_max, lon_min, lon_max) -> DataFrame:
    """Mart rows that are recent and inside the box, before zero-value defaults."""
    start = recent_start(now)
    rows = mart
    if "otime_date" in mart.columns:
        # Partition pruning on a layout written by origin date.
        rows = rows.filter(F.col("otime_date") >= F.to_date(start))
    rows = rows.filter(F.col("otime") >= start)
    return box_filter(rows, lat_min, lat_max, lon_min, lon_max)


def api_records(rows: DataFrame) -> DataFrame:
    """The nine public fields; doubles for mag and depth, zero values for nulls."""
    return rows.select(
        F.coalesce(F.col("event_id"), F.lit("")).alias("event_id"),
        F.coalesce(F.col("otime"), F.lit(0).cast("timestamp")).alias("otime"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("lat", "lon", "mag", "depth")],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in API_TEXT_COLUMNS],
    )


def api_json(records: DataFrame) -> DataFrame:
    """One JSON object per record: ``event_id`` and ``json``.

    Times are written in UTC with six fraction digits and a 'Z'.
    """
    body = F.to_json(F.struct(
        "event_id",
        F.date_format(F.col("otime"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("otime"),
        "lat", "lon", "mag", "depth", "region", "country_name", "nearest_place"))
    return records.select("event_id", body.alias("json"))
