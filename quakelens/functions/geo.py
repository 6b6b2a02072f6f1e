"""Geometry: points, planar distance in degrees and the WGS84 geodesic distance.

The geodesic distance is Vincenty's inverse solution on the WGS84 ellipsoid,
written as a fixed number of chained projections so that every iteration is
a native expression over named columns (no Python in the hot path, and no
expression that doubles in size with each iteration).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
# Mean earth radius used for the spherical fallback, in metres.
MEAN_RADIUS_M = 6371008.8

VINCENTY_ITERATIONS = 8
VINCENTY_TOLERANCE = 1e-12  # radians of longitude on the auxiliary sphere


def point(lon: Column, lat: Column) -> Column:
    """A point as ``struct(x=lon, y=lat)``; null when either coordinate is null."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.alias("x"), lat.alias("y")))


def planar_d2(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Squared planar distance in degrees, with no wrap-around."""
    dx = lon1 - lon2
    dy = lat1 - lat2
    return dx * dx + dy * dy


def with_geodesic_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                           metres: str = "metres", fallback: str = "fallback") -> DataFrame:
    """Add the WGS84 geodesic distance between two points, in metres.

    Adds ``metres`` and ``fallback``. Coincident points give 0. Pairs for
    which the iteration does not converge (nearly antipodal points) get the
    great-circle distance on a sphere of mean radius, with ``fallback`` true.
    Rows with a null coordinate get nulls.

    The steps are written as SQL expression text, so that building the
    chained projections costs one call per step.
    """
    f = repr(WGS84_F)
    rad = repr(math.pi / 180.0)
    keep = [f"`{c}`" for c in df.columns]
    a1, o1, a2, o2 = (f"`{c}`" for c in (lat1, lon1, lat2, lon2))
    carried = ["_vL", "_vsU1", "_vcU1", "_vsU2", "_vcU2"]
    step = df.selectExpr(
        *keep,
        f"({o2} - {o1}) * {rad} AS _vL",
        f"atan((1 - {f}) * tan({a1} * {rad})) AS _vU1",
        f"atan((1 - {f}) * tan({a2} * {rad})) AS _vU2",
    ).selectExpr(
        *keep, "_vL", "sin(_vU1) AS _vsU1", "cos(_vU1) AS _vcU1", "sin(_vU2) AS _vsU2",
        "cos(_vU2) AS _vcU2", "_vL AS _vlam", "CAST(NULL AS DOUBLE) AS _vprev",
    )
    sa = "CASE WHEN _vss <> 0 THEN _vcU1 * _vcU2 * _vsl / _vss ELSE 0D END"
    c2a = f"(1 - ({sa}) * ({sa}))"
    for _ in range(VINCENTY_ITERATIONS):
        # Three projections per iteration; each reads only the previous
        # iteration's named columns, so expressions stay a fixed size.
        step = step.selectExpr(
            *keep, *carried, "_vlam", "sin(_vlam) AS _vsl",
            "sqrt(pow(_vcU2 * sin(_vlam), 2) + "
            "pow(_vcU1 * _vsU2 - _vsU1 * _vcU2 * cos(_vlam), 2)) AS _vss",
            "_vsU1 * _vsU2 + _vcU1 * _vcU2 * cos(_vlam) AS _vcs",
        ).selectExpr(
            *keep, *carried, "_vlam", "_vss", "_vcs", "atan2(_vss, _vcs) AS _vsig",
            f"{sa} AS _vsa", f"{c2a} AS _vc2a",
            f"CASE WHEN {c2a} <> 0 THEN _vcs - 2 * _vsU1 * _vsU2 / {c2a} ELSE 0D END AS _vc2sm",
            f"{f} / 16 * {c2a} * (4 + {f} * (4 - 3 * {c2a})) AS _vC",
        ).selectExpr(
            *keep, *carried, "_vss", "_vcs", "_vsig", "_vc2a", "_vc2sm", "_vlam AS _vprev",
            f"_vL + (1 - _vC) * {f} * _vsa * (_vsig + _vC * _vss * "
            "(_vc2sm + _vC * _vcs * (-1 + 2 * _vc2sm * _vc2sm))) AS _vlam",
        )
    ratio = repr((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    out = step.selectExpr(
        *keep, "_vss", "_vcs", "_vsig", "_vc2sm", "_vlam", "_vprev",
        f"_vc2a * {ratio} AS _vu2",
    ).selectExpr(
        *keep, "_vss", "_vcs", "_vsig", "_vc2sm", "_vlam", "_vprev",
        "1 + _vu2 / 16384 * (4096 + _vu2 * (-768 + _vu2 * (320 - 175 * _vu2))) AS _vA",
        "_vu2 / 1024 * (256 + _vu2 * (-128 + _vu2 * (74 - 47 * _vu2))) AS _vB",
    )
    dsig = ("_vB * _vss * (_vc2sm + _vB / 4 * (_vcs * (-1 + 2 * _vc2sm * _vc2sm) "
            "- _vB / 6 * _vc2sm * (-3 + 4 * _vss * _vss) * (-3 + 4 * _vc2sm * _vc2sm)))")
    ellipsoid = f"{repr(WGS84_B)} * _vA * (_vsig - {dsig})"
    converged = f"abs(_vlam - _vprev) <= {VINCENTY_TOLERANCE!r}"
    has_all = f"{a1} IS NOT NULL AND {o1} IS NOT NULL AND {a2} IS NOT NULL AND {o2} IS NOT NULL"
    sphere = _great_circle_sql(a1, o1, a2, o2)
    return out.selectExpr(
        *keep,
        f"CASE WHEN NOT ({has_all}) THEN CAST(NULL AS DOUBLE) WHEN _vss = 0 THEN 0D "
        f"WHEN {converged} THEN {ellipsoid} ELSE {sphere} END AS `{metres}`",
        f"CASE WHEN NOT ({has_all}) THEN CAST(NULL AS BOOLEAN) "
        f"ELSE NOT (_vss = 0) AND NOT ({converged}) END AS `{fallback}`",
    )


def _great_circle_sql(a1: str, o1: str, a2: str, o2: str) -> str:
    h = (f"pow(sin(radians({a2} - {a1}) / 2), 2) + cos(radians({a1})) * cos(radians({a2})) "
         f"* pow(sin(radians({o2} - {o1}) / 2), 2)")
    return f"2 * {MEAN_RADIUS_M!r} * asin(sqrt(least(1D, {h})))"


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of mean earth radius (haversine), in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * MEAN_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
