"""Which points lie within some distance of others, anywhere on the globe.

Points are placed in space, as kilometres from the earth's centre, and space is
cut into cubes. There is no border at the 180th meridian or the poles, and the
straight line between two points is never longer than the way over the ground,
so every point within reach lies in a cube that the reach touches.

For reaches of some hundred kilometres the straight line is shorter than the
geodesic by metres only. Bounds on that difference decide nearly all pairs; only
those within metres of the limit get the exact geodesic distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.functions.geo import WGS84_A, WGS84_F, with_geodesic_distance

#: Squared eccentricity, and the least radius of curvature of the ellipsoid in km.
_E2 = WGS84_F * (2 - WGS84_F)
LEAST_CURVE_KM = WGS84_A / 1000 * (1 - _E2)


def spot(lat: Column, lon: Column) -> Column:
    """The place of a point of the WGS84 ellipsoid in space, in km: ``struct(x, y, z)``."""
    a, b = F.radians(lat), F.radians(lon)
    normal = F.lit(WGS84_A / 1000) / F.sqrt(1 - _E2 * F.sin(a) * F.sin(a))
    return F.struct((normal * F.cos(a) * F.cos(b)).alias("x"), (normal * F.cos(a) * F.sin(b)).alias("y"),
                    (normal * (1 - _E2) * F.sin(a)).alias("z"))


def cube(spot: Column, size: float) -> Column:
    """The cube of ``size`` km that a spot lies in."""
    return F.struct(*[F.floor(spot[axis] / size).alias(axis) for axis in ("x", "y", "z")])


def touched_cubes(spot: Column, reach: Column, size: float) -> Column:
    """All cubes that have a spot within ``reach`` km on some axis and side: a superset of those within reach."""
    def span(axis: str) -> Column:
        # A hair more, so that rounding never loses a cube.
        low, high = spot[axis] - reach - 1e-6, spot[axis] + reach + 1e-6
        return F.sequence(F.floor(low / size), F.floor(high / size))
    return F.flatten(F.flatten(F.transform(span("x"), lambda x: F.transform(span("y"), lambda y: F.transform(
        span("z"), lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))


def straight_km(one: Column, two: Column) -> Column:
    """The length of the straight line between two spots."""
    return F.sqrt(sum((F.pow(one[axis] - two[axis], 2) for axis in ("y", "z")), F.pow(one["x"] - two["x"], 2)))


def longest_way(straight: Column) -> Column:
    """An upper bound of the geodesic distance: the arc that is bent as much as the ellipsoid anywhere is."""
    return 2 * LEAST_CURVE_KM * F.asin(F.least(straight / (2 * LEAST_CURVE_KM), F.lit(1.0)))


def judged(pairs: DataFrame, reach: Column, one: str, two: str) -> DataFrame:
    """The ``pairs`` that may be at most ``reach`` km apart, and in ``sure`` whether they certainly are.

    ``one`` and ``two`` name the :func:`spot` of each point.
    """
    near = pairs.withColumn("_straight", straight_km(F.col(one), F.col(two))).where(F.col("_straight") <= reach + 1e-6)
    return near.withColumn("sure", longest_way(F.col("_straight")) <= reach - 1e-6).drop("_straight")


def within(judged_pairs: DataFrame, reach: Column, one: tuple[str, str], two: tuple[str, str]) -> DataFrame:
    """The ``judged_pairs`` that are at most ``reach`` km apart by the geodesic.

    ``one`` and ``two`` name the latitude and longitude of each point.
    """
    # Sure pairs get no coordinates, so no distance is solved for them.
    asked = judged_pairs.withColumns({"_lat": F.when(~F.col("sure"), F.col(one[0])), "_lon": F.when(~F.col("sure"), F.col(one[1])),
                                      "_reach": reach})
    solved = with_geodesic_distance(asked, "_lat", "_lon", *two, metres="_metres", fallback="_fallback")
    # The row number keeps the filter above the solver. Moved below it, it would repeat every step of the
    # iteration inside the next one, and the expression would outgrow all memory.
    numbered = solved.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where("_row >= 0 and (sure or _metres / 1000 <= _reach)").select(*judged_pairs.columns)
