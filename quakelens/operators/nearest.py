"""Exact nearest-place search in planar degrees, as a distributed join.

For every event point the nearest place point is the one with the least
``(lon - longitude)^2 + (lat - latitude)^2``: no wrap-around, no search radius.
There is no cap on candidates; pruning only discards cells that provably
cannot hold the answer, so the result equals a brute-force search.

Plan
----
Places are first collapsed to distinct points (many places share exact
coordinates; the lowest geonameid, then name, speaks for a point). The points
are summarised on a hierarchy of grid cells, each level ``LEVEL_FACTOR`` times
coarser than the one below, up to a top level whose cell indices are clamped
so that it has at most ``(2 * TOP_CLAMP) ** 2`` cells. Every summary row holds
the cell's bounding box (of its actual points) and one representative point.

Each distinct event point then walks down the hierarchy (branch and bound,
after Roussopoulos, Kelley and Vincent, SIGMOD 1995):

1. take the distance to any place of the event's own larger cells as a first
   bound, and pair the event with every occupied top cell (at most 64);
2. at each level, expand surviving cells into their occupied children;
   the distance to any representative point is an upper bound ``U`` on the
   answer, and the least distance to a child's box is a lower bound, so
   children whose box is farther than ``U`` are dropped;
3. at the finest level, join the surviving cells to their points and keep
   the least ``(d2, geonameid, name)``.

All steps are equi-joins on cell keys and per-event aggregates; nothing is
collected to the driver and there is no events-by-places product. Event
points are deduplicated first, so one coordinate shared by many events is
searched once.

Dense places
------------
The finest cell bounds how many points an event near a cluster must compare
with. :func:`grid_depth` measures, in one aggregation over the place points,
the densest cell at each candidate depth and picks the shallowest depth whose
densest cell holds at most ``max_per_cell`` points; each extra depth adds a
level eight times finer below the three fixed ones. So a cluster packed into a
few kilometres gets small cells, and sparse data keeps the short hierarchy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEVEL_FACTOR = 8
BASE_FINEST_DEG = 1.0 / 8.0
BASE_LEVELS = 3       # cell sizes BASE_FINEST * 8**k for k = 0..2 (1/8, 1 and 8 degrees)
TOP_CLAMP = 4         # top-level cell indices are clamped to [-TOP_CLAMP, TOP_CLAMP - 1]
MAX_EXTRA_LEVELS = 5  # finest possible cell: 1/8 / 8**5 degree, about 0.4 m
MAX_POINTS_PER_CELL = 4096
_COORD_LIMIT = 1.0e6  # coordinates are clamped to this range for cell numbering only


class _Grid:
    """A cell hierarchy: finest cell size and number of levels below the top."""

    def __init__(self, extra: int = 0):
        self.finest = BASE_FINEST_DEG / float(LEVEL_FACTOR ** extra)
        self.levels = BASE_LEVELS + extra

    def cell0(self, v: Column) -> Column:
        clamped = F.least(F.greatest(v, F.lit(-_COORD_LIMIT)), F.lit(_COORD_LIMIT))
        return F.floor(clamped / F.lit(self.finest))

    def level(self, c0: Column, k: int) -> Column:
        """Cell index at level ``k`` from the finest index (exact: powers of two)."""
        if k == 0:
            return c0
        idx = F.floor(c0 / F.lit(float(LEVEL_FACTOR ** k)))
        if k == self.levels:
            idx = F.least(F.greatest(idx, F.lit(-TOP_CLAMP)), F.lit(TOP_CLAMP - 1))
        return idx


def grid_depth(points: DataFrame, max_per_cell: int = MAX_POINTS_PER_CELL,
               max_extra: int = MAX_EXTRA_LEVELS) -> int:
    """Extra levels needed so that no finest cell holds more than ``max_per_cell`` points.

    The usual case, a base grid that already fits, costs one aggregation;
    otherwise one more aggregation counts points per cell at every candidate
    depth and returns one small row per depth.
    """
    base = _Grid(0)
    densest_base = (points.groupBy(base.cell0(F.col("px")).alias("cx"),
                                   base.cell0(F.col("py")).alias("cy")).count()
                    .agg(F.max("count")).first()[0])
    if densest_base is None or densest_base <= max_per_cell:
        return 0
    depths = F.explode(F.array(*[
        F.struct(F.lit(e).alias("e"), _Grid(e).cell0(F.col("px")).alias("cx"),
                 _Grid(e).cell0(F.col("py")).alias("cy"))
        for e in range(max_extra + 1)])).alias("c")
    densest = (points.select(depths).groupBy("c.e", "c.cx", "c.cy").count()
               .groupBy("e").agg(F.max("count").alias("densest")).collect())
    fits = [r["e"] for r in densest if r["densest"] <= max_per_cell]
    return min(fits) if fits else max_extra


def place_points(places: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Distinct place points with the place that wins ties at each.

    The winner is the lowest geonameid, then the lowest name (then country
    and alternate names, so that the choice is always deterministic); as in
    SQL's ascending order, a null text sorts after every value.
    Returns ``px, py, gid, gname, country, alternatenames``; rows with a null
    coordinate are ignored. The aggregation combines map-side, so a point
    shared by very many places costs one row per partition.
    """
    return (places
            .filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
            .groupBy(F.col(lon).alias("px"), F.col(lat).alias("py"))
            .agg(F.min(F.struct(F.col("geonameid").alias("gid"),
                                F.col("name").isNull().alias("_n1"), F.col("name").alias("gname"),
                                F.col("country").isNull().alias("_n2"), F.col("country"),
                                F.col("alternatenames").isNull().alias("_n3"),
                                F.col("alternatenames"))).alias("best"))
            .select("px", "py", "best.gid", "best.gname", "best.country",
                    "best.alternatenames"))


def _with_cells(points: DataFrame, x: str, y: str, grid: _Grid) -> DataFrame:
    c0x, c0y = grid.cell0(F.col(x)), grid.cell0(F.col(y))
    cols = [c0x.alias("c0x"), c0y.alias("c0y")]
    levels = range(1, grid.levels + 1)
    return points.select("*", *cols).select(
        "*", *[grid.level(F.col("c0x"), k).alias(f"c{k}x") for k in levels],
        *[grid.level(F.col("c0y"), k).alias(f"c{k}y") for k in levels])


def _summary(cells: DataFrame, k: int, grid: _Grid) -> DataFrame:
    """Occupied cells of level ``k``: parent key, box and a representative point."""
    keys = [F.col(f"c{k}x").alias("cx"), F.col(f"c{k}y").alias("cy")]
    if k < grid.levels:
        keys += [F.col(f"c{k + 1}x").alias("parent_x"), F.col(f"c{k + 1}y").alias("parent_y")]
    return cells.groupBy(*keys).agg(
        F.min("px").alias("min_x"), F.max("px").alias("max_x"),
        F.min("py").alias("min_y"), F.max("py").alias("max_y"),
        F.min(F.struct("px", "py")).alias("rep"))


def _box_d2(ex: Column, ey: Column) -> Column:
    dx = F.greatest(F.col("min_x") - ex, F.lit(0.0), ex - F.col("max_x"))
    dy = F.greatest(F.col("min_y") - ey, F.lit(0.0), ey - F.col("max_y"))
    return dx * dx + dy * dy


def _rep_d2(ex: Column, ey: Column) -> Column:
    dx = ex - F.col("rep.px")
    dy = ey - F.col("rep.py")
    return dx * dx + dy * dy


def _prune(pairs: DataFrame) -> DataFrame:
    """Tighten each event's bound with this level's representatives; drop far cells."""
    ex, ey = F.col("ex"), F.col("ey")
    scored = pairs.select("ex", "ey", "cx", "cy", "bound",
                          _box_d2(ex, ey).alias("lo"), _rep_d2(ex, ey).alias("hi")).filter("lo <= bound")
    per_event = Window.partitionBy("ex", "ey")
    bounded = scored.withColumn(
        "bound", F.least(F.col("bound"), F.min("hi").over(per_event)))
    return bounded.filter(F.col("lo") <= F.col("bound")).select("ex", "ey", "cx", "cy", "bound")


def _first_bounds(event_points: DataFrame, cells: DataFrame, grid: _Grid) -> DataFrame:
    """``ex, ey, bound``: the distance to a place of the event's own cell at the two levels below the top.

    Most cells farther down are then dropped before rows are made of them.
    """
    found = event_points.select("ex", "ey", F.lit(float("inf")).alias("bound"))
    for k in (grid.levels - 1, grid.levels - 2):
        own = _summary(cells, k, grid).select("cx", "cy", "rep")
        x, y = (grid.level(grid.cell0(F.col(c)), k) for c in ("ex", "ey"))
        near = F.coalesce(_rep_d2(F.col("ex"), F.col("ey")), F.lit(float("inf")))
        found = found.join(own, (x == F.col("cx")) & (y == F.col("cy")), "left").select(
            "ex", "ey", F.least("bound", near).alias("bound"))
    return found


def nearest_points(event_points: DataFrame, points: DataFrame,
                   extra_levels: int | None = None) -> DataFrame:
    """Nearest place point of each distinct event point.

    ``event_points`` has distinct, non-null ``ex, ey``; ``points`` comes from
    :func:`place_points`. ``extra_levels`` deepens the cell hierarchy; by
    default it is measured with :func:`grid_depth`. Returns ``ex, ey, px, py,
    gid, gname, d2``. Event points get no row only when there are no place
    points at all.
    """
    if extra_levels is None:
        extra_levels = grid_depth(points)
    grid = _Grid(extra_levels)
    cells = _with_cells(points.select("px", "py", "gid", "gname"), "px", "py", grid)
    top = _summary(cells, grid.levels, grid)
    # Every event fans out to the fixed set of top-level cell keys (at most
    # (2 * TOP_CLAMP) ** 2); an equi-join with the top summary keeps the
    # occupied ones. The summary has at most that many rows.
    top_keys = F.array(*[F.struct(F.lit(x).cast("long").alias("cx"),
                                  F.lit(y).cast("long").alias("cy"))
                         for x in range(-TOP_CLAMP, TOP_CLAMP)
                         for y in range(-TOP_CLAMP, TOP_CLAMP)])
    fanned = _first_bounds(event_points, cells, grid).select("ex", "ey", "bound", F.inline(top_keys))
    pairs = _prune(fanned.join(F.broadcast(top), ["cx", "cy"]))
    for k in range(grid.levels - 1, -1, -1):
        children = _summary(cells, k, grid)
        pairs = _prune(
            pairs.join(children,
                       (pairs["cx"] == children["parent_x"])
                       & (pairs["cy"] == children["parent_y"]))
            .select("ex", "ey", "bound", children["cx"], children["cy"],
                    "min_x", "max_x", "min_y", "max_y", "rep"))
    finest = cells.select(F.col("c0x").alias("cx"), F.col("c0y").alias("cy"),
                          "px", "py", "gid", "gname")
    cand = pairs.join(finest, ["cx", "cy"])
    d2 = (F.col("ex") - F.col("px")) * (F.col("ex") - F.col("px")) + \
        (F.col("ey") - F.col("py")) * (F.col("ey") - F.col("py"))
    best = (cand.select("ex", "ey", "bound", "px", "py", "gid", "gname", d2.alias("d2"))
            .filter(F.col("d2") <= F.col("bound"))
            .groupBy("ex", "ey")
            .agg(F.min(F.struct("d2", "gid", F.col("gname").isNull().alias("_n"), "gname",
                                "px", "py")).alias("b")))
    return best.select("ex", "ey", "b.px", "b.py", "b.gid", "b.gname", "b.d2")


def place_cells(places: DataFrame, cell_deg: float = 5.0) -> DataFrame:
    """One row per occupied grid cell: place count, bounding box and lowest place id.

    Exact repeat rows count once; rows with a null coordinate are ignored.
    """
    # Exact repeats change neither the boxes nor the distinct id count, so no
    # deduplicating shuffle is needed.
    pts = places.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (pts.groupBy(F.floor(F.col("longitude") / cell_deg).cast("int").alias("cell_x"),
                        F.floor(F.col("latitude") / cell_deg).cast("int").alias("cell_y"))
            .agg(F.count_distinct("geonameid").alias("places"),
                 F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                 F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
                 F.min("geonameid").alias("rep_geonameid")))
