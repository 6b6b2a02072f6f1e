"""Catalogue metrics, dimensions and the general exploration query.

The catalogue declares ten metrics over the staged event rows: the distinct
event count and the mean, least and greatest distance, depth and magnitude.
Dimensions are columns of the staged rows, the two tiers, the time grains of
the origin time and any user-defined SQL expression. :func:`explore` groups
by any dimensions and computes any metrics, with filters before and after
the aggregation, an order and a row limit capped at the service maximum.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.functions.tiers import depth_tier, display_round, mag_tier
from quakelens.functions.times import TIME_GRAINS, time_grain

# The exploration service returns at most this many rows.
MAX_RESULT_ROWS = 50_000

METRIC_KINDS = ("count_distinct", "average", "min", "max")
# Staged columns whose min and max are reported as doubles.
NUMERIC_COLUMNS = {"distance_km", "depth", "mag", "lat", "lon"}


@dataclass(frozen=True)
class Metric:
    """A declared metric: an aggregate of one column, with display settings."""

    name: str
    kind: str
    column: str
    label: str = ""
    groups: tuple[str, ...] = ()
    round: int | None = None
    hidden: bool = False

    def __post_init__(self):
        if self.kind not in METRIC_KINDS:
            raise ValueError(f"metric kind must be one of {METRIC_KINDS}, not {self.kind!r}")

    def aggregate(self) -> Column:
        """The aggregate column. Averages are taken on the stored values
        (exact for decimals) and returned as doubles, like min and max."""
        c = F.col(self.column)
        if self.kind == "count_distinct":
            agg = F.count_distinct(c)
        elif self.kind == "average":
            agg = F.avg(c).cast("double")
        elif self.kind == "min":
            agg = F.min(c)
        else:
            agg = F.max(c)
        if self.kind in ("min", "max") and self.column in NUMERIC_COLUMNS:
            agg = agg.cast("double")
        meta = {"label": self.label or self.name, "groups": list(self.groups),
                "round": self.round, "hidden": self.hidden, "kind": self.kind}
        return agg.alias(self.name, metadata=meta)

    def display(self, value: Column) -> Column:
        return value if self.round is None else display_round(value, self.round)


# The ten catalogue metrics, in dashboard order.
CATALOGUE_METRICS: list[Metric] = [
    Metric("event_count", "count_distinct", "event_id", "Event (Count)"),
    Metric("distance_avg", "average", "distance_km", "Distance (Average)",
           ("Distance Metrics",), 0, True),
    Metric("distance_min", "min", "distance_km", "Distance (Minimum)",
           ("Distance Metrics",), 0, True),
    Metric("distance_max", "max", "distance_km", "Distance (Maximum)",
           ("Distance Metrics",), 0, True),
    Metric("depth_avg", "average", "depth", "Depth (Average)", ("Depth Metrics",), 0),
    Metric("depth_min", "min", "depth", "Depth (Minimum)", ("Depth Metrics",), 0),
    Metric("depth_max", "max", "depth", "Depth (Maximum)", ("Depth Metrics",), 0),
    Metric("mag_avg", "average", "mag", "Magnitude (Average)", ("Magnitude Metrics",), 1),
    Metric("mag_min", "min", "mag", "Magnitude (Minimum)", ("Magnitude Metrics",), 1),
    Metric("mag_max", "max", "mag", "Magnitude (Maximum)", ("Magnitude Metrics",), 1),
]
METRICS_BY_NAME = {m.name: m for m in CATALOGUE_METRICS}
METRIC_NAMES = [m.name for m in CATALOGUE_METRICS]


def custom_metric(name: str, kind: str, column: str, label: str = "",
                  groups: tuple[str, ...] = (), round: int | None = None,
                  hidden: bool = False) -> Metric:
    """Declare a metric by kind and column, usable in :func:`explore`."""
    return Metric(name, kind, column, label, tuple(groups), round, hidden)


def base_dimensions() -> dict[str, Column]:
    """Built-in dimensions over staged rows: columns, tiers and ``otime_<grain>``."""
    dims: dict[str, Column] = {c: F.col(c) for c in (
        "event_id", "otime", "lat", "lon", "agency", "region", "country_name",
        "nearest_place", "depth", "mag", "alternate_names", "distance_km",
        "updated_date", "mag_type", "etl_date")}
    dims["depth_tier"] = depth_tier(F.col("depth"))
    dims["mag_tier"] = mag_tier(F.col("mag"))
    for g in TIME_GRAINS:
        dims[f"otime_{g}"] = time_grain(F.col("otime"), g)
    return dims


@dataclass
class Explorer:
    """Dimensions and metrics available to explorations of one catalogue."""

    dimensions: dict[str, Column] = field(default_factory=base_dimensions)
    metrics: dict[str, Metric] = field(default_factory=lambda: dict(METRICS_BY_NAME))
    #: Names of dimensions added as SQL expressions.
    custom: tuple[str, ...] = ()

    def with_dimension(self, name: str, sql: str) -> "Explorer":
        """Add a dimension written as an SQL expression over staged columns and other dimensions."""
        dims = dict(self.dimensions)
        dims[name] = F.expr(sql)
        return Explorer(dims, dict(self.metrics), (*self.custom, name))

    def with_metric(self, metric: Metric) -> "Explorer":
        metrics = dict(self.metrics)
        metrics[metric.name] = metric
        return Explorer(dict(self.dimensions), metrics, self.custom)


def metrics_by(df: DataFrame, by: list[str] | None = None,
               metrics: list[str] | None = None, explorer: Explorer | None = None) -> DataFrame:
    """The named metrics (default: all ten) grouped by the named dimensions."""
    ex = explorer or Explorer()
    names = metrics or METRIC_NAMES
    dims = [ex.dimensions[d].alias(d) for d in (by or [])]
    aggs = [ex.metrics[n].aggregate() for n in names]
    if dims:
        return df.groupBy(*dims).agg(*aggs)
    return df.agg(*aggs)


def display_metrics(df: DataFrame, explorer: Explorer | None = None) -> DataFrame:
    """Round each metric column for display, as its declaration says."""
    ex = explorer or Explorer()
    return df.select(*[ex.metrics[c].display(F.col(c)).alias(c, metadata=df.schema[c].metadata) if c in ex.metrics
                       else F.col(c) for c in df.columns])


def with_dimensions(df: DataFrame, explorer: Explorer) -> DataFrame:
    """``df`` with every declared dimension as a column, in order of declaration.

    Later dimensions can thus be expressions over earlier ones, and filters can
    name any. Columns that an exploration doesn't use are pruned by the optimizer.
    """
    declared = {n: c for n, c in explorer.dimensions.items() if n not in df.columns}
    custom = [n for n in declared if n in explorer.custom]
    rows = df.withColumns({n: c for n, c in declared.items() if n not in custom})
    for name in custom:
        rows = rows.withColumn(name, declared[name])
    return rows


def explore(df: DataFrame, dimensions: list[str], metrics: list[str],
            filters: list[str] | None = None, metric_filters: list[str] | None = None,
            order: list[tuple[str, bool]] | None = None, limit: int | None = None,
            explorer: Explorer | None = None) -> DataFrame:
    """Group by dimensions, compute metrics, filter, order and cap the rows.

    ``filters`` are SQL predicates on staged columns and declared dimensions, applied before grouping;
    ``metric_filters`` are predicates on the result, applied after. ``order``
    lists (column, descending) pairs. Without a ``limit`` all rows are returned.
    """
    ex = explorer or Explorer()
    rows = with_dimensions(df, ex)
    for f in filters or []:
        rows = rows.filter(F.expr(f))
    if metrics:
        out = metrics_by(rows, dimensions, metrics, ex)
    else:
        out = rows.select(*[ex.dimensions[d].alias(d) for d in dimensions]).distinct()
    for f in metric_filters or []:
        out = out.filter(F.expr(f))
    if order:
        out = out.orderBy(*[F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last()
                            for c, desc in order])
    return out if limit is None else out.limit(limit)
