"""Names of places in the languages that the gazetteer knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def place_labels(names: DataFrame) -> DataFrame:
    """``geonameid, language, place_label``: the best name of each place in each language.

    Languages have codes of two or three letters; longer ones mark links, post
    codes and the like. Names in use go before historic ones, then preferred
    ones before others, then those with the lowest id. A null flag is false.
    """
    kept = names.where("geonameid is not null and alternatename <> '' and length(isolanguage) in (2, 3)")
    best = F.min(F.struct(
        F.coalesce("ishistoric", F.lit(False)).alias("historic"),
        (~F.coalesce("ispreferredname", F.lit(False))).alias("other"), "alternatenameid", "alternatename"))
    # Rows that meet by place serve the join with the events as well, so names are shuffled once.
    return kept.select("geonameid", "isolanguage", "alternatename", "alternatenameid", "ishistoric", "ispreferredname").repartition(
        "geonameid").groupBy("geonameid", F.col("isolanguage").alias("language")).agg(best.alias("best")).select(
        "geonameid", "language", F.col("best.alternatename").alias("place_label"))


def localized_places(located: DataFrame, names: DataFrame) -> DataFrame:
    """``event_id, language, place_label, nearest_place`` of events with the ``geonameid`` of their nearest place.

    Events whose place has no name in any language give no row.
    """
    return located.select("event_id", "geonameid", "nearest_place").join(place_labels(names), "geonameid").select(
        "event_id", "language", "place_label", "nearest_place")
