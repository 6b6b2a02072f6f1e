"""The magnitude law per country and place names by language, against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quakelens.operators.frequency import magnitude_frequency
from quakelens.operators.languages import localized_places
from quakelens.sources.tables import read_table


def test_the_law_equals_a_plain_fit(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.01", "quake_events").selectExpr(
        "nullif(agency, '') country_name", "cast(mag as decimal(25, 15)) mag")
    by_country = defaultdict(list)
    for row in events.collect():
        if row["mag"]:
            by_country[row["country_name"]].append(row["mag"].quantize(Decimal("0.1"), ROUND_HALF_UP))
    found = {r["country_name"]: r for r in magnitude_frequency(events).collect()}
    assert found.keys() == by_country.keys() and len(found) > 3
    for country, sizes in by_country.items():
        counts = Counter(sizes)
        low = min(m for m in counts if counts[m] == max(counts.values()))
        kept = [m for m in sizes if m >= low]
        b = math.log10(math.e) / (float(sum(kept) / len(kept) - low) + 0.05)
        want = (float(low), len(kept), math.log10(len(kept)) + b * float(low), b, b / math.sqrt(len(kept)))
        assert found[country][1:] == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_place_names_equal_a_plain_choice(spark, data_root, folder):
    names = read_table(spark, f"{data_root}/{folder}", "alternate_names")
    best: dict = defaultdict(dict)
    rows = [r for r in names.collect() if r["geonameid"] is not None and r["alternatename"] and len(r["isolanguage"] or "") in (2, 3)]
    for r in sorted(rows, key=lambda r: (bool(r["ishistoric"]), not r["ispreferredname"], r["alternatenameid"], r["alternatename"])):
        best[r["geonameid"]].setdefault(r["isolanguage"], r["alternatename"])
    ids = [*sorted(best)[::3], -5, None]
    located = spark.createDataFrame([(f"e{i}", g, "own") for i, g in enumerate(ids)], "event_id string, geonameid long, nearest_place string")
    found = localized_places(located, names.union(names)).collect()
    want = {(f"e{i}", language, name, "own") for i, g in enumerate(ids) for language, name in best.get(g, {}).items()}
    assert len(found) == len(want) and set(map(tuple, found)) == want
