"""Every tile of a dashboard equals its own exploration."""

import pytest
from pyspark.sql import functions as F

from quakelens.operators.metrics import explore
from quakelens.plans import jobs


def test_tiles_equal_their_own_explorations(spark, data_root):
    source = f"{data_root}/sf0.001"
    found = jobs.dashboard_refresh(spark, source).collect()
    mart = jobs.mart_rows(spark, source)
    assert {r["tile"] for r in found} == {tile.name for tile in jobs.DASHBOARD}
    for tile in jobs.DASHBOARD:
        own = explore(mart, list(tile.dimensions), list(tile.metrics), list(tile.filters)).select(
            *[F.col(c).cast("string") for c in tile.dimensions], *[F.col(c).cast("double") for c in tile.metrics]).collect()
        wanted = {tuple(r[c] for c in tile.dimensions): [r[c] for c in tile.metrics] for r in own}
        rows = sorted((r for r in found if r["tile"] == tile.name), key=lambda r: r["position"])
        assert len(rows) == min(len(wanted), tile.limit or len(wanted))
        for row in rows:
            values = wanted[tuple(row["dimensions"][c] for c in tile.dimensions)]
            assert row["metrics"].keys() == set(tile.metrics)
            assert [row["metrics"][name] for name in tile.metrics] == pytest.approx(values)
        first = [row["metrics"][tile.metrics[0]] for row in rows]
        assert first == sorted(first, reverse=True)
        assert len(rows) == len(wanted) or first[-1] >= sorted((v[0] for v in wanted.values()), reverse=True)[len(rows) - 1]
