"""The revision history against a plain fold over all deliveries in arrival order."""

import os
from itertools import groupby

import pytest

from quakelens.operators.deliveries import VALUE_COLUMNS
from quakelens.plans import catalogue, jobs
from quakelens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_equals_a_sequential_fold(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    found = {(r["event_id"], r["revision"]): tuple(r)[2:] for r in jobs.event_revision_history(spark, source).collect()}
    state = {r["event_id"]: tuple(r[c] for c in VALUE_COLUMNS)
             for r in read_table(spark, source, "quake_events").collect()}
    order = catalogue.DELIVERY_ORDER
    arrivals = catalogue.delivery_arrivals(read_table(spark, source, "quake_deliveries")).collect()
    arrivals.sort(key=lambda r: [r[c] for c in order])
    expected, revisions = {}, {}
    for _, copies in groupby(arrivals, key=lambda r: [r[c] for c in order]):
        row = next(copies)
        event, new = row["event_id"], tuple(row[c] for c in VALUE_COLUMNS)
        old = state.get(event)
        if new != old:
            revisions[event] = revisions.get(event, 0) + 1
            changed = old and [c for c, a, b in zip(VALUE_COLUMNS, old, new) if a != b]
            expected[event, revisions[event]] = [row["poll_id"], row["pos"], row["received_at"], 1, changed, *new]
        elif event in revisions:
            expected[event, revisions[event]][3] += 1
        state[event] = new
    assert found == {key: tuple(row) for key, row in expected.items()}
