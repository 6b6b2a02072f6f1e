"""Gaps between requests against a plain sweep per endpoint."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from quakelens.operators.gaps import poll_gaps
from quakelens.sources.tables import read_table


def read_time(text: str) -> dt.datetime:
    part = text.split(",")
    return dt.datetime(*map(int, part[:6]), int((part[6] if len(part) > 6 else "0").ljust(6, "0")[:6]))


def swept(requests: list) -> dict[tuple, tuple]:
    windows = defaultdict(list)
    for r in requests:
        parts = re.fullmatch(r"\(updated>=([\d,]+)\) and updated<=([\d,]+)", r["predicate"] or "")
        if parts and all(6 <= len(p.split(",")) <= 7 and all(p.split(",")) for p in parts.groups()):
            low, high = map(read_time, parts.groups())
            if low <= high:
                windows[r["endpoint"]].append((low, high, r["http_status"] == 200 and r["events"] is not None))
    gaps = {}
    for endpoint, found in windows.items():
        reached, last = min(w[0] for w in found), max(w[1] for w in found)
        for low, high in sorted(w[:2] for w in found if w[2]) + [(last, last)]:
            if low > reached:
                failed = sum(not ok and min(b, low) > max(a, reached) for a, b, ok in found)
                gaps[endpoint, reached] = (low, failed)
            reached = max(reached, high)
    return gaps


def as_dict(df) -> dict[tuple, tuple]:
    utc = [{c: r[c].astimezone(dt.timezone.utc).replace(tzinfo=None) for c in ("gap_start", "gap_end")} | {
        "endpoint": r["endpoint"], "n": r["failed_requests"]} for r in df.collect()]
    return {(r["endpoint"], r["gap_start"]): (r["gap_end"], r["n"]) for r in utc}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gaps_equal_a_sweep(spark, data_root, folder):
    requests = read_table(spark, f"{data_root}/{folder}", "poll_requests")
    wanted = swept(requests.collect())
    assert wanted and as_dict(poll_gaps(requests)) == wanted


def test_touching_windows_leave_no_gap(spark):
    def asked(low: str, high: str) -> str:
        return f"(updated>={low}) and updated<={high}"
    rows = [("a", asked("2025,12,31,23,0,0", "2026,1,1,0,0,0"), 200, 0), ("a", asked("2026,1,1,0,0,0", "2026,1,1,1,0,0,25"), 200, 3),
            ("a", asked("2026,1,1,1,0,0", "2026,1,3,0,0,0"), 500, None), ("a", asked("2026,1,4,0,0,0", "2026,1,3,0,0,0"), 200, 1),
            ("b", None, 200, 1), ("c", asked("2026,1,1,0,0,0", "2026,1,1,0,0,0"), None, None)]
    found = as_dict(poll_gaps(spark.createDataFrame(rows, "endpoint string, predicate string, http_status int, events int")))
    assert found == {("a", dt.datetime(2026, 1, 1, 1, 0, 0, 250000)): (dt.datetime(2026, 1, 3), 1)}
