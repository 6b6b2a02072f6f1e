"""Jobs that have reference SQL must return exactly its rows.

The reference SQL states each rule naively in DuckDB (brute-force nearest
place, plain window functions); the Spark jobs use distributed plans. Both run
over the same input folders: a scaled copy of the tables and the small folder
of odd rows with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from quakelens.plans import jobs
from quakelens.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    cols, got = spark_rows(getattr(jobs, name)(spark, source))
    want = duck_rows(duck(source), REFERENCE_SQL[name], cols)
    assert got == want, diff(got, want)
