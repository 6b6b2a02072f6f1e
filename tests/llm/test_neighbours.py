"""Nearest vectors against all distances."""

import numpy as np
import pytest

from quakelens.llm import neighbours
from quakelens.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


def plain_nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    return sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:k]


@pytest.fixture(scope="module")
def directions():
    rng = np.random.default_rng(7)
    made = rng.normal(size=(4000, 64)).astype(np.float32)
    made[1:40] = made[0]  # copies: ties at distance zero
    return made / np.linalg.norm(made, axis=1)[:, None]


def test_relaxation_one_is_exact_and_the_default_finds_nearly_all(spark, directions, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1500)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(directions)], SCHEMA)
    vectors = {i: v.astype(float) for i, v in enumerate(directions)}
    asked = frame.where("vec_id % 100 = 0")
    wanted = {(q, rank + 1, i) for q in range(0, 4000, 100) for rank, (_, i) in enumerate(plain_nearest(vectors, q, 10))}
    exact = nearest_vectors(frame, asked, relaxation=1.0).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in exact} == wanted
    assert all(r["score"] == pytest.approx(np.linalg.norm(vectors[r["query_id"]] - vectors[r["vec_id"]]), abs=1e-12)
               for r in exact)
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(frame, asked).collect()}
    assert len(found & {(q, i) for q, _, i in wanted}) >= 0.95 * len(wanted)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [0.0, 0.0], 0), (2, None, 0), (3, [1.0, None], 0), (4, [float("nan"), 1.0], 0),
            (5, [float("inf"), 1.0], 0), (6, [], 0), (7, [1.0, 2.0, 3.0], 0), (None, [1.0, 0.0], 0), (8, [1.0, 1.0], 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, nearest_vectors(frame, frame).collect()))
    assert found == [(0, 1, 8, 1.0), (8, 1, 0, 1.0)]
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0
