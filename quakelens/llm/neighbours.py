"""Nearest vectors by Euclidean distance, with one vantage-point tree per shard.

A vantage-point tree splits vectors by their distance to one of them: the nearer
half goes inside, the rest outside. By the triangle inequality a query needs only
one side if its own distance to that vector is further from the border than its
nearest neighbours are from it. In many dimensions distances are alike and that
rarely happens, so the margin may be asked for in part only: ``relaxation`` times
the distance to the border must exceed that to the neighbours. One gives the
exact neighbours; more leaves out more sides and may miss some.

All vectors are indexed. The trees of a shard answer all queries; the nearest of
all shards are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quakelens.llm.blocks import met
from quakelens.llm.work import staged, table

NEIGHBOURS = 10
#: Measured on random directions in 64 dimensions, the hardest case; see the tests for the recall.
RELAXATION = 4.0
#: Vectors of a shard, of a leaf, and queries that go down a tree together.
SHARD_VECTORS, LEAF_VECTORS, QUERIES_AT_ONCE = 50_000, 256, 512


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class VantageTree:
    """Vectors split again and again by their distance to one of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self.split(np.arange(len(ids)), np.random.default_rng(len(ids)))

    def split(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF_VECTORS:
            return rows
        centre = self.vectors[rng.choice(rows)]
        far = np.linalg.norm(self.vectors[rows] - centre, axis=1)
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        border = far[order[half]]
        if far[order[0]] == border:  # equal distances all around: nothing to tell them apart by
            return rows
        inside = far < border
        return centre, border, self.split(rows[inside], rng), self.split(rows[~inside], rng)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest vectors of each query but itself, nearest first."""
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)

        def compare(rows: np.ndarray, who: np.ndarray) -> None:
            for start in range(0, len(rows), 4 * LEAF_VECTORS):
                part = rows[start:start + 4 * LEAF_VECTORS]
                apart = self.vectors[part]
                # The product finds the near ones; their distances are then taken exactly.
                rough = (apart ** 2).sum(1) - 2 * queries[who] @ apart.T + (queries[who] ** 2).sum(1)[:, None]
                size = 1e-9 * (1 + (apart ** 2).sum(1).max() + (queries[who] ** 2).sum(1))
                one, two = np.nonzero((rough <= best[who, -1:] ** 2 + size[:, None]) & (self.ids[part] != ids[who][:, None]))
                if not len(one):
                    continue
                exact = np.sqrt(((queries[who[one]] - apart[two]) ** 2).sum(1))
                for query in np.unique(one):
                    low, high = np.searchsorted(one, [query, query + 1])
                    distance = np.concatenate((best[who[query]], exact[low:high]))
                    name = np.concatenate((names[who[query]], self.ids[part[two[low:high]]]))
                    first = np.lexsort((name, distance))[:k]
                    best[who[query]], names[who[query]] = distance[first], name[first]

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                compare(node, who)
                return
            centre, border, inside, outside = node
            beyond = np.linalg.norm(queries[who] - centre, axis=1) - border
            # First the side where a query is, then the other one if it may hold a nearer vector.
            visit(inside, who[beyond < 0])
            visit(outside, who[beyond >= 0])
            needed = relaxation * np.abs(beyond) <= best[who, -1] * (1 + 1e-12)
            visit(outside, who[needed & (beyond < 0)])
            visit(inside, who[needed & (beyond >= 0)])

        visit(self.root, np.arange(len(queries)))
        return best, names


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, relaxation: float = RELAXATION,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest ``vectors`` of each of ``queries``.

    ``score`` is the Euclidean distance in double precision; equal ones are
    ranked by id. A query does not find its own id. Rows with a null id, and
    vectors that are null, zero, or hold a null or non-finite component, take
    no part; vectors of another length than the query's are never near. With
    fewer vectors than ``k``, all are returned.
    """
    def clean(rows: DataFrame) -> DataFrame:
        named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return named.where(F.col("id").isNotNull() & usable(F.col("vector")))

    rows = staged(clean(vectors), "vectors")
    shards = max(1, math.ceil(rows.count() / SHARD_VECTORS))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    length = F.size("vector")
    own = rows.select(shard.alias("shard"), length.alias("length"), F.lit(0).alias("guest"), "id", "vector")
    asked = clean(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), length.alias("length"),
                                  F.lit(1).alias("guest"), "id", "vector")
    dealt = own.union(asked).select(F.concat_ws("/", "length", "shard").alias("block"), "guest", "id", "vector")

    def matrix(column) -> np.ndarray:
        flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
        return flat.to_numpy(False).reshape(len(column), -1)

    def prepare(own: pa.Table) -> VantageTree:
        return VantageTree(own["id"].to_numpy(), matrix(own["vector"]))

    def meet(tree: VantageTree, guests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, guests.num_rows, QUERIES_AT_ONCE):
            part = guests.slice(start, QUERIES_AT_ONCE)
            ids = part.column("id").to_numpy()
            scores, names = tree.search(ids, matrix(part.column("vector")), k, relaxation)
            found = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, found.sum(1))), pa.array(names[found]), pa.array(scores[found])],
                ["query_id", "vec_id", "score"])

    found = met(dealt, prepare, meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest other embeddings of every hundredth one."""
    vectors = table(spark, source_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
