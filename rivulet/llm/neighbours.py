"""Nearest neighbours by counting collisions of single projections.

Vectors are projected on random lines and sorted along each. Around a query's
own place on every line a window grows step by step, as if the lines were
hashed anew with wider buckets. Vectors that lie in the windows of enough lines
are verified with their exact distance. The search ends once the neighbours
found are closer than any vector that could still have too few collisions.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import ship_package
from rivulet.sources.tables import read_table

LINES = 64
GROWTH = 1.25
NEAREST = 10
# Vectors and queries that meet in one task: tens of MB.
BLOCK_VECTORS = 16384
BLOCK_QUERIES = 4096
# Share of windows that make a vector a candidate, and the chance that a vector
# within the distance searched so far has that many.
COLLISIONS = 0.5
CERTAINTY = 0.98


def sure_reach(lines: int = LINES) -> float:
    """The distance, in window half-widths, within which vectors have enough collisions almost surely."""
    normal = NormalDist()
    slack = normal.inv_cdf(CERTAINTY)
    for chance in np.arange(COLLISIONS, 1, 0.001):
        if chance - slack * np.sqrt(chance * (1 - chance) / lines) >= COLLISIONS:
            return 1 / normal.inv_cdf((1 + chance) / 2)
    raise ValueError("too few lines")


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1], lines))
        places = vectors @ self.axes
        self.order = np.argsort(places, axis=0).T.copy()
        self.places = np.sort(places, axis=0).T.copy()
        self.step = max(float(places.std()) / 8, 1e-12)
        self.reach = sure_reach(lines)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors other than the query's own."""
        at = query @ self.axes
        count = np.zeros(len(self.ids), np.int16)
        distance = np.full(len(self.ids), np.inf)
        seen = self.ids == query_id
        low = [int(np.searchsorted(p, x)) for p, x in zip(self.places, at)]
        high, half, need = low.copy(), self.step, int(np.ceil(COLLISIONS * len(at)))
        while True:
            for i, (places, order) in enumerate(zip(self.places, self.order)):
                a, b = np.searchsorted(places, (at[i] - half, at[i] + half))
                a, b = min(int(a), low[i]), max(int(b), high[i])
                count[order[a:low[i]]] += 1
                count[order[high[i]:b]] += 1
                low[i], high[i] = a, b
            new = np.flatnonzero((count >= need) & ~seen)
            seen[new] = True
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(1))
            if seen.all() or (np.count_nonzero(distance <= half * self.reach) >= k):
                break
            half *= GROWTH
        found = np.flatnonzero(np.isfinite(distance))
        if len(found) > k:  # all that are as near as the k-th, so ties go to the smaller id
            found = found[distance[found] <= np.partition(distance[found], k - 1)[k - 1]]
        best = found[np.lexsort((self.ids[found], distance[found]))[:k]]
        return self.ids[best], distance[best]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are vectors that are null or zero, and those with null, infinite or undefined components.
    """
    vector = F.col(vector_col).cast("array<double>")
    good = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))
    return vectors.where(good).select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))


def usual_length(rows: DataFrame) -> int:
    """The length that most vectors have; of equally frequent ones the smallest."""
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usual["n"] if usual else 0


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    ids, vectors = table["id"].to_numpy(), flat.reshape(table.num_rows, -1)
    if len(np.unique(ids)) < len(ids):  # an id counts once, with its smallest vector
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
        ids, vectors = ids[order], vectors[order]
    return ids, vectors


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id``, ``rank`` from 1, the id and ``score``.

    ``score`` is the Euclidean distance. Equal distances are ordered by id. A
    query never finds its own id. Queries without usable vectors give no rows.
    Vectors and queries of another length than most vectors take no part, and
    repeated rows count once.
    """
    ship_package(vectors.sparkSession)
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    length = F.size("vector") == usual_length(rows)
    rows, asked = rows.where(length), asked.where(length)
    n, m = rows.count(), asked.count()
    blocks, parts = -(-n // BLOCK_VECTORS) or 1, -(-m // BLOCK_QUERIES) or 1
    # Every block of vectors meets every block of queries.
    left = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = asked.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "id", "vector").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if block.num_rows and queries.num_rows:
            index = CollisionIndex(*_matrix(block))
            found = [(i, *index.nearest(i, q, k)) for i, q in zip(*_matrix(queries))]
        return pa.table({
            "query_id": np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found]),
            "id": np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)]),
            "score": np.concatenate([f[2] for f in found] or [np.zeros(0)])})

    best = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, base, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
