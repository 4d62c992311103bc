"""Neighbours against brute force: recall, order, ties and odd vectors."""

import numpy as np

from rivulet.llm import neighbours
from rivulet.sources.tables import read_table


def brute_force(ids, vectors, query_id, k=10):
    at = ids.index(query_id)
    distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
    return sorted((d, i) for d, i in zip(distance.tolist(), ids) if i != query_id)[:k]


def recall_of(got, ids, vectors):
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    hits = total = 0
    for query, rows in found.items():
        expected = brute_force(ids, vectors, query)
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(expected) + 1))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
        hits += len({i for _, i in expected} & {r[2] for r in rows})
        total += len(expected)
    return len(found), hits / total


def test_recall_on_embeddings(spark, data_root):
    table = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    rows = neighbours.usable(table, "vec_id", "embedding").collect()
    queries, recall = recall_of(neighbours.embedding_neighbours(spark, f"{data_root}/sf0.1").collect(),
                                [r.id for r in rows], np.array([r.vector for r in rows]))
    assert queries == sum(r.id % 100 == 0 for r in rows)
    assert recall >= 0.9


def test_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 2)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 2.0], [nan, 1.0, 1.0], [inf, 1.0, 1.0], [1.0]]
    good = [[1.0, 2.0, 3.0]] * 60 + np.random.default_rng(3).normal(size=(60, 3)).tolist()
    rows = [(i, v, 0) for i, v in enumerate(good)] + [(1000 + 100 * i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    queries, recall = recall_of(got, list(range(120)), np.array(good))
    assert (queries, recall) == (3, 1.0)
    assert [r.vec_id for r in sorted(got) if r.query_id == 50] == list(range(10))
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), table.where("vec_id = 0"))
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [1, 2]


def test_lengths_of_vectors_and_repeated_rows(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 30)] + [(3, [3.0, 1.0])] * 2 + [(40, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id in (3, 4, 40)").union(spark.createDataFrame([(i, [1.0] * 3) for i in range(50, 60)], vectors.schema))
    got = neighbours.nearest_neighbours(vectors, asked, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [
        (3, 1, 2, 1.0), (3, 2, 4, 1.0), (3, 3, 1, 2.0), (4, 1, 3, 1.0), (4, 2, 5, 1.0), (4, 3, 2, 2.0)]
