"""Shards of nearly equal size: every row once, sizes, places, and groups of equal texts."""

import random
import zlib

from rivulet.llm import sharding


def made_up_documents(spark, n=3000):
    rng = random.Random(12)
    texts = [None, "", "é" * 30, *("x" * rng.randint(1, 300) + str(i) for i in range(n))]
    texts += ["the same text " * 5] * n  # half of all rows are one group
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], "doc_id long, text string, shard long"), rows + rows[:2]


def test_shards_are_even_and_complete(spark):
    documents, rows = made_up_documents(spark)
    got = sharding.assign_shards(documents, 7).collect()
    expected = [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(expected)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(e[1] for e in expected)
    for s in range(7):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_small_groups_stay_together(spark):
    rows = [(i, f"text {i // 3} " + "y" * 40) for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(documents, 5, tolerance=0.01).collect()
    shards = {}
    for r in got:
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_few_or_no_documents(spark):
    one = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.slot) for r in sharding.assign_shards(one, 40).collect()) == [(1, 0), (2, 0)]
    assert sharding.assign_shards(one.limit(0), 40).count() == 0


def test_slots_over_several_pieces(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 50)
    documents, _ = made_up_documents(spark, 500)
    got = sharding.assign_shards(documents, 3).collect()
    for s in range(3):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_written_shards(spark, tmp_path):
    documents, rows = made_up_documents(spark, 300)
    documents = documents.drop("shard")
    sharding.write_shards(documents, f"{tmp_path}/shards", 4, files=2)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((r.doc_id, r.text or "") for r in back.collect()) == sorted((i, t or "") for i, t, _ in rows)
    where = {(r.doc_id, r.shard) for r in sharding.assign_shards(documents, 4).collect()}
    assert {(r.doc_id, r.shard) for r in back.collect()} == where
