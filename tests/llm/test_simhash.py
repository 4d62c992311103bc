"""Fingerprints and near-duplicate classes against plain comparison of all pairs."""

import random

import numpy as np
import xxhash

from rivulet.llm import simhash
from rivulet.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes_by_hand(ids, prints):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, p in zip(ids, prints):
        for j, q in zip(ids, prints):
            if (p ^ q).bit_count() <= simhash.RADIUS:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_near_duplicates(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}É" for i in range(50)]
    texts = ["", None, "\n", "one two", "ONE two", "one two three four", "Ün Two"]
    for _ in range(12):  # families of texts that differ in a few words
        words = rng.choices(vocabulary, k=rng.choice([8, 300]))
        for _ in range(6):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts += [" ".join(words)] * rng.choice([1, 2])
    rows = [(3 * i + 7, t, 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    expected = classes_by_hand([r[0] for r in rows], prints)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(zip([r[0] for r in rows], prints))
    assert {i: r.component_id for i, r in got.items()} == expected
    kept = simhash.one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_tiles_find_every_link():
    rng = np.random.default_rng(6)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(20)]))
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    group = simhash.linked(prints, np.zeros(len(prints), int), 4, tile=16)
    expected = classes_by_hand(list(range(len(prints))), [int(p) for p in prints])
    assert group.tolist() == list(expected.values())


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = spark.createDataFrame(chain + [(7, i) for i in range(8, 60)] + [(5, 5), (130, 99)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 99 for i in range(99, 141)} | {i: 7 for i in range(7, 60)}
    assert connected_components(edges.limit(0)).count() == 0
