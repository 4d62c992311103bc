"""Removed repeats against a plain search of every 50-byte string."""

import hashlib
import random

import numpy as np
import pytest

from rivulet.llm import repeats


def by_hand(rows):
    first = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc)
    result = {}
    for doc, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = [True] * 50
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        result[doc] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


def made_up_texts(rng):
    def words(n):
        return " ".join(rng.choice(["ab", "é", "water", "of", "xyz"]) + str(rng.randrange(90)) for _ in range(n))

    shared = [words(rng.randint(6, 40)) for _ in range(8)]
    texts = [None, "", "short", "a" * 400, "a" * 300 + "b", "ab" * 200, shared[0], shared[0][:50], shared[0][:49]]
    for _ in range(60):
        texts.append(words(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 20):] + words(rng.randint(0, 30)))
    return texts + texts[-9:] + [texts[-1] * 3]


def test_repeats(spark):
    rng = random.Random(8)
    texts = made_up_texts(rng)
    rng.shuffle(texts)
    rows = [(5 * i, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    expected = by_hand([(i, (t or "").encode()) for i, t, _ in rows])
    for slot_bytes in (1 << 22, 3000):
        got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(documents, slot_bytes=slot_bytes).collect()}
        assert got == expected
    kept = repeats.remove_repeats(documents, with_text=True).where("n_removed = 0").join(documents, "doc_id")
    assert kept.where("kept_text <> coalesce(text, '')").count() == 0
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_repeated_rows_keep_their_text(spark):
    text = "The same long line of words stands in two documents, word for word. "
    rows = [(5, text, "x"), (5, text, "x"), (7, text, "y"), (8, "begins apart, " + text, "z"), (9, None, "z"), (9, None, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept_text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(documents).collect())
    n = len(text)
    assert got == [(5, n, 0), (5, n, 0), (7, n, n), (8, n + 14, n), (9, 0, 0), (9, 0, 0)]
    kept = repeats.without_repeats(documents)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [*rows[:2], (8, "begins apart, ", "z"), *rows[4:]], key=str)
    with pytest.raises(ValueError, match="different texts"):
        repeats.remove_repeats(documents.union(spark.createDataFrame([(7, "other", "x")], documents.schema)))


def test_suffixes_are_sorted():
    rng = random.Random(9)
    text = bytes(rng.choices(b"ab", k=300)) * 3 + b"a" * 90
    starts = np.array(rng.sample(range(len(text) - 49), 500))
    order, head = repeats.sorted_suffixes(text, starts)
    found = [text[i:i + 50] for i in starts[order].tolist()]
    assert found == sorted(found)
    assert head.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(500)]
