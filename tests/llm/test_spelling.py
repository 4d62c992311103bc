"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter

import pytest

from rivulet.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(texts):
    lower = str.maketrans(spelling.UPPER, spelling.UPPER.lower())
    counts = Counter(w for t in texts for w in re.findall(spelling.WORD, (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, {}
    for w, n in counts.items():
        close = [v for v in counts if near(v, w)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        rows[w] = (forms[w], n, len(close), counts.get(forms[w]))
    for w, (form, n, close, form_n) in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (form, root, n, close, form_n)
    return rows


def made_up_texts(rng):
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    words += ["naïveté", "NAÏVETÉ", "naïvete", "straße", "strase", "x" * 400, "x" * 401]
    weights = [rng.choice([1, 2, 4, 9, 30]) for _ in words]
    return [None, "", "12 ÷ × 3", *(" ".join(rng.choices(words, weights, k=40)) for _ in range(90))]


@pytest.mark.parametrize("branch_words", [50_000, 3])
def test_variants(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", 8)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (branch_words,))
    texts = made_up_texts(random.Random(13))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(documents).collect()}
    assert got == by_hand(texts)
    assert spelling.spelling_variants(documents.limit(0)).count() == 0
