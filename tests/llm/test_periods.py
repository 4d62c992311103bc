"""Periodic runs against a search of every start and period."""

import random

import pytest

from rivulet.llm import periods


def by_hand(words, min_words=6, times=4):
    found = []
    for q in range(1, len(words) // times + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if length >= max(min_words, times * q) and not any(
                    all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, q)):
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 12))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 12))]
        words += (unit * rng.randint(1, 7))[:rng.randint(1, 60)] + [rng.choice("ab") for _ in range(rng.randint(0, 4))]
    return words


def test_every_run_is_found():
    rng = random.Random(4)
    for _ in range(1500):
        words = made_up(rng)
        assert periods.runs_of(words) == by_hand(words), words
        assert periods.runs_of(words, 3, 3) == by_hand(words, 3, 3), words
    with pytest.raises(ValueError):
        periods.runs_of(["a"], 4, 2)


def test_documents(spark):
    texts = [None, "", " \t ", "one two", "no " * 9, "é a x\x0by " * 5 + "end", "no " * 9, "a b " * 40000 + "c"]
    rows = [(i % 7, t, i) for i, t in enumerate(texts)]  # the last has the first one's id
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    found = periods.periodic_runs(documents)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in found.collect())
    assert got == [(0, [], ""), (0, [(0, 80000, 2)], "a b c"), (1, [], ""), (2, [], ""), (3, [], "one two"),
                   (4, [(0, 9, 1)], "no"), (5, [(0, 15, 3)], "é a x y end"), (6, [(0, 9, 1)], "no")]
    report = {r.doc_id: r for r in periods.run_report(found).where("doc_id > 2").collect()}
    assert (report[5].start, report[5].length, report[5].period, report[5].exponent_milli) == (0, 15, 3, 5000)
    assert report[3].n_runs == 0 and report[3].start is None and report[3].exponent_milli is None
    assert periods.periodic_runs(documents.limit(0)).count() == 0
