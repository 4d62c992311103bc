"""Rule statistics against a plain count; the forest on held-out labels."""

import random
from collections import Counter

import numpy as np

from rivulet.llm import quality
from rivulet.sources.tables import read_table

# Texts made up for the test.
TEXTS = [None, "", " \n\n", "a b c a b c d", "x\nx\n x\n\nx", "é|ü #1 a", "a a a a a", "w\x1cv w v\x0bq", "A b.\nA b.\n" * 40]


def counts_by_hand(text):
    text = text or ""
    for c in "\t\r\x0b\x0c":
        text = text.replace(c, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if x.strip(" ")]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def test_counts():
    rng = random.Random(1)
    made = [" ".join(rng.choices("abc", k=30)) for _ in range(50)]
    for text in TEXTS + made:
        assert quality.text_counts(text)[:5] == counts_by_hand(text), text


def test_forest_isolates_the_unusual():
    rng = np.random.default_rng(2)
    usual, odd = rng.normal(0, 1, (500, 3)), rng.normal(6, 1, (50, 3))
    rows = np.concatenate([usual, odd])
    score = quality.IsolationForest(usual, (rows.min(0), rows.max(0))).score(rows)
    assert np.median(score[500:]) > np.quantile(score[:500], 0.99)


def test_verdicts_and_odd_rows(spark):
    documents = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 0), (3, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(documents, labels).collect()}
    assert len(got) == len(TEXTS)
    assert all(r.base_failed and not r.kept for r in got.values())
    assert quality.keep_good(documents.limit(0), labels).count() == 0
    assert quality.keep_good(documents, labels).schema == documents.schema


def test_good_documents_stay(spark, data_root):
    base = f"{data_root}/sf0.1"
    documents, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = labels.where("doc_id % 2 = 1")
    rows = quality.judge(documents, labels.where("doc_id % 2 = 0")).join(held_out, "doc_id").where("not base_failed")
    kept = {r.quality: (r.kept, r.n) for r in rows.groupBy("quality").agg(
        {"*": "count", "anomaly": "avg"}).withColumnRenamed("count(1)", "n").join(
        rows.where("kept").groupBy("quality").count().withColumnRenamed("count", "kept"), "quality").collect()}
    assert kept[1][0] >= 0.98 * kept[1][1]
    assert kept[0][0] <= 0.75 * kept[0][1]
