"""Spans of personal data against plain regular expressions. All data here are made up for the test."""

import hashlib
import re

import numpy as np

from rivulet.llm import pii

TEXTS = [None, "", "a@b.c_x@y.z, é a.b%c@d-e.f.g. @ a@b", "1.2.3.4.5.6.7.8 256.1.1.1 007.1.1.255 1.2.3",
         "4111 1111-1111 1111 x 4111111111111112 45396", "+1 (555) 123-4567, +12 34 +1234567890123456 +1+2 (3)",
         "😀 4111111111111111 é +1 555 123 4567", "+1 (555) 123-4567 4111111111111111 4012888888881881",
         "x" * 50000 + "1" * 50000 + "@" + "a." * 3000, "sum 1234-5678 on 2024-10-05 at 3.14", "a@b.co " * 300,
         "192.168.0.1@host.com", "+4912345678901@example.org", "4111111111111111@bank.example"]


def luhn(number):
    ds = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(ds)) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def by_hand(text):
    if len(text or "") > 90000:  # the plain patterns take quadratic time there
        return []
    return [x[2:] for x in sorted((m.start(), i, k, m.start(), m.end()) for i, (k, (p, ok)) in enumerate(PLAIN.items())
                                  for m in re.finditer(p, text or "") if ok(m[0]))]


def test_spans(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in pii.personal_data(documents).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = by_hand(text)
        written = [f"{k}:{a}:{b}" for k, a, b in spans]
        if i != 8:
            assert got[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest(), text
            assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in spans) for k in PLAIN]
        assert set(written) <= set(got[i].spans.split(","))
    assert got[7].spans == "phone:0:17,card:18:34,card:35:51"  # side by side: only the trees find them
    assert got[9].spans == "" and got[4].spans == "card:0:19"
    assert pii.personal_data(documents.limit(0)).count() == 0


def test_redaction(spark):
    documents = spark.createDataFrame([(1, "é a@b.co, call +1 (555) 123-4567.", "x"), (2, None, "y"), (3, "none", "z")],
                                      "doc_id long, text string, spans string")
    got = pii.redact(documents)
    assert got.columns == documents.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: "é <email>, call <phone>.", 2: None, 3: "none"}


def test_trees_on_held_out_examples(spark):
    trees, least = pii.fit(spark)
    rows = np.array(pii.examples(spark, 9000).where("id >= 4000").select(
        *pii.features(pii.F.col("span")), "label").collect(), float)
    chosen = trees.score(rows[:, :-1]) >= least
    assert rows[chosen, -1].mean() > 0.98 and chosen[rows[:, -1] == 1].mean() > 0.8


def test_numbers_beside_others_and_domestic_phones(spark):
    texts = {"2024 4111 1111 1111 1111": "card:5:24", "(4111 1111 1111 1111 123)": "card:1:20", "tel. 030 12345678": "phone:5:17",
             "phone: 01 23 45 67 89.": "phone:7:21", "Teléfono: 912 34 56 78": "phone:10:22", "at (555)123-4567": "phone:3:16",
             "call me at 555-123-4567": "phone:11:23", "call on 2024-10-05": "", "part no. #030 12345678": "", "sum 12 345 678": ""}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pii.personal_data(documents).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts
