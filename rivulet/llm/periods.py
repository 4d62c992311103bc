"""Finding stretches of words that repeat with a fixed period inside one document.

A run is a stretch of words in which words ``q`` apart are identical, at least
``times`` periods long, that no neighbouring word extends. Seeds lead to it:

1. Word n-grams of doubling length are indexed. A run with a period of more than
   half of that length, but not more than it, holds such an n-gram again one
   period later, so two successive places of it name the run's lag.
2. From a seed, words are compared along the lag until they differ.
3. A table holds for each lag how far it has been compared. Seeds before that
   place belong to the same stretch and are passed over.

Documents are independent, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrow import map_rows

MIN_WORDS = 6
MIN_TIMES = 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def seeds(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of word n-grams and how far on each occurs again, for n = 1, 2, 4, ...

    Only lags over half of n and up to n are given. ``ids`` are equal where words are.
    """
    name, at, n = ids.astype(np.int64), np.arange(len(ids)), 1
    while len(at) > 1 and 3 * n < 2 * len(ids) + 3:
        order = np.argsort(name[at], kind="stable")
        places, names = at[order], name[at][order]
        again = names[1:] == names[:-1]
        lag = np.diff(places)
        chosen = again & (lag > n // 2) & (lag <= n)
        first = np.argsort(places[:-1][chosen], kind="stable")
        yield places[:-1][chosen][first], lag[chosen][first]
        # An n-gram twice as long can only occur again if both its halves do.
        repeated = np.concatenate((again, [False])) | np.concatenate(([False], again))
        dense = np.full(len(ids) + n, -1)
        dense[places[repeated]] = np.cumsum(np.concatenate(([True], ~again)))[repeated]
        at = np.flatnonzero((dense[:len(ids)] >= 0) & (dense[n:] >= 0))
        name = np.zeros(len(ids), np.int64)
        name[at] = dense[at] * (len(ids) + 1) + dense[at + n]
        n *= 2


def end_of_match(ids: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag`` further on."""
    step = 32
    while at + lag < len(ids):
        ahead = ids[at + lag:at + lag + step]
        differ = ids[at:at + len(ahead)] != ahead
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + len(ahead), 2 * step
    return at


def runs_of(words: list, min_words: int = MIN_WORDS, times: int = MIN_TIMES) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period. ``times`` must be 3 at least."""
    if times < 3:
        raise ValueError("shorter runs than three periods may lack a seed")
    known: dict = {}
    ids = np.fromiter([known.setdefault(w, len(known)) for w in words], np.int64, len(words))
    found, compared = [], {}
    for places, lags in seeds(ids):
        for at, lag in zip(places.tolist(), lags.tolist()):
            if at < compared.get(lag, 0):
                continue
            end = compared[lag] = end_of_match(ids, at, lag)
            if end + lag - at >= max(min_words, times * lag):
                found.append((at, end + lag - at, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat a run's first period."""
    if not runs:
        return words
    edge = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, times: int = MIN_TIMES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs``, and ``collapsed_text``, which has each run's first period only.

    Words are separated by ASCII white space and counted from 0; the remaining
    ones are joined by single spaces. A null or blank text has no runs and an
    empty ``collapsed_text``. Rows are judged one by one, so repeated rows give
    equal results, and an empty table gives none.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = (text or "").encode().split()  # bytes: only ASCII white space splits
            runs = runs_of(words, min_words, times)
            yield (doc_id, [dict(zip(("start", "length", "period"), r)) for r in runs],
                   b" ".join(collapsed(words, runs)).decode())

    kind = documents.schema[id_col].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), run, f"`{id_col}` {kind}, runs array<{RUN}>, collapsed_text string")


def strongest(runs: str) -> Column:
    """The run that repeats most often: greatest length by period, the first of equals; null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUN), better)


def run_report(found: DataFrame) -> DataFrame:
    """What ``periodic_runs`` found as numbers and digests, for comparing results without their texts."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", strongest("runs"))
    return best.select(
        *[c for c in found.columns if c not in ("runs", "collapsed_text")], F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
