"""Quality rules on documents, with an isolation forest for what rules miss.

Fixed rules reject very short and very repetitive texts. The other statistics
go to an isolation forest: random splits isolate unusual documents after few
steps. It is fitted on a bounded sample of documents labelled good, and its
threshold is the one that best separates the labelled sample while keeping
nearly all good documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.arrow import map_rows
from rivulet.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 0.5
# Labelled documents that the forest and its threshold are fitted on.
SAMPLE = 4000
TREES = 100
TREE_ROWS = 256
# Share of good labelled documents that the threshold may reject.
MAX_GOOD_LOST = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
SYMBOLS = b"#*$%&|<>"
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
NOT_MARKS = bytes(b for b in range(256) if b not in b"!?.,;:-_=+~^/\\@'\"()[]{}")
CONTINUATION = bytes(range(0x80, 0xC0))
NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
LINE_WITH_WORD = re.compile(rb"[^ \t-\r]")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The rule statistics of one whole text, in the order of ``COUNTS``.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words in a window of three words that occurs more than once.
    """
    raw = (text or "").encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, again = set(), set()
        for window in windows:
            (again if window in seen else seen).add(window)
        end = 0
        for i, window in enumerate(windows):
            if window in again:
                repeated += i + 3 - max(end, i)
                end = i + 3
    lines = [line for line in raw.split(b"\n") if LINE_WITH_WORD.search(line)]
    joined = b"".join(words)
    return (len(words), len(joined.translate(None, CONTINUATION)), len(joined.translate(None, NOT_SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(joined.translate(None, NOT_CAPITALS)),
            len(joined.translate(None, NOT_MARKS)))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (counts[:, 0] < MIN_WORDS) | (counts[:, 4] > MAX_REPEATED * counts[:, 0])


def features(counts: np.ndarray) -> np.ndarray:
    """Statistics that don't depend on a text's length.

    The root makes few symbols count; the addend keeps one repeated line of a
    short text from counting as many.
    """
    words, chars, symbols, dup_lines, repeated, lines, capitals, marks = np.asarray(counts, float).T
    n = np.maximum(words, 1)
    return np.column_stack([chars / n, np.cbrt(symbols / n), dup_lines / (lines + 5), repeated / n,
                            capitals / np.maximum(chars, 1), marks / n, lines / n])


class IsolationForest:
    """Trees of random splits; rows that they isolate early score near 1.

    Splits are drawn over the whole of ``box`` (lowest and highest values), not
    over the range of ``rows`` alone, so values that usual rows never have are
    cut off early.
    """

    def __init__(self, rows: np.ndarray, box: tuple[np.ndarray, np.ndarray], trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 17):
        rng = np.random.default_rng(seed)
        size = min(tree_rows, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        self.usual = self._mean_path(size)
        nodes = 2 ** (self.depth + 1)
        self.column = np.zeros((trees, nodes), np.int64)
        self.split = np.full((trees, nodes), np.inf)
        self.path = np.zeros((trees, nodes))  # at leaves
        for tree in range(trees):
            self._grow(rng, tree, 1, 0, rows[rng.choice(len(rows), size, replace=False)], *box)

    @staticmethod
    def _mean_path(n: int) -> float:
        """Mean depth of an unsuccessful search among n random keys."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def _grow(self, rng: np.random.Generator, tree: int, node: int, depth: int, rows: np.ndarray,
              low: np.ndarray, high: np.ndarray) -> None:
        wide = np.flatnonzero(high > low)
        self.path[tree, node] = depth + self._mean_path(len(rows))
        if depth >= self.depth or len(rows) < 2 or not len(wide):
            return
        column = rng.choice(wide)
        at = rng.uniform(low[column], high[column])
        self.column[tree, node], self.split[tree, node] = column, at
        right = rows[:, column] > at
        middle = np.where(np.arange(len(low)) == column, at, high), np.where(np.arange(len(low)) == column, at, low)
        self._grow(rng, tree, 2 * node, depth + 1, rows[~right], low, middle[0])
        self._grow(rng, tree, 2 * node + 1, depth + 1, rows[right], middle[1], high)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, split, path in zip(self.column, self.split, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                inner = np.isfinite(split[node])
                node = np.where(inner, 2 * node + (rows[every, column[node]] > split[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(self.usual, 1e-9))


class Judge:
    """Fixed rules, then the forest with its calibrated threshold."""

    def __init__(self, counts: np.ndarray, good: np.ndarray):
        passed = ~base_failed(counts) if len(counts) else np.zeros(0, bool)
        counts, good = counts[passed], good[passed]
        self.forest, self.threshold = None, np.inf
        if good.sum() >= 2 and (~good).any():
            rows = features(counts)
            self.forest = IsolationForest(rows[good], (rows.min(0), rows.max(0)))
            scores = self.forest.score(rows)
            allowed = int(MAX_GOOD_LOST * good.sum())
            self.threshold = np.sort(scores[good])[-1 - allowed]

    def __call__(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each row fails the fixed rules, its anomaly score, and whether it is kept."""
        failed = base_failed(counts)
        score = self.forest.score(features(counts)) if self.forest else np.zeros(len(counts))
        return failed, score, ~failed & (score <= self.threshold)


def fit_judge(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
              text_col: str = "text") -> Judge:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the id column and ``quality``, 1 for good and 0 for bad.
    Without labels of both kinds only the fixed rules apply.
    """
    chosen = (labels.where(F.col("quality").isNotNull()).groupBy(id_col).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    labelled = documents.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("quality", text_col)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for quality, text in rows:
            yield quality, *text_counts(text)

    rows = map_rows(labelled, run, "quality int, " + ", ".join(f"{c} bigint" for c in COUNTS)).collect()
    table = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 1 + len(COUNTS))
    return Judge(table[:, 1:], table[:, 0] == 1)


def judge(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``anomaly`` and ``kept``.

    A null text has no words and fails the fixed rules.
    """
    judged = fit_judge(documents, labels, id_col=id_col, text_col=text_col)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in blocks(rows):
            counts = np.array([text_counts(text) for _, text in block], np.int64)
            for (doc_id, _), own, *verdict in zip(block, counts.tolist(), *(x.tolist() for x in judged(counts))):
                yield doc_id, *own, *verdict

    id_type = documents.schema[id_col].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), run, f"`{id_col}` {id_type}, "
                    + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean")


def blocks(rows: Iterator[tuple], size: int = 512) -> Iterator[list[tuple]]:
    while block := list(islice(rows, size)):
        yield block


def keep_good(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns and without a shuffle."""
    judged, at = fit_judge(documents, labels, id_col=id_col, text_col=text_col), documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column(at)], np.int64).reshape(-1, len(COUNTS))
            yield batch.filter(pa.array(judged(counts)[2]))

    return documents.mapInArrow(run, documents.schema)


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict for every document of the corpus."""
    return judge(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
