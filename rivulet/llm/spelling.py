"""Grouping spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character makes one the
other. Then their counts of letters differ by one surplus and one deficit at
most. That finds near words without comparing all of them:

1. Words are arranged in a trie by successive letter-group counts: first by a few
   large groups of letters, then by small ones. The branches under the large
   groups are dealt out by Spark. Each word is looked up in all branches that a
   surplus and a deficit of one can reach.
2. In a branch, a depth-first search takes the words looked up along, as long as
   their budget of one surplus and one deficit lasts.
3. Words that reach a leaf together are compared letter by letter.

A branch sends back a count and the best near word for each word, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root, ship_package

WORD = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
TIMES = 2  # how much more often a word's form must occur
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GROUPS = 32  # a letter's small group is its code point modulo this; the large ones hold eight of them
LARGE = 4
BRANCH_WORDS = 50_000
LEAF_PAIRS = 1 << 14  # a node whose words and visitors make fewer pairs is a leaf
PAIRS_AT_ONCE = 1 << 18


def count_words(documents: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of whole texts with their number ``n``. Only A-Z are lower-cased; a null text has none."""
    lower = F.translate(text_col, UPPER, UPPER.lower())
    words = documents.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
    return (words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def large_counts(word: str) -> list[Column]:
    """How many letters of each large group a word has."""
    size = GROUPS // LARGE
    groups = ["".join(chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100)) if c % GROUPS // size == g)
              for g in range(LARGE)]
    return [F.char_length(F.regexp_replace(word, f"[^{g}]", "")) for g in groups]


def within_budget() -> list[list[int]]:
    """Differences of large counts with one surplus and one deficit at most, one of each pair of opposites."""
    unit = np.eye(LARGE, dtype=int)
    changes = [unit[0] * 0, *unit, *(a - b for i, a in enumerate(unit) for b in unit[i + 1:])]
    return [c.tolist() for c in changes]


def letters(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, filled up with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint8)


def small_counts(rows: np.ndarray) -> np.ndarray:
    """For each word, how many of its letters are in each small group."""
    counts = np.zeros((len(rows), GROUPS), np.uint16)
    for column in rows.T:
        at = np.flatnonzero(column)
        counts[at, column[at] % GROUPS] += 1
    return counts


def signatures(rows: np.ndarray) -> np.ndarray:
    """Bits for a word's pairs of neighbouring letters: one edit takes two away and brings two at most."""
    marks = np.zeros(len(rows), np.uint64)
    for left, right in zip(rows.T[:-1], rows.T[1:]):
        bit = np.uint64(1) << ((left * np.uint64(7) + right * np.uint64(13)) % np.uint64(64))
        marks |= np.where(right > 0, bit, np.uint64(0))
    return marks


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in ``a`` and ``b`` differ by exactly one insertion, deletion or replacement.

    Both have a column of zeros at their end.
    """
    differ = a != b
    replaced = differ.sum(1) == 1
    parted = np.logical_or.accumulate(differ, axis=1)[:, :-1]  # from the first difference on
    longer_a = ~(parted & (a[:, 1:] != b[:, :-1])).any(1)
    longer_b = ~(parted & (b[:, 1:] != a[:, :-1])).any(1)
    same = (a != 0).sum(1) == (b != 0).sum(1)
    return np.where(same, replaced, longer_a | longer_b)


def meetings(stored: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ranges of stored words, sorted by their counts, with the visitors that reach them."""
    todo = [(0, len(stored), 0, np.arange(len(visitors)), np.ones(len(visitors), bool), np.ones(len(visitors), bool))]
    while todo:
        start, end, depth, who, surplus, deficit = todo.pop()
        while depth < GROUPS and (end - start) * len(who) > LEAF_PAIRS and stored[start, depth] == stored[end - 1, depth]:
            more = visitors[who, depth].astype(np.int32) - int(stored[start, depth])
            stay = (more == 0) | (more == 1) & surplus | (more == -1) & deficit
            who, surplus, deficit = who[stay], (surplus & (more != 1))[stay], (deficit & (more != -1))[stay]
            depth += 1
        if not len(who):
            continue
        if depth == GROUPS or (end - start) * len(who) <= LEAF_PAIRS:
            yield np.arange(start, end), who
            continue
        column = stored[start:end, depth]
        cuts = [start, *(start + 1 + np.flatnonzero(column[1:] != column[:-1])).tolist(), end]
        own = visitors[who, depth].astype(np.int32)
        for a, b in zip(cuts, cuts[1:]):
            more = own - int(stored[a, depth])
            stay = (more == 0) | (more == 1) & surplus | (more == -1) & deficit
            if stay.any():
                todo.append((a, b, depth + 1, who[stay], (surplus & (more != 1))[stay], (deficit & (more != -1))[stay]))


def near_in_branch(table: pa.Table) -> pa.Table:
    """For each word of a branch or looked up there, how many near words it meets, and the most frequent of them."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")])  # the first rows are preferred as forms
    words = table["word"].to_pylist()
    stored, at_home = (table[c].to_numpy() for c in ("stored", "at_home"))
    own, theirs = np.flatnonzero(stored), np.flatnonzero(~stored)
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    rows = letters(words, 1 + max(map(len, words)))
    counts = small_counts(rows)
    marks = signatures(rows)
    own = own[np.lexsort(counts[own].T[::-1])]

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        near = one_edit(rows[a], rows[b])
        a, b = a[near], b[near]
        np.add.at(n_near, b, 1)
        np.minimum.at(best, b, a)
        a, b = a[~at_home[b]], b[~at_home[b]]  # words of this branch are all looked up themselves
        np.add.at(n_near, a, 1)
        np.minimum.at(best, a, b)

    held, size = [], 0
    for place, who in meetings(counts[own], counts[theirs]) if len(own) and len(theirs) else ():
        step = max(1, PAIRS_AT_ONCE // len(who))
        for at in range(0, len(place), step):
            part, visitors = own[place[at:at + step]], theirs[who]
            a, b = np.nonzero(np.bitwise_count(marks[part, None] ^ marks[None, visitors]) <= 4)
            held.append((part[a], visitors[b]))
            size += len(a)
            if size >= PAIRS_AT_ONCE:
                compare(*map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        compare(*map(np.concatenate, zip(*held)))
    found = np.flatnonzero(n_near)
    form = table.take(best[found])
    return pa.table({"word": table["word"].take(found), "n_near": n_near[found], "form": form["word"], "form_n": form["n"]})


def near_words(words: DataFrame, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """For each ``word`` with near words: ``n_near``, how many, and the ``form`` with the largest ``n``.

    Of equally frequent forms the first in code-point order is given. A branch
    with more than ``branch_words`` words is cut into tiles, and so are the words
    looked up there; each pair of tiles is a task's group of its own.
    """
    ship_package(words.sparkSession)
    # Looking up takes long for few bytes, so the number of tasks must not follow their size.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = words.repartition(tasks).withColumn("counts", F.array(*large_counts("word"))).withColumn("at", F.array_join("counts", " "))
    tiles = counted.groupBy("at").agg(F.ceil(F.count(F.lit(1)) / branch_words).cast("int").alias("tiles"))
    changes = F.array(*[F.array(*map(F.lit, c)) for c in within_budget()])
    reached = F.transform(changes, lambda c: F.struct(
        F.array_join(F.zip_with("counts", c, lambda a, b: a + b), " ").alias("at"), F.forall(c, lambda x: x == 0).alias("at_home")))
    tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    store = counted.join(tiles, "at").select("at", tile.alias("tile"), every.alias("visit"), "word", "n",
                                            F.lit(True).alias("stored"), F.lit(True).alias("at_home"))
    visit = (counted.select("word", "n", F.inline(reached)).join(tiles, "at")
             .select("at", every.alias("tile"), tile.alias("visit"), "word", "n", F.lit(False).alias("stored"), "at_home"))
    met = store.union(visit).repartition(tasks, "at", "tile", "visit")
    found = met.groupBy("at", "tile", "visit").applyInArrow(
        near_in_branch, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("fewer"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.fewer")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word that following ``form`` from each ``word`` leads to.

    Every round doubles the length of the chains that have been followed. A form
    is at least twice as frequent as its word, so a few rounds suffice.
    """
    checkpoint_root(forms.sparkSession)
    steps = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    links = steps
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")).checkpoint()
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Every frequent word of the texts with the more frequent spelling that it is a variant of.

    One row per word: its number ``n``, ``n_near`` near words, the most frequent
    of them as ``form`` with its number ``form_n`` if it occurs at least ``times``
    as often (else null), and ``root``, where the forms lead in the end (the word
    itself without a form). Repeated rows count again; an empty table has no words.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents, text_col, min_chars, min_count).checkpoint()
    joined = words.join(near_words(words), "word", "left")
    more = F.col("form_n") >= times * F.col("n")
    forms = joined.select("word", F.when(more, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(more, F.col("form_n")).alias("form_n")).checkpoint()
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
