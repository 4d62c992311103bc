"""Packing token pieces into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so the plan is made on the number
of pieces of each length, a table no longer than the capacity. A sequence
starts with the longest length left. A single, a pair or a triple of lengths
that fills the gap exactly completes it; if there is none, the longest piece
that fits goes in and the search repeats. Each such pattern is used as often as
its lengths last, so the plan is short however many pieces there are. The
pieces then take their places by rank within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.arrow import map_rows
from rivulet.llm.bpe import rows_to_ids
from rivulet.session import checkpoint_root, ship_package
from rivulet.sources.tables import read_table

CAPACITY = 2048
# Ranks within a length stay below this, so (length, rank) fits one 64-bit key.
RANKS = 1 << 48


class _Lengths:
    """How many pieces of each length are left, with an index of pair sums."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        n = len(counts)
        self.pairs = np.zeros(2 * n, np.int64)
        for a in np.flatnonzero(counts):
            others = np.flatnonzero(counts[a:]) + a
            self.pairs[a + others] += 1
            self.pairs[2 * a] -= counts[a] < 2

    def take(self, used: Counter, times: int) -> None:
        for length, each in used.items():
            before = self.left[length]
            self.left[length] = after = before - each * times
            if before >= 2 > after:
                self.pairs[2 * length] -= 1
            if after == 0:
                others = np.flatnonzero(self.left)
                self.pairs[length + others] -= 1

    def has(self, *lengths: int, besides: Counter) -> bool:
        want = Counter(lengths)
        return all(self.left[x] - besides[x] >= k for x, k in want.items())

    def pair(self, total: int, besides: Counter) -> tuple[int, ...] | None:
        if total < 2 or self.pairs[total] <= 0:
            return None
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        for a in longer[(self.left[longer] > 0) & (self.left[total - longer] > 0)].tolist():
            if self.has(a, total - a, besides=besides):
                return a, total - a
        return None

    def complement(self, gap: int, besides: Counter) -> tuple[int, ...] | None:
        """One, two or three lengths that fill the gap exactly and are still there."""
        if self.has(gap, besides=besides):
            return (gap,)
        if found := self.pair(gap, besides):
            return found
        first = np.arange(gap - 2, 0, -1)
        for a in first[(self.left[first] > 0) & (self.pairs[gap - first] > 0)].tolist():
            if self.has(a, besides=besides) and (found := self.pair(gap - a, besides + Counter([a]))):
                return a, *found
        return None

    def longest(self, most: int, besides: Counter) -> int | None:
        for a in np.flatnonzero(self.left[:most + 1])[::-1].tolist():
            if self.has(a, besides=besides):
                return a
        return None


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns ``(times, lengths)`` that use up ``counts[length]`` pieces of each length."""
    lengths, plan = _Lengths(np.asarray(counts, np.int64)), []
    while (top := lengths.longest(capacity, Counter())) is not None:
        used, gap = Counter([top]), capacity - top
        while gap:
            more = lengths.complement(gap, used)
            if more is None and (fits := lengths.longest(gap, used)) is not None:
                more = (fits,)
            if more is None:
                break
            used.update(more)
            gap -= sum(more)
        times = min(int(lengths.left[x]) // k for x, k in used.items())
        lengths.take(used, times)
        plan.append((times, sorted(used.elements(), reverse=True)))
    return plan


def places(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each slot of a pattern: the first rank of its length, sequence and offset there."""
    rank, rows, sequence = Counter(), [], 0
    for times, pattern in plan:
        offset = 0
        for length in pattern:
            rows.append((length * RANKS + rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["key", "sequence", "offset"], dtype="int64").sort_values("key")


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``order`` names columns that identify a piece. Rows without a length, or
    with one outside that range, raise an error. No rows give no rows.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    good = F.col(length_col).between(1, capacity)
    checked = pieces.withColumn(length_col, F.when(good, F.col(length_col)).otherwise(
        F.raise_error(F.lit(f"piece lengths must be from 1 to {capacity}")).cast("bigint")))
    # Written once: ranks below need rows that stay in their part.
    stored = checked.withColumn("part_", F.spark_partition_id()).checkpoint()
    per_part = stored.groupBy("part_", length_col).agg(F.count("*").alias("n_"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_part.groupBy(length_col).agg(F.sum("n_")).collect():  # a row per length
        counts[length] = n
    slots = places(packing_plan(counts, capacity))
    keys, sequences, offsets = (slots[c].to_numpy() for c in slots)

    before = Window.partitionBy(length_col).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("part_", length_col, F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("from_"))
    within = Window.partitionBy("part_", length_col).orderBy(*order)
    ranked = (stored.withColumn("nth_", F.row_number().over(within) - 1)
              .join(starts, ["part_", length_col])
              .select(*pieces.columns, (F.col(length_col) * F.lit(RANKS) + F.col("from_") + F.col("nth_")).alias("key_")))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key = frame.pop("key_").to_numpy()
            slot = np.searchsorted(keys, key, side="right") - 1
            yield frame.assign(sequence_id=sequences[slot] + key - keys[slot], offset=offsets[slot])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id bigint, offset bigint")


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, end_id: int = 0, folder: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut it where it exceeds ``capacity``.

    A null text counts as empty and gives one piece holding the end alone.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in rows_to_ids(rows, end_id, folder):
            whole = memoryview(ids)
            for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                own = whole[at:at + 4 * capacity]
                yield doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)

    id_type = documents.schema[id_col].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), run,
                    f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_texts(documents: DataFrame) -> DataFrame:
    """One row per piece of each document with its place among the packed sequences."""
    return pack(token_pieces(documents), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole corpus into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, base, "documents"))
