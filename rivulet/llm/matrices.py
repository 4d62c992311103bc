"""Token ids as matrices ready for training, packed block by block.

Each task fills a block with pieces of its documents and packs it by
best-fit-decreasing: the longest piece goes to the fullest sequence that still
has room, found by descending a segment tree over free capacities. Ids never
leave the task that made them, so packing costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.arrow import map_rows
from rivulet.llm.bpe import rows_to_ids
from rivulet.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 49407
# Tokens in a block: 16 MB of ids, and enough pieces that little room is wasted.
BLOCK_TOKENS = 1 << 22


class FreeRoom:
    """A segment tree over free capacities, holding how many sequences have each."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: everything above it is done
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of the pieces in each sequence."""
    free, sequences = FreeRoom(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found = capacity, len(sequences)
            sequences.append([])
        room, at = found
        sequences[at].append(i)
        free.put(room - lengths[i], at)
    return sequences


def token_matrices(documents: DataFrame, capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                   folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per packed sequence, a row of the id matrix.

    Each document is encoded and ended with ``end_id``; one longer than
    ``capacity`` is cut into several pieces without loss. Columns:

    * ``sequence_id``: unique, any number
    * ``doc_ids``, ``starts``: document of each segment, and how many of its ids come before
    * ``input_ids``: ``capacity`` little-endian 32-bit ids, zeros after the last segment
    * ``cu_seqlens``: segment boundaries, from 0 to the number of ids in use
    * ``position_ids``: ``capacity`` little-endian 16-bit positions, which restart with each segment

    A null text counts as empty: its end id is still written. No rows give no rows.
    """
    if not 0 < capacity <= 1 << 16:
        raise ValueError("capacity must be from 1 to 65536")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 33
        count = np.arange(capacity, dtype="<u2")
        pieces: list[tuple] = []
        held = 0

        def pack() -> Iterator[tuple]:
            nonlocal first
            for members in best_fit_decreasing([len(p[2]) // 4 for p in pieces], capacity):
                own = [pieces[i] for i in members]
                bounds = np.cumsum([0, *(len(p[2]) // 4 for p in own)])
                positions = b"".join([count[:len(p[2]) // 4].tobytes() for p in own])
                yield (first, [p[0] for p in own], [p[1] for p in own],
                       b"".join([p[2] for p in own]).ljust(4 * capacity, b"\0"), bounds.tolist(),
                       positions.ljust(2 * capacity, b"\0"))
                first += 1

        for doc_id, whole in rows_to_ids(rows, end_id, folder):
            for at in range(0, len(whole), 4 * capacity):
                pieces.append((doc_id, at // 4, whole[at:at + 4 * capacity]))
            held += len(whole) // 4
            if held >= block_tokens:
                yield from pack()
                pieces, held = [], 0
        yield from pack()

    id_type = documents.schema[id_col].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), run,
                    f"sequence_id bigint, doc_ids array<{id_type}>, starts array<bigint>, input_ids binary, "
                    "cu_seqlens array<int>, position_ids binary")


def document_matrices(spark: SparkSession, base: str) -> DataFrame:
    """The whole corpus as packed token matrices."""
    return token_matrices(read_table(spark, base, "documents"))
