"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within the radius are found by exact comparison of tiles: blocks
of fingerprints are combined with exclusive-or and their differing bits
counted; a pair of tiles is skipped if its population counts lie further apart
than the radius. The 64 bits are cut into ``radius + 2`` bands; two
fingerprints within the radius agree on two bands at least, so only
fingerprints that share two bands need to meet in a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.arrow import map_rows
from rivulet.llm.components import connected_components
from rivulet.session import checkpoint_root, ship_package
from rivulet.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE = 512


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z count as a-z. A bit is set if more than half of the shingle hashes set
    it. A text with fewer words has one shingle; one without words, or null, gives 0.
    """
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    last = ends[words - 1:] if len(tokens) > words else ends[-1:]
    first = np.concatenate(([0], ends[:len(last) - 1]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first.tolist(), (last - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def linked(prints: np.ndarray, keys: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each row, the first row of its group of links among rows of equal key.

    Rows are sorted by key and population count. Tiles of rows are compared
    exactly; those of one key whose counts lie too far apart are skipped.
    """
    group = np.arange(len(prints))
    ones = np.bitwise_count(prints)
    starts = range(0, len(prints), tile)
    for a in starts:
        end = min(a + tile, len(prints))
        for b in range(a, len(prints), tile):
            if keys[b] != keys[end - 1] and b > a:
                break
            stop = min(b + tile, len(prints))
            if keys[a] == keys[stop - 1] and int(ones[b]) - int(ones[end - 1]) > radius:
                break
            near = np.bitwise_count(prints[a:end, None] ^ prints[None, b:stop]) <= radius
            x, y = np.nonzero(near)
            x, y = x + a, y + b
            x, y = x[x < y], y[x < y]
            while len(x):  # hang the larger root on the smaller until all agree
                p, q = group[x], group[y]
                differ = p != q
                if not differ.any():
                    break
                x, y, p, q = x[differ], y[differ], p[differ], q[differ]
                np.minimum.at(group, np.maximum(p, q), np.minimum(p, q))
                while (group[group] != group).any():
                    group = group[group]
    return group


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``node``s whose ``print`` differs in at most ``radius`` bits.

    ``prints`` has one row for each different fingerprint. Not every pair is
    returned, only enough of them to join every group.
    """
    ship_package(prints.sparkSession)
    bounds = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    bands = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    masks = [x | y for x, y in combinations(bands, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("node", "print", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            node, fingerprints, keys = rows
            group = linked(fingerprints.view(np.uint64), keys, radius)
            member = group != np.arange(len(group))
            return pa.RecordBatch.from_arrays([pa.array(node[member]), pa.array(node[group[member]])], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            if held[0][2, 0] != held[-1][2, -1]:  # all keys but the last are complete
                rows = np.concatenate(held, axis=1)
                cut = int(np.searchsorted(rows[2], rows[2, -1]))
                yield compare(rows[:, :cut])
                held = [rows[:, cut:]]
        if held:
            yield compare(np.concatenate(held, axis=1))

    return (keyed.repartition("key").sortWithinPartitions("key", F.bit_count("print"))
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` in hex and its ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; the component is the smallest id reachable over links. Ids must be
    integers and not null.
    """
    checkpoint_root(documents.sparkSession)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, fingerprint(text, words)

    # Hashing whole texts is the costly part: its few bytes per document are written once.
    hashed = map_rows(documents.select(F.col(id_col).cast("bigint"), text_col), run,
                      "id bigint, print bigint").checkpoint()
    nodes = hashed.groupBy("print").agg(F.min("id").alias("node"))
    found = connected_components(links(nodes, radius))
    classes = nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(classes, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: the smallest id of each component stays."""
    first = near_duplicates(documents, id_col=id_col, text_col=text_col).where(F.col(id_col) == F.col("component_id"))
    return documents.join(first.select(id_col), id_col, "left_semi").select(documents.columns)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document of the corpus."""
    return near_duplicates(read_table(spark, base, "documents"))
