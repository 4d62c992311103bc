"""Dealing documents into shards of nearly equal size by histogram sort.

Documents are ordered by a key made of a hash of the text and a hash of the id,
so equal texts lie side by side. The shards are ranges of that order:

1. A histogram of bytes counts how much lies below evenly spaced candidate
   boundaries. A boundary is final once the bytes below it come close enough to
   the share of the shards before it.
2. Between the two candidates around each open boundary the next histogram is
   finer, down to single keys. As the text's bits are probed first, equal texts
   are only parted where their whole group is larger than the tolerance.
3. When all boundaries are known, rows go to their shard in one exchange.

Only histograms reach the driver: at most ``2**PROBE_BITS`` sums for each open boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running
from rivulet.session import checkpoint_root
from rivulet.sources.tables import read_table

TEXT_BITS = 36
ID_BITS = 24
PROBE_BITS = 10
TOLERANCE = 0.001  # of a shard's size
ROW_BYTES = 16  # what a document takes besides its text
PIECE_ROWS = 1 << 20  # rows of a shard that one task numbers
SHARDS = 40


def order_key(text: Column, doc_id: Column) -> Column:
    """The document's place in the order, from 0 to ``2**(TEXT_BITS + ID_BITS)``."""
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    return F.shiftleft(high, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ID_BITS))


def boundaries(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The first ``key`` of each shard but the first, so that the shards' sums of ``size`` are nearly equal."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    # For each open boundary, the prefix of the keys it lies among, and the bytes before them.
    open_at, found, bits = {i: (0, 0) for i in range(1, shards)}, {}, TEXT_BITS + ID_BITS
    while open_at:
        step = min(PROBE_BITS, bits)
        among = F.shiftright("key", bits)
        near = keyed.where(among.isin(*{prefix for prefix, _ in open_at.values()}))
        bytes_in: dict[int, list[tuple[int, int]]] = {}
        for place, size in near.groupBy(F.shiftright("key", bits - step).alias("at")).agg(F.sum("size")).collect():
            bytes_in.setdefault(place >> step, []).append((place, size))
        still = {}
        for i, (prefix, below) in open_at.items():
            share = total * i / shards
            for place, size in sorted(bytes_in.get(prefix, ())):
                if below + size >= share:
                    break
                below += size
            else:  # nothing left to part
                found[i] = (prefix + 1) << bits
                continue
            short, over = share - below, below + size - share
            if min(short, over) <= tolerance * total / shards or bits == step:
                found[i] = (place + (over < short)) << (bits - step)
            else:
                still[i] = (place, below)
        open_at, bits = still, bits - step
    return [found[i] for i in range(1, shards)]


def shard_of(key: Column, starts: list[int], first: int = 0) -> Column:
    """The shard of a key, by binary search written as conditions."""
    if not starts:
        return F.lit(first)
    middle = len(starts) // 2
    return F.when(key < starts[middle], shard_of(key, starts[:middle], first)).otherwise(
        shard_of(key, starts[middle + 1:], first + middle + 1))


def with_keys(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, size and checksum of each document, and its place in the order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
                            F.crc32(text).alias("text_crc32"), order_key(text, F.col(id_col)).alias("key"))


def assign_shards(documents: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``size``, ``text_crc32``, ``shard``, and its ``slot`` there, from 0 without gaps.

    Within a shard the order is random, so that equal texts don't follow one
    another. A null text counts as empty. Rows equal in id and text go to the
    same shard. With fewer documents than shards, some shards stay empty; an
    empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    keyed = with_keys(documents, id_col, text_col).checkpoint()  # a few bytes per document, read for each histogram
    placed = keyed.withColumn("shard", shard_of(F.col("key"), boundaries(keyed, shards, tolerance)))
    mixed = placed.withColumn("mix_", F.xxhash64(id_col, F.lit(1)))
    piece_bits = 1 + (keyed.count() // shards // PIECE_ROWS).bit_length()
    numbered = running(mixed, ["shard"], [F.col("mix_"), F.col(id_col), F.col("key")],
                       [Agg("slot", "sum", F.lit(1).cast("bigint"))], [F.shiftright("mix_", 64 - piece_bits)])
    return numbered.select(id_col, "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, tolerance: float = TOLERANCE,
                 files: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents to a new folder, one subfolder ``shard=<number>`` of ``files`` files for each shard.

    Texts are shuffled once, after all boundaries are known. A column named
    ``shard`` is replaced.
    """
    checkpoint_root(documents.sparkSession)
    keyed = with_keys(documents, id_col, text_col).checkpoint()
    text = F.coalesce(F.col(text_col), F.lit(""))
    shard = shard_of(order_key(text, F.col(id_col)), boundaries(keyed, shards, tolerance))
    part = F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(files))
    dealt = documents.withColumn("shard", shard).withColumn("part_", part)
    dealt.repartition(shards * files, "shard", "part_").drop("part_").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of every document of the corpus; shards are nearly equal in bytes."""
    return assign_shards(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
