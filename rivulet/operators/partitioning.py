"""Placing rows on partitions without changing them.

``part_no`` is always the partition that actually holds the row
(``spark_partition_id`` after the exchange), so the laws can be checked on
the output itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_PIECE, row_number
from rivulet.session import ship_package

PACK_BYTES = 16 << 20  # rows packed together, before compression
ROWS_AT_ONCE = 10_000


def partition_by_key(df: DataFrame, key: Column, n: int, key_name: str = "key") -> DataFrame:
    """Co-locate rows by a computed key: every row of one key lands in one of ``n`` partitions.

    One task has to read all rows of a frequent key, so rows travel packed
    column by column, which takes far fewer bytes than row by row.
    """
    ship_package(df.sparkSession)
    keyed = df.withColumn(key_name, key)
    target = F.pmod(F.hash(key_name), F.lit(n)).alias("_target")
    packed = keyed.select(target, F.struct("*").alias("_row")).mapInArrow(_pack, "_target int, _rows binary")
    placed = packed.repartitionById(n, "_target").select("_rows").mapInArrow(_unpack, keyed.schema)
    return placed.withColumn("part_no", F.spark_partition_id())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one target at a time, as compressed Parquet."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= PACK_BYTES:
            yield from _pack_table(pa.Table.from_batches(held))
            held = []
    if held:
        yield from _pack_table(pa.Table.from_batches(held))


def _pack_table(table: pa.Table) -> Iterator[pa.RecordBatch]:
    targets = table["_target"].to_numpy()
    order = np.argsort(targets, kind="stable")
    found, starts = np.unique(targets[order], return_index=True)
    rows = pa.Table.from_struct_array(table["_row"])
    whole = {f.name: "DELTA_BINARY_PACKED" for f in rows.schema if f.type in (pa.int32(), pa.int64())}
    others = [name for name in rows.column_names if name not in whole]
    for target, places in zip(found, np.split(order, starts[1:])):
        sink = pa.BufferOutputStream()
        pq.write_table(rows.take(places), sink, compression="zstd", use_dictionary=others, column_encoding=whole,
                       write_statistics=False)
        yield pa.RecordBatch.from_pydict({"_target": pa.array([target], pa.int32()),
                                          "_rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0):
            yield from pq.ParquetFile(packed.as_buffer()).iter_batches(ROWS_AT_ONCE, use_threads=False)


def partition_random(df: DataFrame, seq: str, n: int, seed: int = 0) -> DataFrame:
    """Spread rows over ``n`` partitions by a seeded hash of ``seq``.

    The placement is a pure function of (seq, seed), so it is the same on every
    run and after task retries, and a hot key is spread like any other rows.
    """
    placed = df.repartition(n, F.xxhash64(F.col(seq), F.lit(seed)))
    return placed.withColumn("part_no", F.spark_partition_id())


def partition_to(df: DataFrame, part_col: str, n: int) -> DataFrame:
    """Move each row to the partition numbered by ``part_col`` (0..n-1).

    Hash partitioning sends value ``v`` to ``pmod(hash(v), n)``. A small table
    (exactly ``n`` rows) maps every target number to a value that hashes
    there, so the exchange places rows exactly.
    """
    spark = df.sparkSession
    candidates = spark.range(0, 64 * n).select(
        F.col("id").alias("_pv"), F.pmod(F.hash(F.col("id")), F.lit(n)).alias("_target"))
    mapping = candidates.groupBy("_target").agg(F.min("_pv").alias("_pv"))
    joined = df.join(F.broadcast(mapping), F.col(part_col) == F.col("_target"), "left")
    return joined.repartition(n, "_pv").drop("_pv", "_target")


def partition_even(df: DataFrame, seq: str, n: int, piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Spread rows over ``n`` partitions whose sizes differ by at most one row.

    Rows are numbered in ``seq`` order (piecewise, so no single task numbers
    them all) and dealt out by number modulo ``n``, whatever the key skew.
    """
    numbered = row_number(df, [], seq, "_rn", piece_size)
    numbered = numbered.withColumn("part_no", F.pmod(F.col("_rn") - 1, F.lit(n)).cast("int")).drop("_rn")
    return partition_to(numbered, "part_no", n)
