"""Running values over a stream, carried from batch to batch by ordinary rows.

A micro-batch is scanned like a bounded table, so a key with very many rows is
spread over many tasks. What earlier batches add up to joins the scan as rows
that stand before all others. A batch reads and writes these rows for its own keys
only. Every ``SNAPSHOT_BATCHES`` batches the latest rows of all keys are written
together, so that no batch looks through more than that many changes. A batch that
runs again after a failure finds the same rows, and gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.runner import read_complete_batches, run_until_done, write_batch

# Place of the carried rows in the order of arrival.
BEFORE_ALL = -(1 << 62)
SNAPSHOT_BATCHES = 16


def _latest_rows(spark: SparkSession, path: str, keys: Sequence[str], batch_id: int,
                 of: DataFrame | None = None) -> DataFrame:
    """What each key's latest batch before ``batch_id`` left; with ``of``, only for the keys of these rows."""
    snapshot = (batch_id - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES - 1
    left = read_complete_batches(spark, f"{path}/changed", snapshot + 1, batch_id)
    if snapshot >= 0:
        left = left.unionByName(read_complete_batches(spark, f"{path}/all", snapshot, snapshot + 1))
    if of is not None:
        left = left.join(of.select(*keys).distinct(), list(keys), "left_semi")
    latest = left.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return left.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def with_carried(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> DataFrame:
    """The batch and, for its keys, the rows that ``carry_on`` kept before."""
    if batch_id == 0:
        return batch
    return batch.unionByName(_latest_rows(batch.sparkSession, path, keys, batch_id, batch), True)


def tried_before(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether an earlier run of this batch came as far as ``carry_on``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/changed/batch_id={int(batch_id)}")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def carry_on(rows: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """Keep ``rows`` for later batches, in place of all that was kept for their keys. Keys must not be null."""
    write_batch(rows, f"{path}/changed", batch_id)
    if batch_id % SNAPSHOT_BATCHES == SNAPSHOT_BATCHES - 1:
        write_batch(_latest_rows(rows.sparkSession, path, keys, batch_id + 1), f"{path}/all", batch_id)


def run_with_carry(stream: DataFrame, output: str, checkpoint: str, fold: Callable[[DataFrame], DataFrame],
                   scan: Callable[[DataFrame], DataFrame], keys: Sequence[str] | None = None) -> None:
    """Write ``scan`` of every batch and its carried rows to ``output``.

    ``fold`` sums up rows to one for each of ``keys``, with the columns of ``stream``
    and ``BEFORE_ALL`` as its place. Without ``keys`` its rows replace all those carried before.
    """
    carried = f"{checkpoint.rstrip('/')}/carried"

    def step(batch: DataFrame, batch_id: int) -> None:
        if keys:
            rows = with_carried(batch, batch_id, carried, keys)
            carry_on(fold(rows), batch_id, carried, keys)
        else:
            rows = batch
            if batch_id > 0:
                before = read_complete_batches(batch.sparkSession, carried, batch_id - 1, batch_id)
                rows = batch.unionByName(before.select(batch.columns))
            write_batch(fold(rows), carried, batch_id)
        write_batch(scan(rows), output, batch_id)

    run_until_done(stream.writeStream.foreachBatch(step), checkpoint)
