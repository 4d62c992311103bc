"""Running streaming queries over bounded input and idempotent batch outputs.

Jobs here are ordinary Structured Streaming queries. For bounded input they
run with ``trigger(availableNow=True)``: every run processes what arrived
since the last run and stops, and the checkpoint makes a restart resume
without repeating or skipping input.

Outputs written from ``foreachBatch`` go to ``<path>/batch_id=<n>/attempt=<id>``,
a new folder for every attempt, so nothing is ever overwritten or deleted. A
micro-batch replayed after a failure holds exactly the same rows, and readers
keep one row per key (the one from the latest batch), so a replay never
duplicates output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def run_until_done(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Start with an available-now trigger and wait; re-raise the query's failure."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which needs no room in memory for keys at rest."""
    wanted = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
              "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder of its batch."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}/attempt={attempt}")


def read_batches(spark: SparkSession, path: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows written by ``write_batch``, with their ``batch_id``.

    With ``keys``, rows repeated by a replayed batch are kept once per key.
    """
    rows = spark.read.option("basePath", path).parquet(path).drop("attempt")
    if keys:
        rows = rows.dropDuplicates([*keys, "batch_id"])
    return rows


def read_complete_batches(spark: SparkSession, path: str, first: int = 0, end: int | None = None) -> DataFrame:
    """Rows written by ``write_batch`` for the batches from ``first`` to before ``end``, with their ``batch_id``.

    Of a batch that ran several times one complete attempt is read, always the
    same one; attempts that were broken off are passed over.
    """
    path = path.rstrip("/")
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/attempt=*/_SUCCESS")
    store = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    chosen: dict[int, str] = {}
    for found in sorted(str(status.getPath().getParent()) for status in store.globStatus(pattern)):
        batch_id = int(found.rsplit("/batch_id=", 1)[1].split("/")[0])
        if batch_id >= first and (end is None or batch_id < end):
            chosen.setdefault(batch_id, found)
    return spark.read.option("basePath", path).parquet(*chosen.values()).drop("attempt")


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per key, the values of the row with the largest ``order`` (a map-side combined max)."""
    best = F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(v) for v in values])).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{v}").alias(v) for v in values])
