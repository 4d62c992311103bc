"""Message-topic output.

``publish`` uses Spark's Kafka data source (the ``spark-sql-kafka`` package
must be on the classpath). Delivery is at least once: after a failure, a
retried task may send some messages again. ``key`` orders and places messages:
Kafka puts equal keys on one partition and keeps their send order, so rows are
sorted by ``order_by`` within each task first. ``partition`` pins every row of
a task to one topic partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def messages(df: DataFrame, value: str, key: str | None = None, partition: str | None = None) -> DataFrame:
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    if partition:
        cols.append(F.col(partition).cast("int").alias("partition"))
    return df.select(*cols)


def in_order(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Rows of equal key in one task, where they follow each other by ``order_by``."""
    return df.repartition(F.col(key)).sortWithinPartitions(key, *order_by)


def publish(df: DataFrame, servers: str, topic: str, value: str = "value", key: str | None = None,
            partition: str | None = None, order_by: Sequence[str] = (), options: dict | None = None) -> None:
    """Write rows as messages to ``topic`` (batch)."""
    if key and order_by:
        df = in_order(df, key, order_by)
    writer = messages(df, value, key, partition).write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
