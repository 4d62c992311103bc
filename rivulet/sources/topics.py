"""Message-topic sources.

``read_topic`` is the Kafka form: values as text, under a consumer group,
starting from the latest offset on the first run (later runs resume from the
checkpoint, not from the group's committed offsets). It needs the
``spark-sql-kafka`` package on the classpath.

``feed_topic_read`` reads a topic that was landed as a table of
(offset, partition, timestamp, value) rows, here the sensor feed, with the
same output columns as the Kafka form. ``batch_ends`` and ``messages_between``
read such a topic message by message: from given offsets, in batches of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_PIECE, row_number
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.runner import run_until_done

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def read_topic(spark: SparkSession, servers: str, topic: str, group_id: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Stream a Kafka topic's values as strings."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("kafka.group.id", group_id)
           .option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def landed_topic(feed: DataFrame, topic: str) -> DataFrame:
    """A landed feed table in the Kafka source's shape."""
    return feed.select(F.lit(topic).alias("topic"), F.col("feed_partition").alias("partition"),
                       F.col("feed_offset").alias("offset"), F.col("ingest_ts").alias("timestamp"),
                       F.col("line").alias("value"))


def feed_topic_read(spark: SparkSession, base: str, work: str | None = None,
                    topic: str = "sensor") -> DataFrame:
    """Stream the landed sensor feed as a topic into a table and return its rows."""
    work = work or new_work_dir(spark, "feed-topic")
    stream = landed_topic(read_table_stream(spark, base, "sensor_feed"), topic)
    writer = stream.writeStream.format("parquet").option("path", f"{work}/out").outputMode("append")
    run_until_done(writer, f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def next_offsets(topic: DataFrame) -> dict[int, int]:
    """For each partition, the offset behind its last message."""
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    return {row["partition"]: row["end"] for row in ends.collect()}


def _offset_of(offsets: dict[int, int], default: int) -> Column:
    if not offsets:
        return F.lit(default).cast("bigint")
    pairs = F.create_map(*[F.lit(v) for pair in offsets.items() for v in pair])
    return F.coalesce(F.try_element_at(pairs, F.col("partition")).cast("bigint"), F.lit(default))


def messages_between(topic: DataFrame, start: dict[int, int], end: dict[int, int]) -> DataFrame:
    """Each partition's messages from its ``start`` to before its ``end``.

    A partition without a start is read from its first message, one without an end
    not at all. The outer bounds reach the scan, so files outside them are skipped.
    """
    if not end:
        return topic.where("false")
    first = min(start.get(partition, 0) for partition in end)
    outer = (F.col("offset") >= first) & (F.col("offset") < max(end.values()))
    return topic.where(outer & (F.col("offset") >= _offset_of(start, 0)) & (F.col("offset") < _offset_of(end, 0)))


def batch_ends(topic: DataFrame, start: dict[int, int], max_messages: int | None = None,
               piece_size: int = DEFAULT_PIECE) -> list[dict[int, int]]:
    """Cut the messages from ``start`` to the topic's present end into batches; for each, where its partitions end.

    No batch has more than ``max_messages``, and each takes about as many from every partition.
    """
    ends = next_offsets(topic)
    behind = {p: end for p, end in ends.items() if end > start.get(p, 0)}
    if not behind:
        return []
    if max_messages is None:
        return [behind]
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    share, turns = max(1, max_messages // len(behind)), -(-len(behind) // max_messages)
    turn = _offset_of({p: i // max_messages for i, p in enumerate(sorted(behind))}, 0)
    waiting = row_number(messages_between(topic, start, behind).select("partition", "offset"), ["partition"], "offset",
                         "nth", piece_size)
    cuts = waiting.groupBy((F.floor((F.col("nth") - 1) / share) * turns + turn).alias("batch"), "partition").agg(
        (F.max("offset") + 1).alias("end"))
    batches: dict[int, dict[int, int]] = {}
    for row in cuts.collect():  # a row for each batch and partition
        batches.setdefault(row["batch"], {})[row["partition"]] = row["end"]
    return [batches[number] for number in sorted(batches)]
