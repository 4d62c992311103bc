"""Relay of a raw message topic to a topic of typed readings, each message arriving exactly once.

Every batch reads the next messages of each source partition and publishes their
readings together with the offsets reached. A stop at any moment leaves the last
published batch as the place to go on from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import parse_records
from rivulet.functions.payload import reading_json
from rivulet.operators.running import DEFAULT_PIECE
from rivulet.plans.logs import FEED_LAYOUT
from rivulet.session import new_work_dir
from rivulet.sinks.topic_log import Manifest, append_messages, publish_manifest, read_manifests, read_messages
from rivulet.sources.tables import read_table
from rivulet.sources.topics import batch_ends, landed_topic, messages_between, next_offsets

TOPIC_PARTITIONS = 8
MESSAGE = "key string, value string, partition int, offset bigint"


def typed_messages(raw: DataFrame) -> DataFrame:
    """Readings of well-formed messages as JSON, keyed by sensor id, with their place in the source."""
    parsed = parse_records(raw, "value", FEED_LAYOUT, keep=("partition", "offset")).where("reason is null")
    return parsed.select(F.col("id").alias("key"), reading_json().alias("value"), "partition", "offset")


def relay_readings(source: DataFrame, topic: str, start_at: str = "earliest", max_messages: int | None = None,
                   partitions: int = TOPIC_PARTITIONS, piece_size: int = DEFAULT_PIECE) -> int:
    """Relay what ``source`` holds by now and has not been relayed yet; returns the number of batches.

    ``start_at`` (``earliest`` or ``latest``) and ``partitions`` count on the first run only; later
    runs go on where the last one stopped. ``max_messages`` bounds the messages read for a batch.
    """
    if start_at not in ("earliest", "latest"):
        raise ValueError("start_at must be 'earliest' or 'latest'")
    spark, topic = source.sparkSession, topic.rstrip("/")
    published = read_manifests(spark, topic)
    if published:
        last = published[-1]
    else:
        last = Manifest(0, None, [0] * partitions, next_offsets(source) if start_at == "latest" else {})
        publish_manifest(spark, topic, last)
    batches = batch_ends(source, last.source, max_messages, piece_size)
    for ends in batches:
        batch = typed_messages(messages_between(source, last.source, ends))
        last = append_messages(batch, topic, last, "key", ["partition", "offset"], last.source | ends, piece_size)
    return len(batches)


def read_relayed(spark: SparkSession, topic: str) -> DataFrame:
    """The readings published so far, with their places in both topics."""
    reading = F.from_json("value", "id string, ts bigint, vc int")
    return read_messages(spark, topic.rstrip("/"), MESSAGE).withColumn("reading", reading).select(
        F.col("offset").alias("feed_offset"), "reading.*", "topic_partition", "topic_offset")


def sensor_topic_relay(spark: SparkSession, base: str, work: str | None = None, start_at: str = "earliest",
                       max_messages: int | None = None) -> DataFrame:
    """Relay the raw sensor messages and return what readers of the new topic see."""
    work = work or new_work_dir(spark, "topic-relay")
    relay_readings(landed_topic(read_table(spark, base, "sensor_feed"), "sensor"), f"{work}/topic", start_at, max_messages)
    return read_relayed(spark, f"{work}/topic")
