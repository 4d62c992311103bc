"""Streaming sensor jobs: feed parsing, database totals, search index, event-time counts.

All of them read their input as a stream, keep their progress (and any
aggregation state) in a checkpoint under the work folder, and write each
micro-batch idempotently, so a restart after a stop neither loses nor
duplicates output.
"""

from __future__ import annotations

import functools
import os
import sqlite3
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payload import reading_json
from rivulet.plans.logs import SENSOR_FEED_ACCEPTED_SQL, parse_feed
from rivulet.plans.stores import INDEX_NAME, MAX_ID_LENGTH
from rivulet.session import new_work_dir
from rivulet.sinks.database import upsert
from rivulet.sinks.search import BULK_SIZE, write_documents
from rivulet.sinks.topic import in_order
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.runner import latest_per_key, read_batches, run_until_done, write_batch

TOTALS_TABLE = "sensor_totals"
WATERMARK_DELAY = "3 seconds"
EVENT_WINDOW = "5 seconds"


def _write_parsed(batch: DataFrame, batch_id: int, accepted_path: str, rejects_path: str) -> None:
    parsed = parse_feed(batch).persist()
    try:
        write_batch(parsed.where(F.col("reason").isNull()).select("feed_offset", "id", "ts", "vc"),
                    accepted_path, batch_id)
        write_batch(parsed.where(F.col("reason").isNotNull()).select("feed_offset", "line", "reason"),
                    rejects_path, batch_id)
    finally:
        parsed.unpersist()


def start_feed_parse(feed: DataFrame, accepted_path: str, rejects_path: str, checkpoint: str) -> None:
    """Parse a feed stream into an accepted-readings table and a quarantine table."""
    writer = feed.writeStream.foreachBatch(
        lambda batch, batch_id: _write_parsed(batch, batch_id, accepted_path, rejects_path))
    run_until_done(writer, checkpoint)


def sensor_feed_parse(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream the raw feed through the parser; return the accepted readings table."""
    work = work or new_work_dir(spark, "sensor-feed-parse")
    feed = read_table_stream(spark, base, "sensor_feed")
    start_feed_parse(feed, f"{work}/accepted", f"{work}/rejects", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/accepted", keys=["feed_offset"]).select("feed_offset", "id", "ts", "vc")


def running_totals(accepted: DataFrame) -> DataFrame:
    """Per id: ts of its first accepted line (by feed offset) and the BIGINT level sum.

    On a stream this is a stateful aggregation in update mode: each batch
    emits the absolute values of the ids it touched, so writing them is an
    idempotent upsert.
    """
    return accepted.groupBy("id").agg(F.min_by("ts", "feed_offset").alias("ts"),
                                      F.sum(F.col("vc").cast("bigint")).alias("vc"))


def sqlite_target(path: str, table: str = TOTALS_TABLE) -> Callable:
    """A local SQLite database holding ``table`` (id primary key, ts, vc); returns its connect factory.

    SQLite is a file on one machine, so it serves local runs and tests only;
    on a cluster pass a factory for a shared database.
    """
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with sqlite3.connect(path) as conn:
        conn.execute(f"CREATE TABLE IF NOT EXISTS {table} (id VARCHAR(20) NOT NULL PRIMARY KEY, "
                     f"ts BIGINT NOT NULL, vc BIGINT NOT NULL)")
    return functools.partial(sqlite3.connect, path, timeout=60)


def _upsert_totals(batch: DataFrame, batch_id: int, connect: Callable, table: str, mirror: str) -> None:
    batch = batch.persist()
    try:
        upsert(batch.select("id", "ts", "vc"), connect, table, keys=["id"])
        write_batch(batch, mirror, batch_id)
    finally:
        batch.unpersist()


def start_totals_upsert(feed: DataFrame, connect: Callable, table: str, mirror: str, rejects: str,
                        checkpoint: str) -> None:
    """Two queries over the feed: long ids to the reject table, totals upserted into ``table``."""
    accepted = parse_feed(feed).where(F.col("reason").isNull()).select("feed_offset", "id", "ts", "vc")
    too_long = F.length("id") > F.lit(MAX_ID_LENGTH)
    rejected = accepted.where(too_long).writeStream.format("parquet").option("path", rejects) \
        .outputMode("append")
    run_until_done(rejected, f"{checkpoint}/rejects")
    totals = running_totals(accepted.where(~too_long)).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: _upsert_totals(batch, batch_id, connect, table, mirror))
    run_until_done(totals, f"{checkpoint}/totals")


def sensor_totals_upsert(spark: SparkSession, base: str, work: str | None = None,
                         connect: Callable | None = None) -> DataFrame:
    """Stream feed lines, keep a running sum per sensor, upsert it into a table (one row per sensor).

    Returns the table's final rows (from the job's own copy of every upserted
    batch). Without ``connect`` a local SQLite database in the work folder is
    the target.
    """
    work = work or new_work_dir(spark, "sensor-totals-upsert")
    connect = connect or sqlite_target(f"{work}/db/sensors.sqlite")
    feed = read_table_stream(spark, base, "sensor_feed")
    start_totals_upsert(feed, connect, TOTALS_TABLE, f"{work}/mirror", f"{work}/rejects", f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/mirror"), ["id"], ["ts", "vc"])


def _index_batch(batch: DataFrame, batch_id: int, connect: Callable | None, bulk_size: int, mirror: str) -> None:
    docs = batch.select(F.col("id").alias("doc_id"), "seq", reading_json().alias("source"))
    if connect is not None:
        write_documents(in_order(docs, "doc_id", ["seq"]), connect, INDEX_NAME, bulk_size)
    write_batch(latest_per_key(docs, ["doc_id"], ["seq", "source"], order=("seq",)), mirror, batch_id)


def start_search_index(readings: DataFrame, connect: Callable | None, mirror: str, checkpoint: str,
                       bulk_size: int = BULK_SIZE) -> None:
    """Write every new reading as its sensor's document, in ``seq`` order, in bulks of ``bulk_size``.

    ``mirror`` gets each batch's last document per sensor. Without ``connect`` it is the only output.
    """
    writer = readings.select("seq", "id", "ts", "vc").writeStream.foreachBatch(
        lambda batch, batch_id: _index_batch(batch, batch_id, connect, bulk_size, mirror))
    run_until_done(writer, checkpoint)


def sensor_search_index_stream(spark: SparkSession, base: str, work: str | None = None,
                               connect: Callable | None = None, bulk_size: int = BULK_SIZE) -> DataFrame:
    """Index readings as they arrive and return the final documents, one per sensor.

    ``connect`` makes a client of the index (see ``rivulet.sinks.search``).
    """
    work = work or new_work_dir(spark, "sensor-search-stream")
    start_search_index(read_table_stream(spark, base, "sensor_readings"), connect, f"{work}/docs",
                       f"{work}/checkpoint", bulk_size)
    return latest_per_key(read_batches(spark, f"{work}/docs"), ["doc_id"], ["source"], order=("batch_id", "seq"))


def event_time_counts_stream(readings: DataFrame) -> DataFrame:
    """Watermarked event-time window counts; each window is emitted once, when it closes."""
    timed = readings.where(F.col("ts").isNotNull()).withColumn("event_time", F.timestamp_millis("ts"))
    counts = (timed.withWatermark("event_time", WATERMARK_DELAY)
              .groupBy("id", F.window("event_time", EVENT_WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def sensor_event_time_counts_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Run the native event-time count over the readings stream; return the emitted windows."""
    work = work or new_work_dir(spark, "sensor-event-time-stream")
    readings = read_table_stream(spark, base, "sensor_readings")
    writer = event_time_counts_stream(readings).writeStream.format("parquet") \
        .option("path", f"{work}/out").outputMode("append")
    run_until_done(writer, f"{work}/checkpoint")
    return spark.read.schema("id string, window_start timestamp, window_end timestamp, cnt long") \
        .parquet(f"{work}/out")


SENSOR_TOTALS_UPSERT_SQL = f"""
SELECT id, arg_min_null(ts, feed_offset) AS ts, sum(vc)::BIGINT AS vc
FROM ({SENSOR_FEED_ACCEPTED_SQL}) WHERE length(id) <= 20 GROUP BY id
"""
