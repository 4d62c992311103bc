"""Visits to the shop as a stream: events that follow one another within half an hour.

An event may come however late, and then extend a visit or join two. Time is cut
into cells as long as the allowed gap. Events of one cell always belong to the
same visit, and a visit can only go on in the next cell, so a visit is a chain of
cells and a user has few of them however many events there are.

Re-deliveries are left out by Spark's state store. Each batch adds counts per
user, cell and item; for the users it touched, and no others, it works out all
visits anew. Of each user the visits of its latest batch are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.runner import disk_state, read_complete_batches, run_until_done, write_batch

GAP_SECONDS = 1800
SNAPSHOT_BATCHES = 16
MESSAGE = ["user_id", "item_id", "category_id", "behavior", "ts"]


def count_cells(cells: DataFrame) -> DataFrame:
    """Counts per user, cell and item that can be added up again."""
    return cells.groupBy("user_id", "cell", "item_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("n_events").alias("n_events"), F.sum("purchases").alias("purchases"))


def visits_of(cells: DataFrame, gap: int) -> DataFrame:
    """Chains of cells whose neighbouring events are not more than ``gap`` apart."""
    bounds = cells.groupBy("user_id", "cell").agg(F.min("first_ts").alias("begins"), F.max("last_ts").alias("ends"))
    own = Window.partitionBy("user_id").orderBy("cell")  # as many rows as cells have passed, not as events
    before = F.lag("ends").over(own)
    starts = bounds.withColumn("starts", F.when(before.isNull() | (F.col("begins") - before > gap), F.col("begins")))
    visit = starts.select("user_id", "cell", F.max("starts").over(own).alias("visit"))
    items = cells.join(visit, ["user_id", "cell"]).groupBy("user_id", "visit", "item_id").agg(
        F.max("last_ts").alias("last_ts"), F.sum("n_events").alias("n_events"), F.sum("purchases").alias("purchases"))
    return items.groupBy("user_id", F.col("visit").alias("first_ts")).agg(
        F.max("last_ts").alias("last_ts"), F.sum("n_events").alias("n_events"), F.count(F.lit(1)).alias("n_items"),
        F.sum("purchases").alias("purchases"))


def start_visits(events: DataFrame, output: str, checkpoint: str, gap: int = GAP_SECONDS) -> None:
    """Keep the visits under ``output`` up to date with new ``events``, which may come in any order."""
    work = checkpoint.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("user_id", F.floor(F.col("ts") / gap).alias("cell"), "item_id", F.col("ts").alias("first_ts"),
                           F.col("ts").alias("last_ts"), F.lit(1).cast("bigint").alias("n_events"),
                           F.coalesce(F.col("behavior") == "buy", F.lit(False)).cast("bigint").alias("purchases"))
        write_batch(count_cells(new), f"{work}/cells", batch_id)
        # All cells: those of the last snapshot and of the batches since.
        snapshot = batch_id // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES - 1
        cells = read_complete_batches(spark, f"{work}/cells", snapshot + 1, batch_id + 1)
        if snapshot >= 0:
            cells = cells.union(read_complete_batches(spark, f"{work}/all-cells", snapshot, snapshot + 1))
        touched = read_complete_batches(spark, f"{work}/cells", batch_id, batch_id + 1).select("user_id").distinct()
        write_batch(visits_of(count_cells(cells.join(touched, "user_id", "left_semi")), gap), output, batch_id)
        if batch_id % SNAPSHOT_BATCHES == SNAPSHOT_BATCHES - 1:
            write_batch(count_cells(cells), f"{work}/all-cells", batch_id)

    known = events.where("user_id is not null and ts is not null").select(MESSAGE).dropDuplicates(MESSAGE)
    with disk_state(events.sparkSession):
        run_until_done(known.writeStream.foreachBatch(step), work)


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """The visits as they stand: of each user, those of the latest batch with its events."""
    found = read_complete_batches(spark, output)
    latest = found.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return found.join(latest, ["user_id", "batch_id"], "left_semi").drop("batch_id")


def shop_visits(spark: SparkSession, base: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the clickstream messages and return the visits that they make up."""
    work = work or new_work_dir(spark, "shop-visits")
    start_visits(read_table_stream(spark, base, "behavior_feed", files_per_batch), f"{work}/out", f"{work}/checkpoint")
    return read_visits(spark, f"{work}/out")


SHOP_VISITS_SQL = """
WITH m AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behavior_feed
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS parted FROM m),
v AS (SELECT *, count(*) FILTER (parted) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""
