"""First visits as a stream: each visitor once, numbered in order of arrival.

Each micro-batch finds its users' first page views, leaves out users that an
earlier batch wrote, and numbers the rest after them. The users seen so far are
the output itself, kept by batch beside the checkpoint; a batch that is run
again after a failure looks only at the batches before it and finds the same rows.

Where the order is that of event time, a visitor's rank can still change, as an
earlier visit may arrive later. That stream keeps each user's first visit in
Spark's state store and passes on only users that are new or whose first visit
moved; ranks are given when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_PIECE, row_number
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.plans.clickstream import rank_visitors
from rivulet.streaming.runner import disk_state, read_batches, read_complete_batches, run_until_done, write_batch

# Stands for a missing time, which comes before all others.
NO_TIME = -(1 << 63)
COLUMNS = ["user_id", "first_seq", "first_ts", "uv_so_far"]


def first_visits(events: DataFrame) -> DataFrame:
    """Each user's first exact page view by ``event_seq``."""
    views = events.where("behavior = 'pv' and user_id is not null")
    return views.groupBy("user_id").agg(F.min("event_seq").alias("first_seq"),
                                        F.min_by("ts", "event_seq").alias("first_ts"))


def read_visitors(spark: SparkSession, output: str, before_batch: int | None = None) -> DataFrame:
    """The visitors written so far, or by the batches before a given one."""
    rows = read_batches(spark, output)
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    return rows.select(COLUMNS).distinct()  # a batch that ran twice wrote equal rows


def start_unique_visitors(events: DataFrame, output: str, checkpoint: str,
                          piece_size: int = DEFAULT_PIECE) -> None:
    """Add the visitors among new events to ``output``. Events must arrive in ``event_seq`` order."""

    def add(batch: DataFrame, batch_id: int) -> None:
        new, seen = first_visits(batch), 0
        if batch_id > 0:
            known = read_visitors(batch.sparkSession, output, batch_id)
            new, seen = new.join(known, "user_id", "left_anti"), known.count()
        ranked = row_number(new, [], "first_seq", "_nth", piece_size)
        write_batch(ranked.select("user_id", "first_seq", "first_ts", (F.col("_nth") + seen).alias("uv_so_far")),
                    output, batch_id)

    run_until_done(events.select("event_seq", "user_id", "behavior", "ts").writeStream.foreachBatch(add), checkpoint)


def unique_visitors_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream the clickstream messages once and return the visitors with their ranks."""
    work = work or new_work_dir(spark, "unique-visitors")
    start_unique_visitors(read_table_stream(spark, base, "behavior_feed"), f"{work}/out", f"{work}/checkpoint")
    return read_visitors(spark, f"{work}/out")


def start_first_visits(events: DataFrame, output: str, checkpoint: str) -> None:
    """Add each user's first exact page view by ``ts``, nulls first, to ``output``; again if an earlier one arrives.

    The state store looks up only the users of a batch, however many there were before.
    """
    views = events.where("behavior = 'pv' and user_id is not null")
    firsts = views.groupBy("user_id").agg(F.min(F.coalesce("ts", F.lit(NO_TIME))).alias("first"))
    with disk_state(events.sparkSession):
        run_until_done(firsts.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: write_batch(batch, output, batch_id)), checkpoint)


def read_ranked_visitors(spark: SparkSession, output: str) -> DataFrame:
    """Each visitor once, with its first visit so far and its rank among all."""
    firsts = read_complete_batches(spark, output).groupBy("user_id").agg(F.min("first").alias("first"))
    return rank_visitors(firsts.select("user_id", F.nullif("first", F.lit(NO_TIME)).alias("first_ts")))


def unique_visitors_running(spark: SparkSession, base: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream the clickstream log and return its visitors, ranked by the time of their first page view."""
    work = work or new_work_dir(spark, "visitor-ranks")
    start_first_visits(read_table_stream(spark, base, "user_behavior", files_per_batch), f"{work}/out", f"{work}/checkpoint")
    return read_ranked_visitors(spark, f"{work}/out")


UNIQUE_VISITORS_STREAM_SQL = """
WITH f AS (SELECT user_id, min(event_seq) AS first_seq, arg_min_null(ts, event_seq) AS first_ts
           FROM behavior_feed WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY user_id)
SELECT *, row_number() OVER (ORDER BY first_seq) AS uv_so_far FROM f
"""
