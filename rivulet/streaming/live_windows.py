"""Event-time windows over a stream that close at an exact reading, with a caller's accumulator.

Every reading sees the latest event time of all readings before it. A window
closes, for all keys at once, at the first reading that is ``bound`` later than
its end; what arrives for it afterwards is late. That is decided reading by
reading, so the result doesn't depend on how the stream is cut into batches.

A batch leaves the accumulators of open windows and the latest event time to the
next one. Only windows that are still open are carried, not those of the past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.custom import Accumulator, accumulate_rows, merge_accumulators
from rivulet.operators.running import DEFAULT_PIECE, running_max_exclusive
from rivulet.plans.caller_functions import MeanLevel
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.process import passed_at
from rivulet.streaming.runner import read_complete_batches, run_until_done, write_batch

SIZE_MS = 5_000
BOUND_MS = 3_000


def start_live_windows(stream: DataFrame, keys: list[str], seq: str, ts_ms: str, agg: Accumulator, result_schema: str,
                       output: str, late: str, checkpoint: str, size_ms: int = SIZE_MS, bound_ms: int = BOUND_MS,
                       piece_size: int = DEFAULT_PIECE) -> None:
    """Add each closed window once to ``output`` and late readings to ``late``.

    Readings must arrive in ``seq`` order; those without an event time take no part.
    """
    work, groups = checkpoint.rstrip("/"), [*keys, "start_ms"]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(ts_ms).isNotNull())
        earlier = read_complete_batches(spark, f"{work}/clock", batch_id - 1, batch_id).first()["clock"] if batch_id else None
        latest = rows.agg(F.max(ts_ms)).first()[0]
        clock = max((c for c in (earlier, latest) if c is not None), default=None)
        start = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
        seen = running_max_exclusive(rows, [], seq, ts_ms, "before_", piece_size).withColumn(
            "clock_before_", F.greatest(F.col("before_").cast("bigint"), F.lit(earlier).cast("bigint"))).withColumns({
                "start_ms": start, "late_": F.coalesce(
                    F.col("clock_before_") >= start + size_ms + bound_ms, F.lit(False))}).persist()
        write_batch(seen.where("late_").select(batch.columns), late, batch_id)
        parts = accumulate_rows(seen.where("not late_").drop("before_", "clock_before_", "late_"), groups, agg)
        due = F.col("start_ms") + size_ms + bound_ms - 1  # the window closes once this is past
        if batch_id:
            before = read_complete_batches(spark, f"{work}/windows", batch_id - 1, batch_id)
            parts = parts.union(before.where(due >= F.lit(earlier)).select(parts.columns))
        write_batch(merge_accumulators(parts, groups, agg), f"{work}/windows", batch_id)
        windows = read_complete_batches(spark, f"{work}/windows", batch_id, batch_id + 1)
        closed = windows.where(due < F.lit(clock))
        closing = passed_at(closed.select(due.alias("due_")).distinct(), seen, seq, ts_ms, earlier, piece_size)
        results = merge_accumulators(closed, groups, agg, result_schema).withColumn("due_", due)
        write_batch(results.join(closing, "due_").select(*groups, *results.columns[len(groups):-1],
                                                         F.col("passed_").alias("closed_seq")), output, batch_id)
        write_batch(spark.createDataFrame([(clock,)], "clock bigint"), f"{work}/clock", batch_id)
        seen.unpersist()

    run_until_done(stream.writeStream.foreachBatch(step), work)


def sensor_live_averages(spark: SparkSession, base: str, work: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Mean level per sensor and five-second window, as published when the window closed."""
    work = work or new_work_dir(spark, "live-averages")
    readings = read_table_stream(spark, base, "sensor_readings", files_per_batch).select("seq", "id", "ts", "vc")
    start_live_windows(readings, ["id"], "seq", "ts", MeanLevel(), "vc_avg double", f"{work}/out", f"{work}/late",
                       f"{work}/checkpoint")
    return read_complete_batches(spark, f"{work}/out").select(
        "id", F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + SIZE_MS).alias("window_end"), "vc_avg", "closed_seq")


SENSOR_LIVE_AVERAGES_SQL = """
WITH timed AS (SELECT *, max(ts) OVER (ORDER BY seq) AS now,
                      max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
                      ts - ts % 5000 AS start_ms FROM sensor_readings WHERE ts IS NOT NULL),
ticks AS (SELECT now, min(seq) AS closed_seq FROM timed GROUP BY now),
windows AS (SELECT id, start_ms, avg(vc) AS vc_avg FROM timed
            WHERE before IS NULL OR before < start_ms + 8000 GROUP BY ALL)
SELECT id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 5000) * 1000) AS window_end,
       vc_avg, closed_seq
FROM windows ASOF JOIN ticks ON start_ms + 8000 <= now
"""
