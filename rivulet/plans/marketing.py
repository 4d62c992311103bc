"""App-store marketing reports per channel and behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import window_columns
from rivulet.operators.counting import running_count_by_order
from rivulet.sources.tables import read_table

HOUR = "1 hour"
TS_PIECE_MS = 3600 * 1000


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "marketing_events")


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per (channel, behaviour), values as written."""
    return _events(spark, base).groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def channel_behavior_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per channel, behaviour and hour of event time (epoch ms)."""
    df = _events(spark, base)
    return (df.groupBy("channel", "behavior", F.window(F.timestamp_millis("ts"), HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("channel", "behavior", *window_columns("w"), "cnt"))


def channel_behavior_running(spark: SparkSession, base: str) -> DataFrame:
    """Running event count per (channel, behaviour) in time order, one row per event."""
    df = _events(spark, base).select("channel", "behavior", "ts")
    return running_count_by_order(df, ["channel", "behavior"], "ts", "cnt_so_far", TS_PIECE_MS)


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*)::BIGINT AS cnt FROM marketing_events GROUP BY channel, behavior
"""

CHANNEL_BEHAVIOR_WINDOW_COUNTS_SQL = """
SELECT channel, behavior, make_timestamp((ts - ts % 3600000) * 1000) AS window_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS window_end, count(*)::BIGINT AS cnt
FROM marketing_events GROUP BY 1, 2, 3, 4
"""

CHANNEL_BEHAVIOR_RUNNING_SQL = """
SELECT channel, behavior, ts,
       (row_number() OVER (PARTITION BY channel, behavior ORDER BY ts))::BIGINT AS cnt_so_far
FROM marketing_events
"""
