"""Shop clickstream reports: page views and unique visitors.

Two matching rules for a page view occur, and both are kept on purpose:
``page_views`` matches 'pv' without regard to case (so 'PV' counts, as its own
spelling), while the visitor and running counts match exactly 'pv'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import window_columns
from rivulet.operators.counting import expand_counts, global_rank_offsets
from rivulet.sources.tables import read_table

HOUR = "1 hour"
HLL_LG_K = 16
# Ranges of the order handled by one window group in the running reports.
TS_PIECE_SECONDS = 6 * 3600
USER_PIECE = 1 << 16


def _behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior")


def _exact_pv(df: DataFrame) -> DataFrame:
    return df.where(F.col("behavior") == F.lit("pv"))


def page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page-view events per spelling of 'pv' (case-insensitive match, spellings kept apart)."""
    df = _behavior(spark, base).where(F.lower("behavior") == F.lit("pv"))
    return df.groupBy("behavior").agg(F.count(F.lit(1)).alias("cnt"))


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users with an exact 'pv' event.

    ``count(distinct)`` is planned as two aggregations: distinct users are
    combined per partition before the shuffle, so a crawler with millions of
    views costs one row per task.
    """
    df = _exact_pv(_behavior(spark, base))
    return df.agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_approx(spark: SparkSession, base: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct page-viewing users, in bounded memory.

    A sketch with 2^16 buckets (about 64 KB) has a relative standard error near
    0.4%, so the estimate stays well within 2% of the exact count. Sketches are
    built per partition and merged, so neither row order nor partitioning
    changes the result beyond that error, and repeated users never inflate it.
    """
    df = _exact_pv(_behavior(spark, base)).where(F.col("user_id").isNotNull())
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias("uv_estimate"))


def page_views_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Exact 'pv' events per hour of event time (epoch seconds, UTC, epoch-aligned)."""
    df = _exact_pv(_behavior(spark, base)).where(F.col("ts").isNotNull())
    return (df.groupBy(F.window(F.timestamp_seconds("ts"), HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("pv"))
            .select(*window_columns("w"), "pv"))


def unique_visitors_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Distinct page-viewing users per hour of event time."""
    df = _exact_pv(_behavior(spark, base)).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return (df.groupBy(F.window(F.timestamp_seconds("ts"), HOUR).alias("w"))
            .agg(F.count_distinct("user_id").alias("uv"))
            .select(*window_columns("w"), "uv"))


def page_views_running(spark: SparkSession, base: str) -> DataFrame:
    """Running page-view counter: each exact 'pv' row with its 1-based position.

    The order is (ts nulls first, user_id nulls first, item_id, category_id);
    rows tied in it are identical, so they are counted once per distinct tuple,
    given a global offset by a piecewise scan, and expanded back.
    """
    df = _exact_pv(_behavior(spark, base))
    cols = ["ts", "user_id", "item_id", "category_id"]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    minor = [F.col("user_id").asc_nulls_first(), F.col("item_id").asc_nulls_first(),
             F.col("category_id").asc_nulls_first()]
    ranked = global_rank_offsets(grouped, "ts", minor, "_n", TS_PIECE_SECONDS,
                                 F.floor(F.col("user_id") / F.lit(USER_PIECE)))
    out = expand_counts(ranked, "_offset", "_n", "pv_so_far")
    return out.select("user_id", "item_id", "ts", "pv_so_far")


def unique_visitors_running(spark: SparkSession, base: str) -> DataFrame:
    """Each page-viewing user once, with its first visit and its rank by first visit.

    A user's first visit is its earliest exact 'pv' row by (ts nulls first);
    users are ranked by (first_ts nulls first, user_id).
    """
    df = _exact_pv(_behavior(spark, base)).where(F.col("user_id").isNotNull())
    firsts = df.groupBy("user_id").agg(
        F.when(F.max(F.col("ts").isNull().cast("int")) == 1, F.lit(None).cast("bigint"))
        .otherwise(F.min("ts")).alias("first_ts"))
    return rank_visitors(firsts)


def rank_visitors(firsts: DataFrame) -> DataFrame:
    """Number users, one row each with ``first_ts``, by first visit (nulls first) and ``user_id``."""
    ranked = global_rank_offsets(firsts.withColumn("_one", F.lit(1).cast("bigint")), "first_ts",
                                 [F.col("user_id").asc()], "_one", TS_PIECE_SECONDS,
                                 F.floor(F.col("user_id") / F.lit(USER_PIECE)))
    return ranked.select("user_id", "first_ts", (F.col("_offset") + 1).alias("uv_so_far"))


PAGE_VIEWS_SQL = """
SELECT behavior, count(*)::BIGINT AS cnt FROM user_behavior WHERE lower(behavior) = 'pv' GROUP BY behavior
"""

UNIQUE_VISITORS_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS uv FROM user_behavior WHERE behavior = 'pv'
"""

PAGE_VIEWS_HOURLY_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end, count(*)::BIGINT AS pv
FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY 1, 2
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id)::BIGINT AS uv
FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
"""

PAGE_VIEWS_RUNNING_SQL = """
SELECT user_id, item_id, ts,
       row_number() OVER (ORDER BY ts NULLS FIRST, user_id NULLS FIRST, item_id NULLS FIRST,
                          category_id NULLS FIRST)::BIGINT AS pv_so_far
FROM user_behavior WHERE behavior = 'pv'
"""

UNIQUE_VISITORS_RUNNING_SQL = """
WITH f AS (
  SELECT user_id, CASE WHEN bool_or(ts IS NULL) THEN NULL ELSE min(ts) END AS first_ts
  FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, first_ts, row_number() OVER (ORDER BY first_ts NULLS FIRST, user_id)::BIGINT AS uv_so_far
FROM f
"""
