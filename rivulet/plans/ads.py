"""Ad-click reports per province and advertisement.

Provinces are compared as written (case, spaces and underscores count) and a
null province is its own group. Repeated clicks are all counted: the log has
no click id that would make deduplication safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.time import window_columns
from rivulet.operators.counting import running_count_by_order
from rivulet.operators.prefix import Agg, running
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table

HOUR = "1 hour"
TOP_ADS = 3
VALID_CLICKS_A_DAY = 10
TOP_K_BUCKETS = 64
# Seconds of click time per window group in the running count.
TS_PIECE_SECONDS = 3600


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_click_log")


def clicks_per_ad(clicks: DataFrame) -> DataFrame:
    """Clicks per (province, ad_id); hot pairs are combined map-side before the shuffle."""
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Number of clicks per province and advertisement."""
    return clicks_per_ad(_clicks(spark, base))


def ad_clicks_by_province_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per province, advertisement and hour of click time."""
    df = _clicks(spark, base)
    return (df.groupBy("province", "ad_id", F.window(F.timestamp_seconds("ts"), HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("province", "ad_id", *window_columns("w"), "clicks"))


def top_k_per_group(counts: DataFrame, group: str, item: str, score: str, k: int,
                    buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` best items per group (score descending, then smaller item), ranked 1..k.

    Two stages keep a group with millions of items from being ranked in one
    task: first the top ``k`` within (group, hash bucket of item), then the top
    ``k`` among at most ``buckets * k`` survivors of the group.
    """
    order = [F.col(score).desc(), F.col(item).asc()]
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    first = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order)))
    survivors = first.where(F.col("_r") <= k).drop("_b", "_r")
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return survivors.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def ad_clicks_top_ads(spark: SparkSession, base: str, k: int = TOP_ADS) -> DataFrame:
    """The ``k`` most-clicked ads of each province (ties: smaller ad id first)."""
    counts = clicks_per_ad(_clicks(spark, base).where(F.col("province").isNotNull()))
    return top_k_per_group(counts, "province", "ad_id", "clicks", k).select("province", "rank", "ad_id", "clicks")


def ad_clicks_running(spark: SparkSession, base: str) -> DataFrame:
    """Running click count per (province, ad) in click-time order, one row per click."""
    df = _clicks(spark, base).select("province", "ad_id", "ts")
    return running_count_by_order(df, ["province", "ad_id"], "ts", "clicks_so_far",
                                  TS_PIECE_SECONDS)


def split_flooding(clicks: DataFrame, path: str, most: int = VALID_CLICKS_A_DAY) -> None:
    """Write the clicks to ``path`` in one pass, in the folders ``excess=false`` and ``excess=true``.

    Excess are a user's clicks on one advertisement in one UTC day after the
    first ``most``. Clicks at the same time follow province and city, so
    every run splits them alike.
    """
    day = F.to_date(F.timestamp_seconds("ts"))
    numbered = running(clicks.withColumn("day", day), ["user_id", "ad_id", "day"],
                       [F.col(c).asc_nulls_first() for c in ("ts", "province", "city")],
                       [Agg("_nth", "sum", F.lit(1).cast("bigint"))], [F.floor(F.col("ts") / TS_PIECE_SECONDS)])
    numbered.select(*clicks.columns, "day", (F.col("_nth") > most).alias("excess")).write.partitionBy(
        "excess").parquet(path)


def ad_click_flooding(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Users who clicked one advertisement too often in a day; valid and excess clicks are written apart."""
    path = f"{work or new_work_dir(spark, 'ad-clicks')}/clicks"
    clicks = read_table(spark, base, "ad_click_log")
    split_flooding(clicks, path)
    schema = clicks.withColumns({"day": F.current_date(), "excess": F.lit(True)}).schema
    excess = spark.read.schema(schema).parquet(path).where("excess")
    return excess.groupBy("user_id", "ad_id", "day").agg(
        (F.count("*") + VALID_CLICKS_A_DAY).alias("clicks"), F.count("*").alias("excess"),
        F.timestamp_seconds(F.min("ts")).alias("flooded_at"))



AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*)::BIGINT AS clicks FROM ad_click_log GROUP BY province, ad_id
"""

AD_CLICKS_BY_PROVINCE_HOURLY_SQL = """
SELECT province, ad_id, make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end, count(*)::BIGINT AS clicks
FROM ad_click_log GROUP BY 1, 2, 3, 4
"""

AD_CLICKS_TOP_ADS_SQL = """
WITH c AS (
  SELECT province, ad_id, count(*)::BIGINT AS clicks FROM ad_click_log
  WHERE province IS NOT NULL GROUP BY province, ad_id
), r AS (
  SELECT province, (row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id))::INTEGER AS rank,
         ad_id, clicks FROM c
)
SELECT * FROM r WHERE rank <= 3
"""

AD_CLICKS_RUNNING_SQL = """
SELECT province, ad_id, ts,
       (row_number() OVER (PARTITION BY province, ad_id ORDER BY ts))::BIGINT AS clicks_so_far
FROM ad_click_log
"""

AD_CLICK_FLOODING_SQL = """
WITH n AS (SELECT *, make_timestamp(ts * 1000000)::DATE AS day,
                  row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts) AS nth FROM ad_click_log)
SELECT user_id, ad_id, day, count(*) AS clicks, count(*) - 10 AS excess,
       make_timestamp(min(ts) FILTER (nth = 11) * 1000000) AS flooded_at
FROM n GROUP BY ALL HAVING count(*) > 10
"""
