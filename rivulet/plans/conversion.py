"""What shop visitors look at, and what they buy: funnels, trends and credit for advertisements.

Behaviours are compared exactly; times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running
from rivulet.sources.tables import read_table

TREND_SECONDS = 3600
TREND_STEP_SECONDS = 300
TRENDING = 10
CREDIT_SECONDS = 86_400
TS_PIECE_SECONDS = 3600


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per category, users who viewed, then put into the cart, then bought."""
    key = ["user_id", "category_id"]
    rows = read_table(spark, base, "user_behavior").where("user_id is not null and ts is not null")

    def first(step: DataFrame, name: str) -> DataFrame:
        return step.groupBy(*key).agg(F.min("ts").alias(name))

    def of(behavior: str) -> DataFrame:
        return rows.where(F.col("behavior") == behavior).select(*key, "ts")

    views = first(of("pv"), "viewed")
    carts = first(of("cart").join(views, key).where("ts >= viewed"), "carted")
    buys = first(of("buy").join(carts, key).where("ts >= carted"), "bought")
    steps = views.join(carts, key, "left").join(buys, key, "left")
    return steps.groupBy("category_id").agg(F.count("viewed").alias("viewers"), F.count("carted").alias("carters"),
                                            F.count("bought").alias("buyers"))


def trending_items(spark: SparkSession, base: str, k: int = TRENDING) -> DataFrame:
    """The most viewed items of each hour, for an hour that begins every five minutes.

    Views are counted per item and five minutes first; only those counts are
    dealt to the twelve windows that hold them.
    """
    views = read_table(spark, base, "user_behavior").where("behavior = 'pv' and ts is not null")
    step = F.floor(F.col("ts") / TREND_STEP_SECONDS) * TREND_STEP_SECONDS
    slots = views.groupBy("item_id", step.alias("slot")).agg(F.count("*").alias("n"))
    starts = F.sequence(F.col("slot") - TREND_SECONDS + TREND_STEP_SECONDS, "slot", F.lit(TREND_STEP_SECONDS))
    counts = (slots.select("item_id", "n", F.explode(starts).alias("start"))
              .groupBy("start", "item_id").agg(F.sum("n").alias("views")))
    order = Window.partitionBy("start").orderBy(F.desc("views"), "item_id")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(F.timestamp_seconds("start").alias("window_start"),
                      F.timestamp_seconds(F.col("start") + TREND_SECONDS).alias("window_end"),
                      "rank", "item_id", "views")


def ad_purchase_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per advertisement: clicks, and the purchases (with their buyers) whose buyer clicked it last.

    The last click before each purchase is a running maximum over a user's
    clicks and purchases in time order, cut into pieces of an hour.
    """
    clicks = read_table(spark, base, "ad_click_log").select("user_id", "ad_id", "ts")
    buys = (read_table(spark, base, "user_behavior")
            .where("behavior = 'buy' and user_id is not null and ts is not null")
            .groupBy("user_id", "ts").agg(F.count("*").alias("n")))
    # Of clicks at one time the smallest ad_id counts, so only that one is kept.
    last = clicks.groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id"))
    both = last.select("user_id", "ts", F.lit(0).cast("bigint").alias("n"), F.struct("ts", "ad_id").alias("click")) \
        .unionByName(buys, True)
    seen = running(both, ["user_id"], [F.col("ts").asc(), F.col("n").asc()],
                   [Agg("last_click", "max", F.col("click"))], [F.floor(F.col("ts") / TS_PIECE_SECONDS)])
    credited = (seen.where((F.col("n") > 0) & (F.col("ts") - F.col("last_click.ts") <= CREDIT_SECONDS))
                .groupBy(F.col("last_click.ad_id").alias("ad_id"), "user_id").agg(F.sum("n").alias("n"))
                .groupBy("ad_id").agg(F.sum("n").alias("purchases"), F.count("*").alias("buyers")))
    none = F.lit(0).cast("bigint")
    return (clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(credited, "ad_id", "left")
            .select("ad_id", "clicks", F.coalesce("purchases", none).alias("purchases"),
                    F.coalesce("buyers", none).alias("buyers")))


PURCHASE_FUNNEL_SQL = """
WITH b AS (SELECT * FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, category_id, min(ts) AS t FROM b WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, category_id, min(b.ts) AS t FROM b JOIN v USING (user_id, category_id)
      WHERE behavior = 'cart' AND b.ts >= v.t GROUP BY ALL),
p AS (SELECT user_id, category_id, min(b.ts) AS t FROM b JOIN c USING (user_id, category_id)
      WHERE behavior = 'buy' AND b.ts >= c.t GROUP BY ALL)
SELECT category_id, count(*) AS viewers, count(c.t) AS carters, count(p.t) AS buyers
FROM v LEFT JOIN c USING (user_id, category_id) LEFT JOIN p USING (user_id, category_id) GROUP BY category_id
"""

TRENDING_ITEMS_SQL = """
WITH w AS (
  SELECT (ts // 300 - k) * 300 AS s, item_id, count(*) AS views
  FROM user_behavior, range(12) r(k) WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY views DESC, item_id)::INT AS rank FROM w)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       rank, item_id, views FROM r WHERE rank <= 10
"""

AD_PURCHASE_ATTRIBUTION_SQL = """
WITH b AS (SELECT row_number() OVER () AS n, user_id, ts FROM user_behavior
           WHERE behavior = 'buy' AND user_id IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT n, b.user_id, ad_id, row_number() OVER (PARTITION BY n ORDER BY c.ts DESC, ad_id) AS place
      FROM b JOIN ad_click_log c ON b.user_id = c.user_id AND c.ts BETWEEN b.ts - 86400 AND b.ts),
p AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM m WHERE place = 1 GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(buyers), 0) AS buyers
FROM ad_click_log LEFT JOIN p USING (ad_id) GROUP BY ad_id
"""
