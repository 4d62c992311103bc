"""Order payments and bank receipts: filtering, a common row type, reconciliation.

Payments are order events whose type is exactly 'pay'; transaction ids are
compared exactly (the empty string is an ordinary id). ``arrival_seq`` is one
arrival counter across both logs, so it orders the two logs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import matching as M
from rivulet.operators.running import DEFAULT_PIECE
from rivulet.sources.tables import read_table


def payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events").where(F.col("event_type") == F.lit("pay"))


def receipts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "receipts")


def pay_event_filter(spark: SparkSession, base: str) -> DataFrame:
    """Only the payment events, unchanged."""
    return payments(spark, base).select("order_id", "event_type", "tx_id", "event_time", "arrival_seq")


def payment_activity_comap(spark: SparkSession, base: str) -> DataFrame:
    """Payments and receipts mapped into one row type, tagged by side."""
    pays = payments(spark, base).select(
        F.lit("pay").alias("side"), "tx_id", "order_id", F.lit(None).cast("string").alias("pay_channel"),
        "event_time", "arrival_seq")
    recs = receipts(spark, base).select(
        F.lit("receipt").alias("side"), "tx_id", F.lit(None).cast("bigint").alias("order_id"),
        "pay_channel", "event_time", "arrival_seq")
    return pays.unionByName(recs)


def reconciliation_state(spark: SparkSession, base: str, piece_size: int = DEFAULT_PIECE,
                         with_next: bool = False) -> DataFrame:
    pays = payments(spark, base).select("tx_id", "order_id", "event_time", "arrival_seq")
    recs = receipts(spark, base).select("tx_id", "pay_channel", "event_time", "arrival_seq")
    return M.match_state(M.tag_sides(pays, recs, "tx_id", "arrival_seq"), piece_size, with_next)


def match_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("key").alias("tx_id"), F.col("left.order_id").alias("order_id"),
        F.col("left.arrival_seq").alias("pay_seq"), F.col("left.event_time").alias("pay_time"),
        F.col("right.arrival_seq").alias("receipt_seq"), F.col("right.event_time").alias("receipt_time"),
        F.col("right.pay_channel").alias("pay_channel"))


def reconcile_payments(spark: SparkSession, base: str, piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Payments matched to receipts by transaction id, each row at most once, in arrival order."""
    return match_columns(M.matches(reconciliation_state(spark, base, piece_size)))


def reconcile_unmatched(spark: SparkSession, base: str, piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Payments and receipts left without a partner, for follow-up."""
    u = M.unmatched(reconciliation_state(spark, base, piece_size, with_next=True))
    is_pay = F.col("side") == F.lit(M.LEFT)
    return u.select(
        F.when(is_pay, F.lit("pay")).otherwise(F.lit("receipt")).alias("side"),
        F.col("key").alias("tx_id"),
        F.when(is_pay, F.col("left.arrival_seq")).otherwise(F.col("right.arrival_seq")).alias("arrival_seq"),
        F.when(is_pay, F.col("left.event_time")).otherwise(F.col("right.event_time")).alias("event_time"),
        "still_pending")


PAY_EVENT_FILTER_SQL = """
SELECT order_id, event_type, tx_id, event_time, arrival_seq FROM order_events WHERE event_type = 'pay'
"""

PAYMENT_ACTIVITY_COMAP_SQL = """
SELECT 'pay' AS side, tx_id, order_id, NULL::VARCHAR AS pay_channel, event_time, arrival_seq
FROM order_events WHERE event_type = 'pay'
UNION ALL
SELECT 'receipt' AS side, tx_id, NULL::BIGINT AS order_id, pay_channel, event_time, arrival_seq FROM receipts
"""

_TAGGED = """
WITH t AS (
  SELECT tx_id, arrival_seq AS seq, 'L' AS side, order_id, event_time, NULL::VARCHAR AS pay_channel
  FROM order_events WHERE event_type = 'pay'
  UNION ALL
  SELECT tx_id, arrival_seq AS seq, 'R' AS side, NULL::BIGINT AS order_id, event_time, pay_channel FROM receipts
), o AS (
  SELECT *, lag(side) OVER w AS prev_side, lead(side) OVER w AS next_side, row_number() OVER w AS pos,
         lag(seq) OVER w AS prev_seq, lag(order_id) OVER w AS prev_order_id,
         lag(event_time) OVER w AS prev_time, lag(pay_channel) OVER w AS prev_channel
  FROM t WINDOW w AS (PARTITION BY tx_id ORDER BY seq)
), r AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN pos END)
              OVER (PARTITION BY tx_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM o
), m AS (
  SELECT *, (pos - run_start) % 2 = 1 AS closes,
         (pos - run_start) % 2 = 0 AND next_side IS NOT NULL AND next_side <> side AS opens
  FROM r
)
"""

RECONCILE_PAYMENTS_SQL = _TAGGED + """
SELECT tx_id,
       CASE WHEN side = 'L' THEN order_id ELSE prev_order_id END AS order_id,
       CASE WHEN side = 'L' THEN seq ELSE prev_seq END AS pay_seq,
       CASE WHEN side = 'L' THEN event_time ELSE prev_time END AS pay_time,
       CASE WHEN side = 'R' THEN seq ELSE prev_seq END AS receipt_seq,
       CASE WHEN side = 'R' THEN event_time ELSE prev_time END AS receipt_time,
       CASE WHEN side = 'R' THEN pay_channel ELSE prev_channel END AS pay_channel
FROM m WHERE closes
"""

RECONCILE_UNMATCHED_SQL = _TAGGED + """
SELECT CASE WHEN side = 'L' THEN 'pay' ELSE 'receipt' END AS side, tx_id, seq AS arrival_seq, event_time,
       next_side IS NULL AS still_pending
FROM m WHERE NOT closes AND NOT opens
"""
