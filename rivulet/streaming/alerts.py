"""Alerts on payments whose bank receipt is overdue, over both logs as streams.

The clock is the latest event time seen in either log, so a deadline passes
without another row of that payment. What one micro-batch leaves to the next is
carried as rows of four kinds: the clock, payments still waiting, alerts still
open, and the first receipt of each transaction, which may come before its payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.carry import BEFORE_ALL, run_with_carry
from rivulet.streaming.runner import latest_per_key, read_batches

WAIT_SECONDS = 300
COLUMNS = ["kind", "seq", "order_id", "tx_id", "event_time", "alert_seq"]
ALERT = ["order_id", "tx_id", "pay_time", "alert_seq", "settled_seq"]


def both_logs(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Rows of both logs; order events other than payments only move the clock."""
    kind = F.when(F.col("event_type") == "pay", "pay").otherwise("clock")
    rows = orders.withColumn("kind", kind).unionByName(receipts.withColumn("kind", F.lit("receipt")), True)
    return rows.select("kind", F.col("arrival_seq").alias("seq"), "order_id", "tx_id", "event_time",
                       F.lit(None).cast("bigint").alias("alert_seq"))


def due_payments(rows: DataFrame, wait: int) -> DataFrame:
    """Payments and open alerts with ``alert_seq``, where they fell due, and ``receipt_seq``; null if not yet.

    A deadline passes at the first row with a later event time. That is looked
    up among the different seconds of events and deadlines, not among all rows.
    """
    claims = rows.where("kind in ('pay', 'alert')").withColumn("past", F.col("event_time") + wait + 1)
    seconds = rows.select(F.col("event_time").alias("past"), "seq").union(
        claims.select("past", F.lit(None).cast("bigint"))).where("past is not null")
    passed = running(seconds.groupBy("past").agg(F.min("seq").alias("first")), [], [F.col("past").desc()],
                     [Agg("passed", "min", F.col("first"))], [F.floor(-F.col("past") / 86400)])
    receipts = rows.where("kind = 'receipt'").groupBy("tx_id").agg(F.min("seq").alias("receipt_seq"))
    due = F.when(F.col("passed").isNotNull(), F.greatest("seq", "passed"))
    return (claims.join(passed.select("past", "passed"), "past", "left").join(receipts, "tx_id", "left")
            .withColumn("alert_seq", F.coalesce("alert_seq", due)))


def start_receipt_alerts(orders: DataFrame, receipts: DataFrame, output: str, checkpoint: str,
                         wait: int = WAIT_SECONDS) -> None:
    """Add new alerts, and alerts that were settled since, to ``output``.

    Both logs must arrive together in ``arrival_seq`` order. Payments without a time never fall due.
    """

    def scan(rows: DataFrame) -> DataFrame:
        late = due_payments(rows, wait).where("receipt_seq is null or receipt_seq > alert_seq")
        return late.where("alert_seq is not null and (kind = 'pay' or receipt_seq is not null)").select(
            F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("event_time").alias("pay_time"), "alert_seq",
            F.col("receipt_seq").alias("settled_seq"))

    def fold(rows: DataFrame) -> DataFrame:
        clock = rows.agg(F.max("event_time").alias("event_time")).select(
            F.lit("clock").alias("kind"), F.lit(BEFORE_ALL).alias("seq"), "event_time")
        first = rows.where("kind = 'receipt'").groupBy("tx_id").agg(F.min("seq").alias("seq")).withColumn(
            "kind", F.lit("receipt"))
        left = due_payments(rows, wait).where("alert_seq is null or receipt_seq is null").withColumn(
            "kind", F.when(F.col("alert_seq").isNull(), "pay").otherwise("alert"))
        return left.select(COLUMNS).unionByName(clock, True).unionByName(first, True)

    run_with_carry(both_logs(orders, receipts), output, checkpoint, fold, scan)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """One row per overdue payment, as its latest batch left it."""
    return latest_per_key(read_batches(spark, output), ["pay_seq"], ALERT)


def payment_receipt_alerts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream both logs once and return the alerts, with the receipts that settled them."""
    work = work or new_work_dir(spark, "receipt-alerts")
    start_receipt_alerts(read_table_stream(spark, base, "order_events"), read_table_stream(spark, base, "receipts"),
                         f"{work}/out", f"{work}/checkpoint")
    return read_alerts(spark, f"{work}/out")


PAYMENT_RECEIPT_ALERTS_SQL = """
WITH arrivals AS (SELECT arrival_seq, event_time FROM order_events
                  UNION ALL SELECT arrival_seq, event_time FROM receipts),
clock AS (SELECT arrival_seq, max(event_time) OVER (ORDER BY arrival_seq) AS now FROM arrivals),
ticks AS (SELECT now, min(arrival_seq) AS since FROM clock GROUP BY now),
due AS (SELECT p.arrival_seq AS pay_seq, p.order_id, p.tx_id, p.event_time AS pay_time,
               greatest(p.arrival_seq, t.since) AS alert_seq
        FROM order_events p ASOF JOIN ticks t ON p.event_time + 300 < t.now WHERE p.event_type = 'pay'),
firsts AS (SELECT tx_id, min(arrival_seq) AS settled_seq FROM receipts GROUP BY tx_id)
SELECT due.*, settled_seq FROM due LEFT JOIN firsts USING (tx_id)
WHERE settled_seq IS NULL OR settled_seq > alert_seq
"""
