"""Orders that are cancelled when they stay unpaid, and late payments to refund."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.process import KeyedProcess, Timers, read_process, start_process

UNPAID_SECONDS = 600


class CancelUnpaid(KeyedProcess):
    """Cancel an order whose payment is overdue; after that, report each payment's transaction once."""

    output = "order_id bigint, created_seq bigint, refund_tx string"

    def __init__(self, wait: int = UNPAID_SECONDS):
        self.wait = wait

    def on_row(self, key: tuple, row: dict, state: dict, timers: Timers) -> Iterator[dict]:
        if row["event_type"] == "create":
            if "created" not in state:
                state["created"] = row["arrival_seq"]
                if "paid" not in state:
                    timers.set("unpaid", row["event_time"] + self.wait)
        elif "refunded" not in state:
            state["paid"] = True
            timers.clear("unpaid")
        elif row["tx_id"] not in state["refunded"]:
            state["refunded"].add(row["tx_id"])
            yield {"order_id": key[0], "created_seq": state["created"], "refund_tx": row["tx_id"]}

    def on_timer(self, key: tuple, name: str, due: int, state: dict, timers: Timers) -> Iterator[dict]:
        state["refunded"] = set()
        yield {"order_id": key[0], "created_seq": state["created"], "refund_tx": None}


def start_order_timeouts(creations: DataFrame, payments: DataFrame, output: str, checkpoint: str,
                         wait: int = UNPAID_SECONDS) -> None:
    """Add cancellations and refunds to ``output``. Both streams must arrive together in ``arrival_seq`` order."""
    columns = ["order_id", "arrival_seq", "event_type", "tx_id", "event_time"]
    start_process(creations.select(columns).union(payments.select(columns)), ["order_id"], "arrival_seq", "event_time",
                  CancelUnpaid(wait), output, checkpoint)


def read_order_timeouts(spark: SparkSession, output: str) -> DataFrame:
    """One row per cancelled order: where it was created and cancelled, and how many payments came too late."""
    found = read_process(spark, output)
    cancelled = F.when(F.col("refund_tx").isNull(), F.col("seq"))
    return found.groupBy("order_id", "created_seq").agg(F.min(cancelled).alias("cancel_seq"), F.count("refund_tx").alias("refunds"))


def order_timeouts(spark: SparkSession, base: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream creations and payments as two connected streams and return the cancelled orders.

    With ``files_per_batch``, files must hold the log in ``arrival_seq`` order.
    """
    work = work or new_work_dir(spark, "order-timeouts")
    creations, payments = (read_table_stream(spark, base, "order_events", files_per_batch).where(F.col("event_type") == kind)
                           for kind in ("create", "pay"))
    start_order_timeouts(creations, payments, f"{work}/out", f"{work}/checkpoint")
    return read_order_timeouts(spark, f"{work}/out")


ORDER_TIMEOUTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE event_type IN ('create', 'pay')),
clock AS (SELECT arrival_seq, max(event_time) OVER (ORDER BY arrival_seq) AS now FROM e),
ticks AS (SELECT now, min(arrival_seq) AS since FROM clock GROUP BY now),
created AS (SELECT order_id, min(arrival_seq) AS created_seq, arg_min(event_time, arrival_seq) AS event_time
            FROM e WHERE event_type = 'create' GROUP BY order_id),
due AS (SELECT order_id, created_seq, greatest(created_seq, since) AS cancel_seq
        FROM created ASOF JOIN ticks ON event_time + 600 < now)
SELECT d.*, count(DISTINCT p.tx_id) AS refunds
FROM due d LEFT JOIN e p ON p.order_id = d.order_id AND p.event_type = 'pay'
GROUP BY ALL HAVING count(p.order_id) FILTER (p.arrival_seq <= cancel_seq) = 0
"""
