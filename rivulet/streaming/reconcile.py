"""Streaming payment reconciliation that survives restarts.

Both logs are read as streams. Each micro-batch is paired like a bounded table
(``rivulet.operators.matching``), so a transaction id with very many rows is spread
over many tasks. A transaction's pending row, of which there is at most one, is kept
in the checkpoint under its id and stands before the id's rows of the next batch.

A batch that runs again after a failure finds the same pending rows, and adds only
the matches that are not in the output yet: none is repeated and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import matching as M
from rivulet.operators.running import DEFAULT_PIECE
from rivulet.plans.payments import match_columns
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.carry import BEFORE_ALL, carry_on, tried_before, with_carried
from rivulet.streaming.runner import run_until_done

MATCH_SCHEMA = ("tx_id string, order_id long, pay_seq long, pay_time long, receipt_seq long, "
                "receipt_time long, pay_channel string")


def tagged_streams(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    pays = orders.where(F.col("event_type") == F.lit("pay")).select("tx_id", "order_id", "event_time", "arrival_seq")
    recs = receipts.select("tx_id", "pay_channel", "event_time", "arrival_seq")
    # Within a struct a missing id equals a missing id.
    return M.tag_sides(pays, recs, "tx_id", "arrival_seq").withColumn("_key", F.struct(F.col("_key").alias("tx_id")))


def start_reconcile(orders: DataFrame, receipts: DataFrame, output: str, checkpoint: str,
                    piece_size: int = DEFAULT_PIECE) -> None:
    """Match two logs and add the matches to ``output``."""
    pending = f"{checkpoint.rstrip('/')}/pending"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark, again = batch.sparkSession, tried_before(batch.sparkSession, pending, batch_id)
        rows = with_carried(batch, batch_id, pending, ["_key"])
        if batch_id > 0:
            rows = rows.where("open is null or open").drop("open")
        paired = M.match_state(rows, piece_size, with_next=True).where("_matched or _last").persist()
        last = paired.where("_last").withColumns({"_seq": F.lit(BEFORE_ALL), "open": ~F.col("_matched")})
        if batch_id == 0:
            last = last.where("open")  # later, a row that is not open takes the place of one that was
        carry_on(last.select(*batch.columns, "open"), batch_id, pending, ["_key"])
        found = match_columns(M.matches(paired).withColumn("key", F.col("key.tx_id")))
        if again:
            found = found.join(spark.read.schema(MATCH_SCHEMA).parquet(output), ["pay_seq", "receipt_seq"], "left_anti") \
                .select(found.columns)
        found.write.mode("append").parquet(output)
        paired.unpersist()

    run_until_done(tagged_streams(orders, receipts).writeStream.foreachBatch(step), checkpoint)


def reconcile_payments_stream(spark: SparkSession, base: str, work: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Run the streaming reconciliation over both logs and return its output table.

    With ``files_per_batch``, which bounds a batch, files of both logs must arrive in ``arrival_seq`` order.
    """
    work = work or new_work_dir(spark, "reconcile-stream")
    orders = read_table_stream(spark, base, "order_events", files_per_batch)
    receipts = read_table_stream(spark, base, "receipts", files_per_batch)
    start_reconcile(orders, receipts, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{work}/out")
