"""Streaming running sums emitted once per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_PIECE, running_value
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.carry import BEFORE_ALL, run_with_carry
from rivulet.streaming.runner import read_batches


def sensor_totals(readings: DataFrame) -> DataFrame:
    """One row per sensor that stands for all its readings: its first ``ts`` and the sum of its levels."""
    return readings.groupBy("id").agg(F.min_by("ts", "seq").alias("ts"), F.sum("vc").alias("vc")).select(
        F.lit(BEFORE_ALL).alias("seq"), "id", "ts", "vc")


def start_running_sum(readings: DataFrame, output: str, checkpoint: str, piece_size: int = DEFAULT_PIECE) -> None:
    """Add each new reading's running level sum to ``output``, with the ``ts`` of its sensor's first reading.

    Readings must arrive in ``seq`` order. The sum is null until a sensor has a level.
    """

    def scan(rows: DataFrame) -> DataFrame:
        return (running_value(rows, ["id"], "seq", "vc", "sum", "vc_sum", ["ts"], piece_size)
                .where(F.col("seq") > BEFORE_ALL).select("seq", "id", "ts", "vc_sum"))

    levels = readings.select("seq", "id", "ts", F.col("vc").cast("bigint").alias("vc"))
    run_with_carry(levels, output, checkpoint, sensor_totals, scan, ["id"])


def read_running_sums(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, ["seq"]).select("seq", "id", "ts", "vc_sum")


def sensor_running_sum_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Run the streaming running sum over the readings and return its output table."""
    work = work or new_work_dir(spark, "running-sum-stream")
    start_running_sum(read_table_stream(spark, base, "sensor_readings"), f"{work}/out", f"{work}/checkpoint")
    return read_running_sums(spark, f"{work}/out")
