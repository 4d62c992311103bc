"""Streaming word counts.

``word_count_running`` emits, for every token, the count of its word so far.
Each micro-batch is counted in (line_id, pos) order, which is the stream's
arrival order when lines arrive in ``line_id`` order, and earlier counts are
carried on, so a restart resumes them instead of starting over.

``word_count_incremental`` is the plain streaming aggregation run over bounded
input in repeated available-now runs; each run upserts the counts it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import explode_tokens
from rivulet.operators.prefix import Agg, running, seq_pieces
from rivulet.plans.words import TOKENS_SQL
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.carry import BEFORE_ALL, run_with_carry
from rivulet.streaming.runner import latest_per_key, read_batches, run_until_done, write_batch

# Lines whose tokens of one word are counted by one task.
PIECE_LINES = 1 << 16


def word_totals(tokens: DataFrame) -> DataFrame:
    """One row per word that stands for all its tokens."""
    return tokens.groupBy("word").agg(F.sum("n").alias("n")).select(
        F.lit(BEFORE_ALL).alias("line_id"), F.lit(0).alias("pos"), "word", "n")


def start_word_count_running(lines: DataFrame, output: str, checkpoint: str, piece_lines: int = PIECE_LINES) -> None:
    """Add every new token with the count of its word so far to ``output``."""

    def scan(tokens: DataFrame) -> DataFrame:
        counted = running(tokens, ["word"], ["line_id", "pos"], [Agg("cnt_so_far", "sum", F.col("n"))],
                          seq_pieces("line_id", piece_lines))
        return counted.where(F.col("line_id") > BEFORE_ALL).select("line_id", "pos", "word", "cnt_so_far")

    tokens = explode_tokens(lines.select("line_id", "line")).withColumn("n", F.lit(1).cast("bigint"))
    run_with_carry(tokens, output, checkpoint, word_totals, scan, ["word"])


def read_running_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, ["line_id", "pos"]).select("line_id", "pos", "word", "cnt_so_far")


def word_count_running(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream the text lines once through the running count and return its output table."""
    work = work or new_work_dir(spark, "word-count-running")
    lines = read_table_stream(spark, base, "text_lines")
    start_word_count_running(lines, f"{work}/out", f"{work}/checkpoint")
    return read_running_counts(spark, f"{work}/out")


def start_word_count_incremental(lines: DataFrame, output: str, checkpoint: str) -> None:
    """One available-now run of the streaming word count, upserting changed counts into ``output``."""
    counts = explode_tokens(lines.select("line_id", "line")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, output, batch_id))
    run_until_done(writer, checkpoint)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """The output table of the incremental count: one row per word, its latest count."""
    versions = read_batches(spark, output)
    return latest_per_key(versions, ["word"], ["cnt"])


def word_count_incremental(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Final counts after an available-now run of the streaming word count."""
    work = work or new_work_dir(spark, "word-count-incremental")
    lines = read_table_stream(spark, base, "text_lines")
    start_word_count_incremental(lines, f"{work}/out", f"{work}/checkpoint")
    return read_word_counts(spark, f"{work}/out")


WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, pos, word,
       (count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cnt_so_far
FROM ({TOKENS_SQL})
"""
