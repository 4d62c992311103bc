"""Word-count jobs over free-text lines.

Tokens follow ``rivulet.functions.text``: split on single spaces after
dropping trailing spaces; words are compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import explode_tokens
from rivulet.functions.time import window_columns
from rivulet.sources.tables import read_table

WINDOW = "5 seconds"
TOP_WORDS = 100


def text_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per token: line id, 0-based position in the line, and the word."""
    return explode_tokens(read_table(spark, base, "text_lines").select("line_id", "line"))


def count_words(tokens: DataFrame) -> DataFrame:
    """Final count per word (partial counts are combined before the shuffle)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word over all text lines."""
    return count_words(text_tokens(spark, base))


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words: count descending, then UTF-8 bytes ascending.

    Spark compares strings by their UTF-8 bytes. ``orderBy().limit()`` plans a
    per-partition top-k followed by a merge, so no task sees all words.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def word_count_top(spark: SparkSession, base: str) -> DataFrame:
    """The hundred most frequent words with their rank."""
    return top_words(word_count(spark, base))


def word_count_tumbling(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per 5-second arrival-time window."""
    lines = read_table(spark, base, "text_lines").select("line_id", "arrival_ts", "line")
    toks = explode_tokens(lines, keep=("line_id", "arrival_ts"))
    return (toks.groupBy("word", F.window("arrival_ts", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("word", *window_columns("w"), "cnt"))


def word_window_all(spark: SparkSession, base: str) -> DataFrame:
    """All tokens of each 5-second arrival-time window, ordered by line id then position.

    The list is the result, so each window's tokens meet in one row; the
    window key spreads windows over tasks.
    """
    lines = read_table(spark, base, "text_lines").select("line_id", "arrival_ts", "line")
    toks = explode_tokens(lines, keep=("line_id", "arrival_ts"))
    grouped = (toks.groupBy(F.window("arrival_ts", WINDOW).alias("w"))
               .agg(F.sort_array(F.collect_list(F.struct("line_id", "pos", "word"))).alias("_t")))
    return grouped.select(*window_columns("w"), F.transform("_t", lambda t: t["word"]).alias("tokens"))


TOKENS_SQL = """
SELECT line_id, unnest(range(len(string_split(rtrim(line, ' '), ' '))))::INTEGER AS pos,
       unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM text_lines
WHERE NOT (line <> '' AND rtrim(line, ' ') = '')
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt FROM ({TOKENS_SQL}) t GROUP BY word
"""

WORD_COUNT_TOP_SQL = f"""
SELECT (row_number() OVER (ORDER BY cnt DESC, encode(word) ASC))::INTEGER AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) c
ORDER BY cnt DESC, encode(word) ASC
LIMIT 100
"""

WORD_COUNT_TUMBLING_SQL = """
WITH t AS (
  SELECT epoch_us(arrival_ts) AS us, unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM text_lines WHERE NOT (line <> '' AND rtrim(line, ' ') = '')
)
SELECT word, make_timestamp(us - us % 5000000) AS window_start,
       make_timestamp(us - us % 5000000 + 5000000) AS window_end, count(*)::BIGINT AS cnt
FROM t GROUP BY ALL
"""

WORD_WINDOW_ALL_SQL = f"""
WITH t AS (
  SELECT line_id, epoch_us(arrival_ts) AS us,
         unnest(range(len(string_split(rtrim(line, ' '), ' ')))) AS pos,
         unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM text_lines WHERE NOT (line <> '' AND rtrim(line, ' ') = '')
)
SELECT make_timestamp(us - us % 5000000) AS window_start,
       make_timestamp(us - us % 5000000 + 5000000) AS window_end,
       list(word ORDER BY line_id, pos) AS tokens
FROM t GROUP BY 1, 2
"""
