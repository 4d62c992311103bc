"""Time windows and count windows over keyed rows.

Time windows are half-open and aligned to the Unix epoch in UTC; empty windows
emit nothing. Sessions close after a gap; rows exactly one gap apart stay in
one session (Spark's ``session_window`` rule, computed here piecewise so a busy
key is not one task). Count windows number a
key's rows in ``seq`` order with the piecewise scan, so a hot key's numbering
is spread over tasks; the windows themselves hold at most ``size`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import window_columns
from rivulet.operators.prefix import Agg, running
from rivulet.operators.running import DEFAULT_PIECE, row_number


def _ordered_lists(order: Sequence[str], fields: dict[str, str]) -> tuple[Column, dict[str, Column]]:
    """Collect structs sorted by ``order`` and project them to one array per output name."""
    packed = F.sort_array(F.collect_list(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                                                  *[F.col(src).alias(f"_f_{name}")
                                                    for name, src in fields.items()])))
    lists = {name: F.transform(F.col("_lst"), _field_getter(f"_f_{name}")) for name in fields}
    return packed.alias("_lst"), lists


def _field_getter(field: str):
    return lambda x: x[field]


def window_collect(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                   order: Sequence[str], fields: dict[str, str], slide: str | None = None) -> DataFrame:
    """Rows of each (key, time window) as ordered lists.

    ``fields`` maps output list names to input columns; lists follow ``order``.
    With ``slide`` the windows overlap (a row falls into every window whose
    start is a multiple of ``slide`` and which contains it).
    """
    if slide:
        return _sliding_collect(df, keys, time_col, size, order, fields, slide)
    packed, lists = _ordered_lists(order, fields)
    grouped = df.groupBy(*keys, F.window(time_col, size).alias("_w")).agg(packed)
    return grouped.select(*keys, *window_columns("_w"), *[c.alias(n) for n, c in lists.items()])


def _sliding_collect(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                     order: Sequence[str], fields: dict[str, str], slide: str) -> DataFrame:
    """``window_collect`` for overlapping windows.

    Neighbouring windows are cut out of one list, collected for the whole span they cover. A row
    belongs to one or two spans, however many windows it is in, so few copies are sorted and moved.
    """
    size_us, slide_us = [pd.Timedelta(t) // pd.Timedelta(1, "us") for t in (size, slide)]
    last_us = (math.ceil(2 * size_us / slide_us) - 1) * slide_us  # from the first to the last window's start
    span = F.window(time_col, f"{last_us + size_us} microseconds", f"{last_us + slide_us} microseconds").start
    columns = list(dict.fromkeys([*order, *fields.values()]))
    timed = df.select(*dict.fromkeys([*keys, *columns]), F.unix_micros(time_col).alias("_us"),
                      F.unix_micros(span).alias("_span_us"))
    spans = timed.groupBy(*keys, "_span_us").agg(F.sort_array(F.collect_list(F.struct(*columns, "_us"))).alias("_lst"))

    def window(start: Column) -> Column:
        inside = F.filter("_lst", lambda row: (row["_us"] >= start) & (row["_us"] < start + size_us))
        return F.struct(start.alias("_start_us"), inside.alias("_rows"))

    starts = F.sequence("_span_us", F.col("_span_us") + last_us, F.lit(slide_us))
    windows = spans.select(*keys, F.inline(F.transform(starts, window))).where(F.size("_rows") > 0)
    return windows.select(*keys, F.timestamp_micros("_start_us").alias("window_start"),
                          F.timestamp_micros(F.col("_start_us") + size_us).alias("window_end"),
                          *[F.col("_rows")[src].alias(name) for name, src in fields.items()])


def window_average(df: DataFrame, keys: Sequence[str], time_col: str, size: str, value: str,
                   out: str) -> DataFrame:
    """Mean of the non-null ``value`` per (key, window) from an exact BIGINT sum and a count."""
    avg = F.sum(F.col(value).cast("bigint")) / F.count(value)
    grouped = df.groupBy(*keys, F.window(time_col, size).alias("_w")).agg(avg.cast("double").alias(out))
    return grouped.select(*keys, *window_columns("_w"), out)


def session_collect(df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int,
                    tiebreak: str, fields: dict[str, str], piece_seconds: int = 3600,
                    pieces: Sequence[Column] | None = None) -> DataFrame:
    """Sessions per key closed by a gap: start, end (last row + gap), ordered lists, row count.

    A row opens a session when the key's previous row (in ``time_col`` then
    ``tiebreak`` order) is more than ``gap_seconds`` earlier; rows exactly one
    gap apart stay together. Both steps are piecewise scans over time ranges
    of ``piece_seconds``, or over ``pieces`` that do not fall in that order: the
    latest earlier time of the key, then the running latest session start. Rows are then grouped by (key, session start), so a
    busy key's sessions are spread over tasks; only the rows of one session
    meet in one task, as the list output requires.
    """
    us = F.unix_micros(F.col(time_col))
    gap_us = int(gap_seconds) * 1_000_000
    order = [F.col(time_col).asc(), F.col(tiebreak).asc()]
    pieces = pieces or [F.floor(us / F.lit(int(piece_seconds) * 1_000_000))]
    timed = df.withColumn("_us", us)
    prev = running(timed, keys, order, [Agg("_prev_us", "max", F.col("_us"))], pieces=pieces, exclusive=True)
    starts = prev.withColumn("_start_us", F.when(
        F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") > F.lit(gap_us)), F.col("_us")))
    sessions = running(starts, keys, order, [Agg("_session_us", "max", F.col("_start_us"))], pieces=pieces)
    packed, lists = _ordered_lists([time_col, tiebreak], fields)
    grouped = sessions.groupBy(*keys, "_session_us").agg(
        packed, F.count(F.lit(1)).alias("n_rows"), F.max("_us").alias("_last_us"))
    return grouped.select(*keys, F.timestamp_micros("_session_us").alias("session_start"),
                          F.timestamp_micros(F.col("_last_us") + F.lit(gap_us)).alias("session_end"),
                          *[c.alias(n) for n, c in lists.items()], "n_rows")


def count_tumbling(df: DataFrame, keys: Sequence[str], seq: str, size: int,
                   fields: dict[str, str], piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Per key, windows of ``size`` consecutive rows; an incomplete tail never fires.

    Output: keys, ``window_no`` (1-based) and one ``seq``-ordered list per field.
    """
    numbered = row_number(df, keys, seq, "_rn", piece_size)
    numbered = numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / F.lit(size)) + 1)
    packed, lists = _ordered_lists([seq], fields)
    grouped = numbered.groupBy(*keys, "window_no").agg(packed, F.count(F.lit(1)).alias("_n"))
    return (grouped.where(F.col("_n") == F.lit(size))
            .select(*keys, F.col("window_no").cast("bigint"), *[c.alias(n) for n, c in lists.items()]))


def count_sliding(df: DataFrame, keys: Sequence[str], seq: str, size: int, slide: int,
                  fields: dict[str, str], piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Per key, on every ``slide``-th row, the last ``size`` rows (fewer at the start).

    Row ``j`` belongs to firings ``r`` with ``j <= r < j + size`` and ``r``
    divisible by ``slide``; a firing exists only if row ``r`` exists, which is
    checked by the group holding that row. Output: keys, ``fire_no`` (r/slide)
    and the ``seq``-ordered lists.
    """
    numbered = row_number(df, keys, seq, "_rn", piece_size)
    firsts = F.sequence(F.col("_rn"), F.col("_rn") + F.lit(size - 1))
    firings = F.filter(firsts, lambda r: r % F.lit(slide) == 0)
    exploded = numbered.withColumn("_r", F.explode(firings))
    packed, lists = _ordered_lists([seq], fields)
    grouped = exploded.groupBy(*keys, "_r").agg(packed, F.max("_rn").alias("_last"))
    return (grouped.where(F.col("_last") == F.col("_r"))
            .select(*keys, (F.col("_r") / F.lit(slide)).cast("bigint").alias("fire_no"),
                    *[c.alias(n) for n, c in lists.items()]))
