"""Running (prefix) aggregates that stay parallel when one key is huge.

``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
so a sensor holding a third of all readings would be scanned by one core. The
scan here cuts each key's ordered rows into *pieces*: contiguous ranges of the
order, for example ``seq div 1_000_000``. A piece is bounded by construction,
so the row-level window runs over ``(key, piece)`` groups of bounded size. A
second, much smaller table holds one partial aggregate per ``(key, piece)``;
an exclusive prefix over that table gives each piece the aggregate of all
earlier pieces of its key, which is joined back and combined with the
in-piece value. With pieces of a million order values, even 10^12 rows leave
only a million small rows per key in the piece table.

Supported aggregates: ``sum``, ``max``, ``min`` and ``first``/``last`` (the
value on the earliest or latest row, given a numeric ``by`` column that
follows the order). Arg-max style values are ``max``/``min`` over structs led
by the measure, which Spark compares field by field. ``first`` and ``last``
keep fixed-width values out of structs, so the piece table is built with a
hash aggregate instead of a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "max", "min", "first", "last", "max_by", "min_by")
BY_KINDS = ("first", "last", "max_by", "min_by")
KEYED = ("max_by", "min_by")
NULL_PIECE = -(2 ** 62)


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` over ``column``, output as ``name``.

    ``first`` and ``last`` need ``by``, a numeric column rising with the order.
    ``max_by`` and ``min_by`` give ``column`` on the row with the largest or
    smallest ``by`` so far (``by`` must be unique within a key; null ``by``
    never wins).
    """

    name: str
    kind: str
    column: Column
    by: Column | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unsupported running aggregate {self.kind!r}; use one of {KINDS}")
        if self.kind in BY_KINDS and self.by is None:
            raise ValueError(f"{self.kind!r} needs a 'by' column")


def _window_agg(kind: str, col: Column, by: Column | None = None) -> Column:
    """The aggregate as a window function over a frame in the key's order."""
    if kind == "max_by":
        return F.max_by(col, by)
    if kind == "min_by":
        return F.min_by(col, by)
    if kind == "first":
        return F.first(col, ignorenulls=False)
    if kind == "last":
        return F.last(col, ignorenulls=False)
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](col)


def _table_agg(kind: str, col: Column, by: Column | None) -> Column:
    """The aggregate over one piece's rows (no order available, hence min_by/max_by)."""
    if kind in KEYED:
        return _window_agg(kind, col, by)
    if kind == "first":
        return F.min_by(col, by)
    if kind == "last":
        return F.max_by(col, by)
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](col)


def _key_agg(kind: str, by: Column) -> Column:
    """The winning ordering key itself, kept beside a max_by/min_by value."""
    return F.max(by) if kind == "max_by" else F.min(by)


def _combine(kind: str, before: Column, current: Column, before_any: Column | None = None,
             current_any: Column | None = None) -> Column:
    """Merge the aggregate of earlier pieces with the in-piece value (nulls mean 'nothing yet').

    For ``max_by``/``min_by`` the two flags are the ordering keys of each side.
    """
    if kind in KEYED:
        better = before_any > current_any if kind == "max_by" else before_any < current_any
        return F.when(before_any.isNotNull() & (current_any.isNull() | better), before).otherwise(current)
    if kind == "sum":
        return F.coalesce(before + current, before, current)
    if kind == "max":
        return F.greatest(before, current)
    if kind == "min":
        return F.least(before, current)
    if kind == "first":
        return F.when(before_any, before).otherwise(current)
    return F.when(current_any, current).otherwise(before)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running(df: DataFrame, keys: Sequence, order: Sequence, aggs: Sequence[Agg],
            pieces: Sequence[Column] | None = None, exclusive: bool = False) -> DataFrame:
    """Add one column per ``Agg``: its running value within ``keys`` along ``order``.

    ``order`` are sort expressions that fix a total order within a key.
    ``pieces`` are expressions that are non-decreasing along the order within a
    key, so that each distinct value is a contiguous run of bounded size (for a
    unique numeric ``seq``, ``seq_pieces(seq, n)``). Without pieces this is a
    plain window, fine only when no key is large.
    ``exclusive`` leaves the current row out (a "before this row" value).
    Rows keep all their columns; helper columns are dropped.
    """
    keys = [_as_col(k) for k in keys]
    order = [_as_col(o) for o in order]
    frame_end = -1 if exclusive else Window.currentRow

    if not pieces:  # by the keys themselves, so that rows already partitioned by them stay where they are
        w = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.select("*", *[_window_agg(a.kind, a.column, a.by).over(w).alias(a.name) for a in aggs])

    base = df.withColumn("_rk", F.struct(*keys) if keys else F.lit(0))
    piece_names = [f"_rp{i}" for i in range(len(pieces))]
    value_names = [f"_rv_{a.name}" for a in aggs]
    # A null piece sorts first, like a null order value, and keeps the join an equi-join.
    base = base.withColumns({n: F.coalesce(e.cast("bigint"), F.lit(NULL_PIECE))
                             for n, e in zip(piece_names, pieces)})
    base = base.withColumns({n: a.column for n, a in zip(value_names, aggs)})
    base = base.withColumns({f"_rby_{a.name}": a.by for a in aggs if a.by is not None})

    # Row level: bounded (key, piece) groups.
    w_row = (Window.partitionBy(*(["_rk"] if keys else []), *piece_names).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, frame_end))
    def by_of(a):
        return F.col(f"_rby_{a.name}") if a.by is not None else None

    rows = base.select("*", *[_window_agg(a.kind, F.col(v), by_of(a)).over(w_row).alias(f"_rin_{a.name}")
                              for a, v in zip(aggs, value_names)],
                       *[F.count(F.lit(1)).over(w_row).alias(f"_rinn_{a.name}")
                         for a in aggs if a.kind in ("first", "last")],
                       *[_key_agg(a.kind, by_of(a)).over(w_row).alias(f"_rinn_{a.name}")
                         for a in aggs if a.kind in KEYED])

    # Piece level: one aggregate per (key, piece), combined before its shuffle,
    # then an exclusive prefix over the pieces of each key. The piece table has
    # at most (order range / piece size) rows per key.
    table = base.groupBy("_rk", *piece_names).agg(
        *[_table_agg(a.kind, F.col(v), by_of(a)).alias(f"_rt_{a.name}") for a, v in zip(aggs, value_names)],
        *[_key_agg(a.kind, by_of(a)).alias(f"_rtk_{a.name}") for a in aggs if a.kind in KEYED])
    w_piece = (Window.partitionBy("_rk").orderBy(*[F.col(n).asc_nulls_first() for n in piece_names])
               .rowsBetween(Window.unboundedPreceding, -1))
    table = table.select(
        F.col("_rk").alias("_tk"), *[F.col(n).alias(f"_t{n}") for n in piece_names],
        *[_window_agg(a.kind, F.col(f"_rt_{a.name}"),
                      F.col(f"_rtk_{a.name}") if a.kind in KEYED else None).over(w_piece).alias(f"_rb_{a.name}")
          for a in aggs],
        *[F.count(F.lit(1)).over(w_piece).alias(f"_rbn_{a.name}") for a in aggs if a.kind in ("first", "last")],
        *[_key_agg(a.kind, F.col(f"_rtk_{a.name}")).over(w_piece).alias(f"_rbn_{a.name}")
          for a in aggs if a.kind in KEYED])

    cond = [F.col("_rk") == F.col("_tk")] + [F.col(n) == F.col(f"_t{n}") for n in piece_names]
    joined = rows.join(table, cond, "left")
    def any_of(col_name):
        return F.coalesce(F.col(col_name), F.lit(0)) > 0

    def flag(prefix, a):
        if a.kind in ("first", "last"):
            return any_of(f"{prefix}{a.name}")
        if a.kind in KEYED:
            return F.col(f"{prefix}{a.name}")
        return None

    out = joined.withColumns({
        a.name: _combine(a.kind, F.col(f"_rb_{a.name}"), F.col(f"_rin_{a.name}"),
                         flag("_rbn_", a), flag("_rinn_", a))
        for a in aggs})
    fl = [a.name for a in aggs if a.kind in BY_KINDS]
    helpers = (["_rk", "_tk"] + piece_names + [f"_t{n}" for n in piece_names] + value_names
               + [f"_rin_{a.name}" for a in aggs] + [f"_rb_{a.name}" for a in aggs]
               + [f"_rby_{a.name}" for a in aggs if a.by is not None]
               + [f"_rinn_{n}" for n in fl] + [f"_rbn_{n}" for n in fl])
    return out.drop(*helpers)


def seq_pieces(seq: Column | str, size: int) -> list[Column]:
    """Pieces of ``size`` consecutive order values (for a unique numeric order such as ``seq``)."""
    return [F.floor(_as_col(seq) / F.lit(int(size)))]
