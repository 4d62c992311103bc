"""Keyed running aggregates emitted once per input row.

Each function orders a key's rows by a unique numeric ``seq`` and returns one
row per input row with the aggregate "so far". All of them run on the
piecewise prefix scan of ``rivulet.operators.prefix``, so a key holding a
third of the input is still spread over many tasks. Other fields are carried
from the key's first row (sum, max, min) or taken from the winning row
(arg-max, arg-min), which is how running aggregates of keyed streams behave.

Null measures are skipped; the running value stays null until the key has a
non-null measure. Sums are BIGINT, so levels near 2^31 do not wrap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running, seq_pieces

# Order values per piece of a key: bounds the rows one window task sees.
DEFAULT_PIECE = 1 << 20


def _first_of_key(seq: str, field: str) -> Agg:
    """A field of the key's first row (smallest seq)."""
    return Agg(f"_first_{field}", "first", F.col(field), by=F.col(seq))


def running_aggregate(df: DataFrame, keys: Sequence[str], seq: str, aggs: Sequence[Agg],
                      piece_size: int = DEFAULT_PIECE, exclusive: bool = False) -> DataFrame:
    """Generic keyed running aggregates along ``seq`` (see ``prefix.running``)."""
    return running(df, keys, [F.col(seq).asc()], aggs, pieces=seq_pieces(seq, piece_size),
                   exclusive=exclusive)


def running_value(df: DataFrame, keys: Sequence[str], seq: str, value: str, how: str, out: str,
                  carry_first: Sequence[str] = (), piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Running ``sum``, ``max`` or ``min`` of ``value`` per key.

    ``carry_first`` columns are replaced by their value on the key's first row.
    Returns the input columns plus ``out``.
    """
    measure = F.col(value).cast("bigint") if how == "sum" else F.col(value)
    aggs = [Agg(out, how, measure)] + [_first_of_key(seq, f) for f in carry_first]
    res = running_aggregate(df, keys, seq, aggs, piece_size)
    if carry_first:
        res = res.withColumns({f: F.col(f"_first_{f}") for f in carry_first}) \
            .drop(*[f"_first_{f}" for f in carry_first])
    return res


def _dec(n: int) -> Column:
    """An exact DECIMAL(38,0) constant (beyond the 64-bit literal range)."""
    return F.lit(str(n)).cast("decimal(38,0)")


def running_extreme_row(df: DataFrame, keys: Sequence[str], seq: str, value: str,
                        fields: Sequence[str], best: str = "max", tie: str = "first",
                        prefix: str = "best_", piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """For every row, the whole row holding the highest (or lowest) ``value`` so far.

    ``tie='first'`` keeps the earliest row among equal values, ``'last'`` the
    latest. Rows with a null value never win; while a key has none, the
    ``prefix``-named columns are null. ``value`` must be an integer column and
    ``seq`` a BIGINT: both are packed into one DECIMAL(38,0) ordering key
    (value, then the seq tie-break), so every field is a ``max_by``/``min_by``
    over fixed-width values and the piece table stays a hash aggregate.
    """
    if best not in ("max", "min") or tie not in ("first", "last"):
        raise ValueError("best must be 'max' or 'min' and tie 'first' or 'last'")
    # Where the smaller seq must win, its order is reversed inside the key.
    prefer_small_seq = (best == "max") == (tie == "first")
    tiebreak = (_dec(2 ** 63 - 1) - F.col(seq).cast("decimal(38,0)")) if prefer_small_seq \
        else (F.col(seq).cast("decimal(38,0)") + _dec(2 ** 63))
    packed = F.col(value).cast("decimal(38,0)") * _dec(2 ** 64) + tiebreak
    order_key = F.when(F.col(value).isNotNull(), packed.cast("decimal(38,0)"))
    kind = "max_by" if best == "max" else "min_by"
    aggs = [Agg(f"{prefix}{f}", kind, F.when(F.col(value).isNotNull(), F.col(f)), by=order_key)
            for f in fields]
    return running_aggregate(df, keys, seq, aggs, piece_size)


def running_reduce_sum(df: DataFrame, keys: Sequence[str], seq: str, value: str, out: str,
                       piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Fold that adds ``value`` and keeps every other field of the latest row.

    The first row passes through; each later row yields (its own fields,
    previous sum + its value). That equals a running sum with the row's own
    fields, which is how the fold is computed in parallel.
    """
    return running_value(df, keys, seq, value, "sum", out, piece_size=piece_size)


def running_total(df: DataFrame, seq: str, value: str, out: str,
                  piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Running sum over all rows together (no key), each row keeping its own fields.

    The result does not depend on how the input is partitioned: the order is
    ``seq`` alone, and the piece table (one row per piece) is the only part
    that is scanned in a single task.
    """
    return running_value(df, [], seq, value, "sum", out, piece_size=piece_size)


def row_number(df: DataFrame, keys: Sequence[str], seq: str, out: str = "rn",
               piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """1-based position of each row within its key in ``seq`` order."""
    return running_aggregate(df, keys, seq, [Agg(out, "sum", F.lit(1).cast("bigint"))], piece_size)


def running_max_exclusive(df: DataFrame, keys: Sequence[str], seq: str, value: str, out: str,
                          piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Largest ``value`` among the key's earlier rows (null for the first)."""
    return running_aggregate(df, keys, seq, [Agg(out, "max", F.col(value))], piece_size,
                             exclusive=True)
