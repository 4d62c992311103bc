"""Running counts along a non-unique order, emitted once per row.

When rows tied in the order are interchangeable in the output (a click count
per province and ad ordered by time, say), the running count of a row is
"earlier rows of its group" plus its position among the tied rows. Such
counts never need the individual rows in one task: rows are first counted per
distinct order value (a map-side combined aggregate), the exclusive prefix of
those counts is taken with the piecewise scan, and each (value, count) is
expanded back into ``count`` rows numbered ``before + 1 .. before + count``.
Large counts are expanded in blocks spread over tasks, so a group of millions
of identical rows is not generated by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running

EXPAND_BLOCK = 1 << 16


def expand_counts(df: DataFrame, before: str, count: str, out: str,
                  block: int = EXPAND_BLOCK, partitions: int | None = None) -> DataFrame:
    """Replace each row by ``count`` rows numbered ``before + 1 .. before + count``.

    Rows with at most ``block`` numbers are expanded where they are. Larger
    counts are first cut into blocks, which are redistributed by hash, so one
    huge count is generated by many tasks; only those rows are shuffled.
    """
    b = F.col(before)
    n = F.col(count)
    small = df.where(n <= F.lit(block)).withColumn(out, F.explode(F.sequence(b + 1, b + n)))
    large = df.where(n > F.lit(block))
    blocks = large.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                           F.floor((n - 1) / F.lit(block)))))
    key = [F.col(c) for c in df.columns] + [F.col("_blk")]
    blocks = blocks.repartition(partitions, *key) if partitions else blocks.repartition(*key)
    lo = b + F.col("_blk") * F.lit(block) + 1
    hi = b + F.least(n, (F.col("_blk") + 1) * F.lit(block))
    spread = blocks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_blk")
    return small.unionByName(spread).drop(before, count)


def running_count_by_order(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
                           piece_size: int, block: int = EXPAND_BLOCK) -> DataFrame:
    """Per key, in ``order_col`` order (nulls first), each row's 1-based running count.

    Returns ``keys``, ``order_col`` and ``out``, one row per input row; rows
    tied on the order get consecutive numbers. ``piece_size`` is the width of
    an order range (in the order column's unit) handled by one window group.
    """
    grouped = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_n"))
    scanned = running(grouped, keys, [F.col(order_col).asc_nulls_first()],
                      [Agg("_before", "sum", F.col("_n"))],
                      pieces=[F.floor(F.col(order_col) / F.lit(piece_size))], exclusive=True)
    scanned = scanned.withColumn("_before", F.coalesce(F.col("_before"), F.lit(0).cast("bigint")))
    return expand_counts(scanned, "_before", "_n", out, block)


def global_rank_offsets(df: DataFrame, major: str, minor: Sequence[Column], weight: str,
                        major_piece: int, minor_piece: Column, out: str = "_offset") -> DataFrame:
    """Exclusive running sum of ``weight`` in the global order (``major`` nulls first, ``minor``).

    The order is split in two: the total weight of every earlier ``major``
    value (a scan over one row per distinct major value), plus the weight of
    earlier rows sharing this major value (a scan keyed by the major value and
    cut into ``minor_piece`` ranges). Both scans are piecewise, so neither a
    long order nor a crowded major value lands in one task. Rows must be
    unique in (major, minor).
    """
    per_major = df.groupBy(major).agg(F.sum(weight).alias("_mw"))
    per_major = running(per_major, [], [F.col(major).asc_nulls_first()],
                        [Agg("_mbefore", "sum", F.col("_mw"))],
                        pieces=[F.floor(F.col(major) / F.lit(major_piece))], exclusive=True)
    per_major = per_major.select(F.col(major).alias("_mj"), "_mbefore")
    within = running(df, [major], minor, [Agg("_wbefore", "sum", F.col(weight))],
                     pieces=[minor_piece], exclusive=True)
    joined = within.join(per_major, within[major].eqNullSafe(per_major["_mj"]), "left")
    zero = F.lit(0).cast("bigint")
    return joined.withColumn(out, F.coalesce("_mbefore", zero) + F.coalesce("_wbefore", zero)) \
        .drop("_mj", "_mbefore", "_wbefore")
