"""Match-once pairing of two event logs by key, in arrival order.

Per key there is one pending slot per side. A row that finds the other side's
slot full is matched with that row and empties it; otherwise it fills its own
side's slot, replacing (and so abandoning) any earlier pending row. There is
no time limit.

This sequential rule has a closed form. Sort a key's rows by arrival and cut
them into *runs* wherever two consecutive rows come from the same side. Inside
a run the sides alternate, and the rule pairs run positions (0, 1), (2, 3),
...: a row at an odd offset from its run's start matches the row just before
it. A row at an even offset stays pending until the next row, which either
matches it or (same side, so a new run begins) replaces it.

The computation is one piecewise pass. Each key's rows are cut into pieces of
``piece_size`` arrival numbers and shuffled once by (key, piece). Inside a
piece, window functions give the local position, the previous and next side
and the last run break so far. A small table with one row per piece carries
what crosses piece boundaries: the number of earlier rows (for global
positions), the last side of the previous piece and the latest run start
before the piece. A pair that straddles a boundary takes its earlier row from
the previous piece's last row (at most one such pair per piece). A key with
millions of rows, such as an empty transaction id, is therefore spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_PIECE

LEFT, RIGHT = "L", "R"


def tag_sides(left: DataFrame, right: DataFrame, key: str, seq: str) -> DataFrame:
    """Tagged union of the two logs: key, seq, side and a struct of each side's own columns.

    ``seq`` must order the rows of both logs on one arrival scale.
    """
    ltype = left.select(F.struct(*left.columns)).schema[0].dataType
    rtype = right.select(F.struct(*right.columns)).schema[0].dataType
    lt = left.select(F.col(key).alias("_key"), F.col(seq).alias("_seq"), F.lit(LEFT).alias("_side"),
                     F.struct(*left.columns).alias("_l"), F.lit(None).cast(rtype).alias("_r"))
    rt = right.select(F.col(key).alias("_key"), F.col(seq).alias("_seq"), F.lit(RIGHT).alias("_side"),
                      F.lit(None).cast(ltype).alias("_l"), F.struct(*right.columns).alias("_r"))
    return lt.unionByName(rt)


def match_state(tagged: DataFrame, piece_size: int = DEFAULT_PIECE, with_next: bool = False) -> DataFrame:
    """Tagged rows with ``_matched`` (closes a match with the previous row) and ``_prev_l``/``_prev_r``.

    With ``with_next`` it also adds ``_pairs_next`` (matched by the following
    row) and ``_last`` (the key's last row), which the unmatched report needs.
    """
    t = (tagged.withColumn("_s", (F.col("_side") == F.lit(RIGHT)).cast("int"))
         .withColumn("_p", F.floor(F.col("_seq") / F.lit(int(piece_size))))
         .repartition("_key", "_p"))
    w = Window.partitionBy("_key", "_p").orderBy("_seq")
    rows = t.select(
        "*",
        F.row_number().over(w).alias("_li"),
        F.lag("_s").over(w).alias("_lag_s"),
        F.lead("_s").over(w).alias("_lead_s"),
        F.lag("_l").over(w).alias("_lag_l"),
        F.lag("_r").over(w).alias("_lag_r"),
        F.count(F.lit(1)).over(Window.partitionBy("_key", "_p")).alias("_n"))
    # A run break inside the piece: same side as the previous row of the piece.
    rows = rows.withColumn("_ib", F.when(F.col("_lag_s") == F.col("_s"), F.col("_li")))
    rows = rows.withColumn("_lrs", F.max("_ib").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    table = rows.groupBy("_key", "_p").agg(
        F.count(F.lit(1)).alias("_tn"), F.min_by("_s", "_seq").alias("_s_first"),
        F.max_by("_s", "_seq").alias("_s_last"), F.max("_ib").alias("_m"))
    wp = Window.partitionBy("_key").orderBy("_p")
    before = wp.rowsBetween(Window.unboundedPreceding, -1)
    table = table.select(
        "_key", "_p", "_s_first", "_m",
        F.coalesce(F.sum("_tn").over(before), F.lit(0)).alias("_off"),
        F.lag("_s_last").over(wp).alias("_prev_s_last"),
        F.lag("_p").over(wp).alias("_prev_p"),
        F.lead("_s_first").over(wp).alias("_next_s_first"))
    first_break = F.col("_prev_s_last").isNull() | (F.col("_s_first") == F.col("_prev_s_last"))
    table = table.withColumn("_fb", first_break)
    last_break = F.col("_off") + F.greatest(F.col("_m"), F.when(F.col("_fb"), F.lit(1)))
    table = table.withColumn("_carry_rs", F.max(last_break).over(before))
    table = table.select(F.col("_key").alias("_tk"), F.col("_p").alias("_tp"), "_off", "_fb",
                         "_carry_rs", "_prev_p", "_next_s_first")

    joined = rows.join(table, (F.col("_key") == F.col("_tk")) & (F.col("_p") == F.col("_tp")), "left")
    local_rs = F.greatest(F.col("_lrs"), F.when(F.col("_fb"), F.lit(1)))
    run_start = F.when(local_rs.isNotNull(), F.col("_off") + local_rs).otherwise(F.col("_carry_rs"))
    pos = F.col("_off") + F.col("_li")
    state = joined.withColumn("_matched", F.pmod(pos - run_start, F.lit(2)) == 1)
    if with_next:
        next_s = F.when(F.col("_li") < F.col("_n"), F.col("_lead_s")).otherwise(F.col("_next_s_first"))
        state = state.withColumns({
            "_pairs_next": ~F.col("_matched") & next_s.isNotNull() & (next_s != F.col("_s")),
            "_last": (F.col("_li") == F.col("_n")) & F.col("_next_s_first").isNull()})

    # The earlier row of a pair is the previous row of the piece, or, for a
    # piece's first row, the last row of the previous piece of the key.
    inner = state.where(F.col("_li") > 1).withColumns(
        {"_prev_l": F.col("_lag_l"), "_prev_r": F.col("_lag_r")})
    lasts = rows.where(F.col("_li") == F.col("_n")).select(
        F.col("_key").alias("_bk"), F.col("_p").alias("_bp"), F.col("_l").alias("_prev_l"),
        F.col("_r").alias("_prev_r"))
    firsts = state.where(F.col("_li") == 1).join(
        lasts, (F.col("_key") == F.col("_bk")) & (F.col("_prev_p") == F.col("_bp")), "left")
    keep = ["_key", "_seq", "_side", "_l", "_r", "_matched", "_prev_l", "_prev_r"]
    if with_next:
        keep += ["_pairs_next", "_last"]
    return inner.select(*keep).unionByName(firsts.select(*keep))


def matches(state: DataFrame) -> DataFrame:
    """One row per match: the key, the left row and the right row."""
    m = state.where(F.col("_matched"))
    left = F.when(F.col("_side") == LEFT, F.col("_l")).otherwise(F.col("_prev_l"))
    right = F.when(F.col("_side") == RIGHT, F.col("_r")).otherwise(F.col("_prev_r"))
    return m.select(F.col("_key").alias("key"), left.alias("left"), right.alias("right"))


def unmatched(state: DataFrame) -> DataFrame:
    """Rows never matched: key, side, the row, and whether it was still pending at the end."""
    u = state.where(~F.col("_matched") & ~F.col("_pairs_next"))
    return u.select(F.col("_key").alias("key"), F.col("_side").alias("side"), F.col("_l").alias("left"),
                    F.col("_r").alias("right"), F.col("_last").alias("still_pending"))
