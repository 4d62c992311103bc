"""Randomized checks against small sequential models, at several piece sizes and partition counts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators import running as R
from rivulet.operators.matching import matches, match_state, tag_sides, unmatched

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

readings = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                              st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=25)


def model_running(rows, how):
    best, out = {}, []
    for seq, (k, v) in enumerate(rows):
        cur = best.get(k)
        if v is not None:
            cur = v if cur is None else (cur + v if how == "sum" else max(cur, v) if how == "max" else min(cur, v))
        best[k] = cur
        out.append((seq, cur))
    return out


@SETTINGS
@given(rows=readings, piece=st.sampled_from([1, 2, 5, 1000]), parts=st.sampled_from([1, 3]),
       how=st.sampled_from(["sum", "max", "min"]))
def test_running_matches_model(spark, rows, piece, parts, how):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, id string, vc int")
    df = df.repartition(parts)
    got = sorted((r.seq, r.out) for r in R.running_value(df, ["id"], "seq", "vc", how, "out",
                                                          piece_size=piece).collect())
    assert got == model_running(rows, how)


def model_match(rows):
    pending, matched, left_over = {}, [], []
    for seq, (k, side) in enumerate(rows):
        slot = pending.get(k)
        if slot is not None and slot[1] != side:
            matched.append(tuple(sorted((slot[0], seq))))
            pending[k] = None
        else:
            if slot is not None:
                left_over.append((slot[0], False))
            pending[k] = (seq, side)
    left_over += [(v[0], True) for v in pending.values() if v is not None]
    return sorted(matched), sorted(left_over)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", ""]), st.sampled_from("LR")), min_size=1, max_size=16),
       piece=st.sampled_from([1, 3, 100]))
def test_match_once_matches_model(spark, rows, piece):
    left = spark.createDataFrame([(k, i) for i, (k, s) in enumerate(rows) if s == "L"], "k string, seq long")
    right = spark.createDataFrame([(k, i) for i, (k, s) in enumerate(rows) if s == "R"], "k string, seq long")
    state = match_state(tag_sides(left, right, "k", "seq"), piece_size=piece, with_next=True)
    got = sorted(tuple(sorted((r.left.seq, r.right.seq))) for r in matches(state).collect())
    rest = sorted(((r.left or r.right).seq, r.still_pending) for r in unmatched(state).collect())
    assert (got, rest) == model_match(rows)
