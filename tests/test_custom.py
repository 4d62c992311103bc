"""Caller-function operators agree with native or brute-force computations of the same result."""

from __future__ import annotations

import tempfile
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.operators import custom as C
from rivulet.plans import caller_functions as CF
from rivulet.plans import sensors as S


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/odd"


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("associative", [True, False])
def test_reduce_each_matches_running_fold(spark, small, associative):
    df = S.readings(spark, small).select("seq", "id", "ts", F.col("vc").cast("bigint").alias("vc"))
    got = C.reduce_rows(df, ["id"], "seq", ["ts", "vc"], CF.add_levels_keep_latest, "ts long, vc long",
                        emit="each", associative=associative, piece_size=97)
    want = S.sensor_running_reduce(spark, small)
    assert rows_of(got, "seq", "id", "ts", "vc") == rows_of(want, "seq", "id", "ts", "vc_sum")


@pytest.mark.parametrize("associative", [True, False])
def test_reduce_final_matches_totals(spark, small, associative):
    df = S.readings(spark, small).select("seq", "id", "ts", F.col("vc").cast("bigint").alias("vc"))
    got = C.reduce_rows(df, ["id"], "seq", ["ts", "vc"], CF.add_levels_keep_latest, "ts long, vc long",
                        emit="final", associative=associative, piece_size=97)
    want = S.sensor_vc_totals(spark, small)
    assert rows_of(got, "id", "vc") == rows_of(want, "id", "vc_sum")


def test_accumulator_matches_window_average(spark, small):
    got = CF.user_aggregate(spark, small)
    want = S.sensor_window_average(spark, small)
    norm = [(a, b, None if c is None else round(c, 9)) for a, b, c in rows_of(got, "id", "window_start", "vc_avg")]
    exp = [(a, b, None if c is None else round(c, 9)) for a, b, c in rows_of(want, "id", "window_start", "vc_avg")]
    assert norm == exp


def test_window_function_sees_ordered_rows(spark, small):
    got = {(r.id, r.window_start): r for r in CF.user_window_function(spark, small).collect()}
    want = S.sensor_window_collect(spark, small).collect()
    assert len(got) == len(want)
    for w in want:
        r = got[(w.id, w.window_start)]
        levels = [v for v in w.vcs if v is not None]
        assert r.n == len(w.seqs)
        assert r.levels == " ".join(str(v) for v in levels)


def test_flat_map_and_filter(spark, small):
    df = S.readings(spark, small).select("seq", "vc")

    def powers(rec):
        if rec["vc"] is None or pd.isna(rec["vc"]):
            return []
        v = int(rec["vc"])
        return [{"seq": rec["seq"], "power": 2, "value": str(v * v)},
                {"seq": rec["seq"], "power": 3, "value": str(v ** 3)}]

    got = C.flat_map_rows(df, powers, "seq long, power int, value string")
    want = S.reading_square_cube_rows(spark, small)
    assert rows_of(got, "seq", "power", "value") == sorted(
        (r.seq, r.power, str(r.value)) for r in want.collect())
    even = C.filter_rows(df, lambda b: b["vc"] % 2 == 0)
    assert rows_of(even, "seq") == rows_of(df.where(F.col("vc") % 2 == 0), "seq")


def test_map_with_resource_and_row_map(spark, small):
    got = CF.map_with_resource(spark, small)
    want = S.readings(spark, small).select(
        "seq", "id", F.lower(F.regexp_replace("id", r"\s+", "")).alias("canonical_id"))
    assert rows_of(got, "seq", "id", "canonical_id") == rows_of(want, "seq", "id", "canonical_id")
    mapped = CF.user_row_function(spark, small)
    native = S.reading_vc_squares(spark, small)
    assert rows_of(mapped, "seq", "vc_squared") == rows_of(native, "seq", "vc_squared")


def test_keyed_process_batch_equals_stream(spark, small):
    df = S.readings(spark, small).select("seq", "id", "vc")
    batch = C.process_keyed(df, ["id"], "seq", CF.rising_levels, CF.RISING_SCHEMA, "last_vc long, run long")
    stream = CF.rising_level_stream(spark, small)
    assert rows_of(batch, "id", "seq", "vc", "rising_for") == rows_of(stream, "id", "seq", "vc", "rising_for")


def test_sink_writer_writes_every_row(spark, small):
    folder = tempfile.mkdtemp(prefix="rivulet-json-test-")
    got = CF.user_sink(spark, small, f"file://{folder}")
    want = S.readings(spark, small).select("seq", "id", "ts", "vc")
    assert rows_of(got, "seq", "id", "ts", "vc") == rows_of(want, "seq", "id", "ts", "vc")


def _sequential_match(key, rows, state):
    """Caller logic over two connected inputs: the one-pending-slot rule, row by row."""
    pending = None if state is None else (state["side"], state["seq"])
    out = []
    for side, seq in zip(rows["_side"].tolist(), rows["_seq"].tolist()):
        if pending is not None and pending[0] != side:
            pay, rec = (pending[1], seq) if side == "R" else (seq, pending[1])
            out.append({"tx_id": key[0], "pay_seq": int(pay), "receipt_seq": int(rec)})
            pending = None
        else:
            pending = (side, int(seq))
    new_state = None if pending is None else {"side": pending[0], "seq": pending[1]}
    return pd.DataFrame(out, columns=["tx_id", "pay_seq", "receipt_seq"]), new_state


def test_keyed_process_over_two_connected_inputs(spark, small):
    from rivulet.operators.matching import tag_sides
    from rivulet.plans import payments as PM

    pays = PM.payments(spark, small).select("tx_id", "arrival_seq")
    recs = PM.receipts(spark, small).select("tx_id", "arrival_seq")
    tagged = tag_sides(pays, recs, "tx_id", "arrival_seq").select("_key", "_seq", "_side")
    got = C.process_keyed(tagged, ["_key"], "_seq", _sequential_match,
                          "tx_id string, pay_seq long, receipt_seq long", "side string, seq long")
    want = PM.reconcile_payments(spark, small)
    assert rows_of(got, "pay_seq", "receipt_seq", "tx_id") == rows_of(want, "pay_seq", "receipt_seq", "tx_id")


def test_associative_fold_holds_no_piece_of_rows(spark, monkeypatch):
    """Rows go through the fold one by one; only the totals of pieces are handed over as groups."""
    grouped, plain = [], C.apply_sorted_groups

    def watched(df, *args, **kwargs):
        grouped.append(df.columns)
        return plain(df, *args, **kwargs)

    monkeypatch.setattr(C, "apply_sorted_groups", watched)
    rows = [(k, (1 << 60) + i, i, f"{i % 7}") for i in range(90) for k in ("a", None) if i % 4 or k]
    df = spark.createDataFrame(rows, "k string, at long, n int, s string")
    got = C.reduce_rows(df, ["k"], "at", ["n", "s"], lambda a, b: {"n": a["n"] + b["n"], "s": a["s"]},
                        "n int, s string", associative=True, piece_size=8)
    expected, state = [], {}
    for k, at, n, s in rows:
        state[k] = (state[k][0] + n, state[k][1]) if k in state else (n, s)
        expected.append((k, at, *state[k]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert all("at" not in columns for columns in grouped)
