"""Small hand-built cases with known answers, including awkward rows."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.functions.parse import parse_records
from rivulet.functions.text import explode_tokens
from rivulet.operators import counting, running as R, windows as W
from rivulet.operators.eventtime import event_time_counts, with_event_time
from rivulet.operators.matching import matches, match_state, tag_sides, unmatched
from rivulet.plans import sensors
from tests.compare import assert_same

BASE_TS = 1607527990000
SENSOR_SCHEMA = "seq long, id string, ts long, vc int"


def sensor_rows(spark, rows):
    """Rows of (id, t, vc) in arrival order; ts = BASE_TS + 1000 t."""
    data = [(i, sid, None if t is None else BASE_TS + 1000 * t, vc) for i, (sid, t, vc) in enumerate(rows)]
    return spark.createDataFrame(data, SENSOR_SCHEMA)


SET_A = [("s1", 2, 20), ("s1", 4, 50), ("s1", 6, 30), ("s1", 8, 50), ("s2", 3, 10), ("s2", 5, 30), ("s2", 7, 30)]
SET_B = [("s1", 2, 20), ("s1", 4, 50), ("s1", 6, 50), ("s2", 3, 10), ("s2", 5, 30)]


def by_key(rows, key="id"):
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        out.setdefault(r[key], []).append(r)
    return out


@pytest.mark.parametrize("piece", [1, 2, 1 << 20])
def test_running_sum_carries_first_ts(spark, piece):
    df = sensor_rows(spark, SET_A)
    out = by_key(R.running_value(df, ["id"], "seq", "vc", "sum", "vc_sum", carry_first=["ts"],
                                 piece_size=piece).collect())
    assert [r.vc_sum for r in out["s1"]] == [20, 70, 100, 150]
    assert {r.ts for r in out["s1"]} == {BASE_TS + 2000}
    assert [r.vc_sum for r in out["s2"]] == [10, 40, 70]
    assert {r.ts for r in out["s2"]} == {BASE_TS + 3000}


@pytest.mark.parametrize("piece", [1, 3])
def test_running_max_min(spark, piece):
    df = sensor_rows(spark, SET_A)
    mx = by_key(R.running_value(df, ["id"], "seq", "vc", "max", "m", piece_size=piece).collect())
    mn = by_key(R.running_value(df, ["id"], "seq", "vc", "min", "m", piece_size=piece).collect())
    assert [r.m for r in mx["s1"]] == [20, 50, 50, 50] and [r.m for r in mx["s2"]] == [10, 30, 30]
    assert [r.m for r in mn["s1"]] == [20, 20, 20, 20] and [r.m for r in mn["s2"]] == [10, 10, 10]


@pytest.mark.parametrize("tie,s1,s2", [("first", [2, 4, 4, 4], [3, 5, 5]), ("last", [2, 4, 4, 8], [3, 5, 7])])
def test_running_max_by_ties(spark, tie, s1, s2):
    df = sensor_rows(spark, SET_A).withColumn("t", (F.col("ts") - BASE_TS) / 1000)
    out = by_key(R.running_extreme_row(df, ["id"], "seq", "vc", ["t"], best="max", tie=tie,
                                       piece_size=2).collect())
    assert [int(r.best_t) for r in out["s1"]] == s1
    assert [int(r.best_t) for r in out["s2"]] == s2


def test_running_min_by_ties(spark):
    df = sensor_rows(spark, [("k", 1, 30), ("k", 2, 10), ("k", 3, 10)]).withColumn("t", F.col("seq"))
    first = R.running_extreme_row(df, ["id"], "seq", "vc", ["t"], best="min", tie="first").collect()
    last = R.running_extreme_row(df, ["id"], "seq", "vc", ["t"], best="min", tie="last").collect()
    assert max(first, key=lambda r: r.seq).best_t == 1
    assert max(last, key=lambda r: r.seq).best_t == 2


def test_running_total_across_keys(spark):
    df = sensor_rows(spark, SET_B)
    out = sorted(R.running_total(df, "seq", "vc", "total", piece_size=2).collect(), key=lambda r: r.seq)
    assert [r.total for r in out] == [20, 70, 120, 130, 160]
    assert [r.id for r in out] == ["s1", "s1", "s1", "s2", "s2"]


def test_null_levels_and_overflow(spark):
    big = 2_147_000_000
    df = sensor_rows(spark, [("k", 1, None), ("k", 2, big), ("k", 3, None), ("k", 4, big)])
    out = sorted(R.running_value(df, ["id"], "seq", "vc", "sum", "s", piece_size=1).collect(),
                 key=lambda r: r.seq)
    assert [r.s for r in out] == [None, big, big, 2 * big]


@pytest.mark.parametrize("line,tokens", [(" a  b  ", ["", "a", "", "b"]), ("", [""]), ("  ", []),
                                         ("a\tb c", ["a\tb", "c"]), ("Word word", ["Word", "word"])])
def test_tokens(spark, line, tokens):
    df = spark.createDataFrame([(1, line)], "line_id long, line string")
    got = [r.word for r in sorted(explode_tokens(df).collect(), key=lambda r: r.pos)]
    assert got == tokens


def tagged(spark, sides):
    left = [(k, i, f"L{i}") for i, (k, s) in enumerate(sides) if s == "L"]
    right = [(k, i, f"R{i}") for i, (k, s) in enumerate(sides) if s == "R"]
    ldf = spark.createDataFrame(left or [], "k string, seq long, lname string")
    rdf = spark.createDataFrame(right or [], "k string, seq long, rname string")
    return tag_sides(ldf, rdf, "k", "seq")


@pytest.mark.parametrize("sides,count", [("LLRR", 1), ("LRLR", 2), ("LRRL", 2), ("RRRL", 1), ("L", 0)])
def test_match_once_counts(spark, sides, count):
    state = match_state(tagged(spark, [("x", s) for s in sides]), piece_size=1, with_next=True)
    assert matches(state).count() == count
    assert unmatched(state).count() == len(sides) - 2 * count


def test_match_once_uses_latest_pending(spark):
    rows = matches(match_state(tagged(spark, [("x", s) for s in "LLRR"]))).collect()
    assert rows[0].left.lname == "L1" and rows[0].right.rname == "R2"


def test_sliding_window_membership(spark):
    ts = dt.datetime(1970, 1, 1, 0, 0, 31, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, "a", ts)], "seq long, id string, at timestamp")
    out = W.window_collect(df, ["id"], "at", "5 seconds", ["seq"], {"seqs": "seq"}, slide="2 seconds")
    starts = sorted(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() for r in out.collect())
    assert starts == [28, 30]


def test_session_gap_rule(spark):
    mk = [(i, "a", dt.datetime.fromtimestamp(t, dt.timezone.utc)) for i, t in enumerate([0, 5, 11])]
    df = spark.createDataFrame(mk, "seq long, id string, at timestamp")
    out = sorted(W.session_collect(df, ["id"], "at", 5, "seq", {"seqs": "seq"}, piece_seconds=4).collect(),
                 key=lambda r: r.session_start)
    assert [r.seqs for r in out] == [[0, 1], [2]]
    assert (out[0].session_end - out[0].session_start).total_seconds() == 10


def test_count_windows(spark):
    words = "a a b c b a a a a".split()
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "seq long, id string")
    sliding = W.count_sliding(df, ["id"], "seq", 5, 2, {"seqs": "seq"}, piece_size=2).collect()
    sizes = sorted((r.id, r.fire_no, len(r.seqs)) for r in sliding)
    assert sizes == [("a", 1, 2), ("a", 2, 4), ("a", 3, 5), ("b", 1, 2)]
    tumbling = W.count_tumbling(spark.createDataFrame([(i, w) for i, w in enumerate("aaaaabbab")],
                                                      "seq long, id string"), ["id"], "seq", 3, {"seqs": "seq"})
    assert sorted((r.id, r.window_no) for r in tumbling.collect()) == [("a", 1), ("a", 2), ("b", 1)]


def test_watermark_transcript(spark):
    times = [1, 3, 7, 7, 8, 13, 3, 8, 13, 10, 18, 1800]
    df = spark.createDataFrame([(i, "s", t * 1000) for i, t in enumerate(times)], "seq long, id string, ts long")
    counts = event_time_counts(df, ["id"], "seq", "ts", 5000, 3000, piece_size=4).collect()
    got = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.cnt, r.is_open)
                 for r in counts)
    assert got == [(0, 2, False), (5, 3, False), (10, 3, False), (15, 1, False), (1800, 1, True)]
    late = with_event_time(df, "seq", "ts", 5000, 3000).where("is_late").select("seq").collect()
    assert sorted(r.seq for r in late) == [6, 7]


def test_behind_watermark_but_window_open_is_kept(spark):
    df = spark.createDataFrame([(0, "s", 7000), (1, "s", 1000)], "seq long, id string, ts long")
    assert with_event_time(df, "seq", "ts", 5000, 3000).where("is_late").count() == 0
    df2 = spark.createDataFrame([(i, "s", t * 1000) for i, t in enumerate([1, 8, 2, 100])],
                                "seq long, id string, ts long")
    counts = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r.cnt
              for r in event_time_counts(df2, ["id"], "seq", "ts", 5000, 3000).collect()}
    assert counts[0] == 1


def test_running_count_ties_and_expansion(spark):
    rows = [("p", 1, 5)] * 3 + [("p", 1, 3), ("q", None, 3)]
    df = spark.createDataFrame(rows, "province string, ad_id long, ts long")
    out = counting.running_count_by_order(df, ["province", "ad_id"], "ts", "n", piece_size=2, block=2)
    got = sorted((r.province, r.ts, r.n) for r in out.collect())
    assert got == [("p", 3, 1), ("p", 5, 2), ("p", 5, 3), ("p", 5, 4), ("q", 3, 1)]


def test_comma_fields_and_rejects(spark):
    # Made-up feed lines covering each rejection rule.
    lines = ["s1,5,7", "s1,5,7,extra", "s1,5", "", ",,,", "s1,5,7,,", "s1, 5,7", "s1,5,n/a",
             "s1,99999999999999999999,1", "s1,+5,-7", "s1,5,2147483648", ",5,7"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "feed_offset long, line string")
    out = {r.feed_offset: r for r in parse_records(
        df, "line", [("id", "text"), ("ts", "long"), ("vc", "int")], keep=("feed_offset",)).collect()}
    reasons = [out[i].reason for i in range(len(lines))]
    assert reasons == [None, None, "too_few_fields", "too_few_fields", "too_few_fields", None, "bad_ts",
                       "bad_vc", "bad_ts", None, "bad_vc", None]
    assert (out[9].ts, out[9].vc) == (5, -7)
    assert out[11].id == ""


def test_literal_delimiter_records(spark):
    # Made-up records: a valid row, empty fields, and bad values of each typed column.
    lines = ["a|@|5|@|1.25|@|2026-10-05|@|23:59:59|@|2026-10-05 01:02:03",
             "|@||@||@||@||@|",
             "a|@|x|@|1.25|@|2026-10-05|@|23:59:59|@|2026-10-05 01:02:03",
             "a|@|5|@|1.255|@|2026-10-05|@|23:59:59|@|2026-10-05 01:02:03",
             "a|@|5|@|1.25|@|2026-02-30|@|23:59:59|@|2026-10-05 01:02:03",
             "a|@|5|@|1.25|@|2026-10-05|@|24:00:00|@|2026-10-05 01:02:03",
             "a|@|5|@|1.25|@|2026-10-05|@|23:59:59",
             "a|@|5|@|1.25|@|2026-10-05|@|23:59:59|@|2026-10-05 01:02:03|@|extra"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    layout = [("label", "opt_text"), ("qty", "opt_int"), ("amount", "opt_decimal2"), ("day", "opt_date"),
              ("time_of_day", "opt_time"), ("stamp", "opt_stamp")]
    out = {r.line_id: r for r in parse_records(df, "line", layout, split="literal", delimiter="|@|",
                                               keep=("line_id",)).collect()}
    assert [out[i].reason for i in range(len(lines))] == [None, None, "bad_qty", "bad_amount", "bad_day",
                                                          "bad_time_of_day", "too_few_fields", None]
    assert out[1].label is None and out[1].qty is None and out[1].stamp is None
    assert str(out[0].amount) == "1.25" and out[0].day == dt.date(2026, 10, 5)


def test_key_value_lines(spark):
    from rivulet.plans.logs import parse_key_values

    df = spark.createDataFrame([("a 2",), ("b x",), ("c",), ("d 3 extra",)], "value string")
    got = sorted((r.key, r.value, r.reason) for r in parse_key_values(df).collect())
    assert got == [("a", 2, None), ("b", None, "bad_value"), ("c", None, "too_few_fields"), ("d", 3, None)]


@pytest.fixture(scope="module")
def busy_sensors(tmp_path_factory):
    """Made-up readings with null ids, times and levels, many ties and every tenth reading delivered twice."""
    draw = random.Random(5)
    rows = [(draw.choice(["a", "A", "b", None]), draw.choice([None, *range(-40, 200)]), draw.choice([None, *range(9)]))
            for _ in range(900)]
    rows += rows[::10]
    base = tmp_path_factory.mktemp("busy")
    pq.write_table(pa.table({"seq": pa.array(range(len(rows)), pa.int64()), "id": pa.array([r[0] for r in rows]),
                             "ts": pa.array([r[1] for r in rows], pa.int64()),
                             "vc": pa.array([r[2] for r in rows], pa.int32())}), base / "sensor_readings.parquet")
    return str(base)


@pytest.mark.parametrize("piece_ms", [1, 7, 60_000])
def test_rises_across_pieces_of_time(spark, busy_sensors, piece_ms):
    assert_same(sensors.sensor_rise_alerts(spark, busy_sensors, piece_ms=piece_ms), busy_sensors, sensors.SENSOR_RISE_ALERTS_SQL)


def test_rises_move_readings_once_and_open_rises_once(spark, busy_sensors):
    plan = sensors.sensor_rise_alerts(spark, busy_sensors)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2


@pytest.mark.parametrize("size,slide", [("5 seconds", "2 seconds"), ("4 seconds", "4 seconds"), ("1 minute", "7 seconds")])
def test_sliding_lists_of_odd_rows(spark, size, slide):
    """Null keys, times and levels, times before 1970 and on window bounds, and rows that come twice."""
    draw = random.Random(3)
    rows = [(i % 150, draw.choice(["a", "A", None]), draw.choice([None, *range(-20_000, 20_000, 500)]), draw.choice([None, 1, 2]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, id string, ms long, vc int").withColumn("at", F.timestamp_millis("ms"))
    got = W.window_collect(df, ["id"], "at", size, ["seq"], {"seqs": "seq", "vcs": "vc"}, slide=slide)
    one_by_one = (df.groupBy("id", F.window("at", size, slide).alias("w"))
                  .agg(F.sort_array(F.collect_list(F.struct("seq", "vc"))).alias("rows"))
                  .select("id", "w.start", "w.end", "rows.seq", "rows.vc"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, one_by_one.collect())))


def test_sliding_lists_collect_a_row_at_most_twice(spark):
    """Each of these readings is in ten windows."""
    rows = spark.range(1000).select(F.col("id").alias("seq"), F.lit("a").alias("id"), F.timestamp_seconds("id").alias("at"))
    out = W.window_collect(rows, ["id"], "at", "20 seconds", ["seq"], {"seqs": "seq"}, slide="2 seconds")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    expanded = next(line for line in plan.splitlines() if "Expand" in line)
    assert expanded.count("named_struct(start") == 2
    assert sum(len(r.seqs) for r in out.collect()) == 10 * 1000
