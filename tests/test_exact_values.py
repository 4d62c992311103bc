"""Large integers beside nulls, null groups, loaded logs, and streams over tables stored as folders."""

from __future__ import annotations

import pytest

from rivulet.operators.custom import Accumulator, aggregate_rows, reduce_rows
from rivulet.plans import logs
from rivulet.sources import topics
from rivulet.sources.tables import read_table
from rivulet.streaming import reconcile, running, words

LARGE = 2 ** 53 + 1


def add(acc: dict, row: dict) -> dict:
    return {"v": (acc["v"] or 0) + (row["v"] or 0)}


@pytest.mark.parametrize("associative", [False, True])
@pytest.mark.parametrize("emit", ["each", "final"])
def test_reduce_keeps_every_digit(spark, associative, emit):
    rows = spark.createDataFrame([("a", 1, LARGE), ("a", 2, None), ("a", 3, 1), ("b", 4, None)], "k string, seq long, v long")
    got = reduce_rows(rows, ["k"], "seq", ["v"], add, "v long", emit=emit, associative=associative, piece_size=2)
    expected = ([("a", 1, LARGE), ("a", 2, LARGE), ("a", 3, LARGE + 1), ("b", 4, None)] if emit == "each"
                else [("a", LARGE + 1), ("b", None)])
    assert sorted(map(tuple, got.collect())) == expected


def joined(acc: dict, row: dict) -> dict:
    """A fold whose result depends on the order."""
    return {"v": row["v"] if acc["v"] is None else acc["v"] if row["v"] is None else 3 * acc["v"] + row["v"], "s": acc["s"]}


@pytest.mark.parametrize("emit", ["each", "final"])
def test_reduce_of_odd_rows(spark, emit):
    """Null keys and values, and readings that come twice."""
    rows = [((None, "a", "A")[i % 3], (1 << 60) + i % 2, i, None if i % 5 == 0 else i, None if i % 4 == 0 else f"s{i}") for i in range(60)]
    rows += [(k, w, seq + 100, v, s) for k, w, seq, v, s in rows[::7]]
    df = spark.createDataFrame(rows, "k string, w long, seq long, v long, s string")
    got = reduce_rows(df, ["k", "w"], "seq", ["v", "s"], joined, "v long, s string", emit=emit)
    state, steps = {}, []
    for k, w, seq, v, s in rows:
        row = {"v": v, "s": s}
        state[k, w] = joined(state[k, w], row) if (k, w) in state else row
        steps.append((k, w, seq, *state[k, w].values()))
    expected = steps if emit == "each" else [(*key, *acc.values()) for key, acc in state.items()]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_reduce_takes_long_integers_as_they_are(spark):
    rows = spark.createDataFrame([("a", 1, 2)], "k string, seq long, v long")
    plan = reduce_rows(rows, ["k"], "seq", ["v"], add, "v long", emit="final")._jdf.queryExecution().executedPlan().toString()
    assert "decimal" not in plan


def test_reduce_sorts_by_numbers_before_texts(spark):
    rows = spark.createDataFrame([("a", 5, 1, 2)], "k string, w long, seq long, v long")
    plan = reduce_rows(rows, ["k", "w"], "seq", ["v"], add, "v long", emit="final")._jdf.queryExecution().executedPlan().toString()
    assert "Sort [w#" in plan


class Count(Accumulator):
    def create(self):
        return 0

    def add(self, acc, row):
        return acc + 1

    def merge(self, a, b):
        return a + b

    def result(self, acc):
        return {"n": acc}


def test_null_groups_are_one_group(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (None, 4)], "k int, v int").repartition(3)
    assert {tuple(r) for r in aggregate_rows(rows, ["k"], Count(), "n long").collect()} == {(None, 3), (7, 1)}


def test_matches_keep_large_order_ids(spark, tmp_path):
    orders = spark.createDataFrame([(LARGE, "pay", "t1", 5, 1)], "order_id long, event_type string, tx_id string, event_time long, arrival_seq long")
    receipts = spark.createDataFrame([("t1", "walletpay", 6, 2)], "tx_id string, pay_channel string, event_time long, arrival_seq long")
    orders.write.parquet(f"{tmp_path}/order_events.parquet")
    receipts.write.parquet(f"{tmp_path}/receipts.parquet")
    assert [r.order_id for r in reconcile.reconcile_payments_stream(spark, str(tmp_path)).collect()] == [LARGE]


@pytest.mark.parametrize("job, table", [
    (topics.feed_topic_read, "sensor_feed"), (words.word_count_running, "text_lines"),
    (running.sensor_running_sum_stream, "sensor_readings")])
def test_streams_read_folders_behind_a_uri(spark, data_root, tmp_path, job, table):
    source = f"{data_root}/sf0.001"
    read_table(spark, source, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    whole, single = job(spark, f"file://{tmp_path}"), job(spark, source)
    assert whole.count() == single.count() > 0


@pytest.mark.parametrize("kind", logs.KINDS, ids=[k[0] for k in logs.KINDS])
def test_loading_writes_typed_rows_and_quarantine(spark, data_root, tmp_path, kind):
    base = f"{data_root}/sf0.01"
    loaded = logs.load_kind(spark, base, kind, str(tmp_path / "load"))
    rejects = spark.read.parquet(str(tmp_path / "load" / "rejects"))
    lines = read_table(spark, base, "log_lines").where(f"file_name like '{kind[0]}%'")
    assert loaded.count() > 0 and rejects.count() > 0
    assert loaded.select("line_id").union(rejects.select("line_id")).exceptAll(lines.select("line_id")).isEmpty()
    assert loaded.count() + rejects.count() == lines.count()
    with pytest.raises(Exception, match="already exists"):
        logs.load_kind(spark, base, kind, str(tmp_path / "load"))
