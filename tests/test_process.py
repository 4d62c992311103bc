"""A process with keyed state and timers: exact places, whatever the batches, restarts and snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.streaming import process as P
from rivulet.streaming import timeouts
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_order_timeouts_equal_sql(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    assert_same(timeouts.order_timeouts(spark, base), base, timeouts.ORDER_TIMEOUTS_SQL)


def in_order(spark, base, folder, files):
    """The order log as files that follow one another in time."""
    log = spark.read.parquet(f"{base}/order_events.parquet").distinct()
    bounds = log.approxQuantile("arrival_seq", [i / files for i in range(1, files)], 0)
    part = sum((F.col("arrival_seq") > b).cast("int") for b in bounds)
    for i in range(files):
        log.where(part == i).coalesce(1).write.mode("append").parquet(f"{folder}/order_events.parquet")


def test_batches_and_restarts_change_nothing(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "SNAPSHOT_BATCHES", 2)
    base, work = f"{data_root}/sf0.001", f"{tmp_path}/work"
    expected = sorted(map(tuple, timeouts.order_timeouts(spark, base).collect()))
    in_order(spark, base, tmp_path, 5)
    broken = P.write_batch

    def fails_once(df, path, batch_id):
        if path.endswith("/clock") and batch_id == 3:
            monkeypatch.setattr(P, "write_batch", broken)
            raise RuntimeError("made up for the test: stopped before the batch was complete")
        broken(df, path, batch_id)

    monkeypatch.setattr(P, "write_batch", fails_once)
    with pytest.raises(Exception, match="made up for the test"):
        timeouts.order_timeouts(spark, str(tmp_path), work, 1)
    got = timeouts.order_timeouts(spark, str(tmp_path), work, 1)
    assert sorted(map(tuple, got.collect())) == expected and expected
    changed = spark.read.parquet(f"{work}/checkpoint/steps").where("is_state_ and batch_id = 4").count()
    assert changed < spark.read.parquet(f"{base}/order_events.parquet").select("order_id").distinct().count()


def test_caller_processes_over_one_and_two_streams(spark, data_root):
    """The caller's processes against a plain replay of the rows in order of arrival."""
    from rivulet.plans import caller_functions as CF

    base = f"{data_root}/odd"

    def replay(rows, process):
        """Rows of key, seq, time and the row itself; timers are looked up after every row."""
        keys, clock, found = {}, None, []
        for key, seq, time, row in rows:
            state, timers = keys.setdefault(key, ({}, P.Timers()))
            found += [(seq, *out.values()) for out in process.on_row((key,), row, state, timers) or ()]
            clock = max(t for t in (clock, time, P.BEFORE_ALL) if t is not None)
            for other, (state, timers) in keys.items():
                for name, (due, _) in list(timers.due.items()):
                    if due < clock:
                        timers.clear(name)
                        found += [(seq, *out.values()) for out in process.on_timer((other,), name, due, state, timers)]
        return found

    readings = spark.read.parquet(f"{base}/sensor_readings.parquet").orderBy("seq").collect()
    expected = [("sensors", *f) for f in replay([(r.id, r.seq, r.ts, r) for r in readings], CF.SilentSensor())]
    pays = spark.read.parquet(f"{base}/order_events.parquet").where("event_type = 'pay' and tx_id <> ''").collect()
    receipts = spark.read.parquet(f"{base}/receipts.parquet").collect()
    both = sorted([(r.arrival_seq, r.tx_id, r.event_time, s) for s, rows in (("payment", pays), ("receipt", receipts)) for r in rows])
    expected += [("payments", *f) for f in replay(
        [(tx, seq, time, {"side": side, "event_time": time}) for seq, tx, time, side in both], CF.OpenPayment())]
    assert sorted(map(tuple, CF.user_stateful_process(spark, base).collect())) == sorted(expected)


class Reminder(P.KeyedProcess):
    """Made up for the test: says when five seconds have passed since a row."""

    output = "at bigint"

    def on_row(self, key, row, state, timers):
        timers.set("later", row["t"] + 5)
        return ()

    def on_timer(self, key, name, due, state, timers):
        yield {"at": due}


def test_timer_that_an_earlier_batch_has_passed_goes_off_at_once(spark, tmp_path):
    rows = [("a", 0, 100), ("b", 1, 10), ("a", 2, 50), ("c", 3, 120), ("c", 4, 119), ("a", 5, 130)]
    found = []
    for cut in (6, 1, 3):
        for i in range(0, 6, cut):
            spark.createDataFrame(rows[i:i + cut], "k string, seq long, t long").coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/{cut}/rows")
        stream = (spark.readStream.schema("k string, seq long, t long").option("maxFilesPerTrigger", 1)
                  .parquet(f"{tmp_path}/{cut}/rows"))
        P.start_process(stream, ["k"], "seq", "t", Reminder(), f"{tmp_path}/{cut}/out", f"{tmp_path}/{cut}/checkpoint")
        found.append(sorted(map(tuple, P.read_process(spark, f"{tmp_path}/{cut}/out").select("seq", "at").collect())))
    assert found[0] == [(1, 15), (2, 55), (5, 124)]
    assert found[1] == found[2] == found[0]
