"""Streams equal their batch forms, across many micro-batches and after restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import sqlite3
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.plans import logs, payments, words
from rivulet.streaming import reconcile as SR
from rivulet.streaming import sensors as SS
from rivulet.streaming import words as SW
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import read_batches, run_until_done
from tests.compare import assert_same, run_sql


def split_table(spark, base, name, order, parts, folder):
    """Write a table as ``parts`` files in ``order``, so a file stream replays it in that order."""
    df = read_table(spark, base, name)
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return sorted(glob.glob(f"{folder}/part*/*.parquet"))


def stream_of(spark, schema, folder, files_per_batch=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def drop_last_commit(checkpoint):
    """Forget the last committed batch, as if the job had stopped before committing it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="rivulet-stream-test-")


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_word_count_incremental_runs_and_restart(spark, small, work):
    lines = read_table(spark, small, "text_lines")
    src = f"{work}/src"
    split_table(spark, small, "text_lines", "line_id", 6, f"{work}/all")
    parts = sorted(glob.glob(f"{work}/all/part*"))
    os.makedirs(src)
    # First run sees two files, the second all of them; then a replayed last batch.
    for p in parts[:2]:
        os.symlink(p, f"{src}/{os.path.basename(p)}")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    SW.start_word_count_incremental(stream_of(spark, lines.schema, src), out, ckpt)
    for p in parts[2:]:
        os.symlink(p, f"{src}/{os.path.basename(p)}")
    SW.start_word_count_incremental(stream_of(spark, lines.schema, src), out, ckpt)
    drop_last_commit(ckpt)
    SW.start_word_count_incremental(stream_of(spark, lines.schema, src), out, ckpt)
    assert_same(SW.read_word_counts(spark, out), small, words.WORD_COUNT_SQL)


def test_word_count_running_over_batches(spark, small, work):
    lines = read_table(spark, small, "text_lines")
    split_table(spark, small, "text_lines", "line_id", 4, f"{work}/src")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    SW.start_word_count_running(stream_of(spark, lines.schema, f"{work}/src"), out, ckpt, piece_lines=100)
    drop_last_commit(ckpt)
    SW.start_word_count_running(stream_of(spark, lines.schema, f"{work}/src"), out, ckpt, piece_lines=100)
    assert_same(SW.read_running_counts(spark, out), small, SW.WORD_COUNT_RUNNING_SQL)


def test_reconcile_stream_equals_batch_over_batches_and_restart(spark, small, work):
    orders = read_table(spark, small, "order_events")
    receipts = read_table(spark, small, "receipts")
    split_table(spark, small, "order_events", "arrival_seq", 5, f"{work}/orders")
    split_table(spark, small, "receipts", "arrival_seq", 5, f"{work}/receipts")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    SR.start_reconcile(stream_of(spark, orders.schema, f"{work}/orders"),
                       stream_of(spark, receipts.schema, f"{work}/receipts"), out, ckpt)
    drop_last_commit(ckpt)
    SR.start_reconcile(stream_of(spark, orders.schema, f"{work}/orders"),
                       stream_of(spark, receipts.schema, f"{work}/receipts"), out, ckpt)
    got = sorted(tuple(r) for r in spark.read.schema(SR.MATCH_SCHEMA).parquet(out).collect())
    want = sorted(tuple(r) for r in payments.reconcile_payments(spark, small).collect())
    assert got == want


def test_reconcile_stream_spreads_one_id_over_pieces_and_batches(spark, work):
    """Against a plain replay with one pending slot for each side; the rows are made up for the test."""
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "", "b"]), rng.random() < 0.5) for i in range(200)]
    expected, slots = [], {}
    for seq, tx, pay in rows:
        own, other = (tx, pay), (tx, not pay)
        if other in slots:
            expected.append((tx, *((seq, slots.pop(other)) if pay else (slots.pop(other), seq))))
        else:
            slots[own] = seq
    for i in range(4):
        part = rows[50 * i:50 * i + 50]
        spark.createDataFrame([(7, "pay", tx, seq, seq) for seq, tx, pay in part if pay],
                              "order_id long, event_type string, tx_id string, event_time long, arrival_seq long"
                              ).coalesce(1).write.parquet(f"{work}/orders/part{i}")
        spark.createDataFrame([(tx, "bank", seq, seq) for seq, tx, pay in part if not pay],
                              "tx_id string, pay_channel string, event_time long, arrival_seq long"
                              ).coalesce(1).write.parquet(f"{work}/receipts/part{i}")
    logs_ = [(spark.read.parquet(f"{work}/{n}/part0").schema, f"{work}/{n}") for n in ("orders", "receipts")]
    for _ in range(2):
        SR.start_reconcile(*[stream_of(spark, *log) for log in logs_], f"{work}/out", f"{work}/ckpt", piece_size=10)
        drop_last_commit(f"{work}/ckpt")
    got = spark.read.schema(SR.MATCH_SCHEMA).parquet(f"{work}/out").select("tx_id", "pay_seq", "receipt_seq")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_feed_parse_restart_writes_no_line_twice(spark, small, work):
    feed = read_table(spark, small, "sensor_feed")
    split_table(spark, small, "sensor_feed", "feed_offset", 3, f"{work}/src")
    ckpt = f"{work}/ckpt"
    for attempt in range(2):
        SS.start_feed_parse(stream_of(spark, feed.schema, f"{work}/src"), f"{work}/ok", f"{work}/bad", ckpt)
        if attempt == 0:
            drop_last_commit(ckpt)
    ok = read_batches(spark, f"{work}/ok", keys=["feed_offset"]).select("feed_offset", "id", "ts", "vc")
    assert_same(ok, small, logs.SENSOR_FEED_ACCEPTED_SQL)
    bad = read_batches(spark, f"{work}/bad", keys=["feed_offset"]).select("feed_offset", "line", "reason")
    assert_same(bad, small, logs.SENSOR_FEED_REJECTS_SQL)


def test_totals_upsert_replay_leaves_table_unchanged(spark, small, work):
    feed = read_table(spark, small, "sensor_feed")
    split_table(spark, small, "sensor_feed", "feed_offset", 3, f"{work}/src")
    connect = SS.sqlite_target(f"{work}/db/t.sqlite")
    args = (connect, SS.TOTALS_TABLE, f"{work}/mirror", f"{work}/rejects", f"{work}/ckpt")
    SS.start_totals_upsert(stream_of(spark, feed.schema, f"{work}/src"), *args)
    before = sorted(sqlite3.connect(f"{work}/db/t.sqlite").execute("SELECT id, ts, vc FROM sensor_totals"))
    drop_last_commit(f"{work}/ckpt/totals")
    SS.start_totals_upsert(stream_of(spark, feed.schema, f"{work}/src"), *args)
    after = sorted(sqlite3.connect(f"{work}/db/t.sqlite").execute("SELECT id, ts, vc FROM sensor_totals"))
    assert before == after
    _, want = run_sql(small, SS.SENSOR_TOTALS_UPSERT_SQL)
    assert after == sorted(tuple(r) for r in want)


def test_running_sum_stream_over_batches_and_restart(spark, small, work):
    from rivulet.plans import sensors
    from rivulet.streaming import running as SRun

    readings = read_table(spark, small, "sensor_readings")
    split_table(spark, small, "sensor_readings", "seq", 4, f"{work}/src")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    SRun.start_running_sum(stream_of(spark, readings.schema, f"{work}/src"), out, ckpt, piece_size=500)
    drop_last_commit(ckpt)
    SRun.start_running_sum(stream_of(spark, readings.schema, f"{work}/src"), out, ckpt, piece_size=500)
    assert_same(SRun.read_running_sums(spark, out), small, sensors.SENSOR_RUNNING_SUM_SQL)


def test_event_time_stream_one_reading_per_batch(spark, work):
    """The watermark walk-through, replayed one reading per micro-batch."""
    from rivulet.streaming.sensors import event_time_counts_stream

    times = [1, 3, 7, 7, 8, 13, 3, 8, 13, 10, 18, 1800]
    schema = "seq long, id string, ts long"
    for i, t in enumerate(times):
        spark.createDataFrame([(i, "s", t * 1000)], schema).coalesce(1).write.parquet(f"{work}/src/part{i:03d}")
    stream = stream_of(spark, schema, f"{work}/src")
    writer = event_time_counts_stream(stream).writeStream.format("parquet") \
        .option("path", f"{work}/out").outputMode("append")
    run_until_done(writer, f"{work}/ckpt")
    rows = spark.read.schema("id string, window_start timestamp, window_end timestamp, cnt long") \
        .parquet(f"{work}/out").collect()
    got = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.cnt) for r in rows)
    assert got == [(0, 2), (5, 3), (10, 3), (15, 1)]


def test_receipt_alerts_over_batches_and_restart(spark, small, work):
    from rivulet.streaming import alerts

    # Both logs are cut at the same places of their common arrival counter.
    streams = []
    last = read_table(spark, small, "order_events").agg(F.max("arrival_seq")).first()[0]
    for name in ("order_events", "receipts"):
        rows = read_table(spark, small, name)
        for i in range(4):
            part = F.least(F.floor(F.col("arrival_seq") * 4 / (last + 1)), F.lit(3))
            rows.where(part == i).coalesce(1).write.parquet(f"{work}/{name}/part{i}")
        streams.append(stream_of(spark, rows.schema, f"{work}/{name}"))
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    alerts.start_receipt_alerts(*streams, out, ckpt)
    drop_last_commit(ckpt)
    alerts.start_receipt_alerts(*streams, out, ckpt)
    assert len(glob.glob(f"{out}/batch_id=*")) == 4
    assert_same(alerts.read_alerts(spark, out), small, alerts.PAYMENT_RECEIPT_ALERTS_SQL)


def test_receipt_alerts_of_odd_tables(spark, odd_dir):
    from rivulet.streaming import alerts

    assert_same(alerts.payment_receipt_alerts(spark, odd_dir), odd_dir, alerts.PAYMENT_RECEIPT_ALERTS_SQL)
