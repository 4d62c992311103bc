"""Jobs without check SQL: approximations against exact values, partition laws, plan shape."""

from __future__ import annotations

import contextlib
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators.partitioning import partition_by_key
from rivulet.plans import clickstream, payments, sensors, stores
from tests.compare import run_sql


def test_unique_visitors_approx_within_two_percent(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        est = clickstream.unique_visitors_approx(spark, base).first().uv_estimate
        _, rows = run_sql(base, "SELECT count(DISTINCT user_id) FROM user_behavior WHERE behavior = 'pv'")
        assert abs(est - rows[0][0]) <= 0.02 * rows[0][0]


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    got = {r.id: r for r in sensors.sensor_vc_quantiles_approx(spark, odd_dir).collect()}
    _, rows = run_sql(odd_dir, "SELECT id, list(vc ORDER BY vc) FILTER (WHERE vc IS NOT NULL) FROM sensor_readings GROUP BY id")
    for sid, values in rows:
        values = values or []
        r = got[sid]
        assert r.n == len(values)
        if not values:
            assert r.p50 is None and r.p95 is None
            continue
        tol = max(1, 0.01 * len(values))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol, (sid, q, v)


def _same_rows(df, original):
    a = sorted(tuple(r) for r in df.select("seq", "id", "ts", "vc").collect())
    b = sorted(tuple(r) for r in original.select("seq", "id", "ts", "vc").collect())
    return a == b


def test_partition_laws(spark, sf001):
    original = sensors.readings(spark, sf001)
    by_key = sensors.readings_partition_by_key(spark, sf001, n=8)
    assert _same_rows(by_key, original)
    parts = by_key.groupBy("parity").agg(F.countDistinct("part_no").alias("k"), F.min("part_no"),
                                         F.max("part_no")).collect()
    assert all(r.k == 1 for r in parts)
    assert by_key.where(F.col("part_no") != F.spark_partition_id()).count() == 0

    even = sensors.readings_partition_even(spark, sf001, n=8)
    assert _same_rows(even, original)
    sizes = [r["count"] for r in even.groupBy("part_no").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    # part_no is the partition that actually holds the row.
    assert even.where(F.col("part_no") != F.spark_partition_id()).count() == 0

    rnd1 = sensors.readings_partition_random(spark, sf001, n=8, seed=7)
    rnd2 = sensors.readings_partition_random(spark, sf001, n=8, seed=7)
    assert _same_rows(rnd1, original)
    a = {r.seq: r.part_no for r in rnd1.select("seq", "part_no").collect()}
    b = {r.seq: r.part_no for r in rnd2.select("seq", "part_no").collect()}
    assert a == b and set(a.values()) <= set(range(8))


def _bytes_moved(df):
    """Bytes that the one exchange of a query wrote when its rows were collected."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.plan() if "QueryStage" in node.nodeName() else node.children().head()
    return node.metrics().apply("shuffleBytesWritten").value()


def test_readings_of_one_parity_travel_in_few_bytes(spark, tmp_path):
    n = 50_000
    made = spark.range(0, n, 1, 2).selectExpr(
        "id AS seq", "concat('sensor_', pmod(hash(id), 200)) AS id", "1700000000000 + 700 * id + pmod(hash(id, 1), 3000) AS ts",
        "if(id % 100 = 0, NULL, pmod(hash(id, 2), 80)) AS vc")
    made.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    placed = sensors.readings_partition_by_key(spark, str(tmp_path), n=8)
    assert len(placed.collect()) == n
    assert _bytes_moved(placed) < 10 * n
    assert _same_rows(placed.where("vc IS NOT NULL"), made.where("vc IS NOT NULL"))
    assert placed.where("vc IS NULL AND parity = 'none'").count() == n // 100


def test_partition_by_key_keeps_values_of_every_type(spark):
    rows = spark.range(0, 3000, 1, 3).selectExpr(
        "id", "if(id % 7 = 0, NULL, cast(id AS string)) AS `a.b`", "cast(id AS smallint) AS small", "cast(id AS decimal(38,2)) AS d",
        "if(id % 5 = 0, double('NaN'), id / 3) AS x", "timestamp_millis(id) AS at", "date_add(DATE'2024-01-01', int(id)) AS day",
        "cast(cast(id AS string) AS binary) AS raw", "array(id, NULL) AS many", "struct(id AS i, cast(id AS string) AS s) AS one",
        "map(cast(id AS string), id) AS named", "make_dt_interval(0, 0, 0, id) AS wait", "id % 2 = 0 AS even")
    placed = partition_by_key(rows, F.when(F.col("id") % 11 > 0, F.col("id") % 11), 4)
    assert sorted(map(str, placed.drop("key", "part_no").collect())) == sorted(map(str, rows.collect()))
    assert placed.groupBy("key").agg(F.countDistinct("part_no").alias("k")).where("k > 1").count() == 0
    assert placed.select("key").distinct().count() == 11
    assert partition_by_key(rows.limit(0), F.col("id"), 4).count() == 0


def test_random_partition_balance_at_scale(spark, data_root):
    base = f"{data_root}/sf0.1"
    df = sensors.readings_partition_random(spark, base, n=8, seed=3)
    n = df.count()
    sizes = [r["count"] for r in df.groupBy("part_no").count().collect()]
    assert len(sizes) == 8 and all(0.9 * n / 8 <= s <= 1.1 * n / 8 for s in sizes)
    hot = df.where(F.col("id") == "sensor_1").select("part_no").distinct().count()
    assert hot == 8


def test_unmatched_plus_matched_cover_every_row(spark, odd_dir):
    matched = payments.reconcile_payments(spark, odd_dir)
    rest = payments.reconcile_unmatched(spark, odd_dir)
    pays = payments.payments(spark, odd_dir).count()
    recs = payments.receipts(spark, odd_dir).count()
    assert 2 * matched.count() + rest.count() == pays + recs
    seqs = [r.pay_seq for r in matched.collect()] + [r.receipt_seq for r in matched.collect()]
    seqs += [r.arrival_seq for r in rest.collect()]
    assert len(seqs) == len(set(seqs))


def test_fixed_partition_topic_range(spark, sf001):
    df = stores.sensor_fixed_partition_topic(spark, sf001, partitions=4)
    bounds = df.agg(F.min("topic_partition"), F.max("topic_partition"), F.count("*")).first()
    assert bounds[0] >= 0 and bounds[1] <= 3 and bounds[2] == sensors.readings(spark, sf001).count()


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [sensors.sensor_running_sum, sensors.sensor_running_total_all,
                                 sensors.sensor_event_time_counts, payments.reconcile_payments])
def test_native_jobs_have_no_python_and_split_hot_keys(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Row-level windows run per (key, piece): some exchange hashes on the piece column.
    assert re.search(r"hashpartitioning\([^)]*\b(_rp0|_p)#", plan), plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(clickstream.page_views_hourly(spark, sf001))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<behavior:string,ts:bigint>" in plan
