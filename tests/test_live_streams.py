"""Streams whose results must not depend on batches: one batch against SQL, several against one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.plans.clickstream import UNIQUE_VISITORS_RUNNING_SQL
from rivulet.streaming import live_windows, visitors, visits
from tests.compare import assert_same, normalize_rows

JOBS = {"sensor_live_averages": (live_windows.sensor_live_averages, live_windows.SENSOR_LIVE_AVERAGES_SQL, "sensor_readings", "seq"),
        "unique_visitors_running": (visitors.unique_visitors_running, UNIQUE_VISITORS_RUNNING_SQL, "user_behavior", "item_id"),
        "shop_visits": (visits.shop_visits, visits.SHOP_VISITS_SQL, "behavior_feed", "item_id")}


@pytest.mark.parametrize("name", JOBS)
def test_equal_sql(spark, data_root, name):
    job, sql, _, _ = JOBS[name]
    for tables in ("sf0.01", "odd"):
        assert_same(job(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


@pytest.mark.parametrize("name", JOBS)
def test_batches_change_nothing(spark, data_root, tmp_path, monkeypatch, name):
    monkeypatch.setattr(visits, "SNAPSHOT_BATCHES", 2)
    job, sql, table, order = JOBS[name]
    rows = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    bounds = rows.approxQuantile(order, [0.2, 0.5, 0.7], 0)
    part, folder, work = sum((F.col(order) > b).cast("int") for b in bounds), f"{tmp_path}/{table}.parquet", f"{tmp_path}/work"
    for i in range(4):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(folder)
        if i == 1:  # two files in two batches, then a restart with two more
            job(spark, str(tmp_path), work, 1)
    got = job(spark, str(tmp_path), work, 1)
    assert normalize_rows(map(tuple, got.collect())) == normalize_rows(map(tuple, job(spark, f"{data_root}/odd").collect()))
