"""Folds over count windows of a stream equal a plain fold of every window, however the stream is cut."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rivulet.streaming import carry, count_windows
from tests.compare import assert_same, normalize_rows


def joined(earlier: dict, later: dict) -> dict:
    """Associative, but order matters and nothing can be taken out again."""
    return {"word": (earlier["word"] or "-") + (later["word"] or "-")}


@pytest.mark.parametrize("size", [1, 2, 5])
def test_sliding_fold_calls_the_function_a_constant_number_of_times(size):
    calls = []

    def fn(a, b):
        calls.append(1)
        return a + b

    fold, rows = count_windows.SlidingFold(fn, size), [chr(97 + i % 26) for i in range(500)]
    for i, row in enumerate(rows):
        fold.push(row)
        assert fold.value() == "".join(rows[max(0, i + 1 - size):i + 1]) and len(fold) == min(size, i + 1)
    assert len(calls) <= 3 * len(rows)


@pytest.mark.parametrize("size,slide,block_rows", [(5, 2, 8), (3, 3, 4), (1, 1, 3), (4, 7, 1), (6, 1, 1000)])
def test_any_batches_equal_plain_folds(spark, tmp_path, monkeypatch, size, slide, block_rows):
    monkeypatch.setattr(carry, "SNAPSHOT_BATCHES", 2)
    pick = random.Random(size)
    rows = [(i, pick.choice("aaaab") if i < 60 else pick.choice("ac"), pick.choice(["x", "y", None, "zz"])) for i in range(100)]
    folder, schema = f"{tmp_path}/rows", "seq long, id string, word string"
    for start, end in ((0, 3), (3, 40), (40, 41), (41, 75), (75, 100)):
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(folder)
        count_windows.start_count_windows(
            spark.readStream.schema(schema).parquet(folder), ["id"], "seq", ["word"], joined, size, slide,
            f"{tmp_path}/out", f"{tmp_path}/checkpoint", block_rows, piece_size=10)
    expected = []
    for key in "abc":
        own = [r for r in rows if r[1] == key]
        for nth in range(slide, len(own) + 1, slide):
            last = own[max(0, nth - size):nth]
            word = last[0][2] if len(last) == 1 else "".join(w or "-" for _, _, w in last)
            expected.append((key, last[-1][0], len(last), word))
    got = count_windows.read_count_windows(spark, f"{tmp_path}/out").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_recent_peaks_equal_sql(spark, data_root):
    for tables in ("sf0.01", "odd"):
        assert_same(count_windows.sensor_recent_peaks(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}",
                    count_windows.SENSOR_RECENT_PEAKS_SQL)


def test_restarts_change_no_peak(spark, data_root, tmp_path):
    rows = spark.read.parquet(f"{data_root}/odd/sensor_readings.parquet")
    bounds = rows.approxQuantile("seq", [0.2, 0.5, 0.7], 0)
    part = sum((F.col("seq") > b).cast("int") for b in bounds)
    for i in range(4):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
        if i != 2:
            got = count_windows.sensor_recent_peaks(spark, str(tmp_path), f"{tmp_path}/work", 1)
    whole = count_windows.sensor_recent_peaks(spark, f"{data_root}/odd")
    assert normalize_rows(map(tuple, got.collect())) == normalize_rows(map(tuple, whole.collect()))
