"""Jobs built from caller-supplied functions over the sensor readings.

Each job pairs one operator of ``rivulet.operators.custom`` with a small,
realistic caller function, and serves as a template for writing one's own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import explode_tokens
from rivulet.operators import custom as C
from rivulet.plans.words import TOKENS_SQL
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table, read_table_stream
from rivulet.streaming.process import KeyedProcess, Timers, read_process, start_process
from rivulet.streaming.runner import run_until_done

WINDOW = "5 seconds"
RISING_RUN = 3


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings").select("seq", "id", "ts", "vc")


def tag_and_square(batch: pd.DataFrame) -> pd.DataFrame:
    """Caller map: tag the sensor id and square the level (exactly, in 64 bits)."""
    vc = batch["vc"].astype("Int64")
    return pd.DataFrame({"seq": batch["seq"], "tagged_id": batch["id"] + "_checked", "vc_squared": vc * vc})


def user_row_function(spark: SparkSession, base: str) -> DataFrame:
    """A caller's vectorized map over every reading."""
    return C.map_rows(_readings(spark, base), tag_and_square, "seq long, tagged_id string, vc_squared long")


@contextmanager
def id_normalizer():
    """Caller resource: a compiled pattern set up once per task and released after it."""
    pattern = re.compile(r"\s+")
    try:
        yield pattern
    finally:
        del pattern


def normalize_ids(pattern, batch: pd.DataFrame) -> pd.DataFrame:
    canonical = batch["id"].map(lambda s: pattern.sub("", s).lower())
    return pd.DataFrame({"seq": batch["seq"], "id": batch["id"], "canonical_id": canonical})


def map_with_resource(spark: SparkSession, base: str) -> DataFrame:
    """Readings with a canonical sensor id (case and white space folded), using a per-task resource."""
    return C.map_with_resource(_readings(spark, base), id_normalizer, normalize_ids,
                               "seq long, id string, canonical_id string")


def add_levels_keep_latest(acc: dict, row: dict) -> dict:
    """Caller fold: add levels (nulls add nothing) and keep the later reading's ts."""
    a, b = acc["vc"], row["vc"]
    total = b if _missing(a) else a if _missing(b) else int(a) + int(b)
    return {"ts": row["ts"], "vc": total}


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA


def user_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor running fold in arrival order, every step emitted (the fold is associative)."""
    df = _readings(spark, base).withColumn("vc", F.col("vc").cast("bigint"))
    return C.reduce_rows(df, ["id"], "seq", ["ts", "vc"], add_levels_keep_latest, "ts long, vc long",
                         emit="each", associative=True)


def add_levels_keep_first(acc: dict, row: dict) -> dict:
    """Caller fold: add levels (nulls add nothing) and keep the first reading's ts."""
    return {"ts": acc["ts"], "vc": add_levels_keep_latest(acc, row)["vc"]}


def sensor_window_reduce(spark: SparkSession, base: str, fn=add_levels_keep_first) -> DataFrame:
    """Fold each sensor's readings per 5-second arrival window with ``fn``, in ``seq`` order."""
    win = F.window("arrival_ts", WINDOW)
    df = read_table(spark, base, "sensor_readings").select(
        "id", F.unix_micros(win.start).alias("start_us"), F.unix_micros(win.end).alias("end_us"), "seq", "ts",
        F.col("vc").cast("bigint"))
    out = C.reduce_rows(df, ["id", "start_us", "end_us"], "seq", ["ts", "vc"], fn, "ts long, vc long", emit="final")
    return out.select("id", F.timestamp_micros("start_us").alias("window_start"),
                      F.timestamp_micros("end_us").alias("window_end"), "ts", F.col("vc").alias("vc_sum"))


class MeanLevel(C.Accumulator):
    """Caller accumulator: mean level from a (sum, count) pair."""

    def create(self):
        return (0, 0)

    def add(self, acc, row):
        v = row["vc"]
        return acc if _missing(v) else (acc[0] + int(v), acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return {"vc_avg": acc[0] / acc[1] if acc[1] else None}


def user_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Mean level per sensor and 5-second arrival window through a caller accumulator."""
    df = read_table(spark, base, "sensor_readings").select("arrival_ts", "id", "vc")
    win = F.window("arrival_ts", WINDOW)
    # Window bounds travel to Python as epoch microseconds (plain integers).
    df = df.select("id", F.unix_micros(win.start).alias("start_us"), F.unix_micros(win.end).alias("end_us"), "vc")
    out = C.aggregate_rows(df, ["id", "start_us", "end_us"], MeanLevel(), "vc_avg double")
    return out.select("id", F.timestamp_micros("start_us").alias("window_start"),
                      F.timestamp_micros("end_us").alias("window_end"), "vc_avg")


def level_profile(key: tuple, bounds: tuple, rows) -> dict:
    """Caller window function: reading count, level range and the level sequence of one window."""
    levels = [int(v) for v in rows["vc"].tolist() if not _missing(v)]
    return {"id": key[0], "window_start": bounds[0], "window_end": bounds[1], "n": len(rows),
            "vc_range": max(levels) - min(levels) if levels else None,
            "levels": " ".join(str(v) for v in levels)}


def user_window_function(spark: SparkSession, base: str) -> DataFrame:
    """A caller function over each sensor's ordered readings per 5-second arrival window."""
    df = read_table(spark, base, "sensor_readings").select("seq", "arrival_ts", "id", "vc")
    win = F.window("arrival_ts", WINDOW)
    df = df.select("seq", "id", "vc", win.start.alias("window_start"), win.end.alias("window_end"))
    return C.window_apply(df, ["id"], ["window_start", "window_end"], "seq", level_profile,
                          "id string, window_start timestamp, window_end timestamp, n long, vc_range long, "
                          "levels string")


def lines_of_window(key: tuple, number: int, rows) -> dict:
    """Caller window function: the lines that a word's occurrences stand in."""
    return {"word": key[0], "window_no": number, "line_ids": rows["line_id"].tolist()}


def word_count_windows(spark: SparkSession, base: str, fn=lines_of_window, size: int = 3,
                       piece_size: int = C.DEFAULT_PIECE) -> DataFrame:
    """Call ``fn`` on every three successive occurrences of a word."""
    tokens = explode_tokens(read_table(spark, base, "text_lines"))
    return C.count_window_apply(tokens, ["word"], ["line_id", "pos"], size, fn,
                                "word string, window_no long, line_ids array<long>", piece_size)


def rising_levels(key: tuple, rows: pd.DataFrame, state: dict | None):
    """Caller stateful logic: flag a reading when the level has risen RISING_RUN times in a row."""
    last = None if state is None else state["last_vc"]
    run = 0 if state is None else state["run"]
    flagged = []
    for rec in rows.to_dict("records"):
        vc = rec["vc"]
        if _missing(vc):
            continue
        run = run + 1 if last is not None and vc > last else 0
        last = vc
        if run >= RISING_RUN:
            flagged.append({"id": key[0], "seq": rec["seq"], "vc": int(vc), "rising_for": run})
    out = pd.DataFrame(flagged, columns=["id", "seq", "vc", "rising_for"])
    new_state = None if last is None else {"last_vc": int(last), "run": int(run)}
    return out, new_state


RISING_SCHEMA = "id string, seq long, vc long, rising_for long"


def rising_level_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream the readings through keyed state: readings whose level rose three times in a row."""
    work = work or new_work_dir(spark, "rising-levels")
    stream = read_table_stream(spark, base, "sensor_readings").select("seq", "id", "vc")
    flagged = C.process_keyed(stream, ["id"], "seq", rising_levels, RISING_SCHEMA, "last_vc long, run long")
    writer = flagged.writeStream.format("parquet").option("path", f"{work}/out").outputMode("append")
    run_until_done(writer, f"{work}/checkpoint")
    return spark.read.schema(RISING_SCHEMA).parquet(f"{work}/out")


class SilentSensor(KeyedProcess):
    """Caller process over one stream: report a sensor that sends nothing for a while, and its return."""

    output = "subject string, event string, since bigint"

    def __init__(self, wait_ms: int = 600_000):
        self.wait_ms = wait_ms

    def on_row(self, key: tuple, row: dict, state: dict, timers: Timers) -> Iterator[dict]:
        if state.pop("silent", False):
            yield {"subject": key[0], "event": "back", "since": state["last"]}
        if row["ts"] is not None:
            state["last"] = max(row["ts"], state.get("last", row["ts"]))
            timers.set("silence", state["last"] + self.wait_ms)

    def on_timer(self, key: tuple, name: str, due: int, state: dict, timers: Timers) -> Iterator[dict]:
        state["silent"] = True
        yield {"subject": key[0], "event": "silent", "since": state["last"]}


class OpenPayment(KeyedProcess):
    """Caller process over two connected streams: report payments without a receipt in time, and late receipts."""

    output = "subject string, event string, since bigint"

    def __init__(self, wait: int = 300):
        self.wait = wait

    def on_row(self, key: tuple, row: dict, state: dict, timers: Timers) -> Iterator[dict]:
        if row["side"] == "receipt":
            timers.clear("receipt")
            if state.pop("overdue", False):
                yield {"subject": key[0], "event": "settled late", "since": state["paid"]}
            state["receipt"] = True
        elif "receipt" not in state and "paid" not in state:
            state["paid"] = row["event_time"]
            timers.set("receipt", row["event_time"] + self.wait)

    def on_timer(self, key: tuple, name: str, due: int, state: dict, timers: Timers) -> Iterator[dict]:
        state["overdue"] = True
        yield {"subject": key[0], "event": "receipt overdue", "since": state["paid"]}


def user_stateful_process(spark: SparkSession, base: str, work: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Run two callers' processes with state and timers: over the readings, and over payments joined by receipts.

    One row per event: the ``process``, the ``seq`` of the row that caused it or
    let its timer go off, the sensor or transaction, and the time it goes back to.
    """
    work = work or new_work_dir(spark, "stateful-process")
    readings = read_table_stream(spark, base, "sensor_readings", files_per_batch).select("id", "seq", "ts")
    start_process(readings, ["id"], "seq", "ts", SilentSensor(), f"{work}/sensors", f"{work}/sensors-checkpoint")
    columns = ["tx_id", "arrival_seq", "event_time"]
    paid = read_table_stream(spark, base, "order_events", files_per_batch).where("event_type = 'pay' and tx_id <> ''")
    receipts = read_table_stream(spark, base, "receipts", files_per_batch)
    both = paid.select(*columns, F.lit("payment").alias("side")).union(receipts.select(*columns, F.lit("receipt").alias("side")))
    start_process(both, ["tx_id"], "arrival_seq", "event_time", OpenPayment(), f"{work}/payments", f"{work}/payments-checkpoint")
    events = [read_process(spark, f"{work}/{name}").select(F.lit(name).alias("process"), "seq", "subject", "event", "since")
              for name in ("sensors", "payments")]
    return events[0].union(events[1])


class JsonLinesWriter:
    """Caller writer: one JSON-lines file per task, opened and closed with the task.

    ``folder`` is a path or URI of any file system that Arrow knows, such as HDFS or S3.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.handle = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        store, folder = FileSystem.from_uri(self.folder)
        store.create_dir(folder, recursive=True)
        self.handle = store.open_output_stream(f"{folder}/part-{epoch_id}-{partition_id}.json")
        return True

    def process(self, row) -> None:
        self.handle.write(json.dumps(row.asDict(), ensure_ascii=False).encode() + b"\n")

    def close(self, error) -> None:
        if self.handle is not None:
            self.handle.close()


def user_sink(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Write every reading through a caller writer (a connection per task); return what it wrote."""
    work = work or new_work_dir(spark, "json-writer")
    folder = f"{work}/out"
    C.write_with(_readings(spark, base), lambda: JsonLinesWriter(folder))
    return spark.read.schema("seq long, id string, ts long, vc int").json(folder)


SENSOR_WINDOW_REDUCE_SQL = """
SELECT id, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end,
       arg_min_null(ts, seq) AS ts, sum(vc)::BIGINT AS vc_sum
FROM sensor_readings GROUP BY ALL
"""

WORD_COUNT_WINDOWS_SQL = f"""
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY line_id, pos) + 2) // 3 AS window_no
           FROM ({TOKENS_SQL}))
SELECT word, window_no, list(line_id ORDER BY line_id, pos) AS line_ids FROM n GROUP BY ALL HAVING count(*) = 3
"""
