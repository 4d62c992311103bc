"""A caller's process over one stream or several connected ones, with keyed state and timers.

The clock is the latest event time of any row so far. A timer goes off at the
first row that moves the clock past it, whether or not that row has the timer's
key. Results are the same however the stream is cut into batches.

Within a batch each key's rows are handed over in order of arrival, one at a
time, so a key may have more rows than memory holds. A batch reads the states of
its own keys and of those whose timers go off, and writes only those it changed.
Every ``SNAPSHOT_BATCHES`` batches the latest states are written together, so that
no batch reads more than that many changes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rivulet.operators.prefix import Agg, running
from rivulet.operators.running import DEFAULT_PIECE, running_max_exclusive
from rivulet.session import ship_package, shuffle_tasks
from rivulet.streaming.carry import BEFORE_ALL
from rivulet.streaming.runner import latest_per_key, read_complete_batches, run_until_done, write_batch

SNAPSHOT_BATCHES = 16
ROWS_AT_ONCE = 4096


class Timers:
    """A key's timers by name. Setting one again moves it."""

    def __init__(self) -> None:
        self.due: dict[str, tuple[int, int]] = {}  # the clock to pass, and where the timer was set
        self.seq, self.now = BEFORE_ALL, BEFORE_ALL

    def set(self, name: str, at: int) -> None:
        """Go off once the clock is later than ``at``; at once, if it is already."""
        self.due[name] = (max(at, self.now), self.seq)

    def clear(self, name: str) -> None:
        self.due.pop(name, None)

    def next_due(self) -> int | None:
        return min((due for due, _ in self.due.values()), default=None)


class KeyedProcess:
    """Subclass this. ``output`` names the result columns as DDL; both methods return result rows as dicts.

    ``state`` is a dict of the key's own, kept between rows and batches.
    """

    output: str

    def on_row(self, key: tuple, row: dict, state: dict, timers: Timers) -> Iterable[dict]:
        raise NotImplementedError

    def on_timer(self, key: tuple, name: str, due: int, state: dict, timers: Timers) -> Iterable[dict]:
        return ()


class _Key:
    """One key's turn within a batch."""

    def __init__(self, process: KeyedProcess, key: tuple):
        self.process, self.key, self.state, self.timers = process, key, {}, Timers()

    def load(self, stored: bytes) -> None:
        self.state, self.timers.due = pickle.loads(stored)

    def pass_clock(self, clock: int | None) -> Iterator[tuple]:
        """Results of the timers that the clock has passed, with what places them in the order of arrival."""
        while clock is not None and (due := self.timers.next_due()) is not None and due < clock:
            name = min(n for n, (at, _) in self.timers.due.items() if at == due)
            _, since = self.timers.due.pop(name)
            self.timers.now, self.timers.seq = due, since
            for out in self.process.on_timer(self.key, name, due, self.state, self.timers) or ():
                yield None, due, since, out

    def take(self, seq: int, row: dict) -> Iterator[tuple]:
        self.timers.now, self.timers.seq = BEFORE_ALL, seq
        for out in self.process.on_row(self.key, row, self.state, self.timers) or ():
            yield seq, None, None, out

    def stored(self) -> tuple:
        """State and next timer; no state if nothing is left to keep."""
        left = self.state or self.timers.due
        return pickle.dumps((self.state, self.timers.due)) if left else None, self.timers.next_due()


def _run_keys(rows: DataFrame, keys: Sequence[str], seq: str, process: KeyedProcess, clock: int) -> DataFrame:
    """Drive the process over sorted rows; ``rows`` have ``clock_before_`` and, for a key's state, ``state_``."""
    ship_package(rows.sparkSession)
    names, width = list(rows.columns), len(keys)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)
    schema = f"{ddl}, is_state_ boolean, state_ binary, next_due_ bigint, seq_ bigint, due_ bigint, since_ bigint, out_ struct<" + \
        ", ".join(f"{n}: {t}" for n, t in (c.strip().split(None, 1) for c in process.output.split(","))) + ">"
    arrow = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                key = tuple(row[k] for k in keys)
                if current is None or key != current.key:
                    if current:
                        yield from finish(current)
                    current = _Key(process, key)
                stored, before = row.pop("state_"), row.pop("clock_before_")
                if stored is not None:
                    current.load(stored)
                    continue
                for found in (*current.pass_clock(before), *current.take(row[seq], row)):
                    yield (*key, False, None, None, *found)
        if current:
            yield from finish(current)

    def finish(current: _Key) -> Iterator[tuple]:
        for found in current.pass_clock(clock):
            yield (*current.key, False, None, None, *found)
        yield (*current.key, True, *current.stored(), None, None, None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

        for row in results(batches):
            held.append(row)
            if len(held) >= ROWS_AT_ONCE:
                yield batch()
                held = []
        if held:
            yield batch()

    assert names[:width] == list(keys)
    ordered = rows.repartition(shuffle_tasks(rows.sparkSession), *keys).sortWithinPartitions(*keys, F.col(seq).asc())
    return ordered.mapInArrow(run, schema)


def passed_at(due: DataFrame, timed: DataFrame, seq: str, time: str, earlier: int | None,
              piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """For each ``due_`` time, ``passed_``: the ``seq`` of the first row with a later event time.

    Only rows that move the clock on can be that row, and each of these has a time of its own.
    What the clock had passed ``earlier``, before the batch, was passed by none of its rows.
    """
    moves = timed.where(F.col("clock_before_").isNull() | (F.col(time) > F.col("clock_before_")))
    times = moves.select(F.col(time).cast("bigint").alias("past"), F.col(seq).alias("first")).where("past is not null").union(
        due.select(F.col("due_") + 1, F.lit(None).cast("bigint")).where("due_ is not null").distinct())
    passed = running(times, [], [F.col("past").desc(), F.col("first").asc_nulls_last()],
                     [Agg("passed_", "min", F.col("first"))], [F.floor(-F.col("past") / piece_size)]).where("first is null")
    new = F.lit(True) if earlier is None else F.col("past") > earlier
    return passed.select((F.col("past") - 1).alias("due_"), F.when(new, F.col("passed_")).alias("passed_"))


def _states(spark: SparkSession, work: str, keys: Sequence[str], batch_id: int) -> DataFrame | None:
    """The latest state of every key before a batch."""
    if batch_id == 0:
        return None
    snapshot = (batch_id - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES - 1
    columns = [*keys, "state_", "next_due_", "batch_id"]
    changed = read_complete_batches(spark, f"{work}/steps", snapshot + 1, batch_id).where("is_state_").select(columns)
    if snapshot >= 0:
        changed = changed.union(read_complete_batches(spark, f"{work}/states", snapshot, snapshot + 1).select(columns))
    return latest_per_key(changed, keys, ["state_", "next_due_"]).where("state_ is not null")


def start_process(stream: DataFrame, keys: Sequence[str], seq: str, time: str, process: KeyedProcess,
                  output: str, checkpoint: str, piece_size: int = DEFAULT_PIECE) -> None:
    """Run ``process`` over ``stream`` and add what it returns to ``output``.

    ``time`` is a whole number such as epoch seconds, and rows must arrive in
    ``seq`` order. For connected streams pass their union, with a column that
    tells them apart. Keys must not be null. A result's ``seq`` is that of the row
    it comes from, or of the row that set the timer off.
    """
    keys, work = list(keys), checkpoint.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*keys, *[c for c in batch.columns if c not in keys])
        earlier = read_complete_batches(spark, f"{work}/clock", batch_id - 1, batch_id).first()["clock"] if batch_id else None
        clock = max((c for c in (earlier, rows.agg(F.max(F.col(time).cast("bigint"))).first()[0]) if c is not None), default=None)
        timed = running_max_exclusive(rows, [], seq, time, "before_", piece_size).withColumn(
            "clock_before_", F.greatest(F.col("before_").cast("bigint"), F.lit(earlier).cast("bigint"))).drop("before_").persist()
        given = timed.withColumn("state_", F.lit(None).cast("binary"))
        states = _states(spark, work, keys, batch_id)
        if states is not None:
            own = states.join(rows.select(*keys).distinct().withColumn("here_", F.lit(True)), keys, "left").where(
                F.col("here_") | (F.col("next_due_") < clock))
            given = given.unionByName(own.select(*keys, F.lit(BEFORE_ALL).alias(seq), "state_"), True)
        write_batch(_run_keys(given, keys, seq, process, clock), f"{work}/steps", batch_id)
        results = read_complete_batches(spark, f"{work}/steps", batch_id, batch_id + 1).where("not is_state_")
        placed = results.join(passed_at(results, timed, seq, time, earlier, piece_size), "due_", "left").select(
            F.coalesce("seq_", F.greatest("since_", "passed_")).alias("seq"), "out_.*")
        write_batch(placed, output, batch_id)
        if batch_id % SNAPSHOT_BATCHES == SNAPSHOT_BATCHES - 1:
            write_batch(_states(spark, work, keys, batch_id + 1), f"{work}/states", batch_id)
        write_batch(spark.createDataFrame([(clock,)], "clock bigint"), f"{work}/clock", batch_id)
        timed.unpersist()

    run_until_done(stream.writeStream.foreachBatch(step), work)


def read_process(spark: SparkSession, output: str) -> DataFrame:
    """What the process has returned so far, each row once."""
    return read_complete_batches(spark, output).drop("batch_id")
