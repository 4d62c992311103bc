"""A caller's fold over count windows of a stream: on every ``slide``-th row of a key, its last ``size`` rows.

A batch leaves each key's last ``size - 1`` rows to the next one. With them it
numbers the rows of every key and cuts them into blocks. A block also gets the
last rows of the block before it, so blocks are folded apart from each other and
a key with very many rows is spread over many tasks.

Within a block the windows overlap, yet no row is folded more than a fixed number
of times. Rows enter a window at its back, where their fold is kept. When the
oldest has to leave, the folds from each row at the back to the last are worked
out at once, and the next ones leave by dropping one of them each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rivulet.operators.prefix import Agg, running, seq_pieces
from rivulet.operators.running import DEFAULT_PIECE
from rivulet.session import new_work_dir, ship_package, shuffle_tasks
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.carry import carry_on, with_carried
from rivulet.streaming.runner import read_complete_batches, run_until_done, write_batch

BLOCK_ROWS = 1 << 16
ROWS_AT_ONCE = 4096

Fold = Callable[[dict, dict], dict]


class SlidingFold:
    """The fold of the last ``size`` rows, for an associative function that need not have an inverse."""

    def __init__(self, fn: Fold, size: int):
        self.fn, self.size = fn, size
        self.front: list[dict] = []  # folds from a row to the end of the front, the oldest row's last
        self.back: list[dict] = []
        self.back_fold: dict | None = None

    def __len__(self) -> int:
        return len(self.front) + len(self.back)

    def push(self, row: dict) -> None:
        if len(self) == self.size:
            if not self.front:
                fold = None
                for held in reversed(self.back):
                    fold = held if fold is None else self.fn(held, fold)
                    self.front.append(fold)
                self.back, self.back_fold = [], None
            self.front.pop()
        self.back.append(row)
        self.back_fold = row if self.back_fold is None else self.fn(self.back_fold, row)

    def value(self) -> dict:
        return self.fn(self.front[-1], self.back_fold) if self.front else self.back_fold


def fold_numbered(rows: DataFrame, keys: Sequence[str], seq: str, values: Sequence[str], fn: Fold, size: int,
                  slide: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fold count windows of rows that ``nth_`` numbers from 1 within their key; those with ``old_`` fire no window.

    Returns the keys, the ``seq`` of the row that fired, ``n_rows`` and the folded ``values``.
    """
    ship_package(rows.sparkSession)
    keys, values, length = list(keys), list(values), max(block_rows, size)
    place = F.col("nth_") - 1
    block = F.floor(place / length)
    needed = F.when(F.pmod(place, F.lit(length)) > length - size, F.array(block, block + 1)).otherwise(F.array(block))
    blocks = rows.select(*keys, seq, *values, "nth_", (F.col("old_") | (F.col("nth_") % slide != 0)).alias("silent_"),
                         block.alias("own_"), F.explode(needed).alias("block_"))
    result = rows.select(*keys, seq, F.lit(0).cast("bigint").alias("n_rows"), *values).schema
    arrow = to_arrow_schema(result)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, window = None, SlidingFold(fn, size)
        for batch in batches:
            for row in batch.to_pylist():
                group = (*[row[k] for k in keys], row["block_"])
                if group != current:
                    current, window = group, SlidingFold(fn, size)
                window.push({v: row[v] for v in values})
                if row["own_"] == row["block_"] and not row["silent_"]:
                    folded = window.value()
                    yield (*group[:-1], row[seq], len(window), *[folded[v] for v in values])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in windows(batches):
            held.append(row)
            if len(held) == ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    ordered = blocks.repartition(shuffle_tasks(rows.sparkSession), *keys, "block_").sortWithinPartitions(*keys, "block_", "nth_")
    return ordered.mapInArrow(run, result)


def start_count_windows(stream: DataFrame, keys: Sequence[str], seq: str, values: Sequence[str], fn: Fold, size: int,
                        slide: int, output: str, checkpoint: str, block_rows: int = BLOCK_ROWS,
                        piece_size: int = DEFAULT_PIECE) -> None:
    """On every ``slide``-th row of a key, add the fold of its last ``size`` rows, or of all while there are fewer.

    ``fn(earlier, later)`` must be associative and returns a dict of ``values``; a single row
    stays as it is. With ``slide`` equal to ``size`` the windows don't overlap. Rows must
    arrive in ``seq`` order, and keys must not be null.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be at least 1")
    keys, carried = list(keys), f"{checkpoint.rstrip('/')}/carried"

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = with_carried(batch.withColumn("seen_", F.lit(None).cast("bigint")), batch_id, carried, keys)
        numbered = running(rows, keys, [F.col(seq).asc()],
                           [Agg("new_", "sum", F.when(F.col("seen_").isNull(), 1).otherwise(0).cast("bigint")),
                            Agg("before_", "max", F.col("seen_"))], seq_pieces(seq, piece_size))
        numbered = numbered.select(*keys, seq, *values, F.col("seen_").isNotNull().alias("old_"),
                                   (F.col("new_") + F.coalesce("before_", F.lit(0))).alias("nth_")).persist()
        latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("nth_").desc()))
        last = numbered.withColumn("back_", latest).where(F.col("back_") <= max(size - 1, 1))
        carry_on(last.select(*keys, seq, *values, F.col("nth_").alias("seen_")), batch_id, carried, keys)
        write_batch(fold_numbered(numbered, keys, seq, values, fn, size, slide, block_rows), output, batch_id)
        numbered.unpersist()

    run_until_done(stream.select(*keys, seq, *values).writeStream.foreachBatch(step), checkpoint)


def read_count_windows(spark: SparkSession, output: str) -> DataFrame:
    """The windows fired so far, each once."""
    return read_complete_batches(spark, output).drop("batch_id")


def higher_level(earlier: dict, later: dict) -> dict:
    """Keeps the larger ``vc``; a missing one gives way."""
    if earlier["vc"] is None or (later["vc"] is not None and later["vc"] > earlier["vc"]):
        return later
    return earlier


def sensor_recent_peaks(spark: SparkSession, base: str, work: str | None = None, files_per_batch: int | None = None,
                        fn: Fold = higher_level, size: int = 5, slide: int = 2) -> DataFrame:
    """On every second reading of a sensor, the highest of its last five levels."""
    work = work or new_work_dir(spark, "recent-peaks")
    start_count_windows(read_table_stream(spark, base, "sensor_readings", files_per_batch), ["id"], "seq", ["vc"], fn,
                        size, slide, f"{work}/out", f"{work}/checkpoint")
    return read_count_windows(spark, f"{work}/out").select(
        "seq", "id", F.col("n_rows").alias("n_readings"), F.col("vc").alias("vc_max"))


SENSOR_RECENT_PEAKS_SQL = """
SELECT seq, id, n_readings, vc_max
FROM (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS nth, count(*) OVER recent AS n_readings,
             max(vc) OVER recent AS vc_max
      FROM sensor_readings WINDOW recent AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
WHERE nth % 2 = 0
"""
