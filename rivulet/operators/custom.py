"""Running a caller's own logic over tables and streams.

Column expressions are the fast path; these operators exist for logic that
expressions cannot state. All of them move data in Arrow batches (pandas),
never row by row through the JVM, and all of them keep the work partitioned:

* ``map_rows``, ``filter_rows``, ``flat_map_rows``: per-batch functions.
* ``map_with_resource``: a resource opened once per task, closed at its end.
* ``reduce_rows``: a two-argument fold per key in ``seq`` order. An
  associative fold is computed piecewise (in-piece folds in parallel, then a
  fold of the piece results per key), so a hot key is spread over tasks;
  otherwise each key is folded by one task.
* ``aggregate_rows``: a mergeable accumulator (create, add, merge, result).
  Partial accumulators are built per partition before the shuffle, so only
  one small partial per (partition, group) crosses the network.
* ``window_apply``: a function of key, bounds and ordered rows per window.
* ``process_keyed``: per-row logic with keyed state (and processing-time
  timeouts on streams) over one input or a tagged union of two.
* ``write_with``: a writer that opens one connection per task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import NumericType, StructType

from rivulet.operators.prefix import Agg, running, seq_pieces
from rivulet.operators.running import DEFAULT_PIECE
from rivulet.session import ship_package, shuffle_tasks


class GroupRows:
    """One group's rows as column arrays (cheap to cut out of a batch).

    ``rows["vc"]`` is a NumPy array of the column, ``len(rows)`` the row count
    and ``rows.to_pandas()`` a DataFrame when a function needs one.
    """

    __slots__ = ("_cols", "_a", "_b")

    def __init__(self, cols: dict, a: int, b: int):
        self._cols, self._a, self._b = cols, a, b

    def __getitem__(self, name: str) -> np.ndarray:
        return self._cols[name][self._a:self._b]

    def __len__(self) -> int:
        return self._b - self._a

    def first(self, name: str):
        return self._cols[name][self._a]

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame({k: v[self._a:self._b] for k, v in self._cols.items()})


def apply_sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        fn: Callable, schema: str, as_arrays: bool = False) -> DataFrame:
    """Call ``fn`` once per group of ``keys`` with the group's rows sorted by ``order``.

    Rows are hash-partitioned by the keys and sorted within partitions, then a
    single pandas pass per partition cuts the sorted batches at key changes.
    This costs one Python call per batch instead of one per group, which
    matters when there are millions of small groups. A group must fit in one
    task's memory, as with any function that sees all rows of a group. With
    ``as_arrays`` the function receives ``GroupRows`` instead of a DataFrame.
    """
    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []  # the group that later batches may continue
        key = None

        def call(rows: pd.DataFrame):
            return fn(GroupRows({c: rows[c].to_numpy() for c in rows.columns}, 0, len(rows)) if as_arrays else rows)

        def key_at(batch: pd.DataFrame, row: int) -> tuple:
            return tuple(None if pd.isna(v) else v for v in (batch[k].iloc[row] for k in keys))

        for batch in batches:
            if batch.empty:
                continue
            hashes = pd.util.hash_pandas_object(batch[keys], index=False).to_numpy()
            cuts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1], True]).tolist()
            outs = []
            if parts:
                if key_at(batch, 0) == key:
                    parts.append(batch.iloc[:cuts[1]])
                    cuts = cuts[1:]
                    if len(cuts) == 1:
                        continue
                outs.append(call(pd.concat(parts, ignore_index=True)))
            cols = {c: batch[c].to_numpy() for c in batch.columns} if as_arrays else None
            outs += [fn(GroupRows(cols, a, b) if as_arrays else batch.iloc[a:b]) for a, b in zip(cuts[:-2], cuts[1:-1])]
            parts, key = [batch.iloc[cuts[-2]:]], key_at(batch, cuts[-2])
            out = _combine_outputs(outs, names)
            if out is not None:
                yield out
        if parts:
            out = _combine_outputs([call(pd.concat(parts, ignore_index=True))], names)
            if out is not None:
                yield out

    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema.fields]
    return ordered.mapInPandas(run, schema)


def _combine_outputs(outs: list, names: list[str]) -> pd.DataFrame | None:
    """Group results as one frame; a result may be a frame, a dict (one row) or a list of dicts."""
    frames, records = [], []
    for o in outs:
        if o is None:
            continue
        if isinstance(o, dict):
            records.append(o)
        elif isinstance(o, list):
            records.extend(o)
        elif len(o):
            frames.append(o)
    if records:
        frames.append(pd.DataFrame.from_records(records, columns=names))
    if not frames:
        return None
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """One output row per input row; ``fn`` maps a pandas batch to a batch of ``schema``."""
    ship_package(df.sparkSession)
    return df.mapInPandas(lambda batches: (fn(b) for b in batches), schema)


def filter_rows(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows for which ``predicate`` (a vectorized pandas function) is true."""
    ship_package(df.sparkSession)
    cols = df.columns

    @pandas_udf("boolean")
    def keep(*series: pd.Series) -> pd.Series:
        batch = pd.concat(series, axis=1, keys=cols)
        return predicate(batch).fillna(False).astype(bool)

    return df.where(keep(*[F.col(c) for c in cols]))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str) -> DataFrame:
    """Zero or more output rows per input row, from a per-row generator ``fn``."""
    ship_package(df.sparkSession)
    names = [f.name for f in (df.sparkSession.createDataFrame([], schema).schema.fields)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [r for rec in batch.to_dict("records") for r in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def map_with_resource(df: DataFrame, open_resource: Callable[[], AbstractContextManager],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Map batches with a resource set up once per task and released when the task ends."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_resource() as resource:
            for batch in batches:
                yield fn(resource, batch)

    return df.mapInPandas(run, schema)


def _without_nulls(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Long integers with a flag beside each for null: beside nulls, pandas would turn them into floats."""
    whole = [n for n in names if df.schema[n].dataType.simpleString() == "bigint"]
    return df.withColumns({f"_null_{n}": F.col(n).isNull() for n in whole}
                          | {n: F.coalesce(n, F.lit(0).cast("bigint")) for n in whole})


def _records(rows: pd.DataFrame, names: Sequence[str]) -> list[dict]:
    """Rows as dicts, with the nulls that ``_without_nulls`` flagged."""
    columns = []
    for n in names:
        column = rows[n].tolist()
        if f"_null_{n}" in rows:
            for i in np.flatnonzero(rows[f"_null_{n}"]).tolist():
                column[i] = None
        columns.append(column)
    return [dict(zip(names, row)) for row in zip(*columns)]


def _fold_sorted(df: DataFrame, keys: list[str], seq: str, values: list[str],
                 fn: Callable[[dict, dict], dict], schema: str, emit_each: bool) -> DataFrame:
    """Fold sorted rows in one pass over each partition, with one frame per batch and none per key.

    Only the current key's accumulator is kept, so a key may have any number of rows.
    A row with a pickled ``_carry`` comes before a key's other rows, which are folded into it.
    """
    carried = "_carry" in df.columns
    columns = [*keys, seq, *values] if emit_each else [*keys, *values]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, acc = None, None
        for batch in batches:
            out = []
            changed = np.zeros(len(batch), bool)  # whether a key differs from the row before; missing equals missing
            for column in (batch[k].to_numpy() for k in keys):
                missing = pd.isna(column)
                changed[1:] |= (column[1:] != column[:-1]) & ~(missing[1:] & missing[:-1])
            records = _records(batch, values)
            carries = batch["_carry"].tolist() if carried else [None] * len(batch)
            for i, (own, place, new, record, carry) in enumerate(
                    zip(zip(*[batch[k].tolist() for k in keys]), batch[seq].tolist(), changed.tolist(), records, carries)):
                if carry is not None:
                    key, acc = own, pickle.loads(carry)
                    continue
                if i == 0:
                    new = key is None or any(a != b and not (pd.isna(a) and pd.isna(b)) for a, b in zip(own, key))
                if new:
                    if key is not None and not emit_each:
                        out.append((*key, *[acc[v] for v in values]))
                    key, acc = own, record
                else:
                    acc = fn(acc, record)
                if emit_each:
                    out.append((*own, place, *[acc[v] for v in values]))
            yield pd.DataFrame(out, columns=columns, dtype=object)
        if key is not None and not emit_each:
            yield pd.DataFrame([(*key, *[acc[v] for v in values])], columns=columns, dtype=object)

    first = [F.col("_carry").isNull()] if carried else []
    # Keys only have to come together; numbers go first, since they are faster to compare than texts.
    grouped = sorted(keys, key=lambda k: not isinstance(df.schema[k].dataType, NumericType))
    ordered = (df.select(*keys, seq, *values, *(["_carry"] if carried else []))
               .repartition(shuffle_tasks(df.sparkSession), *keys).sortWithinPartitions(*grouped, *first, seq))
    return _without_nulls(ordered, values).mapInPandas(run, schema)


def reduce_rows(df: DataFrame, keys: Sequence[str], seq: str, values: Sequence[str],
                fn: Callable[[dict, dict], dict], value_schema: str, emit: str = "each",
                associative: bool = False, piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Fold each key's rows in ``seq`` order with ``fn(acc, row) -> acc`` over ``values``.

    The first row passes through unchanged. ``emit='each'`` returns one row
    per input (keys, seq, folded values); ``'final'`` one row per key.
    ``value_schema`` is the DDL of the folded value columns.
    """
    if emit not in ("each", "final"):
        raise ValueError("emit must be 'each' or 'final'")
    ship_package(df.sparkSession)
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    seq_ddl = f"`{seq}` {df.schema[seq].dataType.simpleString()}"
    out_schema = f"{key_ddl}, {seq_ddl}, {value_schema}" if emit == "each" else f"{key_ddl}, {value_schema}"
    value_names = list(values)

    if not associative:
        return _fold_sorted(df, list(keys), seq, value_names, fn, out_schema, emit == "each")

    # Associative: fold every piece in parallel, fold the piece results of a
    # key in order, then (for each-row output) refold each piece from its carry.
    piece = F.floor(F.col(seq) / F.lit(piece_size)).alias("_piece")
    pieced = df.select(*keys, seq, *values, piece)
    total_schema = f"{key_ddl}, _piece bigint, {value_schema}"

    totals = _fold_sorted(pieced, [*keys, "_piece"], seq, value_names, fn, total_schema, False)
    carry_schema = f"{key_ddl}, _piece bigint, _before boolean, _carry binary, _final binary"

    def carries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_piece")
        acc = None
        rows = []
        for rec, part in zip(pdf.to_dict("records"), _records(pdf, value_names)):
            rows.append({**{k: rec[k] for k in keys}, "_piece": rec["_piece"], "_before": bool(rows),
                         "_carry": pickle.dumps(acc), "_final": None})
            acc = part if acc is None else fn(acc, part)
        rows[-1]["_final"] = pickle.dumps(acc)
        return pd.DataFrame(rows, columns=[*keys, "_piece", "_before", "_carry", "_final"])

    carried = apply_sorted_groups(_without_nulls(totals, value_names), keys, ["_piece"], carries, carry_schema)
    if emit == "final":
        finals = carried.where(F.col("_final").isNotNull()).select(*keys, "_final")

        def unpack(pdf: pd.DataFrame) -> pd.DataFrame:
            vals = [pickle.loads(b) for b in pdf["_final"]]
            out = pd.DataFrame(vals, columns=value_names, dtype=object)
            for k in reversed(keys):
                out.insert(0, k, pdf[k].to_numpy())
            return out
        return finals.mapInPandas(lambda it: (unpack(p) for p in it), out_schema)

    # Numbers are filled in: beside nulls, pandas would turn them into floats.
    filled = [F.lit(0).cast(f.dataType).alias(f.name) for f in pieced.select(seq, *values).schema
              if isinstance(f.dataType, NumericType)]
    starts = carried.where("_before").select(*keys, "_piece", "_carry", *filled)
    steps = _fold_sorted(pieced.unionByName(starts, True), [*keys, "_piece"], seq, value_names, fn,
                         f"{key_ddl}, _piece bigint, {seq_ddl}, {value_schema}", True)
    return steps.drop("_piece")


class Accumulator:
    """A mergeable aggregate: subclass and implement the four methods."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, row: dict):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc) -> dict:
        raise NotImplementedError


# Groups whose partial accumulators one task holds before it passes them on.
PARTIAL_GROUPS = 50_000


def _group_key(values: Iterable) -> tuple:
    """A group's values; a missing one is None, since NaN never equals NaN."""
    return tuple([None if v is None or v is pd.NA or v != v else v for v in values])


def accumulate_rows(df: DataFrame, groups: Sequence[str], agg: Accumulator) -> DataFrame:
    """Each group's accumulator as ``_acc``. Partials are built per partition, so a group may have several rows."""
    ship_package(df.sparkSession)
    names = list(groups)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def passed_on(accs: dict) -> pd.DataFrame:
            rows = [(*k, pickle.dumps(a)) for k, a in accs.items()]
            return pd.DataFrame(rows, columns=[*names, "_acc"], dtype=object)

        accs: dict = {}
        for batch in batches:
            for own, rec in zip(zip(*[batch[n].tolist() for n in names]), batch.to_dict("records")):
                key = _group_key(own)
                acc = accs.get(key)
                accs[key] = agg.add(agg.create() if acc is None else acc, rec)
            if len(accs) >= PARTIAL_GROUPS:  # they merge later, so they may go early
                yield passed_on(accs)
                accs = {}
        yield passed_on(accs)

    return df.mapInPandas(partials, f"{_ddl(df, names)}, _acc binary")


def merge_accumulators(partial: DataFrame, groups: Sequence[str], agg: Accumulator,
                       result_schema: str | None = None) -> DataFrame:
    """One row per group: its merged ``_acc``, or with ``result_schema`` what ``agg.result`` makes of it.

    Partials arrive sorted, so a task holds one group's accumulator at a time.
    """
    ship_package(partial.sparkSession)
    names = list(groups)
    out_names = [f.strip().split()[0].strip("`") for f in result_schema.split(",")] if result_schema else ["_acc"]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def done(key: tuple, acc) -> tuple:
            if result_schema is None:
                return (*key, pickle.dumps(acc))
            result = agg.result(acc)
            return (*key, *[result[n] for n in out_names])

        current, acc = None, None
        for batch in batches:
            rows = []
            for *own, part in zip(*[batch[n].tolist() for n in [*names, "_acc"]]):
                key, part = _group_key(own), pickle.loads(part)
                if key == current:
                    acc = agg.merge(acc, part)
                    continue
                if current is not None:
                    rows.append(done(current, acc))
                current, acc = key, part
            yield pd.DataFrame(rows, columns=[*names, *out_names], dtype=object)
        if current is not None:
            yield pd.DataFrame([done(current, acc)], columns=[*names, *out_names], dtype=object)

    ordered = partial.select(*names, "_acc").repartition(shuffle_tasks(partial.sparkSession), *names).sortWithinPartitions(*names)
    return ordered.mapInPandas(merge, f"{_ddl(partial, names)}, {result_schema or '_acc binary'}")


def _ddl(df: DataFrame, names: Sequence[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*names).schema.fields)


def aggregate_rows(df: DataFrame, groups: Sequence[str], agg: Accumulator, result_schema: str) -> DataFrame:
    """Aggregate each group with ``agg``: partials per partition, merged after the shuffle.

    ``groups`` may include window columns (``window_start`` and so on).
    ``result_schema`` is the DDL of the columns ``agg.result`` returns.
    """
    return merge_accumulators(accumulate_rows(df, groups, agg), groups, agg, result_schema)


def window_apply(df: DataFrame, keys: Sequence[str], bounds: Sequence[str], seq: str,
                 fn: Callable[[tuple, tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn(key, bounds, rows)`` once per window with the window's rows in ``seq`` order.

    ``rows`` is a ``GroupRows`` (column arrays); ``fn`` returns a frame, a
    dict (one row) or a list of dicts.

    ``bounds`` are the window-identifying columns (``window_start``,
    ``window_end``, or a count-window number) already present on the rows.
    """
    ship_package(df.sparkSession)
    keys, bounds = list(keys), list(bounds)

    def call(rows: GroupRows):
        return fn(tuple(rows.first(k) for k in keys), tuple(rows.first(b) for b in bounds), rows)

    return apply_sorted_groups(df, [*keys, *bounds], [seq], call, schema, as_arrays=True)


def count_window_apply(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                       fn: Callable[[tuple, int, GroupRows], object], schema: str,
                       piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Call ``fn(key, number, rows)`` for every ``size`` successive rows of a key; fewer never fire.

    ``order`` fixes a total order within a key and starts with a whole number,
    which cuts a key's rows into pieces to number them. ``number`` counts from 1.
    """
    numbered = running(df, keys, [F.col(o).asc() for o in order], [Agg("_nth", "sum", F.lit(1).cast("bigint"))],
                       seq_pieces(order[0], piece_size))
    numbered = numbered.withColumn("_window", F.floor((F.col("_nth") - 1) / size) + 1)

    def call(key: tuple, bounds: tuple, rows: GroupRows):
        return fn(key, int(bounds[0]), rows) if len(rows) == size else None

    return window_apply(numbered, keys, ["_window"], "_nth", call, schema)


def process_keyed(df: DataFrame, keys: Sequence[str], seq: str,
                  fn: Callable[[tuple, pd.DataFrame, dict | None], tuple[pd.DataFrame, dict | None]],
                  output_schema: str, state_schema: str, timeout_ms: int | None = None) -> DataFrame:
    """Per-row logic with keyed state: ``fn(key, rows in seq order, state) -> (output, new state)``.

    On a stream, the state is checkpointed ``applyInPandasWithState`` state;
    ``timeout_ms`` sets a processing-time timeout after which ``fn`` is called
    with an empty frame (a timer). A returned state of None removes the key's
    state. On a batch table the whole key is one call with no prior state.
    For two connected inputs, pass their tagged union
    (``rivulet.operators.matching.tag_sides``), keyed by ``_key`` in ``_seq`` order.
    """
    ship_package(df.sparkSession)
    state_names = [f.strip().split()[0] for f in state_schema.split(",")]
    columns = list(df.columns)

    if not df.isStreaming:
        def once(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(seq, kind="stable").reset_index(drop=True)
            key = tuple(pdf[k].iloc[0] for k in keys)
            out, _ = fn(key, pdf, None)
            return out
        return apply_sorted_groups(df, keys, [seq], once, output_schema)

    def stateful(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            rows = pd.DataFrame(columns=columns)
        else:
            rows = pd.concat(list(chunks), ignore_index=True).sort_values(seq, kind="stable")
        prior = dict(zip(state_names, state.get)) if state.exists else None
        out, new_state = fn(key, rows.reset_index(drop=True), prior)
        if new_state is None:
            state.remove()
        else:
            state.update(tuple(new_state[n] for n in state_names))
            if timeout_ms:
                state.setTimeoutDuration(timeout_ms)
        if out is not None and len(out):
            yield out

    conf = GroupStateTimeout.ProcessingTimeTimeout if timeout_ms else GroupStateTimeout.NoTimeout
    return df.groupBy(*keys).applyInPandasWithState(stateful, output_schema, state_schema, "append", conf)


def write_with(df: DataFrame, make_writer: Callable[[], object]) -> None:
    """Write through a writer with ``open(partition_id, epoch_id) -> bool``, ``process(row)``, ``close(error)``.

    One writer (one connection) per task. On a stream use
    ``df.writeStream.foreach(make_writer())``, which calls the same methods.
    """
    ship_package(df.sparkSession)

    def run(rows: Iterable) -> None:
        import pyspark

        writer = make_writer()
        ctx = pyspark.TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        error = None
        try:
            if writer.open(pid, 0):
                for row in rows:
                    writer.process(row)
        except Exception as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)
