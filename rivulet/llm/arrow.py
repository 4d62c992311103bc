"""Running plain Python over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from rivulet.session import ship_package

# Rows handed out at a time. Texts are long, so Python objects for a whole
# Arrow batch are never alive together.
ROWS_AT_ONCE = 256


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``fn`` to each task's rows as a stream of tuples; it yields result tuples.

    Memory stays bounded by one Arrow batch and the rows ``fn`` itself holds.
    """
    ship_package(df.sparkSession)
    out = to_arrow_schema(_parse(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in fn(_tuples(batches)):
            rows.append(row)
            if len(rows) >= 4 * ROWS_AT_ONCE:
                yield _batch(rows, out)
                rows = []
        if rows:
            yield _batch(rows, out)

    return df.mapInArrow(run, schema)


def _parse(schema: str) -> StructType:
    return _parse_datatype_string(schema)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield from zip(*(c.to_pylist() for c in part.columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
