"""Strict parsing of delimited text records into typed columns.

Text records have no header and no quoting. Two split rules occur:

* ``comma``: split on every comma and drop trailing empty fields (an empty
  line still has one field, a line of only commas has none); other empty
  fields stay ``''``.
* ``literal``: split on each occurrence of a literal delimiter and keep every
  empty field, trailing ones included.

A layout lists the leading fields as ``(name, kind)``; further fields are
ignored. Numbers must be an optional sign and ASCII digits only, within the
column type; spaces, decimals, ``n/a``, a byte-order mark or the empty string
fail. The first failing check names the reject reason: ``too_few_fields`` or
``bad_<column>``. Everything is a column expression, so parsing runs inside
whole-stage code generation and the unused fields of a query are never checked.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field kinds: text is kept as written; long and int are strict integers; the
# optional_* kinds give null for an empty field (used by the literal layout).
TEXT, LONG, INT = "text", "long", "int"
OPT_TEXT, OPT_INT, OPT_DECIMAL2, OPT_DATE, OPT_TIME, OPT_STAMP = (
    "opt_text", "opt_int", "opt_decimal2", "opt_date", "opt_time", "opt_stamp")

INTEGER_RE = r"\A[+-]?[0-9]+\z"
DECIMAL2_RE = r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"
DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_RE = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
STAMP_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def comma_fields(line: Column) -> tuple[Column, Column]:
    """(fields array, field count) under the comma rule."""
    arr = F.split(line, ",", -1)
    trailing = F.length(line) - F.length(F.regexp_replace(line, r",+\z", ""))
    count = (F.when(line == F.lit(""), F.lit(1))
             .when(line.rlike(r"\A,+\z"), F.lit(0))
             .otherwise(F.size(arr) - trailing))
    return arr, count


def literal_fields(line: Column, delimiter: str) -> tuple[Column, Column]:
    """(fields array, field count) under the literal rule."""
    arr = F.split(line, re.escape(delimiter), -1)
    return arr, F.size(arr)


def _strict_integer(s: Column, spark_type: str) -> tuple[Column, Column]:
    typed = s.try_cast(spark_type)
    return s.rlike(INTEGER_RE) & typed.isNotNull(), typed


def _typed(kind: str, s: Column) -> tuple[Column, Column]:
    """(is valid, typed value) of one raw field."""
    if kind == TEXT:
        return F.lit(True), s
    if kind == LONG:
        return _strict_integer(s, "bigint")
    if kind == INT:
        return _strict_integer(s, "int")
    empty = s == F.lit("")
    if kind == OPT_TEXT:
        return F.lit(True), F.when(~empty, s)
    if kind == OPT_INT:
        ok, v = _strict_integer(s, "int")
        return empty | ok, F.when(~empty, v)
    if kind == OPT_DECIMAL2:
        v = s.try_cast("decimal(12,2)")
        return empty | (s.rlike(DECIMAL2_RE) & v.isNotNull()), F.when(~empty, v)
    if kind == OPT_DATE:
        v = F.try_to_timestamp(F.concat(s, F.lit(" 00:00:00 +00:00")),
                               F.lit("yyyy-MM-dd HH:mm:ss xxx")).cast("date")
        return empty | (s.rlike(DATE_RE) & v.isNotNull()), F.when(~empty, v)
    if kind == OPT_TIME:
        return empty | s.rlike(TIME_RE), F.when(~empty, s)
    if kind == OPT_STAMP:
        # An explicit +00:00 offset makes the value UTC whatever the session zone.
        v = F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss xxx"))
        return empty | (s.rlike(STAMP_RE) & v.isNotNull()), F.when(~empty, v)
    raise ValueError(f"unknown field kind {kind!r}")


def record_columns(line: Column, layout: Sequence[tuple[str, str]], split: str = "comma",
                   delimiter: str = ",") -> tuple[dict[str, Column], Column]:
    """Typed value expressions of ``layout`` and the reject reason (null when accepted)."""
    if split == "comma":
        arr, count = comma_fields(line)
    elif split == "literal":
        arr, count = literal_fields(line, delimiter)
    else:
        raise ValueError(f"unknown split rule {split!r}")
    values = {}
    reason = F.when(count < F.lit(len(layout)), F.lit("too_few_fields"))
    for i, (name, kind) in enumerate(layout):
        ok, typed = _typed(kind, F.get(arr, i))
        reason = reason.when(~ok, F.lit(f"bad_{name}"))
        values[name] = typed
    return values, reason


def parse_records(df: DataFrame, line_col: str, layout: Sequence[tuple[str, str]],
                  split: str = "comma", delimiter: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns of ``layout`` plus ``reason`` (null when the line is accepted).

    ``keep`` columns of the input are carried along (ids, the raw line).
    """
    values, reason = record_columns(F.col(line_col), layout, split, delimiter)
    staged = df.select(*keep, F.struct(*[v.alias(n) for n, v in values.items()]).alias("_f"),
                       reason.alias("reason"))
    return staged.select(*keep, *[F.col("_f").getField(n).alias(n) for n in values], "reason")


def accepted(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*columns, "reason")
