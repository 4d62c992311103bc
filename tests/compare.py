"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck_views(con, base: str):
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def run_sql(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    duck_views(con, base)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return ("num", round(v, 9) if not math.isnan(v) else "nan")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalize_rows(rows, json_cols=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same(spark_df, base: str, sql: str, json_cols=()):
    cols, expected = run_sql(base, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    g = normalize_rows(got, json_cols)
    e = normalize_rows(expected, json_cols)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; only in spark: {sorted(gs - es, key=repr)[:5]}; "
            f"only in sql: {sorted(es - gs, key=repr)[:5]}")
