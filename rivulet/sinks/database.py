"""Upserts into a relational table through a DB-API 2.0 connection, per task.

``upsert`` writes each partition in batches inside one transaction per batch
and retries a failed batch up to ``retries`` times before failing the task
(and so the job): rows are never silently dropped. The statement is the
standard ``INSERT ... ON CONFLICT (key) DO UPDATE`` form, understood by
PostgreSQL and SQLite; pass ``statement`` for other dialects (for MySQL,
``REPLACE INTO``). The connection factory runs on the executors, so it must
reach a database every executor can reach.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from rivulet.session import ship_package

RETRIES = 5
BATCH_ROWS = 1000


def upsert_statement(table: str, columns: Sequence[str], keys: Sequence[str],
                     keep: Sequence[str] = (), placeholder: str = "?") -> str:
    """``INSERT ... ON CONFLICT DO UPDATE``; ``keep`` columns keep their stored value."""
    cols = ", ".join(columns)
    marks = ", ".join(placeholder for _ in columns)
    updates = ", ".join(f"{c} = excluded.{c}" for c in columns if c not in keys and c not in keep)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return f"INSERT INTO {table} ({cols}) VALUES ({marks}) ON CONFLICT ({', '.join(keys)}) {action}"


def _write_rows(rows: Iterable, connect: Callable, statement: str, retries: int, batch_rows: int) -> None:
    conn = connect()
    try:
        batch = []
        for row in rows:
            batch.append(tuple(row))
            if len(batch) >= batch_rows:
                _flush(conn, statement, batch, retries)
                batch = []
        if batch:
            _flush(conn, statement, batch, retries)
    finally:
        conn.close()


def _flush(conn, statement: str, batch: list, retries: int) -> None:
    for attempt in range(retries + 1):
        try:
            cur = conn.cursor()
            cur.executemany(statement, batch)
            conn.commit()
            return
        except Exception:
            conn.rollback()
            if attempt == retries:
                raise
            time.sleep(min(0.05 * 2 ** attempt, 2.0))


def upsert(df: DataFrame, connect: Callable, table: str, keys: Sequence[str], keep: Sequence[str] = (),
           statement: str | None = None, retries: int = RETRIES, batch_rows: int = BATCH_ROWS) -> None:
    """Upsert every row of ``df`` into ``table`` keyed by ``keys``; columns in ``df`` order."""
    ship_package(df.sparkSession)
    stmt = statement or upsert_statement(table, df.columns, keys, keep)
    df.foreachPartition(lambda rows: _write_rows(rows, connect, stmt, retries, batch_rows))
