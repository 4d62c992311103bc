"""Key-value store writers (strings, lists, sets, hashes), one pipeline per task.

The client factory returns an object with the usual store commands
(``set``, ``rpush``, ``sadd``, ``hset``, ``llen`` and ``pipeline``), such as a
Redis client. The rows come from ``rivulet.plans.stores``: final contents, so
writing them twice changes nothing. List elements carry their 0-based
position; an element is appended only while the list is exactly that long,
so a replayed batch is not appended twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from rivulet.session import ship_package
from pyspark.sql import functions as F

PIPELINE_ROWS = 500


def _pipelined(rows: Iterable, connect: Callable, command: str) -> None:
    client = connect()
    pipe = client.pipeline()
    pending = 0
    for row in rows:
        getattr(pipe, command)(*row)
        pending += 1
        if pending >= PIPELINE_ROWS:
            pipe.execute()
            pending = 0
    if pending:
        pipe.execute()


def write_strings(df: DataFrame, connect: Callable) -> None:
    """``SET store_key value`` for rows of (store_key, value)."""
    ship_package(df.sparkSession)
    df.select("store_key", "value").foreachPartition(lambda rows: _pipelined(rows, connect, "set"))


def write_sets(df: DataFrame, connect: Callable) -> None:
    """``SADD store_key member`` for rows of (store_key, member)."""
    ship_package(df.sparkSession)
    df.select("store_key", "member").foreachPartition(lambda rows: _pipelined(rows, connect, "sadd"))


def write_hash(df: DataFrame, connect: Callable) -> None:
    """``HSET hash_name field value`` for rows of (hash_name, field, value)."""
    ship_package(df.sparkSession)
    df.select("hash_name", "field", "value").foreachPartition(lambda rows: _pipelined(rows, connect, "hset"))


def _append_lists(rows: Iterable, connect: Callable) -> None:
    client = connect()
    lengths: dict = {}
    for key, pos, value in rows:
        if key not in lengths:
            lengths[key] = int(client.llen(key))
        if pos == lengths[key]:
            client.rpush(key, value)
            lengths[key] += 1
        elif pos > lengths[key]:
            raise RuntimeError(f"list {key!r} is missing elements before position {pos}")


def write_lists(df: DataFrame, connect: Callable) -> None:
    """Append (store_key, pos, value) rows to lists in position order, idempotently.

    A list is appended by one task in order, since the store keeps one order
    per list; different lists are written in parallel.
    """
    ship_package(df.sparkSession)
    ordered = (df.select("store_key", "pos", "value").repartition(F.col("store_key"))
               .sortWithinPartitions("store_key", "pos"))
    ordered.foreachPartition(lambda rows: _append_lists(rows, connect))
