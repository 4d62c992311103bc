"""Search-index writer: documents with an id, sent in bulk requests per task.

The client factory returns an object with ``bulk(actions)`` taking a list of
``{"_index", "_id", "_source"}`` actions (the shape of an Elasticsearch bulk
helper). Indexing by id replaces the document, so replays are harmless.
``bulk_size`` is the number of actions per request; 1 flushes every document.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from rivulet.session import ship_package

BULK_SIZE = 1


def _index_rows(rows: Iterable, connect: Callable, index: str, bulk_size: int) -> None:
    client = connect()
    actions = []
    for doc_id, source in rows:
        actions.append({"_index": index, "_id": doc_id, "_source": json.loads(source)})
        if len(actions) >= bulk_size:
            client.bulk(actions)
            actions = []
    if actions:
        client.bulk(actions)


def write_documents(df: DataFrame, connect: Callable, index: str, bulk_size: int = BULK_SIZE) -> None:
    """Index rows of (doc_id, source JSON) into ``index``."""
    ship_package(df.sparkSession)
    df.select("doc_id", "source").foreachPartition(
        lambda rows: _index_rows(rows, connect, index, bulk_size))
