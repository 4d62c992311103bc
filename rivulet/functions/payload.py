"""JSON payloads of records, as sent to stores, indexes and topics.

``to_json`` leaves out fields whose value is null and writes non-ASCII text as
is, which is the payload format of every sink of the library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_payload(*cols: str | Column) -> Column:
    return F.to_json(F.struct(*cols))


def reading_json() -> Column:
    """A sensor reading as ``{"id": ..., "ts": ..., "vc": ...}``."""
    return json_payload("id", "ts", "vc")
