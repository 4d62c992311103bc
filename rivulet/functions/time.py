"""Time helpers: the bounds of windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_columns(window: Column | str) -> list[Column]:
    """``window_start`` and ``window_end`` out of a window struct."""
    w = col(window)
    return [w.getField("start").alias("window_start"), w.getField("end").alias("window_end")]
