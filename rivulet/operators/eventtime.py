"""Event time, the shared watermark and late rows, for bounded input.

The watermark a row sees is the largest event time among rows that arrived
before it (smaller ``seq``, all keys together) minus the out-of-orderness
bound and one millisecond. A window of ``[start, start + size)`` closes once
the watermark reaches ``end - 1 ms``, so a row is dropped as late exactly when
``window_end <= max earlier time - bound``; being behind the watermark alone
is not enough. The "largest earlier time" is a global running maximum, which
the piecewise scan computes without sending every row to one task.

On a stream Spark applies the same closing rule, but advances the watermark
once per micro-batch; ``rivulet.streaming.sensors`` has that form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_PIECE, running_max_exclusive


def with_event_time(df: DataFrame, seq: str, ts_ms: str, size_ms: int, bound_ms: int,
                    piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Rows with non-null event time, plus the columns of the lateness rule.

    Adds ``_max_before`` (largest earlier event time, null for the first row),
    ``watermark_ms``, ``window_start_ms`` and ``is_late``.
    """
    timed = df.where(F.col(ts_ms).isNotNull())
    scanned = running_max_exclusive(timed, [], seq, ts_ms, "_max_before", piece_size)
    start = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
    return scanned.withColumns({
        "watermark_ms": F.col("_max_before") - F.lit(bound_ms + 1),
        "window_start_ms": start,
        "is_late": F.coalesce(start + F.lit(size_ms) <= F.col("_max_before") - F.lit(bound_ms),
                              F.lit(False)),
    })


def event_time_counts(df: DataFrame, keys: list[str], seq: str, ts_ms: str, size_ms: int,
                      bound_ms: int, piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Rows per (key, event-time window) after dropping late rows, with ``is_open``.

    A window is still open at the end of input when its end is beyond the
    final watermark (largest event time of all rows minus the bound).
    """
    timed = with_event_time(df, seq, ts_ms, size_ms, bound_ms, piece_size)
    final_max = df.where(F.col(ts_ms).isNotNull()).select(F.max(ts_ms)).scalar()
    counts = (timed.where(~F.col("is_late"))
              .groupBy(*keys, "window_start_ms").agg(F.count(F.lit(1)).alias("cnt")))
    end = F.col("window_start_ms") + F.lit(size_ms)
    return counts.select(*keys, F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis(end).alias("window_end"), "cnt",
                         (end > final_max - F.lit(bound_ms)).alias("is_open"))
