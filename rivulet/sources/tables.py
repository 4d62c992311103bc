"""Reading the event tables.

Each table is a Parquet dataset named ``<base>/<name>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(base, name))


def table_schema(spark: SparkSession, base: str, name: str) -> StructType:
    return read_table(spark, base, name).schema


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table's files with the table's fixed schema.

    A file source replays exactly the files of a micro-batch after a restart,
    which is what makes the streaming jobs' sinks idempotent.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(table_schema(spark, base, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # As a pattern that only this path matches, it may be a folder or a single
    # file, on any file system.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
