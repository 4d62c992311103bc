"""A message topic kept as files on shared storage, to which every batch is added exactly once.

Tasks write a batch's messages as a segment that nobody reads yet. A small manifest
then publishes it whole. It names the segment, where each partition now ends, and how
far the writer has read its own source, so output and progress can't disagree. A batch
that fails before its manifest leaves a segment that no reader ever sees. Of two writers
that publish the same batch, one gets an error.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.prefix import Agg, running
from rivulet.operators.running import DEFAULT_PIECE


@dataclass
class Manifest:
    """One published batch. ``ends`` has the next offset of each topic partition."""

    number: int
    segment: str | None
    ends: list[int]
    source: dict[int, int] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def read_manifests(spark: SparkSession, topic: str) -> list[Manifest]:
    """All published batches in order."""
    hadoop, files = _file_system(spark, topic)
    if not files.exists(hadoop.Path(f"{topic}/manifests")):
        return []
    found = [json.loads(row[0]) for row in spark.read.text(f"{topic}/manifests", wholetext=True).collect()]
    return sorted((Manifest(m["number"], m["segment"], m["ends"], {int(p): o for p, o in m["source"].items()})
                   for m in found), key=lambda m: m.number)


def publish_manifest(spark: SparkSession, topic: str, manifest: Manifest) -> None:
    """Make a batch visible in one step; fails if its number is taken."""
    hadoop, files = _file_system(spark, topic)
    staged = hadoop.Path(f"{topic}/staged/{uuid.uuid4().hex}.json")
    out = files.create(staged, False)
    out.write(bytearray(json.dumps(asdict(manifest)).encode()))
    out.close()
    files.mkdirs(hadoop.Path(f"{topic}/manifests"))
    target = files.makeQualified(hadoop.Path(f"{topic}/manifests/{manifest.number:012d}.json"))
    never_replace = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(staged), target, never_replace)


def append_messages(messages: DataFrame, topic: str, before: Manifest, key: str, order: Sequence[str],
                    source: dict[int, int], piece_size: int = DEFAULT_PIECE) -> Manifest:
    """Publish ``messages`` behind those of the manifest ``before``, and ``source`` as the progress made.

    Messages of one ``key`` share a partition. ``order`` are two whole numbers, such as partition
    and offset in the source, that no two messages have in common; offsets follow it.
    """
    spark, segment = messages.sparkSession, f"segments/{uuid.uuid4().hex}"
    placed = messages.withColumn("topic_partition", F.pmod(F.hash(key), F.lit(len(before.ends))))
    numbered = running(placed, ["topic_partition"], list(order), [Agg("nth_", "sum", F.lit(1).cast("bigint"))],
                       [F.col(order[0]), F.floor(F.col(order[1]) / piece_size)])
    base = F.get(F.array(*[F.lit(end).cast("bigint") for end in before.ends]), F.col("topic_partition"))
    numbered.withColumn("topic_offset", base + F.col("nth_") - 1).drop("nth_").write.parquet(f"{topic}/{segment}")
    ends = list(before.ends)
    written = spark.read.schema("topic_partition int, topic_offset bigint").parquet(f"{topic}/{segment}")
    for row in written.groupBy("topic_partition").agg(F.max("topic_offset").alias("last")).collect():
        ends[row["topic_partition"]] = row["last"] + 1
    manifest = Manifest(before.number + 1, segment, ends, source)
    publish_manifest(spark, topic, manifest)
    return manifest


def read_messages(spark: SparkSession, topic: str, schema: str) -> DataFrame:
    """All published messages with ``topic_partition`` and ``topic_offset``; ``schema`` names their other columns."""
    segments = [f"{topic}/{m.segment}" for m in read_manifests(spark, topic) if m.segment]
    columns = f"{schema}, topic_partition int, topic_offset bigint"
    return spark.read.schema(columns).parquet(*segments) if segments else spark.createDataFrame([], columns)
