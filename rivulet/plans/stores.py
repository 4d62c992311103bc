"""What the sensor sinks hold: key-value entries, lists, sets, hashes, documents, rows, messages.

Each job has two parts. The function here computes, as a DataFrame, the final
contents the target should hold after all input is written; it is the part a
test can compare. The writers in ``rivulet.sinks`` then move those rows from
the executors to the target, one connection per task. Payloads are JSON
objects of ``id``, ``ts`` and ``vc`` without null fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payload import reading_json
from rivulet.operators.running import DEFAULT_PIECE, row_number
from rivulet.sinks.database import upsert
from rivulet.sinks.topic import publish
from rivulet.sources.tables import read_table

HASH_NAME = "sensor"
INDEX_NAME = "sensor"
MAX_ID_LENGTH = 20
TOPIC_PARTITIONS = 4


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings").select("seq", "id", "ts", "vc")


def latest_readings(df: DataFrame) -> DataFrame:
    """Each id's reading with the largest seq.

    ``max_by`` over fixed-width values is a hash aggregate combined map-side,
    so a hot id costs one partial row per task before the shuffle.
    """
    return df.groupBy("id").agg(F.max_by("ts", "seq").alias("ts"), F.max_by("vc", "seq").alias("vc"))


def sensor_sum_store(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: ts of its first reading and the sum of its levels, as one JSON string entry."""
    df = _readings(spark, base)
    agg = df.groupBy("id").agg(F.min_by("ts", "seq").alias("ts"),
                               F.sum(F.col("vc").cast("bigint")).alias("vc"))
    return agg.select(F.col("id").alias("store_key"), reading_json().alias("value"))


def sensor_history_lists(spark: SparkSession, base: str, piece_size: int = DEFAULT_PIECE) -> DataFrame:
    """Every reading as a list element under its sensor id, at its 0-based arrival index."""
    numbered = row_number(_readings(spark, base), ["id"], "seq", "_rn", piece_size)
    return numbered.select(F.col("id").alias("store_key"), (F.col("_rn") - 1).alias("pos"),
                           reading_json().alias("value"))


def sensor_payload_sets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reading payloads per sensor id (re-delivered readings collapse)."""
    df = _readings(spark, base).select("id", "ts", "vc").distinct()
    return df.select(F.col("id").alias("store_key"), reading_json().alias("member"))


def sensor_latest_hash(spark: SparkSession, base: str) -> DataFrame:
    """One hash, one field per sensor id holding its latest reading."""
    latest = latest_readings(_readings(spark, base))
    return latest.select(F.lit(HASH_NAME).alias("hash_name"), F.col("id").alias("field"),
                         reading_json().alias("value"))


def sensor_search_index(spark: SparkSession, base: str) -> DataFrame:
    """One search document per sensor id holding its latest reading."""
    latest = latest_readings(_readings(spark, base))
    return latest.select(F.col("id").alias("doc_id"), reading_json().alias("source"))


def storable_readings(df: DataFrame) -> DataFrame:
    """Rows that fit the target table: ts and vc present, id at most 20 characters."""
    return df.where(F.col("ts").isNotNull() & F.col("vc").isNotNull()
                    & (F.length("id") <= F.lit(MAX_ID_LENGTH)))


def unstorable_readings(df: DataFrame) -> DataFrame:
    """The reject output: rows breaking the not-null or length rules, with the rule."""
    reason = (F.when(F.length("id") > F.lit(MAX_ID_LENGTH), F.lit("id_too_long"))
              .when(F.col("ts").isNull(), F.lit("null_ts")).when(F.col("vc").isNull(), F.lit("null_vc")))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def latest_storable(df: DataFrame) -> DataFrame:
    """Per (id, ts), the level of the latest storable arrival."""
    agg = storable_readings(df).groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    return agg.select("id", "ts", "vc")


def store_readings(df: DataFrame, connect: Callable, table: str = "readings",
                   rejects: str = "reading_rejects") -> None:
    """Upsert readings into a database ``table`` keyed by (id, ts), and the others into ``rejects`` by seq.

    Running it again changes nothing. ``connect`` opens a connection on an executor.
    """
    upsert(latest_storable(df), connect, table, ["id", "ts"])
    upsert(unstorable_readings(df), connect, rejects, ["seq"])


def sensor_readings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """What ``store_readings`` upserts into the table of readings."""
    return latest_storable(_readings(spark, base))


def sensor_upsert_rejects(spark: SparkSession, base: str) -> DataFrame:
    """What ``store_readings`` upserts into the table of rejects."""
    return unstorable_readings(_readings(spark, base))


def sensor_json_topic(spark: SparkSession, base: str) -> DataFrame:
    """One JSON message per reading, without a key."""
    return _readings(spark, base).select(reading_json().alias("value"))


def sensor_keyed_topic(spark: SparkSession, base: str) -> DataFrame:
    """One JSON message per reading keyed by sensor id (one partition per key, seq order)."""
    df = _readings(spark, base)
    return df.select(F.col("id").alias("msg_key"), reading_json().alias("value"))


def publish_by_sensor(readings: DataFrame, servers: str, topic: str) -> None:
    """Send the messages of ``sensor_keyed_topic``, each sensor's in ``seq`` order."""
    publish(readings.select("seq", "id", reading_json().alias("value")), servers, topic, key="id", order_by=["seq"])


def sensor_fixed_partition_topic(spark: SparkSession, base: str,
                                 partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """One JSON message per reading; every writer task sticks to one topic partition."""
    df = _readings(spark, base)
    return df.select(reading_json().alias("value"),
                     F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("topic_partition"))


def _json_sql(id_expr: str, ts_expr: str, vc_expr: str) -> str:
    """DuckDB text of the reading payload, leaving out null fields like ``to_json`` does."""
    return ("('{' || concat_ws(',', '\"id\":' || to_json(" + id_expr + "), "
            "CASE WHEN " + ts_expr + " IS NOT NULL THEN '\"ts\":' || (" + ts_expr + ") END, "
            "CASE WHEN " + vc_expr + " IS NOT NULL THEN '\"vc\":' || (" + vc_expr + ") END) || '}')")


JSON_ROW = _json_sql("id", "ts", "vc")
JSON_LATEST = _json_sql("id", "arg_max_null(ts, seq)", "arg_max_null(vc, seq)")


SENSOR_SUM_STORE_SQL = f"""
WITH a AS (
  SELECT id, arg_min_null(ts, seq) AS ts, sum(vc)::BIGINT AS vc FROM sensor_readings GROUP BY id
)
SELECT id AS store_key, {JSON_ROW} AS value FROM a
"""

SENSOR_HISTORY_LISTS_SQL = f"""
SELECT id AS store_key, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1)::BIGINT AS pos,
       {JSON_ROW} AS value
FROM sensor_readings
"""

SENSOR_PAYLOAD_SETS_SQL = f"""
SELECT DISTINCT id AS store_key, {JSON_ROW} AS member
FROM sensor_readings
"""

SENSOR_LATEST_HASH_SQL = f"""
SELECT 'sensor' AS hash_name, id AS field,
       {JSON_LATEST} AS value
FROM sensor_readings GROUP BY id
"""

SENSOR_SEARCH_INDEX_SQL = f"""
SELECT id AS doc_id, {JSON_LATEST} AS source
FROM sensor_readings GROUP BY id
"""

SENSOR_READINGS_UPSERT_SQL = f"""
SELECT id, ts, arg_max_null(vc, seq) AS vc FROM sensor_readings
WHERE ts IS NOT NULL AND vc IS NOT NULL AND length(id) <= 20 GROUP BY id, ts
"""

SENSOR_UPSERT_REJECTS_SQL = """
SELECT * FROM (SELECT seq, id, ts, vc, CASE WHEN length(id) > 20 THEN 'id_too_long' WHEN ts IS NULL THEN 'null_ts'
                                            WHEN vc IS NULL THEN 'null_vc' END AS reason FROM sensor_readings)
WHERE reason IS NOT NULL
"""

SENSOR_JSON_TOPIC_SQL = f"""
SELECT {JSON_ROW} AS value FROM sensor_readings
"""

SENSOR_KEYED_TOPIC_SQL = f"""
SELECT id AS msg_key, {JSON_ROW} AS value FROM sensor_readings
"""
