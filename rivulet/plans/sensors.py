"""Water-level sensor jobs: totals, maps, running aggregates, windows, event time.

Sensor ids are compared exactly (case, spaces, tabs and Unicode form count).
Readings are ordered by ``seq``, their arrival position; processing-time
windows use ``arrival_ts``, event-time jobs use ``ts`` (epoch ms).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import running as R
from rivulet.operators import windows as W
from rivulet.operators.eventtime import event_time_counts, with_event_time
from rivulet.operators.partitioning import partition_by_key, partition_even, partition_random
from rivulet.operators.prefix import Agg, running, seq_pieces
from rivulet.plans.logs import SENSOR_FEED_ACCEPTED_SQL, sensor_feed_accepted
from rivulet.session import shuffle_tasks
from rivulet.sources.tables import read_table

WINDOW = "5 seconds"
SLIDE = "2 seconds"
GAP_SECONDS = 5
EVENT_WINDOW_MS = 5000
LATENESS_MS = 3000
QUANTILE_ACCURACY = 10000
PARTITIONS = 8
RISE_READINGS = 4
RISE_PIECE_MS = 60_000


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def sensor_vc_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final BIGINT sum of the non-null levels per sensor."""
    df = readings(spark, base)
    return df.groupBy("id").agg(F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))


def reading_vc_squares(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its squared level, computed exactly in BIGINT."""
    df = readings(spark, base)
    v = F.col("vc").cast("bigint")
    return df.select("seq", "id", (v * v).alias("vc_squared"))


def reading_square_cube_rows(spark: SparkSession, base: str) -> DataFrame:
    """Two rows per reading with a level: its square and its cube, as DECIMAL(38,0)."""
    df = readings(spark, base).where(F.col("vc").isNotNull())
    v = F.col("vc").cast("decimal(38,0)")
    powers = F.array(F.struct(F.lit(2).alias("power"), (v * v).cast("decimal(38,0)").alias("value")),
                     F.struct(F.lit(3).alias("power"), (v * v * v).cast("decimal(38,0)").alias("value")))
    return df.select("seq", F.inline(powers))


def sensor_union_all(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of typed readings and the accepted lines of the raw feed.

    Columns are matched by name after checking that names and types agree,
    since a union would otherwise widen mismatched types silently.
    """
    typed = readings(spark, base).select("id", "ts", "vc")
    feed = sensor_feed_accepted(read_table(spark, base, "sensor_feed")).select("id", "ts", "vc")
    return union_all(typed, feed)


def union_all(*frames: DataFrame) -> DataFrame:
    """Union keeping duplicates; every input must have the same column names and types."""
    first = frames[0]
    want = {f.name: f.dataType for f in first.schema.fields}
    for other in frames[1:]:
        have = {f.name: f.dataType for f in other.schema.fields}
        if have != want:
            raise ValueError(f"union inputs differ: {want} vs {have}")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def sensor_running_sum(spark: SparkSession, base: str, piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """Running level sum per sensor, one row per reading, ts of the sensor's first reading."""
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    out = R.running_value(df, ["id"], "seq", "vc", "sum", "vc_sum", carry_first=["ts"],
                          piece_size=piece_size)
    return out.select("seq", "id", "ts", "vc_sum")


def sensor_running_max(spark: SparkSession, base: str, piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    out = R.running_value(df, ["id"], "seq", "vc", "max", "vc_max", carry_first=["ts"],
                          piece_size=piece_size)
    return out.select("seq", "id", "ts", "vc_max")


def sensor_running_min(spark: SparkSession, base: str, piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    out = R.running_value(df, ["id"], "seq", "vc", "min", "vc_min", carry_first=["ts"],
                          piece_size=piece_size)
    return out.select("seq", "id", "ts", "vc_min")


def _extreme(spark, base, best: str, tie: str, piece_size: int) -> DataFrame:
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    out = R.running_extreme_row(df.withColumn("_seq", F.col("seq")), ["id"], "seq", "vc",
                                fields=["_seq", "ts", "vc"], best=best, tie=tie, prefix="best",
                                piece_size=piece_size)
    return out.select("seq", "id", F.col("best_seq"), F.col("bestts").alias("best_ts"),
                      F.col("bestvc").alias("best_vc"))


def sensor_running_max_by(spark: SparkSession, base: str, tie: str = "first",
                          piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """For every reading, the sensor's reading with the highest level so far."""
    return _extreme(spark, base, "max", tie, piece_size)


def sensor_running_min_by(spark: SparkSession, base: str, tie: str = "first",
                          piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """For every reading, the sensor's reading with the lowest level so far."""
    return _extreme(spark, base, "min", tie, piece_size)


def sensor_running_reduce(spark: SparkSession, base: str, piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """Running fold adding levels and carrying the latest reading's ts."""
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    out = R.running_reduce_sum(df, ["id"], "seq", "vc", "vc_sum", piece_size=piece_size)
    return out.select("seq", "id", "ts", "vc_sum")


def sensor_running_total_all(spark: SparkSession, base: str,
                             piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """Running level total over all sensors together, one row per reading."""
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    out = R.running_total(df, "seq", "vc", "total_so_far", piece_size=piece_size)
    return out.select("seq", "id", "ts", "total_so_far")


def sensor_window_collect(spark: SparkSession, base: str) -> DataFrame:
    """Readings of each sensor per 5-second arrival window, as seq and level lists."""
    df = readings(spark, base).select("seq", "arrival_ts", "id", "vc")
    return W.window_collect(df, ["id"], "arrival_ts", WINDOW, ["seq"], {"seqs": "seq", "vcs": "vc"})


def sensor_window_sliding_collect(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 5-second arrival windows starting every 2 seconds."""
    df = readings(spark, base).select("seq", "arrival_ts", "id")
    return W.window_collect(df, ["id"], "arrival_ts", WINDOW, ["seq"], {"seqs": "seq"}, slide=SLIDE)


def sensor_window_average(spark: SparkSession, base: str) -> DataFrame:
    """Mean level per sensor per 5-second arrival window."""
    df = readings(spark, base).select("arrival_ts", "id", "vc")
    return W.window_average(df, ["id"], "arrival_ts", WINDOW, "vc", "vc_avg")


def sensor_session_collect(spark: SparkSession, base: str, piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """Arrival-time sessions per sensor closed by a 5-second gap.

    ``seq`` rises with the arrival time, so pieces of ``seq`` bound the rows of a busy sensor.
    """
    df = readings(spark, base).select("seq", "arrival_ts", "id")
    out = W.session_collect(df, ["id"], "arrival_ts", GAP_SECONDS, "seq", {"seqs": "seq"},
                            pieces=seq_pieces("seq", piece_size))
    return out.withColumnRenamed("n_rows", "n_readings")


def sensor_count_tumbling(spark: SparkSession, base: str, piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """Per sensor, every three consecutive readings form a window; the tail never fires."""
    df = readings(spark, base).select("seq", "id", "vc")
    return W.count_tumbling(df, ["id"], "seq", 3, {"seqs": "seq", "vcs": "vc"}, piece_size)


def sensor_count_sliding(spark: SparkSession, base: str, piece_size: int = R.DEFAULT_PIECE) -> DataFrame:
    """Per sensor, on every second reading, the last five readings or fewer."""
    df = readings(spark, base).select("seq", "id")
    return W.count_sliding(df, ["id"], "seq", 5, 2, {"seqs": "seq"}, piece_size)


def sensor_vc_quantiles_approx(spark: SparkSession, base: str,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 95th percentile of the level per sensor.

    ``percentile_approx`` keeps a bounded sketch per sensor, merged across
    partitions; with accuracy 10,000 the rank error is at most n/10,000.
    """
    df = readings(spark, base).select("id", "vc")
    q = F.percentile_approx("vc", [0.5, 0.95], accuracy)
    grouped = df.groupBy("id").agg(F.count("vc").alias("n"), q.alias("_q"))
    return grouped.select("id", "n", F.col("_q")[0].cast("int").alias("p50"),
                          F.col("_q")[1].cast("int").alias("p95"))


def readings_partition_by_key(spark: SparkSession, base: str, n: int = PARTITIONS) -> DataFrame:
    """Readings co-located by level parity ('even', 'odd', 'none' for null)."""
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    parity = (F.when(F.col("vc").isNull(), F.lit("none"))
              .when(F.pmod(F.col("vc"), F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd")))
    return partition_by_key(df, parity, n, "parity").select("seq", "id", "ts", "vc", "parity", "part_no")


def readings_partition_random(spark: SparkSession, base: str, n: int = PARTITIONS,
                              seed: int = 0) -> DataFrame:
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    return partition_random(df, "seq", n, seed).select("seq", "id", "ts", "vc", "part_no")


def readings_partition_even(spark: SparkSession, base: str, n: int = PARTITIONS) -> DataFrame:
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    return partition_even(df, "seq", n).select("seq", "id", "ts", "vc", "part_no")


def _ends_of_rises(rows: DataFrame, keys: list[str], end_vc: str, n: Column, opens: Column) -> DataFrame:
    """The last row of each rise within ``keys``, with the rise's ``start`` and ``n_readings``.

    Rows are readings, or rises of ``n`` readings from ``vc`` at ``ts`` and ``seq`` up to ``end_vc``. One goes on
    with the rise before it if it starts higher, unless it ``opens`` anyway. ``start.earlier`` counts the readings
    before a rise, and ``is_last`` is true for the last rise.
    """
    order = [F.col("ts").asc(), F.col("seq").asc()]
    before = running(rows, keys, order, [Agg("before", "last", F.col(end_vc), by=F.col("seq")),
                                         Agg("earlier", "sum", n)], exclusive=True)
    opened = before.withColumn("earlier", F.coalesce("earlier", F.lit(0))).withColumn(
        "opens", opens | F.col("before").isNull() | (F.col("vc") <= F.col("before")))
    start = F.when(F.col("opens"), F.struct("earlier", "ts", "seq", "vc"))
    started = running(opened, keys, order, [Agg("start", "max", start)])
    next_opens = F.lead("opens").over(Window.partitionBy(*keys).orderBy(*order))
    return (started.withColumn("next_opens", next_opens).where("next_opens is null or next_opens")
            .withColumn("n_readings", F.col("earlier") + n - F.col("start.earlier"))
            .withColumn("is_last", F.col("next_opens").isNull()))


def sensor_rise_alerts(spark: SparkSession, base: str, least: int = RISE_READINGS,
                       piece_ms: int = RISE_PIECE_MS) -> DataFrame:
    """Stretches of at least ``least`` readings, in event-time order, over which a sensor's level kept rising.

    Rises are first found within pieces of event time, so that a busy sensor is spread over tasks.
    Only the first and the last rise of a piece can go on in another one; they alone meet by sensor.
    Both exchanges use all shuffle partitions: fewer and larger ones would have to spill while they sort.
    """
    tasks = shuffle_tasks(spark)
    piece = F.floor(F.col("ts") / piece_ms)
    known = (readings(spark, base).where("ts is not null and vc is not null").select("id", "ts", "vc", "seq")
             .repartition(tasks, "id", piece).withColumn("piece", piece)
             .groupBy("id", "piece", "ts", "vc").agg(F.min("seq").alias("seq")))
    parts = _ends_of_rises(known, ["id", "piece"], "vc", F.lit(1), F.lit(False))
    is_new = F.col("start.earlier") > 0
    inner = is_new & ~F.col("is_last")
    open_parts = parts.where(~inner | (F.col("n_readings") >= least)).select(
        "id", F.when(inner, F.col("piece")).alias("inner_piece"), is_new.alias("is_new"), "start.ts", "start.seq",
        "start.vc", F.col("ts").alias("end_ts"), F.col("vc").alias("end_vc"), F.col("n_readings").alias("n")
    ).repartition(tasks, "id", "inner_piece")
    rises = _ends_of_rises(open_parts, ["id", "inner_piece"], "end_vc", F.col("n"), F.col("is_new"))
    return rises.where(F.col("n_readings") >= least).select(
        "id", F.col("start.seq").alias("start_seq"), F.col("start.ts").alias("start_ts"), "end_ts",
        F.col("start.vc").alias("start_vc"), "end_vc", "n_readings")


def sensor_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Event time of each reading and the shared watermark it sees (3-second bound)."""
    df = readings(spark, base).select("seq", "id", "ts")
    timed = with_event_time(df, "seq", "ts", EVENT_WINDOW_MS, LATENESS_MS)
    return timed.select("seq", "id", F.timestamp_millis("ts").alias("event_time"),
                        F.timestamp_millis("watermark_ms").alias("watermark"))


def sensor_event_time_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor per 5-second event-time window, late readings dropped."""
    df = readings(spark, base).select("seq", "id", "ts")
    return event_time_counts(df, ["id"], "seq", "ts", EVENT_WINDOW_MS, LATENESS_MS)


def sensor_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings dropped by the event-time count because their window had closed."""
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    timed = with_event_time(df, "seq", "ts", EVENT_WINDOW_MS, LATENESS_MS)
    return timed.where(F.col("is_late")).select(
        "seq", "id", "ts", "vc", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("watermark_ms").alias("watermark"))


SENSOR_VC_TOTALS_SQL = """
SELECT id, sum(vc)::BIGINT AS vc_sum FROM sensor_readings GROUP BY id
"""

READING_VC_SQUARES_SQL = """
SELECT seq, id, (vc::BIGINT * vc::BIGINT) AS vc_squared FROM sensor_readings
"""

READING_SQUARE_CUBE_ROWS_SQL = """
SELECT seq, 2 AS power, (vc::HUGEINT * vc)::DECIMAL(38,0) AS value FROM sensor_readings WHERE vc IS NOT NULL
UNION ALL
SELECT seq, 3 AS power, (vc::HUGEINT * vc * vc)::DECIMAL(38,0) AS value FROM sensor_readings WHERE vc IS NOT NULL
"""

_FIRST_TS = "first_value(ts) OVER (PARTITION BY id ORDER BY seq)"
_RUN = "OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

SENSOR_RUNNING_SUM_SQL = f"""
SELECT seq, id, {_FIRST_TS} AS ts, (sum(vc) {_RUN})::BIGINT AS vc_sum FROM sensor_readings
"""
SENSOR_RUNNING_MAX_SQL = f"""
SELECT seq, id, {_FIRST_TS} AS ts, max(vc) {_RUN} AS vc_max FROM sensor_readings
"""
SENSOR_RUNNING_MIN_SQL = f"""
SELECT seq, id, {_FIRST_TS} AS ts, min(vc) {_RUN} AS vc_min FROM sensor_readings
"""
SENSOR_RUNNING_REDUCE_SQL = f"""
SELECT seq, id, ts, (sum(vc) {_RUN})::BIGINT AS vc_sum FROM sensor_readings
"""
SENSOR_RUNNING_TOTAL_ALL_SQL = """
SELECT seq, id, ts, (sum(vc) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
       AS total_so_far FROM sensor_readings
"""
SENSOR_RUNNING_MAX_BY_SQL = f"""
WITH b AS (
  SELECT seq, id, max(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 't': -seq, 's': seq, 'ts': ts}} END) {_RUN} AS best
  FROM sensor_readings
)
SELECT seq, id, best.s AS best_seq, best.ts AS best_ts, best.v AS best_vc FROM b
"""
SENSOR_RUNNING_MIN_BY_SQL = f"""
WITH b AS (
  SELECT seq, id, min(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 't': seq, 's': seq, 'ts': ts}} END) {_RUN} AS best
  FROM sensor_readings
)
SELECT seq, id, best.s AS best_seq, best.ts AS best_ts, best.v AS best_vc FROM b
"""

SENSOR_WINDOW_COLLECT_SQL = """
SELECT id, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 + 5000000) AS window_end,
       list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_WINDOW_SLIDING_COLLECT_SQL = """
WITH r AS (SELECT seq, id, epoch_us(arrival_ts) AS us FROM sensor_readings),
s AS (
  SELECT seq, id, us, unnest(range(((us - 5000000) // 2000000 + 1) * 2000000, us + 1, 2000000)) AS ws
  FROM r
)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       list(seq ORDER BY seq) AS seqs
FROM s GROUP BY id, ws
"""

SENSOR_WINDOW_AVERAGE_SQL = """
SELECT id, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 + 5000000) AS window_end,
       (sum(vc::BIGINT) / count(vc))::DOUBLE AS vc_avg
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_SESSION_COLLECT_SQL = """
WITH o AS (
  SELECT seq, id, arrival_ts,
         CASE WHEN lag(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts, seq) IS NULL
                OR arrival_ts - lag(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts, seq) > INTERVAL 5 SECOND
              THEN 1 ELSE 0 END AS brk
  FROM sensor_readings
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS sid FROM o
)
SELECT id, min(arrival_ts)::TIMESTAMP AS session_start, (max(arrival_ts) + INTERVAL 5 SECOND)::TIMESTAMP AS session_end,
       list(seq ORDER BY arrival_ts, seq) AS seqs, count(*)::BIGINT AS n_readings
FROM s GROUP BY id, sid
"""

SENSOR_COUNT_TUMBLING_SQL = """
WITH n AS (SELECT seq, id, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings),
g AS (SELECT id, ((rn - 1) // 3 + 1)::BIGINT AS window_no, list(seq ORDER BY seq) AS seqs,
             list(vc ORDER BY seq) AS vcs, count(*) AS c FROM n GROUP BY 1, 2)
SELECT id, window_no, seqs, vcs FROM g WHERE c = 3
"""

SENSOR_COUNT_SLIDING_SQL = """
WITH n AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings)
SELECT a.id, (a.rn // 2)::BIGINT AS fire_no, list(b.seq ORDER BY b.seq) AS seqs
FROM n a JOIN n b ON a.id = b.id AND b.rn BETWEEN a.rn - 4 AND a.rn
WHERE a.rn % 2 = 0
GROUP BY a.id, a.rn
"""

SENSOR_WATERMARK_SQL = """
WITH t AS (
  SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings WHERE ts IS NOT NULL
)
SELECT seq, id, make_timestamp(ts * 1000) AS event_time, make_timestamp((m - 3001) * 1000) AS watermark FROM t
"""

_LATE = """
WITH t AS (
  SELECT seq, id, ts, vc, ts - ts % 5000 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings WHERE ts IS NOT NULL
)
"""

SENSOR_EVENT_TIME_COUNTS_SQL = _LATE + """
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*)::BIGINT AS cnt,
       (ws + 5000 > (SELECT max(ts) FROM sensor_readings) - 3000) AS is_open
FROM t WHERE NOT coalesce(ws + 5000 <= m - 3000, false)
GROUP BY id, ws
"""

SENSOR_LATE_READINGS_SQL = _LATE + """
SELECT seq, id, ts, vc, make_timestamp(ws * 1000) AS window_start, make_timestamp((m - 3001) * 1000) AS watermark
FROM t WHERE coalesce(ws + 5000 <= m - 3000, false)
"""

SENSOR_UNION_ALL_SQL = f"""
SELECT id, ts, vc FROM sensor_readings
UNION ALL
SELECT id, ts, vc FROM ({SENSOR_FEED_ACCEPTED_SQL})
"""

SENSOR_RISE_ALERTS_SQL = """
WITH d AS (SELECT id, ts, vc, min(seq) AS seq FROM sensor_readings
           WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY id, ts, vc),
b AS (SELECT *, coalesce(vc <= lag(vc) OVER (PARTITION BY id ORDER BY ts, seq), true)::INT AS starts FROM d),
s AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS stretch FROM b)
SELECT id, arg_min(seq, (ts, seq)) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       min(vc) AS start_vc, max(vc) AS end_vc, count(*) AS n_readings
FROM s GROUP BY id, stretch HAVING count(*) >= 4
"""
