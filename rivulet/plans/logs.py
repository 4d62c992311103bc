"""Typed loading of raw log lines and of the sensor message feed, with quarantine.

Every loader returns accepted rows as a typed table and, separately, rejected
lines with the first failing check, so that accepted plus rejected lines
always equal the input lines. ``write_loaded`` writes both
outputs; the loaders of single kinds call it and return the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import parse as P
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table

# Field layouts of the log kinds, in file order; the prefix selects the kind.
AD_CLICKS = ("ad_clicks/", "comma", [("user_id", P.LONG), ("ad_id", P.LONG), ("province", P.TEXT),
                                     ("city", P.TEXT), ("ts", P.LONG)])
ORDER_LOG = ("order_log/", "comma", [("order_id", P.LONG), ("event_type", P.TEXT), ("tx_id", P.TEXT),
                                     ("event_time", P.LONG)])
RECEIPT_LOG = ("receipt_log/", "comma", [("tx_id", P.TEXT), ("pay_channel", P.TEXT),
                                         ("event_time", P.LONG)])
BEHAVIOR_LOG = ("behavior_log/", "comma", [("user_id", P.LONG), ("item_id", P.LONG),
                                           ("category_id", P.INT), ("behavior", P.TEXT),
                                           ("ts", P.LONG)])
RECORDS = ("records/", "literal", [("label", P.OPT_TEXT), ("qty", P.OPT_INT), ("amount", P.OPT_DECIMAL2),
                                   ("day", P.OPT_DATE), ("time_of_day", P.OPT_TIME),
                                   ("stamp", P.OPT_STAMP)])
RECORD_DELIMITER = "|@|"
KINDS = (AD_CLICKS, ORDER_LOG, RECEIPT_LOG, BEHAVIOR_LOG, RECORDS)

FEED_LAYOUT = [("id", P.TEXT), ("ts", P.LONG), ("vc", P.INT)]
KEY_VALUE_LAYOUT = [("key", P.TEXT), ("value", P.LONG)]


def parse_kind(lines: DataFrame, kind, keep=("line_id",)) -> DataFrame:
    prefix, split, layout = kind
    selected = lines.where(F.col("file_name").startswith(prefix))
    return P.parse_records(selected, "line", layout, split=split, delimiter=RECORD_DELIMITER,
                           keep=keep)


def load_kind(spark: SparkSession, base: str, kind, work: str | None = None) -> DataFrame:
    """Load one log kind: write its typed table and its quarantine, return the typed rows.

    Both go to a new folder, ``accepted`` and ``rejects`` under ``work``.
    """
    work = work or new_work_dir(spark, "log-load")
    write_loaded(spark, base, kind, f"{work}/accepted", f"{work}/rejects")
    return spark.read.parquet(f"{work}/accepted")


def ad_click_csv_parse(spark: SparkSession, base: str) -> DataFrame:
    return load_kind(spark, base, AD_CLICKS)


def order_log_csv_parse(spark: SparkSession, base: str) -> DataFrame:
    return load_kind(spark, base, ORDER_LOG)


def receipt_log_csv_parse(spark: SparkSession, base: str) -> DataFrame:
    return load_kind(spark, base, RECEIPT_LOG)


def behavior_log_csv_parse(spark: SparkSession, base: str) -> DataFrame:
    return load_kind(spark, base, BEHAVIOR_LOG)


def delimited_record_parse(spark: SparkSession, base: str) -> DataFrame:
    return load_kind(spark, base, RECORDS)


def log_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines of all five kinds with their first failing check.

    One scan: the file-name prefix picks the kind, and that kind's layout
    gives the reason. Lines of other prefixes are left out.
    """
    lines = read_table(spark, base, "log_lines")
    reason = None
    for prefix, split, layout in KINDS:
        _, kind_reason = P.record_columns(F.col("line"), layout, split, RECORD_DELIMITER)
        is_kind = F.col("file_name").startswith(prefix)
        reason = F.when(is_kind, kind_reason) if reason is None else reason.when(is_kind, kind_reason)
    return (lines.select("line_id", "file_name", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_loaded(spark: SparkSession, base: str, kind, accepted_path: str, rejects_path: str) -> None:
    """Write one kind's accepted rows and its quarantine as two new Parquet tables.

    Both paths must not exist yet; existing data is never replaced.
    """
    names = [n for n, _ in kind[2]]
    parsed = parse_kind(read_table(spark, base, "log_lines"), kind,
                        keep=("line_id", "file_name", "line_no", "line"))
    P.accepted(parsed, ["line_id", *names]).write.mode("errorifexists").parquet(accepted_path)
    P.rejected(parsed, ["line_id", "file_name", "line_no", "line"]).write.mode("errorifexists").parquet(
        rejects_path)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Sensor feed lines parsed into (id, ts, vc) with ``reason`` (null when accepted)."""
    return P.parse_records(feed, "line", FEED_LAYOUT, keep=("feed_offset", "line"))


def parse_key_values(lines: DataFrame, line_col: str = "value", keep=()) -> DataFrame:
    """Lines such as ``a 2`` typed into (key, value) with ``reason``; works on streams too."""
    return P.parse_records(lines, line_col, KEY_VALUE_LAYOUT, split="literal", delimiter=" ", keep=keep)


def sensor_feed_accepted(feed: DataFrame) -> DataFrame:
    return P.accepted(parse_feed(feed), ["feed_offset", "id", "ts", "vc"])


def sensor_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines that fail parsing, as stored, with the first reason."""
    return P.rejected(parse_feed(read_table(spark, base, "sensor_feed")), ["feed_offset", "line"])


def _split_sql(col: str) -> str:
    return f"string_split({col}, ',')"


def _comma_count_sql(col: str) -> str:
    return (f"CASE WHEN {col} = '' THEN 1 WHEN regexp_full_match({col}, ',+') THEN 0 "
            f"ELSE len(string_split(rtrim({col}, ','), ',')) END")


def _strict_sql(field: str, typ: str) -> str:
    return f"(regexp_full_match({field}, '[+-]?[0-9]+') AND TRY_CAST({field} AS {typ}) IS NOT NULL)"


def _kind_sql(kind, keep: str) -> str:
    prefix, split, layout = kind
    if split == "comma":
        arr, count = _split_sql("line"), _comma_count_sql("line")
    else:
        arr, count = "string_split(line, '|@|')", "len(string_split(line, '|@|'))"
    fields = {name: f"{arr}[{i + 1}]" for i, (name, _) in enumerate(layout)}
    checks = []
    values = []
    for name, kind_name in layout:
        f = fields[name]
        if kind_name == P.TEXT:
            values.append(f"{f} AS {name}")
        elif kind_name == P.LONG:
            checks.append((name, _strict_sql(f, "BIGINT")))
            values.append(f"TRY_CAST({f} AS BIGINT) AS {name}")
        elif kind_name == P.INT:
            checks.append((name, _strict_sql(f, "INTEGER")))
            values.append(f"TRY_CAST({f} AS INTEGER) AS {name}")
        elif kind_name == P.OPT_TEXT:
            values.append(f"NULLIF({f}, '') AS {name}")
        elif kind_name == P.OPT_INT:
            checks.append((name, f"({f} = '' OR {_strict_sql(f, 'INTEGER')})"))
            values.append(f"TRY_CAST(NULLIF({f}, '') AS INTEGER) AS {name}")
        elif kind_name == P.OPT_DECIMAL2:
            checks.append((name, f"({f} = '' OR (regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') "
                                 f"AND TRY_CAST({f} AS DECIMAL(12,2)) IS NOT NULL))"))
            values.append(f"TRY_CAST(NULLIF({f}, '') AS DECIMAL(12,2)) AS {name}")
        elif kind_name == P.OPT_DATE:
            checks.append((name, f"({f} = '' OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                                 f"AND TRY_STRPTIME({f}, '%Y-%m-%d') IS NOT NULL))"))
            values.append(f"TRY_STRPTIME(NULLIF({f}, ''), '%Y-%m-%d')::DATE AS {name}")
        elif kind_name == P.OPT_TIME:
            checks.append((name, f"({f} = '' OR regexp_full_match({f}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))"))
            values.append(f"NULLIF({f}, '') AS {name}")
        elif kind_name == P.OPT_STAMP:
            checks.append((name, f"({f} = '' OR (regexp_full_match({f}, "
                                 f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
                                 f"AND TRY_STRPTIME({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL))"))
            values.append(f"TRY_STRPTIME(NULLIF({f}, ''), '%Y-%m-%d %H:%M:%S') AS {name}")
    reason = f"CASE WHEN {count} < {len(layout)} THEN 'too_few_fields' " + " ".join(
        f"WHEN NOT coalesce({c}, false) THEN 'bad_{n}'" for n, c in checks) + " END"
    return (f"SELECT {keep}, {', '.join(values)}, {reason} AS reason FROM log_lines "
            f"WHERE starts_with(file_name, '{prefix}')")


def _accepted_sql(kind) -> str:
    names = ", ".join(n for n, _ in kind[2])
    return f"SELECT line_id, {names} FROM ({_kind_sql(kind, 'line_id')}) WHERE reason IS NULL"


AD_CLICK_CSV_PARSE_SQL = _accepted_sql(AD_CLICKS)
ORDER_LOG_CSV_PARSE_SQL = _accepted_sql(ORDER_LOG)
RECEIPT_LOG_CSV_PARSE_SQL = _accepted_sql(RECEIPT_LOG)
BEHAVIOR_LOG_CSV_PARSE_SQL = _accepted_sql(BEHAVIOR_LOG)
DELIMITED_RECORD_PARSE_SQL = _accepted_sql(RECORDS)
LOG_LINE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT line_id, file_name, line_no, line, reason FROM "
    f"({_kind_sql(k, 'line_id, file_name, line_no, line')}) WHERE reason IS NOT NULL" for k in KINDS)

SENSOR_FEED_REJECTS_SQL = f"""
SELECT feed_offset, line, CASE
  WHEN {_comma_count_sql('line')} < 3 THEN 'too_few_fields'
  WHEN NOT coalesce({_strict_sql(_split_sql('line') + '[2]', 'BIGINT')}, false) THEN 'bad_ts'
  WHEN NOT coalesce({_strict_sql(_split_sql('line') + '[3]', 'INTEGER')}, false) THEN 'bad_vc'
END AS reason
FROM sensor_feed
WHERE reason IS NOT NULL
"""

SENSOR_FEED_ACCEPTED_SQL = f"""
SELECT feed_offset, {_split_sql('line')}[1] AS id, TRY_CAST({_split_sql('line')}[2] AS BIGINT) AS ts,
       TRY_CAST({_split_sql('line')}[3] AS INTEGER) AS vc
FROM sensor_feed
WHERE feed_offset NOT IN (SELECT feed_offset FROM ({SENSOR_FEED_REJECTS_SQL}))
"""
