"""Writers deliver exactly the computed contents, and writing twice changes nothing.

No live key-value store or search engine is available to the tests, so the
clients below are stand-ins made up for the test: they keep the commands'
effects in a SQLite file that every Spark task can open.
"""

from __future__ import annotations

import json
import sqlite3
import tempfile

import pytest

from rivulet.plans import stores
from rivulet.sinks import database, keyvalue, search
from rivulet.sources.tables import read_table
from rivulet.streaming import sensors


class StoreClient:
    """Stand-in key-value client (strings, lists, sets, hashes) kept in SQLite."""

    def __init__(self, path):
        self.conn = sqlite3.connect(path, timeout=60, isolation_level=None)
        self.conn.executescript(
            "CREATE TABLE IF NOT EXISTS kv (k TEXT PRIMARY KEY, v TEXT);"
            "CREATE TABLE IF NOT EXISTS lists (k TEXT, i INTEGER, v TEXT, PRIMARY KEY (k, i));"
            "CREATE TABLE IF NOT EXISTS sets (k TEXT, m TEXT, PRIMARY KEY (k, m));"
            "CREATE TABLE IF NOT EXISTS hashes (h TEXT, f TEXT, v TEXT, PRIMARY KEY (h, f));")

    def pipeline(self):
        return self

    def execute(self):
        return []

    def set(self, k, v):
        self.conn.execute("INSERT OR REPLACE INTO kv VALUES (?, ?)", (k, v))

    def sadd(self, k, m):
        self.conn.execute("INSERT OR IGNORE INTO sets VALUES (?, ?)", (k, m))

    def hset(self, h, f, v):
        self.conn.execute("INSERT OR REPLACE INTO hashes VALUES (?, ?, ?)", (h, f, v))

    def llen(self, k):
        return self.conn.execute("SELECT count(*) FROM lists WHERE k = ?", (k,)).fetchone()[0]

    def rpush(self, k, v):
        self.conn.execute("INSERT INTO lists VALUES (?, (SELECT count(*) FROM lists WHERE k = ?), ?)", (k, k, v))


class IndexClient:
    """Stand-in search client: bulk index actions replace documents by id."""

    def __init__(self, path):
        self.conn = sqlite3.connect(path, timeout=60, isolation_level=None)
        self.conn.execute("CREATE TABLE IF NOT EXISTS docs (idx TEXT, id TEXT, src TEXT, PRIMARY KEY (idx, id))")

    def bulk(self, actions):
        self.conn.executemany("INSERT OR REPLACE INTO docs VALUES (?, ?, ?)",
                              [(a["_index"], a["_id"], json.dumps(a["_source"], sort_keys=True)) for a in actions])


def _norm_json(v):
    return json.dumps(json.loads(v), sort_keys=True)


@pytest.fixture()
def db_path():
    return tempfile.mkdtemp(prefix="rivulet-sink-test-") + "/store.sqlite"


def test_key_value_writers_replay_safely(spark, sf001, db_path):
    path = db_path
    strings = stores.sensor_sum_store(spark, sf001)
    lists = stores.sensor_history_lists(spark, sf001)
    sets = stores.sensor_payload_sets(spark, sf001)
    hashes = stores.sensor_latest_hash(spark, sf001)
    for _ in range(2):
        keyvalue.write_strings(strings, lambda: StoreClient(path))
        keyvalue.write_lists(lists, lambda: StoreClient(path))
        keyvalue.write_sets(sets, lambda: StoreClient(path))
        keyvalue.write_hash(hashes, lambda: StoreClient(path))
    conn = StoreClient(path).conn
    assert sorted(conn.execute("SELECT k, v FROM kv")) == sorted((r.store_key, r.value) for r in strings.collect())
    assert sorted(conn.execute("SELECT k, i, v FROM lists")) == sorted(tuple(r) for r in lists.collect())
    assert sorted(conn.execute("SELECT k, m FROM sets")) == sorted(tuple(r) for r in sets.collect())
    assert sorted(conn.execute("SELECT h, f, v FROM hashes")) == sorted(tuple(r) for r in hashes.collect())


def test_search_writer_bulk_sizes(spark, sf001, db_path):
    docs = stores.sensor_search_index(spark, sf001)
    for bulk in (1, 7):
        search.write_documents(docs, lambda: IndexClient(db_path), "sensor", bulk_size=bulk)
    got = sorted(IndexClient(db_path).conn.execute("SELECT id, src FROM docs"))
    assert got == sorted((r.doc_id, _norm_json(r.source)) for r in docs.collect())


def test_database_upsert_latest_wins_and_retries(spark, sf001, db_path):
    with sqlite3.connect(db_path) as conn:
        conn.execute("CREATE TABLE readings (id VARCHAR(20) NOT NULL, ts BIGINT NOT NULL, vc INT NOT NULL, "
                     "PRIMARY KEY (id, ts))")
    rows = stores.sensor_readings_upsert(spark, sf001)

    def connect():
        return sqlite3.connect(db_path, timeout=60)

    database.upsert(rows, connect, "readings", keys=["id", "ts"])
    database.upsert(rows, connect, "readings", keys=["id", "ts"])
    got = sorted(sqlite3.connect(db_path).execute("SELECT id, ts, vc FROM readings"))
    assert got == sorted(tuple(r) for r in rows.collect())


def test_database_upsert_fails_instead_of_dropping(spark, db_path):
    with sqlite3.connect(db_path) as conn:
        conn.execute("CREATE TABLE t (id TEXT PRIMARY KEY, vc INT NOT NULL)")
    bad = spark.createDataFrame([("a", None)], "id string, vc int")
    with pytest.raises(Exception):
        database.upsert(bad, lambda: sqlite3.connect(db_path), "t", keys=["id"], retries=1)


def test_readings_and_rejects_are_stored_together(spark, odd_dir, db_path):
    with sqlite3.connect(db_path) as conn:
        conn.execute("CREATE TABLE readings (id VARCHAR(20) NOT NULL, ts BIGINT NOT NULL, vc INT NOT NULL, "
                     "PRIMARY KEY (id, ts))")
        conn.execute("CREATE TABLE reading_rejects (seq BIGINT PRIMARY KEY, id TEXT, ts BIGINT, vc INT, reason TEXT)")
    rows = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").select("seq", "id", "ts", "vc")
    for _ in range(2):  # the second time changes nothing
        stores.store_readings(rows, lambda: sqlite3.connect(db_path, timeout=60))
    conn = sqlite3.connect(db_path)
    stored = sorted(conn.execute("SELECT id, ts, vc FROM readings"))
    assert stored == sorted(map(tuple, stores.sensor_readings_upsert(spark, odd_dir).collect()))
    rejects = sorted(conn.execute("SELECT seq, id, ts, vc, reason FROM reading_rejects"))
    assert rejects == sorted(map(tuple, stores.sensor_upsert_rejects(spark, odd_dir).collect())) and rejects


def test_unstorable_rows_go_to_rejects(spark):
    df = spark.createDataFrame([(1, "ok", 1, 1), (2, "x" * 21, 1, 1), (3, "ok", None, 1), (4, "ok", 1, None)],
                               "seq long, id string, ts long, vc int")
    assert [r.seq for r in stores.storable_readings(df).collect()] == [1]
    assert sorted((r.seq, r.reason) for r in stores.unstorable_readings(df).collect()) == [
        (2, "id_too_long"), (3, "null_ts"), (4, "null_vc")]


class CountingClient(IndexClient):
    """Also notes how many documents it was sent."""

    def bulk(self, actions):
        super().bulk(actions)
        self.conn.execute("CREATE TABLE IF NOT EXISTS sent (n INTEGER)")
        self.conn.execute("INSERT INTO sent VALUES (?)", (len(actions),))


def test_index_stream_sends_every_reading_and_ends_with_the_latest(spark, data_root, db_path):
    small = f"{data_root}/sf0.001"
    docs = sensors.sensor_search_index_stream(spark, small, connect=lambda: CountingClient(db_path), bulk_size=50)
    conn = sqlite3.connect(db_path)
    want = sorted((r.doc_id, _norm_json(r.source)) for r in stores.sensor_search_index(spark, small).collect())
    assert sorted(conn.execute("SELECT id, src FROM docs")) == want
    assert sorted((r.doc_id, _norm_json(r.source)) for r in docs.collect()) == want
    assert conn.execute("SELECT sum(n) FROM sent").fetchone()[0] == read_table(spark, small, "sensor_readings").count()
