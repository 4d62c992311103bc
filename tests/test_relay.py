"""The relay publishes every well-formed message once, in order, whatever fails on the way."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rivulet.plans.logs import SENSOR_FEED_ACCEPTED_SQL
from rivulet.sinks import topic_log
from rivulet.sources.topics import batch_ends, messages_between
from rivulet.streaming import relay
from tests.compare import assert_same

SCHEMA = "partition int, offset bigint, value string"


def feed(spark, first, end):
    """Messages made up for the test; every seventh is broken."""
    return spark.createDataFrame(
        [(i % 3, i, f"s{i % 5},{i}" if i % 7 == 3 else f"s{i % 5},{i},{i % 4}") for i in range(first, end)], SCHEMA)


def check_laws(rows, partition_of):
    offsets, by_key = defaultdict(list), defaultdict(list)
    for r in rows:
        offsets[r.topic_partition].append(r.topic_offset)
        by_key[r.id].append(r)
    assert all(sorted(own) == list(range(len(own))) for own in offsets.values())
    for own in by_key.values():
        assert len({r.topic_partition for r in own}) == 1
        for p in {partition_of(r.feed_offset) for r in own}:
            sent = [r.feed_offset for r in sorted(own, key=lambda r: r.topic_offset) if partition_of(r.feed_offset) == p]
            assert sent == sorted(sent)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_relayed_readings(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    got = relay.sensor_topic_relay(spark, base).persist()
    assert_same(got.select("feed_offset", "id", "ts", "vc"), base, SENSOR_FEED_ACCEPTED_SQL)
    places = {r.feed_offset: r.feed_partition for r in spark.read.parquet(f"{base}/sensor_feed.parquet").collect()}
    check_laws(got.collect(), places.get)


@pytest.mark.parametrize("most", [1, 2, 10, 1000, None])
def test_batches_are_bounded_and_whole(spark, most):
    topic, start = feed(spark, 0, 24), {0: 6, 2: 30}
    seen = []
    for ends in batch_ends(topic, start, most, piece_size=4):
        rows = [(r.partition, r.offset) for r in messages_between(topic, start, ends).collect()]
        assert rows and (most is None or len(rows) <= most)
        seen, start = seen + rows, start | ends
    assert sorted(seen) == sorted((i % 3, i) for i in range(24) if i % 3 == 1 or (i % 3 == 0 and i >= 6))


def test_failures_and_restarts_repeat_nothing(spark, tmp_path, monkeypatch):
    topic, publish, left = f"{tmp_path}/topic", topic_log.publish_manifest, [1]

    def fails_once(*args):
        if not left:
            raise OSError("lost just before the batch was published")
        left.pop()
        publish(*args)

    with monkeypatch.context() as broken:
        broken.setattr(topic_log, "publish_manifest", fails_once)
        with pytest.raises(OSError):
            relay.relay_readings(feed(spark, 0, 30), topic, max_messages=12, partitions=2)
    relayed = relay.read_relayed(spark, topic).collect()
    assert 0 < len(relayed) < 12  # the first batch whole, nothing of the second
    assert relay.relay_readings(feed(spark, 0, 40), topic, "latest", 20) == 2
    assert relay.relay_readings(feed(spark, 0, 40), topic) == 0
    rows = relay.read_relayed(spark, topic).collect()
    assert set(relayed) <= set(rows)
    assert sorted((r.feed_offset, r.id, r.ts, r.vc) for r in rows) == [
        (i, f"s{i % 5}", i, i % 4) for i in range(40) if i % 7 != 3]
    check_laws(rows, lambda offset: offset % 3)
    with pytest.raises(Exception, match="exist"):  # a second writer cannot publish the same batch
        publish(spark, topic, topic_log.read_manifests(spark, topic)[-1])


def test_start_at_the_latest_message(spark, tmp_path):
    topic = f"{tmp_path}/topic"
    assert relay.relay_readings(feed(spark, 0, 20), topic, "latest") == 0
    assert relay.read_relayed(spark, topic).count() == 0
    relay.relay_readings(feed(spark, 0, 24), topic)
    assert sorted(r.feed_offset for r in relay.read_relayed(spark, topic).collect()) == [20, 21, 22, 23]
