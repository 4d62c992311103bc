"""Work folders come from the session's checkpoint setting; topic messages have the sink's shape."""

from __future__ import annotations

from rivulet.session import checkpoint_root, new_work_dir
from rivulet.sinks.topic import in_order, messages


def test_work_dirs_live_under_the_checkpoint_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-")


def test_topic_message_shape(spark):
    df = spark.createDataFrame([("s1", '{"id":"s1"}', 3)], "id string, payload string, p int")
    keyed = messages(df, "payload", key="id", partition="p")
    assert keyed.columns == ["value", "key", "partition"]
    assert keyed.first().asDict() == {"value": '{"id":"s1"}', "key": "s1", "partition": 3}
    assert messages(df, "payload").columns == ["value"]


def test_messages_of_a_key_follow_each_other_in_one_task(spark):
    df = spark.range(400).selectExpr("concat('s', id % 7) as id", "399 - id as seq").repartition(5)
    tasks = in_order(df, "id", ["seq"]).rdd.glom().collect()
    for key in {r.id for rows in tasks for r in rows}:
        sent = [own for rows in tasks if (own := [r.seq for r in rows if r.id == key])]
        assert len(sent) == 1 and sent[0] == sorted(sent[0])
