"""Delivery jobs on small made-up topics, cut into blocks of a few offsets."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from ordertide.operators import delivery, quality

from helpers import messages_df

DAY = dt.datetime(2026, 3, 2)


def made_up_topic(spark, n=600, seed=2):
    rnd = random.Random(seed)
    rows, offset = [], [0] * 4
    for i in range(n):
        p = rnd.randrange(4)
        offset[p] += rnd.choice([1, 1, 1, 2, 40])
        key = rnd.choice(["hot", "hot", "hot", None, f"k{rnd.randrange(20)}"])
        rows.append((key, f"v{i}", p, offset[p], DAY + dt.timedelta(seconds=rnd.randrange(10_000))))
    return rows, messages_df(spark, rows).repartition(3)


def test_lag_counts_what_is_left_in_and_after_a_block(spark):
    rows, messages = made_up_topic(spark)
    marks = sorted({(p, at) for p in range(4) for at in [-5, 0, 1, 7, 8, 9, 200, 900, 10**6, *(r[3] for r in rows[::40])]})
    positions = spark.createDataFrame([("orders", *m) for m in marks], "topic string, partition int, position long")
    got = {(r.partition, r.position): (r.n_unread, r.oldest_unread_at) for r in delivery.unread_after(messages, positions, width=8).collect()}
    for p, at in marks:
        left = [r[4] for r in rows if r[2] == p and r[3] >= at]
        assert got[p, at] == (len(left), min(left, default=None))


def test_repeated_commits_change_nothing(spark):
    _, messages = made_up_topic(spark)
    t = lambda s: DAY + dt.timedelta(seconds=s)
    commits = [("g", "orders", 0, 5, t(1)), ("g", "orders", 0, 3, t(2)), ("g", "orders", 0, None, t(2)), ("G", "orders", 1, 9, t(1)), ("G", "orders", 1, None, t(3)),
               ("g", "orders", 99, 1, t(1)), ("other", "absent", 0, 1, t(1))]
    schema = "group_id string, topic string, partition int, committed_offset long, committed_at timestamp"
    once = sorted(delivery.group_lag(spark.createDataFrame(commits, schema), messages, 16).collect(), key=str)
    assert once == sorted(delivery.group_lag(spark.createDataFrame(commits * 2, schema), messages, 16).collect(), key=str)
    assert len(once) == 8 and {(r.group_id, r.partition, r.committed_offset) for r in once if r.committed_offset is not None} == {("g", 0, 3)}


def test_new_offsets_have_no_holes_and_keep_the_order(spark):
    rows, messages = made_up_topic(spark)
    routes = spark.createDataFrame([("hot", 6, None), ("hot", 6, "again"), ("k1", 0, None)], "key string, partition int, note string")
    moved = delivery.repartitioned(messages, routes, n=7, width=16)
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(") == 1 and "hashpartitioning(topic" not in plan  # payloads move once
    got, by_place = moved.collect(), defaultdict(list)
    assert sorted((r.old_partition, r.old_offset, bytes(r.value)) for r in got) == sorted((r[2], r[3], r[1].encode()) for r in rows)
    for r in got:
        by_place[r.partition].append(r)
        assert r.partition == (r.old_partition if r.key is None else 6 if r.key == b"hot" else 0 if r.key == b"k1" else r.partition)
    for own in by_place.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == list(range(len(own)))
        for p in range(4):
            old = [r.old_offset for r in own if r.old_partition == p]
            assert old == sorted(old)


def test_a_hot_key_is_numbered_in_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join such small tasks
    try:
        check_sizes_of_tasks(spark)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def check_sizes_of_tasks(spark):
    messages = spark.range(4000).selectExpr("cast('hot' as binary) key", "cast(cast(id as string) as binary) value", "'orders' topic", "0 partition", "id offset", "timestamp'2026-03-02' timestamp")
    routes = spark.createDataFrame([], "key string, partition int")
    moved = delivery.repartitioned(messages, routes, width=100)
    sizes = [n for n in moved.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_audit_counts_each_kind_of_fault(spark):
    # Made-up receipts: producer b stored its third send before its second, and one of a's messages is gone.
    m = [("x", "1", 1, 10), ("x", "2", 1, 11), ("x", "3", 1, 12), (None, "4", 2, 5), ("y", "5", 3, 1), ("y", "6", 4, 9)]
    messages = messages_df(spark, [(k, v, p, o, DAY) for k, v, p, o in m])
    receipts = [("b", 1, 1, 10), ("b", 3, 1, 11), ("b", 2, 1, 12), ("b", 2, 1, 12), ("a", 1, 2, 5), ("a", 2, 2, 6), ("a", 3, 3, 1)]
    table = spark.createDataFrame([(p, s, "orders", q, o) for p, s, q, o in receipts], "producer_id string, send_seq long, topic string, partition int, offset long")
    routes = spark.createDataFrame([("x", 1), ("y", 4), ("y", 5)], "key string, partition int")
    got = {r[0]: tuple(r[1:]) for r in delivery.delivery_audit(table, messages, routes, width=1).collect()}
    assert got == {"b": (3, 0, 0, 1), "a": (2, 1, 1, 0), None: (1, 0, 0, 0)}


def test_audit_moves_messages_once(spark, monkeypatch):
    plans, store = [], quality.stored
    monkeypatch.setattr(quality, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, name))
    _, messages = made_up_topic(spark)
    receipts = messages.selectExpr("'a' producer_id", "offset send_seq", "topic", "partition", "offset")
    routes = spark.createDataFrame([], "key string, partition int")
    counts = delivery.delivery_audit(receipts, messages, routes)
    assert plans[0].count("Exchange hashpartitioning(") == 1  # where receipts meet messages, their order is checked too
    assert "SortMergeJoin" not in counts._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:3] for r in counts.collect()] == [("a", 600, 0)]


def test_audit_matches_nothing_to_a_null_place(spark):
    m = [("x", "1", 1, 10), ("x", "1", 1, 10), ("x", "2", 1, None), ("y", "3", None, 5)]
    messages = spark.createDataFrame([(k.encode(), "orders", p, o) for k, _, p, o in m], "key binary, topic string, partition int, offset long")
    receipts = [("a", 1, 1, 10), ("a", 1, 1, 10), ("a", 2, 1, None), ("a", 2, 1, None), ("b", 1, None, 5), (None, 7, 1, 99)]
    table = spark.createDataFrame([(p, s, "orders", q, o) for p, s, q, o in receipts], "producer_id string, send_seq long, topic string, partition int, offset long")
    routes = spark.createDataFrame([("x", 1), ("y", 4)], "key string, partition int")
    got = {r[0]: tuple(r[1:3]) for r in delivery.delivery_audit(table, messages, routes).collect()}
    assert got == {"a": (2, 1), "b": (0, 1), None: (2, 1)}
