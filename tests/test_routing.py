"""Routing rules, routing-table checks and keyless spreading on made-up messages."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from ordertide.operators import routing

from helpers import messages_df, order_json

T0 = dt.datetime(2026, 3, 2)


def routes_df(spark, rows):
    return spark.createDataFrame(rows, "key string, partition int, note string")


def test_pinned_then_hashed(spark):
    # Pins that disagree with the hash rule on purpose, so the two can be told apart.
    routes = routes_df(spark, [("CUS_50", 0, "pin"), ("CUS_51", 1, "pin"), ("CUS_51", 1, "again")])
    msgs = messages_df(spark, [("CUS_50", "{}", 0, 0, T0), ("CUS_51", "{}", 0, 1, T0),
                               ("CUS_52", "{}", 0, 2, T0), ("", "{}", 0, 3, T0),
                               (" CUS_50", "{}", 0, 4, T0), (None, "{}", 0, 5, T0)])
    got = {r.offset: (r.routed_partition, r.rule) for r in routing.route_keyed(msgs, routes).collect()}
    assert got[0] == (0, "pinned") and got[1] == (1, "pinned")
    assert got[2] == (8, "hashed") and got[3] == (7, "hashed")
    assert got[4][1] == "hashed"
    assert 5 not in got


@pytest.mark.parametrize("rows", [
    [("CUS_50", 0, "a"), ("CUS_50", 3, "b")],
    [("CUS_50", 10, "a")],
    [("CUS_50", -1, "a")],
    [("CUS_50", None, "a")],
])
def test_bad_routing_table_fails_before_use(spark, rows):
    msgs = messages_df(spark, [("CUS_50", "{}", 0, 0, T0)])
    with pytest.raises(routing.RoutingTableError):
        routing.route_keyed(msgs, routes_df(spark, rows))


def test_routing_table_problems(spark):
    rows = [("A", 1, ""), ("A", 1, ""), ("B", 2, ""), ("B", 3, ""), ("C", 12, ""), ("D", None, ""),
            (None, 4, ""), (None, 5, ""), ("E", 4, "")]
    got = {(r.key, r.problem): r.n_rows for r in routing.route_table_problems(routes_df(spark, rows)).collect()}
    assert got == {("A", "duplicate_row"): 2, ("B", "conflicting_partitions"): 2,
                   ("C", "out_of_range"): 1, ("D", "out_of_range"): 1, (None, "null_key"): 2}


def test_keyless_messages_land_on_available_partitions_stably(spark):
    values = [order_json(i % 7, "C", 1.0, "2026-03-02T00:00:00") for i in range(200)] + [None, ""]
    msgs = messages_df(spark, [(None, v, 0, i, T0) for i, v in enumerate(values)])
    a = {r.offset: r.routed_partition for r in routing.route_keyless(msgs, [2, 6]).collect()}
    b = {r.offset: r.routed_partition for r in routing.route_keyless(msgs.repartition(5), [2, 6]).collect()}
    assert a == b
    assert set(a.values()) == {2, 6}
    by_value = {}
    for i, v in enumerate(values):
        by_value.setdefault(v, set()).add(a[i])
    assert all(len(p) == 1 for p in by_value.values())


def test_no_available_partition_fails(spark):
    status = spark.createDataFrame([(0, "orders", None, 0, False)],
                                   "partition int, topic string, leader int, in_sync_replicas int, available boolean")
    with pytest.raises(ValueError):
        routing.available_partitions(status)


@pytest.mark.parametrize("cid,expected", [
    ('"3"', 3), ("3", 3), ('" 3 "', 3), ('"+3"', 3), ('"03"', 3), ('"0"', 0),
    ('"CUS_50"', None), ('"10"', None), ('"-1"', None), ('"1.0"', None), ("1.0", None),
    ('"99999999999999999999999999999999999999999"', None), ("null", None), ('"3\\n"', 3), ('"3x"', None),
])
def test_explicit_partition(spark, cid, expected):
    value = '{"order_id":1,"customer_id":' + cid + "}"
    msgs = messages_df(spark, [("k", value, 0, 0, T0)])
    r = routing.route_explicit(msgs).first()
    assert r.target_partition == expected
    assert r.accepted == (expected is not None)


def test_explicit_partition_of_non_object(spark):
    msgs = messages_df(spark, [("k", "[3]", 0, 0, T0), ("k", None, 0, 1, T0)])
    assert [r.accepted for r in routing.route_explicit(msgs).collect()] == [False, False]


def test_kafka_source_options_are_declared(spark):
    # Without the connector only the declared options can be checked.
    from ordertide.sources.topic import TopicSource
    src = TopicSource.kafka("b1:9092", "orders", max_per_trigger=500, min_tasks=64)
    assert (src.kind, src.topic, src.max_per_trigger, src.min_tasks) == ("kafka", "orders", 500, 64)


def test_publish_layouts_keep_each_customers_order(spark):
    from ordertide.operators import publish
    rnd = __import__("random").Random(4)
    rows = [(f"C{rnd.randrange(5)}".encode(), b"{}", rnd.randrange(3),
             T0 + dt.timedelta(seconds=rnd.randrange(10_000))) for _ in range(500)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, partition int, submitted_at timestamp")
    for laid in (publish.for_broker(msgs, 4), publish.in_submission_order(msgs, 4)):
        seen = (laid.withColumn("task", F.spark_partition_id())
                .withColumn("pos", F.monotonically_increasing_id()).collect())
        by_key = {}
        for r in sorted(seen, key=lambda r: r.pos):
            by_key.setdefault((r.partition, bytes(r.key)), []).append((r.task, r.submitted_at))
        for runs in by_key.values():
            assert [t for _, t in runs] == sorted(t for _, t in runs)
            tasks = [task for task, _ in runs]
            assert tasks == sorted(tasks)
    one_writer = {}
    for r in publish.for_broker(msgs, 4).withColumn("task", F.spark_partition_id()).collect():
        one_writer.setdefault(bytes(r.key), set()).add(r.task)
    assert all(len(t) == 1 for t in one_writer.values())


def test_a_hot_key_is_sent_in_slices(spark):
    from ordertide.operators import publish
    rows = [(b"hot" if i % 3 else f"k{i % 50}".encode(), str(i).encode(), 0, T0 + dt.timedelta(seconds=i * 7919 % 6000)) for i in range(6000)]
    msgs = spark.createDataFrame([*rows, (b"hot", b"no time", 0, None)], "key binary, value binary, partition int, submitted_at timestamp")
    slices = publish.slices_for_broker(msgs, most=500, n_tasks=4)
    assert len(slices) == 9
    sent, last = [], {}
    for part in slices:
        own = part.withColumn("task", F.spark_partition_id()).withColumn("pos", F.monotonically_increasing_id()).collect()
        hot = [r for r in own if bytes(r.key) == b"hot"]
        assert len(hot) <= 550 and len({r.task for r in hot}) == 1
        for r in sorted(own, key=lambda r: r.pos):
            time = r.submitted_at or dt.datetime.min
            assert last.get(bytes(r.key), dt.datetime.min) <= time
            last[bytes(r.key)] = time
        sent += [bytes(r.value) for r in own]
    assert sorted(sent) == sorted([*(r[1] for r in rows), b"no time"])
    assert len(publish.slices_for_broker(msgs, most=10_000)) == 1


def test_lookup_and_row_by_row_routing_agree(spark):
    routes = routes_df(spark, [("CUS_50", 0, "pin"), ("CUS_7", 4, "pin")])
    rnd = __import__("random").Random(9)
    keys = [f"CUS_{rnd.randrange(60)}" for _ in range(300)] + ["", "é€"]
    msgs = messages_df(spark, [(k, "{}", rnd.randrange(3), i, T0) for i, k in enumerate(keys)] +
                       [(None, "{}", 0, 999, T0)])
    rows = lambda df: sorted((r.offset, r.key_text, r.routed_partition, r.rule) for r in df.collect())
    by_lookup = rows(routing.route_keyed(msgs, routes))
    by_row = rows(routing.route_keyed(msgs, routes, lookup_limit=0))
    assert by_lookup == by_row and len(by_lookup) == len(keys)
