"""Properties over generated inputs; each test batches its examples into one DataFrame."""

from __future__ import annotations

import datetime as dt
import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.functions.murmur2 import murmur2
from ordertide.functions.orders import encode_order, parse_value
from ordertide.operators import routing
from ordertide.sources.topic import TopicSource

from helpers import messages_df
from test_murmur2 import plain_murmur2

SETTINGS = settings(max_examples=5, deadline=None)


@SETTINGS
@given(st.lists(st.binary(max_size=64), min_size=1, max_size=200), st.integers(0, 2**32 - 1))
def test_hash_equals_plain_murmur2(spark, keys, seed):
    df = spark.createDataFrame([(i, bytearray(k)) for i, k in enumerate(keys)], "i int, k binary")
    got = {r.i: r.h for r in df.select("i", murmur2(F.col("k"), seed).alias("h")).collect()}
    assert all(got[i] == plain_murmur2(k, seed) for i, k in enumerate(keys))


orders = st.tuples(
    st.integers(-2**31, 2**31 - 1),
    st.text(max_size=20),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2200, 1, 1)),
)


@SETTINGS
@given(st.lists(orders, min_size=1, max_size=100))
def test_parsing_undoes_encoding(spark, rows):
    df = spark.createDataFrame(rows, "oid int, cid string, amt double, ts timestamp")
    enc = df.select("*", encode_order(F.col("oid"), F.col("cid"), F.col("amt"), F.col("ts")).alias("v"))
    for r in enc.select("*", parse_value("v").alias("p")).collect():
        assert (r.p.order_id, r.p.customer_id, r.p.amount, r.p.timestamp) == (r.oid, r.cid, r.amt, r.ts)


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=100), st.integers(1, 9))
def test_routing_does_not_depend_on_spark_partitioning(spark, keys, parts):
    routes = spark.createDataFrame([("K", 3, "")], "key string, partition int, note string")
    msgs = messages_df(spark, [(k, "{}", 0, i, dt.datetime(2026, 1, 1)) for i, k in enumerate(keys + ["K"])])
    a = {r.offset: r.routed_partition for r in routing.route_keyed(msgs, routes).collect()}
    b = {r.offset: r.routed_partition for r in routing.route_keyed(msgs.repartition(parts), routes).collect()}
    assert a == b and a[len(keys)] == 3


def plain_validation(order_id, customer_id, amount, timestamp):
    """The draft rules in plain Python: the first failing field, or None."""
    import math
    import re as regex

    def whole(s):
        t = s.strip() if s is not None else None
        return t is not None and regex.fullmatch(r"[+-]?[0-9]+", t) is not None \
            and -2**31 <= int(t) < 2**31

    def decimal(s):
        t = s.strip() if s is not None else None
        if t is None or not regex.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return False
        return math.isfinite(float(t))

    def instant(s):
        pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
        if s is None or not regex.fullmatch(pattern, s):
            return False
        try:
            dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        except ValueError:
            return False
        return True

    for field, ok in (("order_id", whole(order_id)), ("customer_id", customer_id is not None),
                      ("amount", decimal(amount)), ("timestamp", instant(timestamp))):
        if not ok:
            return field
    return None


ids = st.one_of(st.none(), st.integers(-2**32, 2**32).map(str),
                st.sampled_from(["", " 7 ", "+5", "-0", "0042", "12e3", "1.5", "abc", "4 2", " 9", "99999999999999999999"]))
amounts = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True).map(repr),
                    st.sampled_from(["", " 1.5 ", "1e2", "-0.0", "5.", ".5", "12,50", "NaN", "Infinity", "1e400", "x", "+.5e-3"]))
stamps = st.one_of(
    st.none(),
    st.tuples(st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
              st.integers(0, 60), st.integers(0, 60), st.sampled_from(["", ".5", ".123456", ".1234567"]),
              st.sampled_from(["T", " ", "  ", "t"]), st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00", "+2:00"]))
    .map(lambda p: f"{p[0]:04d}-{p[1]:02d}-{p[2]:02d}{p[7]}{p[3]:02d}:{p[4]:02d}:{p[5]:02d}{p[6]}{p[8]}"),
    st.sampled_from(["", "2026-03-02", "1772497117", "nope", "2026-03-02T01:02:03\n"]))


@SETTINGS
@given(st.lists(st.tuples(ids, st.one_of(st.none(), st.text(max_size=5)), amounts, stamps), min_size=1, max_size=150))
def test_validation_matches_plain_rules(spark, drafts):
    from ordertide.operators.validation import validate_drafts
    rows = [(i, *d, dt.datetime(2026, 3, 2)) for i, d in enumerate(drafts)]
    df = spark.createDataFrame(rows, "i int, order_id string, customer_id string, amount string, "
                                     "timestamp string, submitted_at timestamp")
    got = {r.i: r.reject_reason for r in validate_drafts(df).select("i", "reject_reason").collect()}
    for i, d in enumerate(drafts):
        assert got[i] == plain_validation(*d), d
