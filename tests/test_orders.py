"""Parsing, encoding and totals on small made-up inputs (sample orders and malformed payloads)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.functions.orders import encode_order, parse_orders, parse_value
from ordertide.operators.aggregates import customer_totals, minute_totals
from ordertide.operators.quality import classified

from helpers import messages_df

T0 = dt.datetime(2025, 9, 22, 19, 30, 0)

# Nine published sample orders of one minute (customer ids quoted, so they are JSON).
SAMPLE = [
    '{"order_id":4444,"customer_id":"CUS_98LKLSKX","amount":608.21,"timestamp":"2025-09-22T19:27:05.425770"}',
    '{"order_id":3560,"customer_id":"CUS_98LKLSKX","amount":204.67,"timestamp":"2025-09-22T19:27:11.433860"}',
    '{"order_id":7517,"customer_id":"CUS_O2LV2E0Q","amount":322.45,"timestamp":"2025-09-22T19:27:20.438745"}',
    '{"order_id":6987,"customer_id":"CUS_RCTQC56L","amount":866.6,"timestamp":"2025-09-22T19:27:26.443795"}',
    '{"order_id":3520,"customer_id":"CUS_FCPCPQOK","amount":215.33,"timestamp":"2025-09-22T19:27:36.450808"}',
    '{"order_id":1097,"customer_id":"CUS_FCPCPQOK","amount":668.06,"timestamp":"2025-09-22T19:27:41.456560"}',
    '{"order_id":2549,"customer_id":"CUS_5W0GO8GP","amount":616.46,"timestamp":"2025-09-22T19:27:48.461685"}',
    '{"order_id":2662,"customer_id":"CUS_HB6C22TP","amount":757.36,"timestamp":"2025-09-22T19:27:51.465676"}',
    '{"order_id":8961,"customer_id":"CUS_1XE8U8UW","amount":327.33,"timestamp":"2025-09-22T19:27:57.471678"}',
]

SAMPLE_TOTALS = {
    "CUS_1XE8U8UW": (1, 327.33), "CUS_5W0GO8GP": (1, 616.46), "CUS_98LKLSKX": (2, 812.88),
    "CUS_FCPCPQOK": (2, 883.39), "CUS_HB6C22TP": (1, 757.36), "CUS_O2LV2E0Q": (1, 322.45),
    "CUS_RCTQC56L": (1, 866.6),
}


def sample_orders(spark):
    rows = [("k", v, 0, i, T0) for i, v in enumerate(SAMPLE)]
    return parse_orders(messages_df(spark, rows))


def test_sample_tumbling_window(spark):
    out = minute_totals(sample_orders(spark)).collect()
    assert len(out) == 7
    for r in out:
        assert r.window_start == dt.datetime(2025, 9, 22, 19, 27)
        assert r.window_end == dt.datetime(2025, 9, 22, 19, 28)
        n, amount = SAMPLE_TOTALS[r.customer_id]
        assert r.client_orders == n and round(r.client_amount, 2) == amount


def test_sample_sliding_window_gives_fourteen_rows(spark):
    out = minute_totals(sample_orders(spark), "1 minute", "30 seconds").collect()
    starts = {}
    for r in out:
        starts.setdefault(r.window_start, set()).add(r.customer_id)
    assert len(out) == 14
    assert len(starts[dt.datetime(2025, 9, 22, 19, 26, 30)]) == 3
    assert len(starts[dt.datetime(2025, 9, 22, 19, 27, 30)]) == 4
    assert sum(r.client_orders for r in out) == 2 * len(SAMPLE)


BASE = {"order_id": "1", "customer_id": '"A"', "amount": "1.5", "timestamp": '"2025-01-01T00:00:05.123456"'}
T = dt.datetime(2025, 1, 1, 0, 0, 5, 123456)


def payload(**changes):
    fields = dict(BASE, **changes)
    return "{" + ",".join(f'"{k}":{v}' for k, v in fields.items() if v is not None) + "}"


# Deliberately broken payloads, made up for the test:
# (payload, expected order_id, customer_id, amount, timestamp).
CASES = [
    (payload(), 1, "A", 1.5, T),
    (payload(extra='"x"'), 1, "A", 1.5, T),
    (payload(order_id=None), None, "A", 1.5, T),
    (payload(order_id="3000000000"), None, "A", 1.5, T),
    (payload(customer_id=None), 1, None, 1.5, T),
    (payload(customer_id="77"), 1, "77", 1.5, T),
    (payload(amount='"x"'), 1, "A", None, T),
    (payload(order_id='"1"', amount='"1.5"'), None, "A", None, T),
    (payload(timestamp='"2025-01-01T02:00:05+02:00"'), 1, "A", 1.5, dt.datetime(2025, 1, 1, 0, 0, 5)),
    (payload(timestamp="1735689605"), 1, "A", 1.5, dt.datetime(2025, 1, 1, 0, 0, 5)),
    (payload(timestamp='"nope"'), 1, "A", 1.5, None),
    ('{"order_id":1,"customer_id":A,"amount":1.5}', None, None, None, None),
    ("not json", None, None, None, None),
    ('[{"order_id":1}]', None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize("value,oid,cid,amount,ts", CASES)
def test_malformed_payloads(spark, value, oid, cid, amount, ts):
    df = messages_df(spark, [("k", value, 0, 0, T0)])
    r = parse_orders(df).first()
    assert (r.order_id, r.customer_id, r.amount, r.timestamp) == (oid, cid, amount, ts)
    assert r.event_time == r.timestamp


def test_faults_follow_field_order(spark):
    rows = [("k", v, 0, i, T0) for i, v in enumerate([
        payload(), "not json", "{}", payload(timestamp='"nope"', order_id=None),
        payload(order_id=None, customer_id=None), payload(customer_id="null"), payload(amount="null"), None])]
    got = [r.fault for r in classified(messages_df(spark, rows), ["offset"]).orderBy("offset").collect()]
    assert got == ["ok", "unreadable", "no_event_time", "no_event_time", "no_order_id",
                   "no_customer", "no_amount", "unreadable"]


def test_null_customer_and_all_null_amounts(spark):
    rows = [("k", payload(customer_id=None), 0, 0, T0), ("k", payload(customer_id=None, amount=None), 0, 1, T0),
            ("k", payload(customer_id='"B"', amount="null"), 0, 2, T0),
            ("k", payload(customer_id='"B"', order_id=None, amount="null"), 0, 3, T0)]
    out = {r.customer_id: r for r in customer_totals(parse_orders(messages_df(spark, rows))).collect()}
    assert out[None].client_orders == 2 and out[None].client_amount == 1.5
    assert out["B"].client_orders == 1 and out["B"].client_amount is None


def test_encoding_round_trip_keeps_microseconds(spark):
    ts = [dt.datetime(2026, 3, 2, 1, 2, 3, 456789), dt.datetime(2026, 3, 2, 1, 2, 3)]
    df = spark.createDataFrame([(7, "CUS_Xé", -0.0, t) for t in ts] + [(2147483647, " pad ", 1e21, ts[0])],
                               "oid int, cid string, amt double, ts timestamp")
    enc = df.select("*", encode_order(F.col("oid"), F.col("cid"), F.col("amt"), F.col("ts")).alias("v"))
    back = enc.select("*", parse_value("v").alias("p")).collect()
    for r in back:
        assert (r.p.order_id, r.p.customer_id, r.p.amount, r.p.timestamp) == (r.oid, r.cid, r.amt, r.ts)
        assert "Z" not in r.v and "+" not in r.v.split('"timestamp":')[1]


def test_decode_and_key_messages(spark):
    from ordertide.functions.orders import decode_messages, key_messages
    msgs = messages_df(spark, [("CUS_é", payload(customer_id='"CUS_é"'), 0, 0, T0), (None, None, 0, 1, T0)])
    assert [tuple(r) for r in decode_messages(msgs).orderBy("value").collect()] == [
        (None, None), ("CUS_é", payload(customer_id='"CUS_é"'))]
    encoded = spark.createDataFrame([(payload(customer_id='"CUS_é"'), 3)], "value string, partition int")
    r = key_messages(encoded).first()
    assert bytes(r.key) == "CUS_é".encode("utf-8") and r.partition == 3
    assert bytes(r.value).decode("utf-8") == payload(customer_id='"CUS_é"')


def test_console_prints_batches_untruncated(spark, capfd, tmp_path):
    from ordertide.sources.sinks import console_writer
    long_id = "CUS_" + "X" * 60
    df = spark.createDataFrame([(long_id, 1)], "customer_id string, client_orders int")
    console_writer(20)(df, 7)
    out = capfd.readouterr().out
    assert "Batch: 7" in out and long_id in out


@pytest.mark.parametrize("value,cid,amount", [
    # Made-up payloads with field types the order schema does not allow.
    ('{"customer_id":true,"amount":"NaN"}', None, None),
    ('{"customer_id":{"a":1},"amount":"Infinity"}', None, None),
    ('{"customer_id":[1,2],"amount":1e400}', None, None),
    ('{"customer_id":"{x}","amount":2.5}', "{x}", 2.5),
    ('{"customer_id":"true","amount":-0.5}', "true", -0.5),
    ('{"customer_id":"[1]","amount":0}', "[1]", 0.0),
    ('{"customer_id":12,"amount":3}', "12", 3.0),
    ('{"customer_id":2.50,"amount":3}', "2.50", 3.0),
    ('{"customer_id": -1.0e3,"amount":3}', "-1.0e3", 3.0),
    ('{"customer_id":"2.5","amount":3}', "2.5", 3.0),
])
def test_only_text_and_numbers_are_customer_ids(spark, value, cid, amount):
    r = parse_orders(messages_df(spark, [("k", value, 0, 0, T0)])).first()
    assert (r.customer_id, r.amount) == (cid, amount)


ORDER = '{"order_id":1,"customer_id":%s,"amount":%s,"timestamp":%s}'
SENT = '"2025-01-01T00:00:05.123456"'


@pytest.mark.parametrize("payload, want", [
    # Made-up payloads, several of them broken on purpose.
    (ORDER % ('"A"', "1.5", '"12:30:00"'), (1, "A", 1.5, None)),
    (ORDER % ('"A"', "1.5", '"T12:30"'), (1, "A", 1.5, None)),
    (ORDER % ('"A"', "1.5", "1735689605.5"), (1, "A", 1.5, "2025-01-01 00:00:05.500000")),
    (ORDER % ('"A"', "NaN", SENT), None),
    (ORDER % ('"A"', "1.5", SENT) + " xyz", None),
    (ORDER % ('"A"', "1.5", SENT) + '{"a":1}', None),
    (ORDER % ('"A"', "1.5", SENT) + "],[" + ORDER % ('"A"', "1.5", SENT), None),
    ("{'order_id':1}", None),
    ('{"meta":{"customer_id":9.5},"customer_id":"1.5"}', (None, "1.5", None, None)),
    ('{"meta":{"customer_id":9.5},"customer_id":2.50}', (None, "2.50", None, None)),
])
def test_payloads_are_read_strictly(spark, payload, want):
    from ordertide.functions.orders import is_json_object, parse_value
    row = (spark.createDataFrame([(payload.encode(),)], "value binary")
           .select(parse_value("value").alias("p"), is_json_object("value").alias("ok"), F.col("value"))
           .select("p", "ok", F.col("p.timestamp").cast("string").alias("t")).first())
    assert row.ok == (want is not None)
    assert (row.p and (row.p.order_id, row.p.customer_id, row.p.amount, row.t and str(row.p.timestamp))) == want
