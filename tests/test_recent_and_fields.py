"""What a customer ordered lately, and the fields that payloads carry, on small made-up topics."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ordertide.operators.aggregates import recent_totals
from ordertide.operators.quality import field_profile

from helpers import messages_df

DAY = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("seconds", [1, 60, 3600])
def test_recent_totals_equal_a_plain_sum(spark, seconds):
    rnd = random.Random(seconds)
    # Ties, times at a span's edge and before 1970, and nulls in every field.
    times = [None, dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1), *[DAY + dt.timedelta(seconds=s) for s in (0, 1, 59, 60, 3599, 3600)]]
    times += [DAY + dt.timedelta(microseconds=rnd.randrange(2 * 3600 * 10**6)) for _ in range(60)]
    rows = [(i, rnd.choice(["hot", "hot", "hot", "b", "", None]), rnd.choice([None, 1, 2]), rnd.choice([None, -0.5, 2.25, 8.0]), rnd.choice(times)) for i in range(400)]
    got = recent_totals(spark.createDataFrame(rows, "n int, customer_id string, order_id int, amount double, timestamp timestamp").repartition(3), seconds).collect()
    assert sorted(r.n for r in got) == [n for n, customer, _, _, at in rows if customer is not None and at]
    for r in got:
        span = [x for x in rows if x[1] == r.customer_id and x[4] and r.timestamp - dt.timedelta(seconds=seconds) < x[4] <= r.timestamp]
        amounts = [x[3] for x in span if x[3] is not None]
        assert r.recent_orders == sum(x[2] is not None for x in span)
        assert r.recent_amount == (sum(amounts) if amounts else None)


def test_fields_and_types_as_written(spark):
    values = ['{"a":1,"b":"12","c":null}', ' { "b" : "x" , "a" : 2.5e3 } ', '{"a":1,"a":2,"a":"x"}', r'{"a":true,"A":[1,{"a":2}],"":{"a":1}," a":-1}', "{}",
              "[1]", '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "7", "", None, "{'a':1}", '{"a":', "null", '{"a":{"x":1,"x":2}}', '{"a":123456789012345678901234567890123456789012345}']
    rows = [(None, v, 0, i, DAY + dt.timedelta(hours=i)) for i, v in enumerate(values)]
    got = {(r.field, r.json_type): (r.n_messages, (r.first_sent_at - DAY).seconds // 3600, (r.last_sent_at - DAY).seconds // 3600)
           for r in field_profile(messages_df(spark, rows)).collect()}
    assert got == {("a", "number"): (4, 0, 16), ("b", "string"): (2, 0, 1), ("c", "null"): (1, 0, 0), ("a", "string"): (1, 2, 2), ("a", "boolean"): (1, 3, 3),
                   ("A", "array"): (1, 3, 3), ("", "object"): (1, 3, 3), (" a", "number"): (1, 3, 3)}


def test_names_repeated_inside_a_field_are_read_if_the_session_allows_it(spark):
    messages = messages_df(spark, [(None, '{"a":{"x":1,"x":2}}', 0, 0, DAY)])
    assert field_profile(messages).count() == 0
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        assert [(r.field, r.json_type) for r in field_profile(messages).collect()] == [("a", "object")]
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
