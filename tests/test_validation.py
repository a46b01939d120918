"""Draft validation rules on made-up drafts."""

from __future__ import annotations

import datetime as dt

import pytest

from ordertide.operators.validation import validate_drafts

# A made-up valid draft; each test breaks one field of it.
OK = {"order_id": "7", "customer_id": "CUS_A", "amount": "1.50", "timestamp": "2026-03-02T01:02:03.123456"}


def validate_one(spark, **changes):
    d = dict(OK, **changes)
    df = spark.createDataFrame([(d["order_id"], d["customer_id"], d["amount"], d["timestamp"], dt.datetime(2026, 3, 2))],
                               "order_id string, customer_id string, amount string, timestamp string, submitted_at timestamp")
    return validate_drafts(df).first()


def test_valid_draft_is_typed(spark):
    r = validate_one(spark)
    assert r.reject_reason is None
    assert (r.order_id_int, r.amount_value) == (7, 1.5)
    assert r.event_time == dt.datetime(2026, 3, 2, 1, 2, 3, 123456)


@pytest.mark.parametrize("value,ok", [
    (" 42 ", True), ("+42", True), ("-7", True), ("0042", True), ("2147483647", True), ("-2147483648", True),
    ("2147483648", False), ("99999999999999999999", False), ("12e3", False), ("1.5", False), ("", False),
    (None, False), ("abc", False), ("４２", False), ("42\n", True), ("\u00a042", True), ("4 2", False),
])
def test_order_id(spark, value, ok):
    assert (validate_one(spark, order_id=value).reject_reason is None) == ok


@pytest.mark.parametrize("value,ok", [("", True), ("   ", True), ("cus_x ", True), (None, False)])
def test_customer_id_only_needs_presence(spark, value, ok):
    r = validate_one(spark, customer_id=value)
    assert (r.reject_reason is None) == ok
    assert r.customer_id == value


@pytest.mark.parametrize("value,expected", [
    (" 116.24", 116.24), ("1e2", 100.0), ("-0.0", 0.0), ("5.", 5.0), (".5", 0.5), ("+3", 3.0),
    ("12,50", None), ("NaN", None), ("Infinity", None), ("-Infinity", None), ("1e400", None),
    ("x", None), ("", None), (None, None), ("0x10", None),
])
def test_amount(spark, value, expected):
    r = validate_one(spark, amount=value)
    if expected is None:
        assert r.reject_reason == "amount"
    else:
        assert r.reject_reason is None and r.amount_value == expected


@pytest.mark.parametrize("value,expected", [
    ("2026-03-02 01:02:03", dt.datetime(2026, 3, 2, 1, 2, 3)),
    ("2026-03-02T01:02:03Z", dt.datetime(2026, 3, 2, 1, 2, 3)),
    ("2026-03-02T03:02:03+02:00", dt.datetime(2026, 3, 2, 1, 2, 3)),
    ("2026-03-02T01:02:03.5", dt.datetime(2026, 3, 2, 1, 2, 3, 500000)),
    ("2026-02-30T10:00:00", None), ("2026-03-02", None), ("1772497117", None), ("nope", None),
    ("", None), (None, None), ("2026-03-02T24:00:00", None), ("2026-03-02T01:02:03.1234567", None),
    ("2026-03-02  01:02:03", None), ("0000-01-01T00:00:00", None), ("2026-03-02T01:02:03\n", None),
    (" 2026-03-02T01:02:03", None), ("2026-03-02t01:02:03", None),
])
def test_timestamp(spark, value, expected):
    r = validate_one(spark, timestamp=value)
    if expected is None:
        assert r.reject_reason == "timestamp"
    else:
        assert r.reject_reason is None and r.event_time == expected


def test_first_failing_field_wins(spark):
    r = validate_one(spark, order_id="x", customer_id=None, amount="x", timestamp="x")
    assert r.reject_reason == "order_id"
    assert r.order_id_int is None and r.amount_value is None and r.event_time is None
    assert validate_one(spark, customer_id=None, amount="x").reject_reason == "customer_id"
    assert validate_one(spark, amount="x", timestamp="x").reject_reason == "amount"
