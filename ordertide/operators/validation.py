"""Validation of order drafts before they are published.

A draft holds four text fields.  Validation checks presence and type only;
value ranges of the order generator are not rules.  Each rule is a native
expression (regular expression plus ``try_cast``), so a bad row never stops
the job: it gets the first failing field as its reason instead.

Rules:

- ``order_id``: trimmed, an optional sign and decimal digits within 32 bits.
- ``customer_id``: not null; kept exactly (empty or blank text passes).
- ``amount``: trimmed, a finite decimal number with optional sign, fraction
  and exponent (``12,50``, ``NaN`` and ``Infinity`` fail).
- ``timestamp``: ``yyyy-mm-dd``, ``T`` or one space, ``hh:mm:ss``, an
  optional fraction of 1-6 digits, an optional ``Z`` or ``±hh:mm``, and a
  real calendar time.  Zone-less times are UTC; zoned ones convert to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import encode_order
from ordertide.operators.routing import trimmed

_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
              r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
_ZONED = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def order_id_value(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(_INT), t.try_cast("int"))


def amount_value(text: Column) -> Column:
    t = trimmed(text)
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def event_time_value(text: Column) -> Column:
    """The instant of a well-formed timestamp; zone-less text is read as UTC."""
    utc = F.when(text.rlike(_ZONED), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP), utc.try_cast("timestamp"))


def validate_drafts(drafts: DataFrame) -> DataFrame:
    """Drafts with typed values and ``reject_reason`` (null for valid rows).

    Source columns are kept unchanged.  ``order_id_int``, ``amount_value``
    and ``event_time`` hold the parsed values of valid rows and null for
    rejected ones.
    """
    typed = drafts.select("*", order_id_value(F.col("order_id")).alias("_oid"),
                          amount_value(F.col("amount")).alias("_amt"),
                          event_time_value(F.col("timestamp")).alias("_ts"))
    reason = (F.when(F.col("_oid").isNull(), F.lit("order_id"))
              .when(F.col("customer_id").isNull(), F.lit("customer_id"))
              .when(F.col("_amt").isNull(), F.lit("amount"))
              .when(F.col("_ts").isNull(), F.lit("timestamp")))
    checked = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return (checked
            .withColumn("order_id_int", F.when(ok, F.col("_oid")))
            .withColumn("amount_value", F.when(ok, F.col("_amt")))
            .withColumn("event_time", F.when(ok, F.col("_ts")))
            .drop("_oid", "_amt", "_ts")
            .select(*drafts.columns, "order_id_int", "amount_value", "event_time", "reject_reason"))


def outcome() -> Column:
    """'valid', or the first failing field."""
    return F.coalesce(F.col("reject_reason"), F.lit("valid"))


def encoded_messages(valid: DataFrame) -> DataFrame:
    """Valid drafts as keyed messages: key = customer id, value = compact JSON order.

    ``submitted_at`` is carried along so publishing can keep each
    customer's submission order.
    """
    value = encode_order(F.col("order_id_int"), F.col("customer_id"),
                         F.col("amount_value"), F.col("event_time"))
    return valid.select(F.col("customer_id").cast("binary").alias("key"),
                        value.cast("binary").alias("value"),
                        F.col("customer_id").alias("key_text"), "submitted_at")
