"""Order totals: counts and sums per customer, optionally per event-time window.

The same functions serve batch tables and streams.  Grouping always uses the
payload's ``customer_id`` (exact text; null forms its own group), never the
message key.  ``count(order_id)`` skips null ids and ``sum(amount)`` skips
null amounts, giving null when a group has none; order ids repeat by
construction, so nothing is deduplicated.

Scale: the aggregation is partial-then-final, so a hot customer is combined
inside each task before the shuffle, and the shuffle carries at most one row
per (window, customer) per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = ["window_start", "window_end", "customer_id", "client_orders", "client_amount"]


def order_count() -> Column:
    """Non-null order ids, repeats included."""
    return F.count("order_id").alias("client_orders")


def amount_sum() -> Column:
    """Sum of non-null amounts; null when a group has none."""
    return F.sum("amount").alias("client_amount")


def customer_totals(orders: DataFrame, keys: list[str | Column] | None = None) -> DataFrame:
    """Count and amount per customer (plus any extra grouping ``keys``)."""
    keys = ["customer_id"] if keys is None else keys
    return orders.groupBy(*keys).agg(order_count(), amount_sum())


def timed(orders: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Orders that carry an event time; windows cannot place the others."""
    return orders.where(F.col(time_col).isNotNull())


def window_totals(orders: DataFrame, size: str = "1 minute", slide: str | None = None,
                  time_col: str = "event_time") -> DataFrame:
    """Count and amount per customer per event-time window.

    Windows are epoch-aligned and half-open, ``[start, end)``.  With a
    ``slide`` shorter than ``size`` they overlap and an order lands in
    ``size / slide`` windows.  The nested ``window`` struct is kept so a
    watermark on ``time_col`` can close windows in append mode.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return customer_totals(timed(orders, time_col), [w, F.col("customer_id")])


def flatten_window(df: DataFrame) -> DataFrame:
    """``window`` struct as ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)


def minute_totals(orders: DataFrame, size: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Windowed totals in the flat result layout."""
    return flatten_window(window_totals(orders, size, slide)).select(*RESULT_COLUMNS)


def recent_totals(orders: DataFrame, seconds: int = 3600) -> DataFrame:
    """Orders with what their customer ordered in the ``seconds`` up to and including them.

    Adds ``recent_orders`` (non-null ids) and ``recent_amount`` (null if no order has one).
    Orders without a customer or a time are left out.

    Time is cut into spans of that length.  What counts for an order lies in its own span, up to
    it, and in the span before.  Earlier orders are therefore moved one span on, where those that
    still count lie ahead of it.  So a busy customer's orders spread over tasks by span, and each
    is added up once, however many the time holds.
    """
    span = seconds * 1_000_000
    at = F.unix_micros("timestamp")
    moved = F.explode(F.array(*[F.struct((at + k * span).alias("at"), F.lit(k).alias("spans_on")) for k in (0, 1)]))
    rows = (orders.where("customer_id is not null and timestamp is not null").select("*", moved.alias("_m"))
            .withColumn("_span", F.col("_m.at") - F.pmod("_m.at", F.lit(span))))
    customer = Window.partitionBy("customer_id", "_span")
    until = customer.orderBy("_m.at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = customer.orderBy(F.desc("_m.at")).rangeBetween(Window.unboundedPreceding, -1)
    own = F.col("_m.spans_on") == 0
    amounts = [F.sum(F.when(own, F.col("amount"))).over(until), F.sum(F.when(~own, F.col("amount"))).over(ahead)]
    either = F.when(F.coalesce(*amounts).isNotNull(), sum((F.coalesce(a, F.lit(0.0)) for a in amounts), F.lit(0.0)))
    return (rows.withColumns({
        "recent_orders": F.count(F.when(own, F.col("order_id"))).over(until) + F.count(F.when(~own, F.col("order_id"))).over(ahead),
        "recent_amount": either}).where(own).drop("_m", "_span"))
