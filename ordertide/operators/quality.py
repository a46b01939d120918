"""Data-quality checks on a stored or streamed topic.

Payload faults, event-time coverage and lag, offset holes, redeliveries and
per-key ordering.  Checks that follow one partition's offsets in order
(holes, ordering) cut each partition into fixed-width offset buckets: a
topic partition is far larger than a task, so the sequential step runs per
bucket in parallel, and only one summary row per bucket crosses bucket
boundaries.  Where a summary is derived from the same rows, it is computed
under the same window partitioning and ordering and joined back null-safely,
so Spark reuses one shuffle and the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.orders import field_types, parse_orders, readable_object
from ordertide.operators.joins import broadcast_if_small, stored

# Offsets per bucket for the ordered checks.
OFFSET_BUCKET = 1 << 20


def fault() -> Column:
    """The first problem that makes the aggregation lose or half-count a message.

    For rows parsed by ``parse_orders`` with an ``is_object`` column:
    'unreadable' when the value is null, empty, not JSON or not an object;
    otherwise the first null field in the order timestamp ('no_event_time'),
    order_id ('no_order_id'), customer_id ('no_customer'), amount
    ('no_amount'); 'ok' when none is null.
    """
    return (F.when(~F.col("is_object"), F.lit("unreadable"))
            .when(F.col("timestamp").isNull(), F.lit("no_event_time"))
            .when(F.col("order_id").isNull(), F.lit("no_order_id"))
            .when(F.col("customer_id").isNull(), F.lit("no_customer"))
            .when(F.col("amount").isNull(), F.lit("no_amount"))
            .otherwise(F.lit("ok")))


def classified(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Messages parsed once, with ``is_object`` and ``fault`` columns.

    ``key`` and ``value`` stay bytes; ``value`` is always carried, for the
    object check.  The message's own ``timestamp`` is kept as ``send_time``.
    """
    cols = [("send_time" if c == "timestamp" else c) for c in dict.fromkeys(keep + ["value"])]
    p = parse_orders(messages.withColumnRenamed("timestamp", "send_time"), keep=cols,
                     decode_key=False)
    return p.withColumn("is_object", readable_object("value")).withColumn("fault", fault())


def timed_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Messages with their payload ``event_time`` (null when none is usable), parsed once.

    ``key`` stays bytes; the message's own ``timestamp`` (send time) is kept
    as ``send_time``.
    """
    m = messages.withColumnRenamed("timestamp", "send_time")
    keep = [("send_time" if c == "timestamp" else c) for c in keep]
    return parse_orders(m, keep=keep, decode_key=False).select(*keep, "event_time")


def redeliveries(messages: DataFrame) -> DataFrame:
    """Groups of two or more identical (partition, key bytes, value bytes) messages.

    Only values that are JSON objects count (identical junk is not a
    redelivery).  Most messages are unique, so shuffling every payload to
    group by it would move the whole topic.  Instead, candidate groups are
    found by (partition, key, 64-bit hash and length of the value), which
    crosses the shuffle as a few dozen bytes per message; only messages of
    candidate groups are then parsed and grouped by their exact bytes, so a
    hash collision can never merge different values.  Null keys group
    together.  Returns ``partition``, ``key`` (bytes), ``first_offset``,
    ``last_offset``, ``n_copies``.
    """
    digest = (messages.select("partition", "key", "offset", "value")
              .withColumn("vh", F.xxhash64("value"))
              .withColumn("vlen", F.octet_length("value")))
    dup = (digest.groupBy("partition", "key", "vh", "vlen").agg(F.count(F.lit(1)).alias("c"))
           .where(F.col("c") >= 2).drop("c"))
    cond = [digest["partition"] == dup["partition"], digest["key"].eqNullSafe(dup["key"]),
            digest["vh"] == dup["vh"], digest["vlen"].eqNullSafe(dup["vlen"])]
    candidates = digest.join(dup, cond, "left_semi").select("partition", "key", "offset", "value")
    c = classified(candidates.withColumn("timestamp", F.lit(None).cast("timestamp")),
                   ["partition", "key", "offset"])
    return (c.where("is_object").groupBy("partition", "key", "value")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2)
            .select("partition", "key", "first_offset", "last_offset", "n_copies"))


def lag_seconds(send: Column, event: Column) -> Column:
    """Send time minus event time, in seconds (negative when sent "before" the event)."""
    return (F.unix_micros(send) - F.unix_micros(event)).cast("double") / 1e6


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Holes between the smallest and largest offset of each (topic, partition).

    Within a bucket, a hole is a jump between consecutive present offsets.
    Across buckets, it is the jump from one non-empty bucket's last offset
    to the next one's first, found on the per-bucket summary.
    """
    # A repeated offset cannot open a hole (its step is 0), so no distinct
    # pass is needed before the ordered scan.
    offs = (messages.select("topic", "partition", "offset")
            .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket))))
    grp = ["topic", "partition", "bucket"]
    w_in = Window.partitionBy(*grp).orderBy("offset")
    w_all = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The bucket edges use the same partitioning and ordering as the step
    # search, so both read one shuffle of the offsets.
    scanned = (offs.withColumn("prev", F.lag("offset").over(w_in))
               .withColumn("lo", F.min("offset").over(w_all))
               .withColumn("hi", F.max("offset").over(w_all)))
    inner = (scanned.where(F.col("offset") - F.col("prev") > 1)
             .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"),
                     (F.col("offset") - 1).alias("gap_end")))
    edges = scanned.groupBy(*grp).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    w_b = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = (edges.withColumn("prev_hi", F.lag("hi").over(w_b))
              .where(F.col("lo") - F.col("prev_hi") > 1)
              .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_start"),
                      (F.col("lo") - 1).alias("gap_end")))
    return (inner.unionByName(across)
            .withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1))


def order_inversions(timed_msgs: DataFrame, bucket: int = OFFSET_BUCKET,
                     by: tuple[str, ...] = ("partition", "key"), value: str = "event_time") -> DataFrame:
    """Per group (``by``): messages, and those whose ``value`` is less than a predecessor's.

    A message is out of order when its event time (or another ``value``) is
    strictly smaller than the largest among earlier offsets of its group.
    Each offset bucket is checked by itself first, so a hot key is spread over
    many tasks.  Messages are then compared with the largest value of earlier
    buckets, but only in buckets where that can change the result.  Input: the
    columns ``by``, ``offset`` and ``value``; a column ``bucket`` is used as it
    is, so rows that lie together by bucket stay where they are.
    """
    b = timed_msgs
    if "bucket" not in b.columns:
        b = b.withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket)))
    grp = [*by, "bucket"]
    before = Window.partitionBy(*grp).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored(b.select(*grp, value, F.coalesce(F.col(value) < F.max(value).over(before), F.lit(False)).alias("late")),
                  "order_within_buckets")
    ends = rows.groupBy(*grp).agg(F.min(F.when(~F.col("late"), F.col(value))).alias("low"), F.max(value).alias("high"))
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    behind = ends.withColumn("carry", F.max("high").over(earlier)).where("low < carry")
    carry, _ = broadcast_if_small(stored(behind.select(*[F.col(c).alias("_c_" + c) for c in grp], "carry"), "buckets_behind"))
    late = F.col("late") | F.coalesce(F.col(value) < F.col("carry"), F.lit(False))
    return (rows.join(carry, [rows[c].eqNullSafe(carry["_c_" + c]) for c in grp], "left")
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(late, 1)).alias("n_out_of_order")))


def earlier_max(summary: DataFrame, order_col: str, value_col: str,
                fanouts: tuple[int, ...] = (60, 60)) -> DataFrame:
    """For each row of a summary, the maximum ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` is a non-negative integer (a bucket number).  Rows are
    grouped into parents of ``fanouts[0]`` consecutive buckets, parents into
    grandparents of ``fanouts[1]``, and so on; the running maximum is taken
    among siblings (a window per parent) and the parents' own running maximum
    is carried down.  Only the top level is ordered in one window, so its
    frame is the number of buckets divided by the product of the fanouts.
    Returns ``order_col`` and ``earlier`` (null for the first bucket).
    """
    siblings = Window.partitionBy("_parent").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    if not fanouts:
        top = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return summary.select(order_col, F.max(value_col).over(top).alias("earlier"))
    fan = int(fanouts[0])
    with_parent = summary.withColumn("_parent", F.floor(F.col(order_col) / F.lit(fan)))
    within = with_parent.select(order_col, "_parent",
                                F.max(value_col).over(siblings).alias("_within"))
    parents = with_parent.groupBy("_parent").agg(F.max(value_col).alias("_pmax"))
    above = earlier_max(parents.withColumnRenamed("_parent", "_p"), "_p", "_pmax", fanouts[1:])
    joined = within.join(above.withColumnRenamed("_p", "_parent"), "_parent", "left")
    return joined.select(order_col, F.greatest("_within", "earlier").alias("earlier"))


def watermark_drops(timed: DataFrame, delays_seconds: list[int],
                    fanouts: tuple[int, ...] = (1_000_000, 3600)) -> DataFrame:
    """Orders a live append-mode stream would drop, for each watermark delay.

    Messages arrive in send order.  When a message arrives, the watermark is
    the latest event time among messages sent strictly earlier, minus the
    delay; the message is dropped when its one-minute window ends at or
    before it.

    Messages are first counted per send time and window, a table that is
    stored, so each message is parsed once and a burst of messages sharing
    one send time is combined in every task.  The maximum over earlier send times is carried down
    through microsecond, second and hour levels
    (``earlier_max``), so every ordered window holds at most one level's
    fanout of rows and only the top one orders hours.  Counts then meet their
    send time's mark in an equi-join.  Input: ``send_time``, ``event_time`` (non-null).
    Output: one row per delay.
    """
    if not delays_seconds:
        raise ValueError("no delays given")
    e = F.unix_micros("event_time")
    t = stored(timed.groupBy(F.unix_micros("send_time").alias("s"), ((F.floor(e / 60_000_000) + 1) * 60_000_000).alias("window_end"))
               .agg(F.max(e).alias("emax"), F.count(F.lit(1)).alias("n")), "timed_by_send_time")
    per_send_time = t.groupBy("s").agg(F.max("emax").alias("emax"))
    marks = (earlier_max(per_send_time, "s", "emax", fanouts)
             .select(F.col("s").alias("_s"), F.col("earlier").alias("mark")))
    mark = F.col("mark")
    joined = t.join(marks, F.col("s") == F.col("_s"), "left")
    counts = joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_timed"),
        *[F.coalesce(F.sum(F.when(F.col("window_end") <= mark - F.lit(int(d) * 1_000_000), F.col("n"))), F.lit(0)).alias(f"d{i}")
          for i, d in enumerate(delays_seconds)])
    rows = F.array(*[F.struct(F.lit(int(d)).alias("delay_seconds"), F.col(f"d{i}").alias("n_dropped"))
                     for i, d in enumerate(delays_seconds)])
    return (counts.select("n_timed", F.inline(rows))
            .select("delay_seconds", "n_timed", "n_dropped",
                    F.when(F.col("n_timed") > 0, F.col("n_dropped") / F.col("n_timed"))
                    .alias("drop_share")))



def field_profile(messages: DataFrame) -> DataFrame:
    """(field, json_type, n_messages, first_sent_at, last_sent_at) of the fields that payloads carry.

    Only values that are one JSON object count, and only their own fields, not those inside
    them.  A message counts once for each type that it gives a field, even if it repeats it.
    """
    counted = messages.select("timestamp", F.explode(F.array_distinct(field_types("value"))).alias("f"))
    return counted.groupBy("f.field", "f.json_type").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_sent_at"), F.max("timestamp").alias("last_sent_at"))
