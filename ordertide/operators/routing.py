"""Partition routing: which topic partition a message is sent to.

The producer's rule is: a message without a key goes to one of the
available partitions; a key listed in the routing table goes to its pinned
partition; any other key goes to MurmurHash2(key bytes, seed 123) modulo the
partition count.  "Partition" here is the destination topic partition, held
in a column; it is unrelated to Spark's task partitions.

The routing table is checked before use (conflicting or out-of-range pins
fail the job before anything is written).  It is joined by broadcast only
after its size has been counted against ``BROADCAST_BYTES_LIMIT``; a larger
table falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.murmur2 import PROJECT_SEED, hash_partition
from ordertide.functions.orders import ORDER_FIELDS, as_text, parse_orders
from ordertide.operators.joins import BROADCAST_BYTES_LIMIT, broadcast_if_small, stored

# Leading and trailing white space, Unicode-aware (no-break spaces included).
_TRIM = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


class RoutingTableError(ValueError):
    """The routing table pins a key to two partitions or to a partition out of range."""


def trimmed(col: Column) -> Column:
    """Text without leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col, _TRIM, "")


def route_table_problems(routes: DataFrame, n: int = 10) -> DataFrame:
    """Problems of a routing table, one row per (key, problem).

    ``duplicate_row``: a (key, partition) pair listed more than once;
    ``conflicting_partitions``: a key with two or more distinct partitions;
    ``out_of_range``: a partition outside 0..n-1 or null; ``null_key``: rows
    without a key.  ``n_rows`` counts the rows involved.  Keys are exact
    text: a padded key is a different key.
    """
    r = routes.select("key", "partition")
    keyed = r.where(F.col("key").isNotNull())
    pairs = keyed.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("c"))
    per_key = pairs.groupBy("key").agg(
        F.sum(F.when(F.col("c") > 1, F.col("c"))).alias("dup_rows"),
        F.count_distinct("partition").alias("n_partitions"),
        F.sum(F.when(F.col("partition").isNotNull(), F.col("c"))).alias("pinned_rows"),
        F.sum(F.when(F.col("partition").isNull() | (F.col("partition") < 0)
                     | (F.col("partition") >= n), F.col("c"))).alias("bad_rows"))
    problems = per_key.select("key", F.explode(F.array(
        F.when(F.col("dup_rows") > 0, F.struct(F.lit("duplicate_row").alias("problem"),
                                               F.col("dup_rows").alias("n_rows"))),
        F.when(F.col("n_partitions") > 1, F.struct(F.lit("conflicting_partitions").alias("problem"),
                                                   F.col("pinned_rows").alias("n_rows"))),
        F.when(F.col("bad_rows") > 0, F.struct(F.lit("out_of_range").alias("problem"),
                                               F.col("bad_rows").alias("n_rows"))),
    )).alias("p")).where(F.col("p").isNotNull()).select("key", "p.problem", "p.n_rows")
    null_keys = (r.where(F.col("key").isNull()).groupBy("key")
                 .agg(F.lit("null_key").alias("problem"), F.count(F.lit(1)).alias("n_rows")))
    return problems.unionByName(null_keys).select(
        "key", "problem", F.col("n_rows").cast("bigint").alias("n_rows"))


def checked_routes(routes: DataFrame, n: int = 10) -> tuple[DataFrame, int]:
    """The distinct pins of a routing table, after checking it.

    Raises ``RoutingTableError`` when a key has two partitions or a
    partition lies outside 0..n-1; exact duplicate rows are harmless.
    Returns the pins and their number (used to decide on a broadcast).
    """
    pins = routes.where(F.col("key").isNotNull()).select("key", "partition").distinct()
    summary = pins.agg(
        F.count(F.lit(1)).alias("n_pins"),
        F.count_distinct("key").alias("n_keys"),
        F.sum(F.when(F.col("partition").isNull() | (F.col("partition") < 0)
                     | (F.col("partition") >= n), 1).otherwise(0)).alias("n_bad")).first()
    n_pins, n_keys, n_bad = summary["n_pins"], summary["n_keys"], summary["n_bad"] or 0
    if n_bad:
        raise RoutingTableError(f"{n_bad} pin(s) name a partition outside 0..{n - 1}")
    if n_pins != n_keys:
        raise RoutingTableError(f"{n_pins - n_keys} key(s) are pinned to more than one partition")
    return pins.select("key", F.col("partition").cast("int").alias("pinned_partition")), n_pins


def join_pins(df: DataFrame, pins: DataFrame, n_pins: int, key_col: str = "key_text") -> DataFrame:
    """Left-joins pins on exact key text; broadcast only when the table is small."""
    right, _ = broadcast_if_small(pins.withColumnRenamed("key", key_col))
    return df.join(right, key_col, "left")


def _route_rows(df: DataFrame, pins: DataFrame, n_pins: int, n: int, seed: int) -> DataFrame:
    """Adds ``key_text``, ``routed_partition`` and ``rule`` to rows with a key, row by row."""
    joined = join_pins(df.withColumn("key_text", as_text("key")), pins, n_pins)
    return (joined
            .withColumn("rule", F.when(F.col("pinned_partition").isNotNull(), F.lit("pinned"))
                        .otherwise(F.lit("hashed")))
            .withColumn("routed_partition", F.coalesce(
                F.col("pinned_partition"), hash_partition(F.col("key"), n, seed)))
            .drop("pinned_partition"))


def with_routes(keyed: DataFrame, pins: DataFrame, n_pins: int, n: int = 10,
                seed: int = PROJECT_SEED, lookup_limit: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Adds ``key_text``, ``routed_partition`` and ``rule``; rows without a ``key`` get a null partition.

    Keys repeat heavily, and the hash is the costly part of routing.  For a
    table (not a stream) whose distinct keys fit a broadcast (counted, at
    most ``lookup_limit``), each distinct key is routed once and the rows
    look their route up in a broadcast hash join; otherwise every row is
    routed where it is.  Neither way shuffles the rows.
    """
    if not keyed.isStreaming:
        table = _route_rows(keyed.select("key").distinct(), pins, n_pins, n, seed)
        lookup, small = broadcast_if_small(stored(table.select("key", "routed_partition", "rule"), "routes_of_keys"),
                                           lookup_limit)
        if small:
            return keyed.join(lookup, "key", "left").withColumn("key_text", as_text("key"))
    return _route_rows(keyed, pins, n_pins, n, seed)


def route_keyed(messages: DataFrame, routes: DataFrame, n: int = 10,
                seed: int = PROJECT_SEED, lookup_limit: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Adds ``routed_partition`` and ``rule`` ('pinned' or 'hashed') to keyed messages."""
    pins, n_pins = checked_routes(routes, n)
    keyed = messages.where(F.col("key").isNotNull())
    return with_routes(keyed, pins, n_pins, n, seed, lookup_limit)


def available_partitions(topic_partitions: DataFrame) -> list[int]:
    """Sorted ids of the partitions producers may send to now.

    The status table has one row per topic partition, so the list is
    bounded by the partition count.
    """
    ids = (topic_partitions.where(F.col("available")).select("partition").distinct()
           .orderBy("partition").collect())
    if not ids:
        raise ValueError("no partition is available for keyless messages")
    return [int(r.partition) for r in ids]


def route_keyless(messages: DataFrame, available: list[int]) -> DataFrame:
    """Adds ``routed_partition`` to messages without a key.

    The choice is a hash of the value bytes over the available partitions:
    the same on every run, independent of how the input is split, and equal
    for repeated deliveries of one value.
    """
    if not available:
        raise ValueError("no partition is available for keyless messages")
    arr = F.array(*[F.lit(int(p)) for p in available])
    pick = F.pmod(F.xxhash64("value"), F.lit(len(available))) + 1
    return (messages.where(F.col("key").isNull())
            .withColumn("routed_partition", F.element_at(arr, pick.cast("int")).cast("int")))


def route_explicit(messages: DataFrame, field: str = "customer_id", n: int = 10) -> DataFrame:
    """Adds ``target_partition`` and ``accepted`` from a numeric payload field.

    The field is read as text (a JSON number keeps its digits).  It is
    accepted when, trimmed, it is an optional plus sign and decimal digits
    whose value is a partition 0..n-1; anything else is rejected.
    """
    if field in ORDER_FIELDS:
        # Parse once; the message's own send time is set aside while the
        # payload fields (one of them also named timestamp) are unpacked.
        m = messages.withColumnRenamed("timestamp", "_send_time")
        parsed = parse_orders(m, keep=m.columns, decode_key=False)
        messages = (parsed.withColumn("_field", F.col(field).cast("string"))
                    .drop(*ORDER_FIELDS, "event_time")
                    .withColumnRenamed("_send_time", "timestamp"))
    else:
        messages = messages.withColumn("_field", F.get_json_object(as_text("value"), f"$.{field}"))
    text = F.col("_field")
    t = trimmed(text)
    digits = t.rlike(r"^\+?[0-9]+\z")
    value = F.when(digits, F.regexp_replace(t, r"^\+", "").try_cast("decimal(38,0)"))
    ok = F.coalesce(digits & (value >= 0) & (value < n), F.lit(False))
    return (messages.withColumn("target_partition", F.when(ok, value.cast("int")))
            .withColumn("accepted", ok).drop("_field"))
