"""What happens to messages after sending: reading positions, lost messages, and moves to more partitions.

Topics, partitions and single keys can each be far larger than a task.  Work that follows
offsets in order is therefore done per block of offsets, and only one summary row per block
crosses blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.murmur2 import PROJECT_SEED, hash_partition
from ordertide.operators.joins import broadcast_if_small, stored
from ordertide.operators.quality import order_inversions
from ordertide.operators.routing import checked_routes, with_routes

# Offsets per block.
OFFSET_BLOCK = 1 << 16
# Offsets per block where a task sorts all messages and receipts of its blocks: smaller, so that tasks are even.
AUDIT_BLOCK = 1 << 14


def _block(offset: Column | str, width: int) -> Column:
    return F.floor((F.col(offset) if isinstance(offset, str) else offset) / F.lit(width))


def committed_positions(commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, committed_offset): where each group stands.

    The latest entry counts; of several with one time, that with the largest offset, null last.
    """
    newest = F.max(F.struct("committed_at", "committed_offset"))["committed_offset"]
    return commits.groupBy("group_id", "topic", "partition").agg(newest.alias("committed_offset"))


def unread_after(messages: DataFrame, positions: DataFrame, width: int = OFFSET_BLOCK) -> DataFrame:
    """For each distinct (topic, partition, position): messages at or after it, and the earliest of their times.

    Messages are summed per block and from the last block down, so a position needs the blocks
    after its own as one row.  Within its own block, positions take their place among the
    messages in one ordered pass.  However many groups read a partition, no message is joined
    with a position.
    """
    place = ["topic", "partition", "block"]
    marks = positions.select("topic", "partition", "position").distinct().withColumn("block", _block("position", width))
    offsets = messages.select("topic", "partition", "offset", "timestamp", _block("offset", width).alias("block"))
    sums = (offsets.groupBy(*place).agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t"))
            .unionByName(marks.select(*place, F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp").alias("t")))
            .groupBy(*place).agg(F.sum("n").alias("n"), F.min("t").alias("t")))
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    after = sums.select(*place, F.coalesce(F.sum("n").over(later), F.lit(0)).alias("n_after"), F.min("t").over(later).alias("t_after"))
    held, _ = broadcast_if_small(marks.select(*place).distinct())
    rows = (offsets.join(held, place, "left_semi").select(*place, F.col("offset").alias("at"), "timestamp", F.lit(0).alias("is_mark"))
            .unionByName(marks.select(*place, F.col("position").alias("at"), F.lit(None).cast("timestamp").alias("timestamp"), F.lit(1).alias("is_mark"))))
    down = Window.partitionBy(*place).orderBy(F.desc("at"), "is_mark").rowsBetween(Window.unboundedPreceding, 0)
    own = (rows.withColumns({"n_own": F.sum(1 - F.col("is_mark")).over(down), "t_own": F.min("timestamp").over(down)})
           .where("is_mark = 1").select(*place, F.col("at").alias("position"), "n_own", "t_own"))
    return own.join(after, place).select("topic", "partition", "position", (F.col("n_own") + F.col("n_after")).alias("n_unread"),
                                         F.least("t_own", "t_after").alias("oldest_unread_at"))


def group_lag(commits: DataFrame, messages: DataFrame, width: int = OFFSET_BLOCK) -> DataFrame:
    """How far each consumer group lags behind the end of every partition of its topics.

    A group without a position would start at the oldest message, so everything is unread.
    """
    ends = messages.groupBy("topic", "partition").agg(F.max("offset").alias("latest_offset"), F.count(F.lit(1)).alias("n_all"), F.min("timestamp").alias("t_all"))
    at = stored(committed_positions(commits), "committed_positions")
    groups = at.select("group_id", "topic").distinct().join(ends, "topic").join(at, ["group_id", "topic", "partition"], "left")
    unread = unread_after(messages, at.where("committed_offset is not null").withColumnRenamed("committed_offset", "position"), width)
    joined = groups.join(unread.withColumnRenamed("position", "committed_offset"), ["topic", "partition", "committed_offset"], "left")
    all_unread = F.col("committed_offset").isNull()
    return joined.select("group_id", "topic", "partition", "committed_offset", "latest_offset",
                         F.when(all_unread, F.col("n_all")).otherwise(F.col("n_unread")).alias("n_unread"),
                         F.when(all_unread, F.col("t_all")).otherwise(F.col("oldest_unread_at")).alias("oldest_unread_at"))


def delivery_audit(receipts: DataFrame, messages: DataFrame, routes: DataFrame, n: int = 10, seed: int = PROJECT_SEED,
                   width: int = AUDIT_BLOCK) -> DataFrame:
    """Per producer: messages stored, acknowledged but missing, off the routing rule, and out of sending order.

    Receipts and messages of a block of offsets meet in one task, without payloads, and their
    order is checked there too.  Messages are then counted per (producer, topic, partition, key),
    and the rule is worked out for these counts.  A key with several pins may lie on any of them.
    Messages without a receipt have a null producer, whose sending order isn't known.
    """
    place = ["topic", "partition", "offset"]
    # A task holds two sorts, one of messages with receipts, so there are more tasks than usual.
    tasks = 3 * int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = (messages.select(*place, "key", F.lit(True).alias("stored"))
            .unionByName(receipts.select(*place, F.struct("producer_id", "send_seq").alias("sent")), allowMissingColumns=True)
            .withColumn("bucket", _block("offset", width)).repartition(tasks, "topic", "partition", "bucket"))
    # A place with a null in it matches no other, so there messages and receipts are kept apart.
    apart = F.when(F.col("topic").isNull() | F.col("partition").isNull() | F.col("offset").isNull(), F.col("stored"))
    here = Window.partitionBy(*place, "bucket", apart).orderBy(F.desc_nulls_last("stored"))
    met = (both.withColumns({"sent": F.max("sent").over(here.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), "nth": F.row_number().over(here)})
           .where("stored or nth = 1")  # every message, and one receipt where there is none
           .select(*place, "bucket", "key", "stored", "sent.producer_id", "sent.send_seq"))
    groups = order_inversions(met, width, ("stored", "producer_id", "topic", "partition", "key"), "send_seq")
    pins, _ = broadcast_if_small(routes.where("key is not null").groupBy(F.col("key").cast("binary").alias("key")).agg(F.collect_set("partition").alias("pins")))
    expected = F.coalesce(F.col("pins"), F.array(hash_partition("key", n, seed)))
    keyed = F.col("key").isNotNull()
    sum_if = lambda condition, n: F.sum(F.when(condition, F.col(n)).otherwise(0))
    return groups.join(pins, "key", "left").groupBy("producer_id").agg(
        sum_if(F.col("stored"), "n_messages").alias("n_messages"),
        sum_if(F.col("stored").isNull(), "n_messages").alias("n_missing"),
        sum_if(keyed & ~F.array_contains(expected, F.col("partition")), "n_messages").alias("n_misplaced"),
        sum_if(keyed, "n_out_of_order").alias("n_out_of_order"))


def repartitioned(messages: DataFrame, routes: DataFrame, n: int = 20, seed: int = PROJECT_SEED, width: int = OFFSET_BLOCK) -> DataFrame:
    """Every message placed anew over ``n`` partitions, with new offsets 0, 1, 2, ... in each.

    Raises ``RoutingTableError`` at once if a pin conflicts or is out of range.  A message
    without a key keeps its partition.  New offsets follow the old ones, so messages from one
    old partition keep their order; at equal offsets the smaller old partition comes first.
    Messages are counted per block of old offsets first; a task then numbers one block, from
    where the blocks before it end.
    """
    pins, n_pins = checked_routes(routes, n)
    moved = messages.select("key", "value", "topic", "timestamp", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))
    placed = (with_routes(moved, pins, n_pins, n, seed)
              .select(*moved.columns, F.coalesce("routed_partition", "old_partition").alias("partition"), _block("old_offset", width).alias("block")))
    place = ["topic", "partition", "block"]
    blocks = placed.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    base = F.sum("n").over(Window.partitionBy("topic", "partition").orderBy("block")) - F.col("n")
    bases, _ = broadcast_if_small(stored(blocks.select(*place, base.alias("base")), "offset_blocks"))
    # Blocks are dealt in ranges, so the files written for a partition are few and in order.
    number = F.row_number().over(Window.partitionBy(*place).orderBy("old_offset", "old_partition"))
    return (placed.repartitionByRange(*place).withColumn("number", number).join(bases, place)
            .select("key", "value", "topic", "partition", (F.col("base") + F.col("number") - 1).alias("offset"), "timestamp", "old_partition", "old_offset"))
