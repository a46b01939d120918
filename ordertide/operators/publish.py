"""Publishing validated orders as routed, keyed messages.

Shared by the batch and the streaming publisher: valid drafts are encoded
(``validation.encoded_messages``), given their destination partition by the
pinned-then-hash rule, and written to a broker topic or to a Parquet folder
split by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.murmur2 import PROJECT_SEED
from ordertide.operators.routing import with_routes

MESSAGE_OUT = ["key", "value", "partition"]
MESSAGE_OUT_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
])


def routed(encoded: DataFrame, pins: DataFrame, n_pins: int, n: int = 10,
           seed: int = PROJECT_SEED) -> DataFrame:
    """Adds ``partition``: the pinned partition on an exact key match, else the hash rule.

    Each distinct customer is routed once when that is possible (see
    ``routing.with_routes``).
    """
    return (with_routes(encoded.drop("key_text"), pins, n_pins, n, seed)
            .withColumnRenamed("routed_partition", "partition").drop("rule"))


def in_submission_order(messages: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Messages laid out so each customer's messages are in submission order per partition.

    Rows are range-partitioned on (partition, key, submitted_at) and sorted
    within each task, so the output files of a partition hold contiguous,
    ordered runs and, read in file-name order, give every customer's
    messages in submission order.  A hot customer is split over several
    tasks by the range partitioner instead of landing in one.
    """
    order = ["partition", "key", "submitted_at"]
    df = messages.repartitionByRange(n_tasks, *order) if n_tasks else messages.repartitionByRange(*order)
    return df.sortWithinPartitions(*order)


def for_broker(messages: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Messages laid out for a broker topic: one writer task per key, in submission order.

    A broker keeps order per partition only for records sent in order by
    one producer, so each key's messages must come from a single task.
    """
    df = messages.repartition(n_tasks, "key") if n_tasks else messages.repartition("key")
    return df.sortWithinPartitions("key", "submitted_at")


def slices_for_broker(messages: DataFrame, most: int = 1_000_000, n_tasks: int | None = None) -> list[DataFrame]:
    """``messages`` in slices of submission time, to be sent one after another, each laid out by ``for_broker``.

    One task must send a key's messages of a slice.  So that a hot key doesn't fill it, slices
    end wherever a key has about ``most`` messages since the last end.  ``messages`` is read for
    every slice and should be a stored table.  Messages of one key with equal times stay together.
    """
    hot = messages.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    largest = hot.agg(F.max("n")).first()[0]
    ends = []
    if largest:
        # Every hot key is cut into as many parts as the hottest needs; their ends are merged.
        parts = -(-largest // most)
        times = (messages.join(F.broadcast(hot.select("key")), "key", "left_semi").groupBy("key")
                 .agg(F.percentile_approx(F.unix_micros("submitted_at"), [i / parts for i in range(1, parts)], 100 * parts).alias("ends")))
        ends = sorted(r.end for r in times.select(F.explode("ends").alias("end")).distinct().collect())
    at = F.coalesce(F.unix_micros("submitted_at"), F.lit(-1 << 63))
    bounds = zip([None, *ends], [*ends, None], strict=True)
    return [for_broker(messages.where((F.lit(True) if low is None else at > low) & (F.lit(True) if high is None else at <= high)), n_tasks)
            for low, high in bounds]
