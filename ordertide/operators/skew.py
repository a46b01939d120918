"""Key placement and skew: where keys hash to, and which partitions run hot or idle.

Every report first reduces messages to one row per distinct key (a partial
aggregation, so a key holding a third of all messages is combined inside
each task), and only then hashes: the MurmurHash2 fold runs once per
distinct key, not once per message.  Reports over partitions then work on
these per-key rows, whose number is the number of distinct keys.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.murmur2 import (PROJECT_SEED, default_client_partition,
                                         hash_partition, murmur2)
from ordertide.functions.orders import as_text


def key_counts(messages: DataFrame) -> DataFrame:
    """Messages per distinct non-null key: ``key_bytes``, ``key`` (UTF-8 text), ``n_messages``."""
    return (messages.where(F.col("key").isNotNull())
            .groupBy(F.col("key").alias("key_bytes"))
            .agg(F.count(F.lit(1)).alias("n_messages"))
            .withColumn("key", as_text("key_bytes")))


def with_placement(keys: DataFrame, key_col: str = "key", n: int = 10,
                   seed: int = PROJECT_SEED) -> DataFrame:
    """Adds ``key_hash`` (unsigned MurmurHash2 of the key bytes) and ``partition``."""
    return (keys.withColumn("key_hash", murmur2(F.col(key_col).cast("binary"), seed))
            .withColumn("partition", (F.col("key_hash") % F.lit(n)).cast("int")))


def partition_range(spark: SparkSession, n: int) -> DataFrame:
    """Partitions 0..n-1, so reports keep partitions no key reaches."""
    return spark.range(n).select(F.col("id").cast("int").alias("partition"))


def join_to_range(partitions: DataFrame, per_partition: DataFrame, keys: tuple[str, ...] = ("partition",)) -> DataFrame:
    """Left join on ``keys``, null-safe.

    A plain join would add a not-null filter on the partition.  Spark pushes that below the
    aggregations, and every message would be hashed instead of every key.
    """
    right = per_partition.select(*[F.col(c).alias(f"_{c}") if c in keys else c for c in per_partition.columns])
    return partitions.join(right, [partitions[c].eqNullSafe(right[f"_{c}"]) for c in keys], "left").drop(*[f"_{c}" for c in keys])


def partition_skew(per_key: DataFrame, n: int = 10, hot_factor: float = 2.0,
                   hot_on: str = "n_messages") -> DataFrame:
    """One row per partition 0..n-1 with key and message counts and skew flags.

    ``per_key`` has one row per distinct key with ``partition`` and
    ``n_messages``.  A partition is hot when its ``hot_on`` count exceeds
    ``hot_factor`` times the mean over the n partitions.
    """
    spark = per_key.sparkSession
    counts = per_key.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_messages").alias("n_messages"))
    full = (join_to_range(partition_range(spark, n), counts)
            .select("partition",
                    F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
                    F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages")))
    # n rows only: the mean is a window over a frame of n rows.
    mean = F.sum(hot_on).over(Window.partitionBy(F.lit(0))) / F.lit(n)
    return full.select(
        "partition", "n_keys", "n_messages",
        (F.col("n_keys") > 1).alias("has_collision"),
        (F.col(hot_on) > F.lit(hot_factor) * mean).alias("is_hot"),
        (F.col("n_keys") == 0).alias("is_idle"))


def hash_rule_comparison(per_key: DataFrame, n: int = 10) -> DataFrame:
    """Partition of each key under the project's rule and the client's default rule."""
    return per_key.select(
        "key",
        hash_partition(F.col("key_bytes"), n).alias("custom_partition"),
        default_client_partition(F.col("key_bytes"), n).alias("default_partition"),
        "n_messages",
    ).withColumn("moved", F.col("custom_partition") != F.col("default_partition")) \
     .select("key", "custom_partition", "default_partition", "moved", "n_messages")


def partition_count_sweep(per_key: DataFrame, counts: list[int]) -> DataFrame:
    """Hash-rule skew for each candidate partition count.

    Each distinct key is hashed once and placed under every candidate
    count; the per-(n, partition) loads are then reduced per n.
    """
    if not counts or any(c <= 0 for c in counts):
        raise ValueError(f"partition counts must be positive, got {counts}")
    hashed = per_key.select("n_messages", murmur2(F.col("key_bytes")).alias("h"))
    placed = (hashed.withColumn("n", F.explode(F.array(*[F.lit(int(c)) for c in counts])))
              .withColumn("partition", F.col("h") % F.col("n")))
    loads = placed.groupBy("n", "partition").agg(
        F.sum("n_messages").alias("messages"), F.count(F.lit(1)).alias("keys"))
    # The keyed total is the same under every n; the loads (at most the sum of
    # the candidate counts, a few hundred rows) carry it, so nothing is re-read.
    loads = loads.withColumn("mean", F.sum("messages").over(Window.partitionBy("n")) / F.col("n"))
    per_n = (loads.groupBy("n").agg(
        F.max("messages").alias("max_messages"),
        F.count(F.lit(1)).alias("used"),
        F.max("keys").alias("max_keys"),
        F.count(F.when(F.col("messages") > F.lit(2.0) * F.col("mean"), 1)).alias("hot"),
        F.first("mean").alias("mean_messages")))
    grid = per_key.sparkSession.createDataFrame([(int(c),) for c in counts], "n int")
    mean = F.coalesce(F.col("mean_messages"), F.lit(0.0))
    return (grid.join(per_n, "n", "left").select(
        F.col("n").cast("int").alias("n"),
        F.coalesce("max_messages", F.lit(0)).cast("bigint").alias("max_messages"),
        mean.alias("mean_messages"),
        F.when(mean > 0, F.coalesce("max_messages", F.lit(0)) / mean).alias("skew"),
        (F.col("n") - F.coalesce("used", F.lit(0))).cast("int").alias("n_idle"),
        F.coalesce("hot", F.lit(0)).cast("int").alias("n_hot"),
        F.coalesce("max_keys", F.lit(0)).cast("bigint").alias("max_keys")))


def top_keys(per_partition_key: DataFrame, k: int = 5, salt_buckets: int = 64) -> DataFrame:
    """The k keys with most messages in each partition, exactly, without a hot task.

    Ranking all keys of a partition in one window would put every key of
    that partition into one task.  Keys are first ranked within
    ``salt_buckets`` hash buckets per partition and cut to k there; the
    global top k is always among the bucket winners, so the second ranking
    only sees ``salt_buckets * k`` rows per partition.
    Input: ``partition``, ``key``, ``key_bytes`` (null rows allowed and
    left out), ``n_messages``.
    """
    # Rows without a key may be present: they rank after every key and are
    # dropped at the end, so the input need not be filtered first.
    order = [F.col("key_bytes").isNull().asc(), F.col("n_messages").desc(), F.col("key_bytes").asc()]
    bucketed = per_partition_key.withColumn(
        "bucket", F.pmod(F.xxhash64("key_bytes"), F.lit(salt_buckets)))
    local = (bucketed
             .withColumn("r", F.row_number().over(
                 Window.partitionBy("partition", "bucket").orderBy(*order)))
             .where(F.col("r") <= k).drop("r", "bucket"))
    return (local.withColumn("rank", F.row_number().over(
        Window.partitionBy("partition").orderBy(*order)).cast("int"))
        .where((F.col("rank") <= k) & F.col("key_bytes").isNotNull()))


PINNED_ROUTE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("n_messages", T.LongType()),
    T.StructField("load_after", T.LongType()),
])


def _greedy_pins(n: int):
    def pin(pdf: pd.DataFrame) -> pd.DataFrame:
        loads = [0] * n
        for row in pdf[pdf.kind == "load"].itertuples():
            loads[int(row.partition)] = int(row.n_messages)
        heavy = pdf[pdf.kind == "key"].sort_values(["n_messages", "key_bytes"],
                                                  ascending=[False, True])
        out = []
        for row in heavy.itertuples():
            loads[int(row.partition)] -= int(row.n_messages)
            target = min(range(n), key=lambda p: (loads[p], p))
            loads[target] += int(row.n_messages)
            out.append((row.key, target, int(row.n_messages), loads[target]))
        return pd.DataFrame(out, columns=["key", "partition", "n_messages", "load_after"])
    return pin


def pinned_routes(per_key: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """A routing table pinning the k heaviest keys so partition loads even out.

    Partitions start with the hash rule's load.  The heaviest keys (count
    descending, key ascending) are taken one at a time: removed from their
    current partition and pinned to the least-loaded one (lowest index on
    ties).  The greedy pass is sequential by nature but only sees k keys
    and n loads, which are gathered into one small group.
    """
    placed = with_placement(per_key, "key_bytes", n)
    loads = placed.groupBy("partition").agg(F.sum("n_messages").alias("n_messages"))
    heavy = placed.orderBy(F.col("n_messages").desc(), F.col("key_bytes").asc()).limit(k)
    rows = (heavy.select(F.lit("key").alias("kind"), "key", "key_bytes", "partition", "n_messages")
            .unionByName(loads.select(F.lit("load").alias("kind"), F.lit(None).cast("string").alias("key"),
                                      F.lit(None).cast("binary").alias("key_bytes"),
                                      "partition", "n_messages")))
    return rows.groupBy(F.lit(0).alias("g")).applyInPandas(_greedy_pins(n), PINNED_ROUTE_SCHEMA)


def share_column(part: Column, whole: Column) -> Column:
    return (part.cast("double") / whole.cast("double"))
