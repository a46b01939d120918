"""Loading the stored tables a job reads, by name, from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.session import table_path
from ordertide.sources.topic import read_messages


def spread(df: DataFrame) -> DataFrame:
    """The table spread over all cores when its scan yields fewer tasks than that.

    A table stored as a few large row groups scans in a few tasks, and the
    CPU-heavy steps that follow (JSON parsing, hashing) would then use a few
    cores.  Such a table is first spread round-robin over the cluster's
    default parallelism; column pruning still applies below the shuffle.  A
    large table already scans in many tasks and is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def messages(spark: SparkSession, tables_dir: str, spread_out: bool = False) -> DataFrame:
    """The stored order topic, one row per delivered message.

    ``spread_out`` is for jobs that parse every payload: see ``spread``.
    """
    m = read_messages(spark, table_path(tables_dir, "order_messages"))
    return spread(m) if spread_out else m


def drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders handed to the producer, before validation."""
    return spread(spark.read.parquet(table_path(tables_dir, "order_drafts")))


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed customer ids."""
    return spark.read.parquet(table_path(tables_dir, "key_candidates"))


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept list pinning customers to partitions."""
    return spark.read.parquet(table_path(tables_dir, "partition_routes"))


def topic_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of the topic's partitions."""
    return spark.read.parquet(table_path(tables_dir, "topic_partitions"))


def producer_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What producers logged when the topic acknowledged their messages."""
    return spark.read.parquet(table_path(tables_dir, "producer_receipts"))


def consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of positions that consumer groups committed."""
    return spark.read.parquet(table_path(tables_dir, "consumer_offsets"))
