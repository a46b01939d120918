"""Streaming jobs over the raw topic: landing, parsed orders, quarantine, partition load.

Append-only outputs go through Spark's file sink, whose commit log makes
each micro-batch land exactly once, across failures and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.orders import MESSAGE_COLUMNS, MESSAGE_SCHEMA, ORDER_FIELDS, ORDER_SCHEMA, as_text, parse_orders
from ordertide.operators.quality import classified
from ordertide.session import run_folder
from ordertide.sources import sinks
from ordertide.sources.topic import TopicSource, stream_messages
from ordertide.streaming.totals import result_of, start, topic_of
from ordertide.plans.sql_common import FAULT, MINUTE, with_parsed

PARSED_COLUMNS = ["partition", "offset", "key", "order_id", "customer_id", "amount",
                  "timestamp", "event_time"]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("fault", T.StringType()),
])

ORDER_COLUMNS = [*ORDER_FIELDS, "event_time"]

SPLIT_SCHEMA = T.StructType([*QUARANTINE_SCHEMA.fields, *ORDER_SCHEMA.fields, T.StructField("event_time", T.TimestampType()),
                             T.StructField("outcome", T.StringType())])

PARTITION_LOAD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("minute_start", T.TimestampType()),
    T.StructField("n_messages", T.LongType()),
    T.StructField("n_keyless", T.LongType()),
])


def land(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
         trigger: dict | None = None) -> None:
    """Lands every message, unchanged, into a Parquet table folder split by partition.

    Resuming from ``checkpoint`` continues after the last committed batch;
    missing offsets are skipped, redeliveries stay separate rows.
    """
    msgs = stream_messages(spark, source).select(*MESSAGE_COLUMNS)
    sinks.await_caught_up(sinks.folder_sink(msgs, table, checkpoint, ["partition"], trigger))


def land_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table after streaming the whole topic into it."""
    run = run_folder(spark, "land_order_messages")
    land(spark, topic_of(spark, tables_dir), f"{run}/landing", f"{run}/checkpoint")
    return sinks.read_folder(spark, f"{run}/landing", MESSAGE_SCHEMA)


def parsed_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as typed, unaggregated orders with event time, one row per message."""
    return parse_orders(stream_messages(spark, source),
                        keep=["partition", "offset", "key"]).select(*PARSED_COLUMNS)


def order_stream_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders of every message, written as a stream to a Parquet folder."""
    run = run_folder(spark, "order_stream_parsed")
    df = parsed_stream(spark, topic_of(spark, tables_dir))
    sinks.await_caught_up(sinks.folder_sink(df, f"{run}/orders", f"{run}/checkpoint"))
    return sinks.read_folder(spark, f"{run}/orders", df.schema)


def quarantine(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
               trigger: dict | None = None) -> None:
    """Splits the topic in one pass: each message is read and parsed once.

    ``out`` is one table in two folders: ``outcome=faulty`` has messages as they were, with their
    fault, and ``outcome=usable`` the parsed orders of all others.  One sink writes both, so a
    batch that is replayed after a restart adds nothing to either.
    """
    msgs = classified(stream_messages(spark, source), ["partition", "offset", "key"])
    usable = F.col("fault") == "ok"
    rows = msgs.select("partition", "offset", "key", F.when(~usable, F.col("value")).alias("value"), "fault",
                       *[F.when(usable, F.col(c)).alias(c) for c in ORDER_COLUMNS],
                       F.when(usable, "usable").otherwise("faulty").alias("outcome"))
    sinks.await_caught_up(sinks.folder_sink(rows, out, checkpoint, ["outcome"], trigger))


def faulty_messages(spark: SparkSession, out: str) -> DataFrame:
    """The messages that ``quarantine`` set aside, with their fault."""
    return sinks.read_folder(spark, out, SPLIT_SCHEMA).where("outcome = 'faulty'").select(*QUARANTINE_SCHEMA.fieldNames())


def usable_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders that ``quarantine`` passed on."""
    rows = sinks.read_folder(spark, out, SPLIT_SCHEMA).where("outcome = 'usable'")
    return rows.withColumn("key", as_text("key")).select(*PARSED_COLUMNS)


def malformed_quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the aggregation would lose or half-count, set aside with its fault; usable orders are stored apart."""
    run = run_folder(spark, "malformed_quarantine_stream")
    quarantine(spark, topic_of(spark, tables_dir), f"{run}/split", f"{run}/checkpoint")
    return faulty_messages(spark, f"{run}/split")


def partition_load(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
                   trigger: dict | None = None) -> DataFrame:
    """Messages and keyless messages per stored partition per minute of send time."""
    msgs = stream_messages(spark, source)
    df = (msgs.groupBy("partition", F.window("timestamp", "1 minute").start.alias("minute_start"))
          .agg(F.count(F.lit(1)).alias("n_messages"),
               F.count(F.when(F.col("key").isNull(), 1)).alias("n_keyless")))
    sinks.await_caught_up(start(df, "complete", out, checkpoint, trigger))
    return result_of(spark, "complete", out, ["partition", "minute_start"], PARTITION_LOAD_SCHEMA)


def partition_load_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-partition, per-minute message counts, complete after every batch."""
    run = run_folder(spark, "partition_load_stream")
    return partition_load(spark, topic_of(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")


# Checking statements (DuckDB) of what the jobs above return; see ``sql_common``.
ORDER_STREAM_PARSED_SQL = with_parsed("""
SELECT partition, "offset", key, order_id, customer_id, amount, event_time AS "timestamp", event_time FROM parsed
""")

LANDED_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", "timestampType" FROM order_messages
"""

MALFORMED_QUARANTINE_SQL = with_parsed(f"""
SELECT partition, "offset", key_bytes AS key, value_bytes AS value, {FAULT} AS fault FROM parsed
WHERE {FAULT} <> 'ok'
""")

PARTITION_LOAD_STREAM_SQL = f"""
SELECT partition, {MINUTE} AS minute_start, count(*) AS n_messages, count(*) FILTER (WHERE key IS NULL) AS n_keyless
FROM order_messages GROUP BY ALL
"""
