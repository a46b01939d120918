"""Streaming publication of order drafts, and the end-to-end publish-then-aggregate job.

Drafts are validated, encoded, routed (pinned key, else MurmurHash2) and
appended to a message folder split by partition; rejected drafts go to a
folder of their own.  Both are file sinks with their own checkpoints, so
stopping and restarting publishes every valid draft exactly once.  The
routing table is checked once before the queries start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import publish, routing, validation
from ordertide.plans import tables
from ordertide.session import run_folder, table_path
from ordertide.sources import replay, sinks
from ordertide.sources.topic import TopicSource, stream_table
from ordertide.streaming.totals import run_window_totals
from ordertide.plans.drafts import VALID_DRAFTS_SQL


def publish_stream(spark: SparkSession, drafts_source: TopicSource, drafts_schema,
                   routes: DataFrame, out: str, rejected: str, checkpoint: str, n: int = 10,
                   trigger: dict | None = None, brokers: str | None = None,
                   topic: str = "orders") -> None:
    """Publishes a stream of drafts: messages to ``out`` (or a topic), rejects to ``rejected``."""
    pins, n_pins = routing.checked_routes(routes, n)
    validated = validation.validate_drafts(stream_table(spark, drafts_source, drafts_schema))
    valid = validated.where(F.col("reject_reason").isNull())
    msgs = publish.routed(validation.encoded_messages(valid), pins, n_pins, n)
    if brokers:
        q1 = sinks.kafka_stream_sink(msgs, brokers, f"{checkpoint}/messages", topic,
                                     trigger or {"availableNow": True}, layout=publish.for_broker)
    else:
        q1 = sinks.folder_sink(msgs.select(*publish.MESSAGE_OUT), out, f"{checkpoint}/messages",
                               ["partition"], trigger)
    q2 = sinks.folder_sink(validated.where(F.col("reject_reason").isNotNull()), rejected,
                           f"{checkpoint}/rejected", trigger=trigger)
    sinks.await_caught_up(q1)
    sinks.await_caught_up(q2)


def _drafts_source(spark: SparkSession, tables_dir: str):
    path = table_path(tables_dir, "order_drafts")
    return TopicSource.table(path), spark.read.parquet(path).schema


def publish_order_drafts_restart(spark: SparkSession, tables_dir: str, rounds: int = 3,
                                 batches_per_round: int = 2) -> DataFrame:
    """Drafts published by a stream that is stopped and restarted from its checkpoint.

    Drafts are staged in rounds of submission time; after each round the
    publisher resumes from the same checkpoint, drains what is new, stops.
    """
    run = run_folder(spark, "publish_order_drafts_restart")
    drafts = tables.drafts(spark, tables_dir)
    feed = f"{run}/feed"
    bounds = replay.send_time_bounds(drafts, rounds, "submitted_at")
    max_rows = replay.rows_per_file(drafts, rounds, batches_per_round)
    routes = tables.routes(spark, tables_dir)
    n = replay.split_rounds(drafts, f"{run}/rounds", bounds, "submitted_at")
    for i in range(n):
        replay.release_round(spark, f"{run}/rounds", feed, i, drafts.schema, max_rows)
        publish_stream(spark, TopicSource.files(feed, max_per_trigger=1), drafts.schema, routes,
                       f"{run}/messages", f"{run}/rejected", f"{run}/checkpoint")
    return sinks.read_folder(spark, f"{run}/messages", publish.MESSAGE_OUT_SCHEMA)


def publish_then_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish valid drafts, stream the published messages back, and total them per minute."""
    run = run_folder(spark, "publish_then_aggregate")
    source, schema = _drafts_source(spark, tables_dir)
    publish_stream(spark, source, schema, tables.routes(spark, tables_dir),
                   f"{run}/messages", f"{run}/rejected", f"{run}/checkpoint/publish")
    return run_window_totals(spark, TopicSource.files(f"{run}/messages"), f"{run}/totals",
                             f"{run}/checkpoint/totals")


# Checking statements (DuckDB) of what the jobs above return; see ``sql_common``.
PUBLISHED_MINUTE_TOTALS_SQL = f"""
WITH v AS ({VALID_DRAFTS_SQL})
SELECT to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(event_time) // 60000000) * 60) + INTERVAL '1 minute' AS window_end,
       customer_id, count(order_id_int) AS client_orders, sum(amount_value) AS client_amount
FROM v WHERE reject_reason IS NULL GROUP BY ALL
"""
