"""Jobs on delivery: how far readers lag, what producers' receipts say, and moving to more partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import delivery
from ordertide.plans import tables
from ordertide.plans.sql_common import murmur2_sql
from ordertide.session import run_folder
from ordertide.sources import sinks


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group lags behind the end of every partition, to find stuck or slow readers."""
    return delivery.group_lag(tables.consumer_offsets(spark, tables_dir), tables.messages(spark, tables_dir))


def producer_delivery_audit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per producer: acknowledged messages that are lost, off the routing rule or out of sending order."""
    return delivery.delivery_audit(tables.producer_receipts(spark, tables_dir), tables.messages(spark, tables_dir), tables.routes(spark, tables_dir), n)


def repartition_topic(spark: SparkSession, tables_dir: str, n: int = 20, out: str | None = None) -> DataFrame:
    """The stored topic rewritten for ``n`` partitions, to a folder (``out``, new by default) split by partition."""
    out = out or f"{run_folder(spark, 'repartition_topic')}/messages"
    moved = delivery.repartitioned(tables.messages(spark, tables_dir), tables.routes(spark, tables_dir), n)
    moved.write.partitionBy("partition").parquet(out)
    return sinks.read_folder(spark, out, moved.schema)


# Checking statements (DuckDB) of what the jobs above return; see ``sql_common``.
CONSUMER_GROUP_LAG_SQL = """
WITH newest AS (
  SELECT group_id, topic, partition, committed_offset,
         row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) AS r
  FROM consumer_offsets
), grid AS (
  SELECT * FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets)
  JOIN (SELECT topic, partition, max("offset") AS latest_offset FROM order_messages GROUP BY ALL) USING (topic)
), placed AS (
  SELECT g.*, committed_offset FROM grid g LEFT JOIN newest a ON r = 1 AND a.group_id = g.group_id AND a.topic = g.topic AND a.partition = g.partition
)
SELECT p.group_id, p.topic, p.partition, committed_offset, latest_offset, count(m."offset") AS n_unread, min(m."timestamp") AS oldest_unread_at
FROM placed p LEFT JOIN order_messages m ON m.topic = p.topic AND m.partition = p.partition AND (committed_offset IS NULL OR m."offset" >= committed_offset)
GROUP BY ALL
"""

PRODUCER_DELIVERY_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT producer_id, send_seq, topic, partition, "offset" FROM producer_receipts),
placed AS (SELECT key, {murmur2_sql('key')} % 10 AS hashed FROM (SELECT DISTINCT key FROM order_messages WHERE key IS NOT NULL)),
m AS (
  SELECT r.producer_id, r.send_seq, m.topic, m.partition, m."offset", m.key,
         m.key IS NOT NULL AND CASE WHEN decode(m.key) IN (SELECT key FROM partition_routes)
           THEN (decode(m.key), m.partition) NOT IN (SELECT (key, partition) FROM partition_routes) ELSE hashed <> m.partition END AS misplaced
  FROM order_messages m LEFT JOIN r USING (topic, partition, "offset") LEFT JOIN placed ON placed.key = m.key
), ordered AS (
  SELECT *, key IS NOT NULL AND coalesce(send_seq < max(send_seq) OVER (
    PARTITION BY producer_id, topic, partition, key ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late FROM m
), counted AS (
  SELECT producer_id, count(*) AS n_messages, 0 AS n_missing, count(*) FILTER (WHERE misplaced) AS n_misplaced,
         count(*) FILTER (WHERE late AND producer_id IS NOT NULL) AS n_out_of_order FROM ordered GROUP BY ALL
  UNION ALL
  SELECT producer_id, 0, count(*), 0, 0 FROM r ANTI JOIN order_messages USING (topic, partition, "offset") GROUP BY ALL
)
SELECT producer_id, sum(n_messages)::BIGINT AS n_messages, sum(n_missing)::BIGINT AS n_missing,
       sum(n_misplaced)::BIGINT AS n_misplaced, sum(n_out_of_order)::BIGINT AS n_out_of_order
FROM counted GROUP BY ALL
"""

REPARTITIONED_TOPIC_SQL = f"""
WITH pins AS (SELECT DISTINCT key, partition AS pinned FROM partition_routes),
placed AS (SELECT key, {murmur2_sql('key')} % 20 AS hashed FROM (SELECT DISTINCT key FROM order_messages WHERE key IS NOT NULL)),
moved AS (
  SELECT m.key, value, topic, coalesce(pinned, hashed, m.partition)::INTEGER AS partition, "timestamp", m.partition AS old_partition, "offset" AS old_offset
  FROM order_messages m LEFT JOIN pins ON pins.key = decode(m.key) LEFT JOIN placed ON placed.key = m.key
)
SELECT key, value, topic, partition, row_number() OVER (PARTITION BY topic, partition ORDER BY old_offset, old_partition) - 1 AS "offset",
       "timestamp", old_partition, old_offset
FROM moved
"""
