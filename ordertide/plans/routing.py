"""Routing jobs: recompute, check and audit where messages are sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.murmur2 import hash_partition
from ordertide.functions.orders import as_text
from ordertide.operators import routing
from ordertide.plans import tables
from ordertide.plans.sql_common import PINS, murmur2_sql, with_parsed


def routing_table_check(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Repeated rows, conflicting pins, out-of-range partitions and null keys of the routes list."""
    return routing.route_table_problems(tables.routes(spark, tables_dir), n)


def route_keyed_messages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The partition the producer's rule assigns to every keyed message."""
    routed = routing.route_keyed(tables.messages(spark, tables_dir),
                                 tables.routes(spark, tables_dir), n)
    return routed.select("partition", "offset", F.col("key_text").alias("key"),
                         "routed_partition", "rule")


def route_keyless_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable available partition for every message without a key."""
    available = routing.available_partitions(tables.topic_partitions(spark, tables_dir))
    routed = routing.route_keyless(tables.messages(spark, tables_dir), available)
    return routed.select("partition", "offset", "routed_partition")


def route_explicit_partition(spark: SparkSession, tables_dir: str, field: str = "customer_id",
                             n: int = 10) -> DataFrame:
    """The partition named by a numeric payload field, or a rejection."""
    routed = routing.route_explicit(tables.messages(spark, tables_dir, spread_out=True), field, n)
    return routed.select("partition", "offset", "target_partition", "accepted")


def routing_conformance(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per stored partition: messages, keyless ones, and keyed ones not where the rule sends them.

    Messages are first reduced to (stored partition, key) counts, so the
    rule is evaluated once per distinct pair instead of once per message.
    """
    pins, n_pins = routing.checked_routes(tables.routes(spark, tables_dir), n)
    m = tables.messages(spark, tables_dir)
    per_pair = (m.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("c"))
                .withColumn("key_text", as_text("key")))
    expected = routing.join_pins(per_pair, pins, n_pins).withColumn(
        "expected", F.coalesce("pinned_partition", hash_partition(F.col("key"), n)))
    keyless = F.col("key").isNull()
    return expected.groupBy("partition").agg(
        F.sum("c").cast("bigint").alias("n_messages"),
        F.sum(F.when(keyless, F.col("c")).otherwise(0)).cast("bigint").alias("n_keyless"),
        F.sum(F.when(~keyless & (F.col("expected") != F.col("partition")), F.col("c")).otherwise(0))
        .cast("bigint").alias("n_misplaced"))


def route_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pin: messages with its key, and how many sit on the pinned partition."""
    pins = (tables.routes(spark, tables_dir).where(F.col("key").isNotNull())
            .select("key", F.col("partition").alias("pin")).distinct())
    m = tables.messages(spark, tables_dir).where(F.col("key").isNotNull())
    per_pair = m.groupBy(as_text("key").alias("key"), "partition").agg(F.count(F.lit(1)).alias("c"))
    joined = pins.join(per_pair, "key", "left")
    out = joined.groupBy("key", "pin").agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n_messages"),
        F.coalesce(F.sum(F.when(F.col("partition") == F.col("pin"), F.col("c"))), F.lit(0))
        .alias("n_on_pin"))
    return out.select("key", F.col("pin").alias("partition"),
                      F.col("n_messages").cast("bigint").alias("n_messages"),
                      F.col("n_on_pin").cast("bigint").alias("n_on_pin"),
                      (F.col("n_messages") - F.col("n_on_pin")).cast("bigint").alias("n_elsewhere"))


# Checking statements (DuckDB) of what the jobs above return; see ``sql_common``.
ROUTING_TABLE_CHECK_SQL = """
WITH r AS (SELECT key, partition FROM partition_routes),
pairs AS (SELECT key, partition, count(*) AS c FROM r WHERE key IS NOT NULL GROUP BY ALL),
per AS (SELECT key, sum(c) FILTER (WHERE c > 1) AS dup_rows, count(DISTINCT partition) AS np,
               sum(c) FILTER (WHERE partition IS NOT NULL) AS pinned_rows,
               sum(c) FILTER (WHERE partition IS NULL OR partition < 0 OR partition >= 10) AS bad_rows
        FROM pairs GROUP BY key)
SELECT key, 'duplicate_row' AS problem, dup_rows::BIGINT AS n_rows FROM per WHERE dup_rows > 0
UNION ALL SELECT key, 'conflicting_partitions', pinned_rows::BIGINT FROM per WHERE np > 1
UNION ALL SELECT key, 'out_of_range', bad_rows::BIGINT FROM per WHERE bad_rows > 0
UNION ALL SELECT NULL, 'null_key', count(*)::BIGINT FROM r WHERE key IS NULL HAVING count(*) > 0
"""

ROUTE_KEYED_MESSAGES_SQL = f"""
WITH {PINS}
, m AS (SELECT partition, "offset", key AS kb, decode(key) AS key_text FROM order_messages WHERE key IS NOT NULL)
SELECT m.partition, m."offset", m.key_text AS key,
       coalesce(pins.pinned, ({murmur2_sql('kb')} % 10)::INTEGER) AS routed_partition,
       CASE WHEN pins.pinned IS NOT NULL THEN 'pinned' ELSE 'hashed' END AS rule
FROM m LEFT JOIN pins USING (key_text)
"""

ROUTING_CONFORMANCE_SQL = f"""
WITH {PINS}
, pp AS (SELECT partition, key AS kb, count(*) AS c FROM order_messages GROUP BY ALL)
, e AS (SELECT pp.*, CASE WHEN kb IS NULL THEN NULL ELSE coalesce(pins.pinned, ({murmur2_sql('kb')} % 10)::INTEGER) END AS expected
        FROM pp LEFT JOIN pins ON pins.key_text = decode(pp.kb))
SELECT partition, sum(c)::BIGINT AS n_messages, coalesce(sum(c) FILTER (WHERE kb IS NULL), 0)::BIGINT AS n_keyless,
       coalesce(sum(c) FILTER (WHERE kb IS NOT NULL AND expected <> partition), 0)::BIGINT AS n_misplaced
FROM e GROUP BY partition
"""

ROUTE_USAGE_REPORT_SQL = """
WITH pins AS (SELECT DISTINCT key, partition FROM partition_routes WHERE key IS NOT NULL),
m AS (SELECT decode(key) AS key, partition AS stored FROM order_messages WHERE key IS NOT NULL)
SELECT pins.key, pins.partition, count(m.stored)::BIGINT AS n_messages,
       count(m.stored) FILTER (WHERE m.stored = pins.partition)::BIGINT AS n_on_pin,
       (count(m.stored) - count(m.stored) FILTER (WHERE m.stored = pins.partition))::BIGINT AS n_elsewhere
FROM pins LEFT JOIN m USING (key) GROUP BY ALL
"""

ROUTE_EXPLICIT_PARTITION_SQL = with_parsed("""
, t AS (SELECT partition, "offset", regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g') AS txt FROM parsed)
SELECT partition, "offset",
  CASE WHEN regexp_full_match(txt, '\\+?[0-9]+') AND try_cast(ltrim(txt, '+') AS HUGEINT) BETWEEN 0 AND 9
       THEN try_cast(ltrim(txt, '+') AS INTEGER) END AS target_partition,
  coalesce(regexp_full_match(txt, '\\+?[0-9]+') AND try_cast(ltrim(txt, '+') AS HUGEINT) BETWEEN 0 AND 9, false) AS accepted
FROM t
""")
