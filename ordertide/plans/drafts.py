"""Draft jobs: validation, its summary, and batch publishing to a folder or topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.operators import publish, routing, validation
from ordertide.operators.joins import stored
from ordertide.plans import tables
from ordertide.session import run_folder
from ordertide.sources import sinks


def write_validated(validated: DataFrame, out: str) -> tuple[str, str]:
    """Writes valid and rejected drafts to separate folders in one pass over the input.

    Returns the folders of the valid and the rejected rows.
    """
    status = F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    validated.withColumn("status", status).write.mode("append").partitionBy("status").parquet(out)
    return f"{out}/status=valid", f"{out}/status=rejected"


def validate_order_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every draft with typed values or the first failing field, valid and rejected stored apart."""
    d = tables.drafts(spark, tables_dir)
    validated = validation.validate_drafts(d)
    out = run_folder(spark, "validate_order_drafts")
    write_validated(validated, out)
    written = T.StructType(validated.schema.fields + [T.StructField("status", T.StringType())])
    return sinks.read_folder(spark, out, written).select(*validated.columns)


def draft_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft rows and distinct draft rows per validation outcome ('valid' or a field name)."""
    d = tables.drafts(spark, tables_dir)
    different = d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("n"))  # equal rows have one outcome
    return (validation.validate_drafts(different).groupBy(validation.outcome().alias("outcome"))
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")))


def publish_drafts(drafts: DataFrame, routes: DataFrame, out: str, rejected: str,
                   n: int = 10, brokers: str | None = None, topic: str = "orders") -> None:
    """Validates drafts and publishes the valid ones; rejected drafts are set aside.

    The routing table is checked first, so a bad pin fails the job before
    anything is written.  Messages go to the topic when ``brokers`` is
    given, else to the folder ``out`` split by partition.
    """
    pins, n_pins = routing.checked_routes(routes, n)
    validated = validation.validate_drafts(drafts)
    valid = validated.where(F.col("reject_reason").isNull())
    msgs = publish.routed(validation.encoded_messages(valid), pins, n_pins, n)
    validated.where(F.col("reject_reason").isNotNull()).write.mode("append").parquet(rejected)
    if brokers:
        for part in publish.slices_for_broker(stored(msgs, "messages_to_send")):
            sinks.kafka_write(part, brokers, topic)
    else:
        (publish.in_submission_order(msgs).select(*publish.MESSAGE_OUT)
         .write.mode("append").partitionBy("partition").parquet(out))


def publish_order_drafts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Valid drafts published as keyed, routed messages to a folder split by partition."""
    run = run_folder(spark, "publish_order_drafts")
    publish_drafts(tables.drafts(spark, tables_dir), tables.routes(spark, tables_dir),
                   f"{run}/messages", f"{run}/rejected", n)
    return sinks.read_folder(spark, f"{run}/messages", publish.MESSAGE_OUT_SCHEMA)


BROKERS_CONF = "ordertide.kafka.bootstrap.servers"


def publish_to_broker_topic(spark: SparkSession, tables_dir: str, brokers: str | None = None,
                            topic: str = "orders", n: int = 10) -> DataFrame:
    """Valid drafts published to a live topic with acknowledgment by all in-sync replicas.

    ``brokers`` defaults to the session setting
    ``ordertide.kafka.bootstrap.servers``.  Each customer's messages come
    from one writer task in submission order.  Needs Spark's Kafka connector.
    Returns the rejected drafts, which are also written under the run folder.
    """
    brokers = brokers or spark.conf.get(BROKERS_CONF, None)
    if not brokers:
        raise ValueError(f"no broker list: pass brokers or set {BROKERS_CONF}")
    run = run_folder(spark, "publish_to_broker_topic")
    publish_drafts(tables.drafts(spark, tables_dir), tables.routes(spark, tables_dir),
                   f"{run}/messages", f"{run}/rejected", n, brokers=brokers, topic=topic)
    return sinks.read_folder(spark, f"{run}/rejected",
                             validation.validate_drafts(tables.drafts(spark, tables_dir)).schema)


# Valid order drafts with their typed values, under the same rules as validation.
# Checking statements (DuckDB) of what the jobs above return; see ``sql_common``.
VALID_DRAFTS_SQL = r"""
WITH d AS (
  SELECT *, regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS oid_t,
         regexp_replace(amount, '^\s+|\s+$', '', 'g') AS amt_t
  FROM order_drafts
), typed AS (
  SELECT *,
    CASE WHEN regexp_matches(oid_t, '^[+-]?[0-9]+$') THEN try_cast(oid_t AS INTEGER) END AS oid,
    CASE WHEN regexp_matches(amt_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN try_cast(amt_t AS DOUBLE) END AS amt,
    CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
              AND substr("timestamp", 1, 4) <> '0000'
         THEN try_cast("timestamp" || CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ) END AS ts
  FROM d
), checked AS (
  SELECT *, CASE WHEN oid IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id'
       WHEN amt IS NULL OR isnan(amt) OR isinf(amt) THEN 'amount' WHEN ts IS NULL THEN 'timestamp' END AS reject_reason
  FROM typed
)
SELECT order_id, customer_id, amount, "timestamp", submitted_at,
  CASE WHEN reject_reason IS NULL THEN oid END AS order_id_int,
  CASE WHEN reject_reason IS NULL THEN amt END AS amount_value,
  CASE WHEN reject_reason IS NULL THEN ts END AS event_time, reject_reason
FROM checked
"""

DRAFT_REJECTION_SUMMARY_SQL = f"""
WITH v AS ({VALID_DRAFTS_SQL})
SELECT coalesce(reject_reason, 'valid') AS outcome, count(*) AS n_rows,
       count(DISTINCT (order_id, customer_id, amount, "timestamp", submitted_at)) AS n_distinct
FROM v GROUP BY ALL
"""
