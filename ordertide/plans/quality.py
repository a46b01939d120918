"""Quality reports over the stored topic: faults, event time, lag, offsets, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.orders import as_text
from ordertide.operators import quality
from ordertide.plans import tables
from ordertide.plans.sql_common import FAULT, LAG, MINUTE, with_parsed

LAG_QUANTILES = [0.5, 0.9, 0.99, 0.999]
# Candidate watermark delays, in seconds, from 30 seconds to six hours.
WATERMARK_DELAYS = [30, 60, 120, 300, 900, 3600, 21600]


def payload_fault_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per (stored partition, fault class), 'ok' included."""
    c = quality.classified(tables.messages(spark, tables_dir, spread_out=True), ["partition"])
    return c.groupBy("partition", "fault").agg(F.count(F.lit(1)).alias("n_messages"))


def event_time_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored partition: event-time range, messages without one, messages timed after sending."""
    m = quality.timed_messages(tables.messages(spark, tables_dir, spread_out=True), ["partition", "timestamp"])
    return m.groupBy("partition").agg(
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("n_no_event_time"),
        F.count(F.when(F.col("event_time") > F.col("send_time"), 1)).alias("n_ahead"))


def late_arrival_profile(spark: SparkSession, tables_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Per UTC hour of send time: messages, timed ones, ones later than the delay, worst lag."""
    m = quality.timed_messages(tables.messages(spark, tables_dir, spread_out=True), ["timestamp"])
    lag = quality.lag_seconds(F.col("send_time"), F.col("event_time"))
    agg = (m.withColumn("lag", lag)
           .groupBy(F.window("send_time", "1 hour").start.alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("n_messages"),
                F.count("event_time").alias("n_timed"),
                F.count(F.when(F.col("lag") > delay_seconds, 1)).alias("n_late"),
                F.max("lag").alias("max_lag_seconds")))
    return agg


def lag_quantiles_per_partition(spark: SparkSession, tables_dir: str,
                                quantiles: list[float] | None = None,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate send-lag quantiles per stored partition (values that occur in the data).

    ``percentile_approx`` keeps a mergeable sketch per partition, with rank
    error at most ``1 / accuracy`` of the count.
    """
    qs = quantiles or LAG_QUANTILES
    m = quality.timed_messages(tables.messages(spark, tables_dir, spread_out=True), ["partition", "timestamp"]).select(
        "partition", quality.lag_seconds(F.col("send_time"), F.col("event_time")).alias("lag"))
    agg = (m.where(F.col("lag").isNotNull()).groupBy("partition")
           .agg(F.count(F.lit(1)).alias("n_timed"),
                F.percentile_approx("lag", qs, accuracy).alias("values")))
    return agg.select(
        "partition",
        F.posexplode("values").alias("i", "lag_seconds"), "n_timed",
    ).select("partition", F.element_at(F.array(*[F.lit(float(q)) for q in qs]),
                                       F.col("i") + 1).alias("q"),
             "n_timed", "lag_seconds")


def key_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (stored partition, key): timed messages and those out of event-time order by offset."""
    m = tables.messages(spark, tables_dir, spread_out=True).where(F.col("key").isNotNull())
    timed = (quality.timed_messages(m, ["partition", "offset", "key"])
             .where(F.col("event_time").isNotNull()))
    out = quality.order_inversions(timed)
    return (out.where(F.col("n_out_of_order") > 0)
            .select("partition", as_text("key").alias("key"), "n_messages", "n_out_of_order"))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical (partition, key, value) messages delivered more than once."""
    return quality.redeliveries(tables.messages(spark, tables_dir)).select(
        "partition", "first_offset", "last_offset", as_text("key").alias("key"), "n_copies")


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each (topic, partition)."""
    return quality.offset_gaps(tables.messages(spark, tables_dir)).select(
        "topic", "partition", "gap_start", "gap_end", "n_missing")


def partition_byte_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored partition: messages, null values, and key and value bytes."""
    m = tables.messages(spark, tables_dir)
    vlen = F.octet_length("value")
    return m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.coalesce(F.sum(vlen), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.coalesce(F.max(vlen), F.lit(0)).cast("bigint").alias("max_value_bytes"),
        F.coalesce(F.sum(F.octet_length("key")), F.lit(0)).cast("bigint").alias("key_bytes"))


def partition_load_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (stored partition, minute of send time): messages, distinct keys, value bytes.

    Two aggregations instead of a distinct count beside other aggregates
    (which would copy every row): per (partition, minute, key) first, then
    per (partition, minute), counting the non-null keys.
    """
    m = tables.messages(spark, tables_dir)
    minute = F.window("timestamp", "1 minute").start.alias("minute_start")
    per_key = (m.groupBy("partition", minute, "key")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("b")))
    return per_key.groupBy("partition", "minute_start").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        F.count("key").cast("bigint").alias("n_keys"),
        F.sum("b").cast("bigint").alias("value_bytes"))


def watermark_drop_estimate(spark: SparkSession, tables_dir: str,
                            delays: list[int] | None = None) -> DataFrame:
    """For each candidate watermark delay, the orders a live append stream would drop.

    Replays the topic in send order: an order is dropped when its one-minute
    window ends at or before the latest event time sent before it, minus the delay.
    Complements the lag quantiles when choosing a delay.
    """
    m = quality.timed_messages(tables.messages(spark, tables_dir, spread_out=True), ["timestamp"])
    return quality.watermark_drops(m.where(F.col("event_time").isNotNull()),
                                   delays or WATERMARK_DELAYS)


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and JSON types that payloads carry, how often and since when.

    Shows producers that change the order format before their orders go uncounted.
    """
    return quality.field_profile(tables.messages(spark, tables_dir, spread_out=True))


# Checking statements (DuckDB) of what the jobs above return; see ``sql_common``.
PAYLOAD_FAULT_REPORT_SQL = with_parsed(f"""
SELECT partition, {FAULT} AS fault, count(*) AS n_messages FROM parsed GROUP BY ALL
""")

EVENT_TIME_QUALITY_SQL = with_parsed("""
SELECT partition, min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       count(*) FILTER (WHERE event_time IS NULL) AS n_no_event_time,
       count(*) FILTER (WHERE event_time > send_time) AS n_ahead
FROM parsed GROUP BY partition
""")

LATE_ARRIVAL_PROFILE_SQL = with_parsed(f"""
SELECT to_timestamp((epoch_us(send_time) // 3600000000) * 3600) AS hour_start, count(*) AS n_messages,
       count(event_time) AS n_timed, count(*) FILTER (WHERE {LAG} > 60) AS n_late, max({LAG}) AS max_lag_seconds
FROM parsed GROUP BY 1
""")

KEY_ORDER_CHECK_SQL = with_parsed("""
, t AS (SELECT partition, key_bytes, "offset", event_time FROM parsed WHERE key_bytes IS NOT NULL AND event_time IS NOT NULL)
, w AS (SELECT *, max(event_time) OVER (PARTITION BY partition, key_bytes ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t)
SELECT partition, decode(key_bytes) AS key, count(*) AS n_messages, count(*) FILTER (WHERE event_time < prev) AS n_out_of_order
FROM w GROUP BY partition, key_bytes HAVING count(*) FILTER (WHERE event_time < prev) > 0
""")

REDELIVERED_MESSAGES_SQL = with_parsed("""
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset, any_value(key) AS key, count(*) AS n_copies
FROM parsed WHERE is_object GROUP BY partition, key_bytes, value_bytes HAVING count(*) >= 2
""")

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM order_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS n_missing
FROM l WHERE "offset" - prev > 1
"""

PARTITION_BYTE_LOAD_SQL = """
SELECT partition, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, coalesce(max(octet_length(value)), 0)::BIGINT AS max_value_bytes,
       coalesce(sum(octet_length(key)), 0)::BIGINT AS key_bytes
FROM order_messages GROUP BY partition
"""

PARTITION_LOAD_PER_MINUTE_SQL = f"""
SELECT partition, {MINUTE} AS minute_start, count(*) AS n_messages, count(DISTINCT key) AS n_keys,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM order_messages GROUP BY ALL
"""

WATERMARK_DROP_ESTIMATE_SQL = with_parsed("""
, t AS (
  SELECT epoch_us(send_time) AS s, epoch_us(event_time) AS e FROM parsed WHERE event_time IS NOT NULL
), w AS (
  SELECT e, max(e) OVER (ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM t
), d AS (SELECT unnest([30, 60, 120, 300, 900, 3600, 21600]) AS delay_seconds)
SELECT d.delay_seconds::INTEGER AS delay_seconds, count(*) AS n_timed,
       count(*) FILTER (WHERE (e // 60000000 + 1) * 60000000 <= mark - d.delay_seconds::BIGINT * 1000000) AS n_dropped,
       count(*) FILTER (WHERE (e // 60000000 + 1) * 60000000 <= mark - d.delay_seconds::BIGINT * 1000000) / count(*) AS drop_share
FROM w, d GROUP BY d.delay_seconds
""")

PAYLOAD_FIELD_PROFILE_SQL = with_parsed("""
, fields AS (
  SELECT DISTINCT p.partition, p."offset", p.send_time, j.key AS field,
         CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM parsed p, json_each(CASE WHEN p.is_object THEN p.v END) j
)
SELECT field, json_type, count(*) AS n_messages, min(send_time) AS first_sent_at, max(send_time) AS last_sent_at
FROM fields GROUP BY ALL
""")
