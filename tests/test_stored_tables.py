"""Jobs over the stored test tables, checked against independent SQL and exact counts."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordertide.plans import drafts, keys, quality, routing
from ordertide.streaming import publishing
from ordertide.plans.sql_common import with_parsed

from helpers import assert_same, duckdb_result


def test_approx_keys_within_five_percent(spark, sf001):
    est = keys.approx_keys_per_partition(spark, sf001).toPandas()
    exact = duckdb_result("SELECT partition, count(*) AS n, count(DISTINCT key) AS k FROM order_messages GROUP BY 1", sf001)
    m = est.merge(exact, on="partition")
    assert len(m) == len(exact) and (m.n_messages == m.n).all()
    assert ((m.est_keys - m.k).abs() <= 0.05 * m.k).all()


def test_lag_quantiles_are_present_values_of_the_right_rank(spark, sf001):
    got = quality.lag_quantiles_per_partition(spark, sf001).toPandas()
    lags = duckdb_result(with_parsed(
        "SELECT partition, (epoch_us(send_time) - epoch_us(event_time)) / 1e6 AS lag FROM parsed WHERE event_time IS NOT NULL"), sf001)
    for (p, q), row in got.set_index(["partition", "q"]).iterrows():
        vals = lags[lags.partition == p].lag.sort_values().to_numpy()
        assert row.n_timed == len(vals)
        hits = [i for i, v in enumerate(vals) if abs(v - row.lag_seconds) < 1e-6]
        assert hits, "quantile is not a lag of the partition"
        assert min(abs((i + 1) - q * len(vals)) for i in hits) <= 0.01 * len(vals) + 1


def test_keyless_routing_is_stable_and_available(spark, sf001):
    a = routing.route_keyless_messages(spark, sf001)
    b = routing.route_keyless_messages(spark, sf001)
    avail = {r.partition for r in spark.read.parquet(f"{sf001}/topic_partitions.parquet").where("available").collect()}
    ra = {(r.partition, r.offset): r.routed_partition for r in a.collect()}
    rb = {(r.partition, r.offset): r.routed_partition for r in b.collect()}
    assert ra == rb and set(ra.values()) <= avail
    n_keyless = spark.read.parquet(f"{sf001}/order_messages.parquet").where("key is null").count()
    assert len(ra) == n_keyless


def test_published_drafts_parse_back_exactly(spark, sf001):
    from ordertide.functions.orders import parse_value
    pub = drafts.publish_order_drafts(spark, sf001)
    valid = drafts.validate_order_drafts(spark, sf001).where("reject_reason is null")
    back = pub.select(parse_value("value").alias("p"), F.col("key").cast("string").alias("k"), "partition")
    got = back.select(F.col("p.order_id").alias("order_id_int"), F.col("p.customer_id").alias("customer_id"),
                      F.col("p.amount").alias("amount_value"), F.col("p.timestamp").alias("event_time"))
    assert_same(got, valid.select("order_id_int", "customer_id", "amount_value", "event_time").toPandas())
    assert back.where("k <> p.customer_id").count() == 0
    restart = publishing.publish_order_drafts_restart(spark, sf001)
    assert_same(restart.select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v"), "partition"),
                pub.select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v"), "partition").toPandas())
