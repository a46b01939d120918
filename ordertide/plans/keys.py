"""Reports on message keys and candidate keys: placement, skew and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.orders import as_text, parse_orders
from ordertide.operators import skew
from ordertide.operators.joins import broadcast_if_small
from ordertide.operators.routing import trimmed
from ordertide.plans import tables
from ordertide.plans.sql_common import KEY_COUNTS, murmur2_sql, with_parsed

SWEEP_COUNTS = [6, 8, 10, 12, 16, 20, 24, 32]


def message_key_placement(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Every distinct message key with its MurmurHash2, hash-rule partition and message count."""
    per_key = skew.with_placement(skew.key_counts(tables.messages(spark, tables_dir)), "key_bytes", n)
    return per_key.select("key", "key_hash", "partition", "n_messages")


def partition_skew_report(spark: SparkSession, tables_dir: str, n: int = 10,
                          hot_factor: float = 2.0) -> DataFrame:
    """Keys and messages the hash rule sends to each partition, with collision, hot and idle flags."""
    per_key = skew.with_placement(skew.key_counts(tables.messages(spark, tables_dir)), "key_bytes", n)
    return skew.partition_skew(per_key, n, hot_factor)


def hash_rule_comparison(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each key's partition under the project's rule and the client's default rule."""
    return skew.hash_rule_comparison(skew.key_counts(tables.messages(spark, tables_dir)), n)


def partition_count_sweep(spark: SparkSession, tables_dir: str,
                          counts: list[int] | None = None) -> DataFrame:
    """Hash-rule skew under several candidate partition counts."""
    return skew.partition_count_sweep(skew.key_counts(tables.messages(spark, tables_dir)),
                                      counts or SWEEP_COUNTS)


def build_pinned_routes(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 10) -> DataFrame:
    """A proposed routing table pinning the k heaviest keys to even out partition loads."""
    return skew.pinned_routes(skew.key_counts(tables.messages(spark, tables_dir)), k, n)


def top_keys_per_partition(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k keys with most messages on each stored partition, with their share of it."""
    m = tables.messages(spark, tables_dir)
    per_pk = (m.groupBy("partition", F.col("key").alias("key_bytes"))
              .agg(F.count(F.lit(1)).alias("n_messages")))
    totals = per_pk.groupBy("partition").agg(F.sum("n_messages").alias("partition_messages"))
    # Keyless rows stay in (ranked last, then dropped), so the totals and the
    # ranking share one shuffle of the per-key counts.
    top = skew.top_keys(per_pk.withColumn("key", as_text("key_bytes")), k)
    return (top.join(totals, "partition")
            .select("partition", "rank", "key", "n_messages",
                    skew.share_column(F.col("n_messages"), F.col("partition_messages")).alias("share")))


def approx_keys_per_partition(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Exact messages and estimated distinct keys (HyperLogLog++) per stored partition.

    At ``rsd`` 0.005 the sketch has 2^16 registers (about 48 KB per
    partition per task): a 5% error is ten standard deviations, and register
    collisions among a handful of keys are rare.  The sketch size does not
    grow with the number of keys.
    """
    m = tables.messages(spark, tables_dir)
    return m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("key", rsd).cast("double").alias("est_keys"))


def heavy_hitter_keys(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Keys carrying at least ``threshold`` of all keyed messages, with their share.

    Counted exactly: the per-key aggregation combines hot keys inside each
    task, and the total is a scalar subquery rather than a join.
    """
    per_key = skew.key_counts(tables.messages(spark, tables_dir))
    total = per_key.agg(F.sum("n_messages")).scalar()
    share = F.col("n_messages").cast("double") / total.cast("double")
    return (per_key.select("key", share.alias("est_share"))
            .where(F.col("est_share") >= F.lit(threshold)))


def key_hash_check(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """MurmurHash2 and partition of every distinct proposed key."""
    c = tables.candidates(spark, tables_dir)
    keys = c.where(F.col("candidate").isNotNull()).select(F.col("candidate").alias("key")).distinct()
    return skew.with_placement(keys, "key", n).select("key", "key_hash", "partition")


def candidate_partition_skew(spark: SparkSession, tables_dir: str, n: int = 10,
                             hot_factor: float = 2.0) -> DataFrame:
    """How each source's proposed ids would spread over the partitions under the hash rule."""
    every = tables.candidates(spark, tables_dir)
    pairs = every.where(F.col("candidate").isNotNull()).select("source", F.col("candidate").alias("key")).distinct()
    placed = skew.with_placement(pairs, "key", n)
    counts = placed.groupBy("source", "partition").agg(F.count(F.lit(1)).alias("n_keys"))
    # Every (source, partition), idle partitions included: n rows per source.
    grid = (every.select("source").distinct()
            .select("source", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("partition")))
    full = (skew.join_to_range(grid, counts, ("source", "partition"))
            .withColumn("n_keys", F.coalesce("n_keys", F.lit(0)).cast("bigint")))
    mean = F.sum("n_keys").over(Window.partitionBy("source")) / F.lit(n)
    return full.select(
        "source", "partition", "n_keys",
        (F.col("n_keys") > 1).alias("has_collision"),
        (F.col("n_keys") == 0).alias("is_idle"),
        (F.col("n_keys") > F.lit(hot_factor) * mean).alias("is_hot"))


def pick_key_per_partition(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each partition, the earliest-proposed well-formed id that hashes there."""
    c = tables.candidates(spark, tables_dir)
    eligible = c.where(F.col("candidate").rlike(r"^CUS_[A-Z0-9]{8}\z"))
    placed = skew.with_placement(eligible.select(F.col("candidate").alias("key"), "proposed_at"),
                                 "key", n)
    best = placed.groupBy("partition").agg(
        F.min(F.struct("proposed_at", "key", "key_hash")).alias("b"))
    return (skew.join_to_range(skew.partition_range(spark, n), best)
            .select("partition", F.col("b.key").alias("candidate"),
                    F.col("b.key_hash").alias("key_hash"), F.col("b.proposed_at").alias("proposed_at")))


def candidate_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed ids already live as message keys or payload customer ids.

    One pass over the topic: each message offers its key and its payload
    customer id as two tagged values, a semi-join against the proposed ids
    (broadcast when the list is small enough, counted first) keeps only
    matches, and one aggregation counts both roles.
    """
    c = tables.candidates(spark, tables_dir).where(F.col("candidate").isNotNull())
    cands = c.groupBy("candidate").agg(F.min("proposed_at").alias("first_proposed_at"))
    lookup, _ = broadcast_if_small(cands.select("candidate"))
    parsed = parse_orders(tables.messages(spark, tables_dir, spread_out=True), keep=["key"])
    roles = parsed.select(F.explode(F.array(
        F.struct(F.lit("key").alias("role"), F.col("key").alias("candidate")),
        F.struct(F.lit("customer").alias("role"), F.col("customer_id").alias("candidate")))).alias("r"))
    matches = (roles.select("r.role", "r.candidate").where(F.col("candidate").isNotNull())
               .join(lookup, "candidate", "left_semi"))
    counts = matches.groupBy("candidate").agg(
        F.count(F.when(F.col("role") == "key", 1)).alias("n_as_key"),
        F.count(F.when(F.col("role") == "customer", 1)).alias("n_as_customer"))
    out = (cands.join(counts, "candidate", "left")
           .select("candidate", "first_proposed_at",
                   F.coalesce("n_as_key", F.lit(0)).cast("bigint").alias("n_as_key"),
                   F.coalesce("n_as_customer", F.lit(0)).cast("bigint").alias("n_as_customer")))
    return out.withColumn("in_use", (F.col("n_as_key") > 0) | (F.col("n_as_customer") > 0))


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload customer ids that differ only by case or surrounding white space."""
    m = tables.messages(spark, tables_dir, spread_out=True)
    raw = (parse_orders(m, keep=[]).select("customer_id")
           .where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    normal = F.upper(trimmed(F.col("customer_id")))
    return (raw.groupBy(normal.alias("normal_id"))
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_messages"))
            .where(F.col("n_variants") >= 2))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages whose key is not the payload's customer id, per (key, customer_id)."""
    m = tables.messages(spark, tables_dir, spread_out=True).where(F.col("key").isNotNull())
    pairs = parse_orders(m, keep=["key"]).select("key", "customer_id")
    return (pairs.where(F.col("customer_id").isNull() | (F.col("customer_id") != F.col("key")))
            .groupBy("key", "customer_id").agg(F.count(F.lit(1)).alias("n_messages")))


# Checking statements (DuckDB) of what the jobs above return; see ``sql_common``.
MESSAGE_KEY_PLACEMENT_SQL = KEY_COUNTS + """
SELECT key, key_hash, (key_hash % 10)::INTEGER AS partition, n_messages FROM placed
"""

PARTITION_SKEW_REPORT_SQL = KEY_COUNTS + """
, p AS (SELECT range::INTEGER AS partition FROM range(10))
, c AS (SELECT (key_hash % 10)::INTEGER AS partition, count(*) AS n_keys, sum(n_messages) AS n_messages FROM placed GROUP BY 1)
, full_ AS (SELECT p.partition, coalesce(n_keys, 0) AS n_keys, coalesce(n_messages, 0)::BIGINT AS n_messages FROM p LEFT JOIN c USING (partition))
SELECT partition, n_keys, n_messages, n_keys > 1 AS has_collision,
       n_messages > 2 * (SELECT sum(n_messages) FROM full_) / 10.0 AS is_hot, n_keys = 0 AS is_idle
FROM full_
"""

HASH_RULE_COMPARISON_SQL = KEY_COUNTS + f"""
, two AS (SELECT key, (key_hash % 10)::INTEGER AS custom_partition,
          (({murmur2_sql('key_bytes', 0x9747B28C)}) & 2147483647) % 10 AS dp, n_messages FROM placed)
SELECT key, custom_partition, dp::INTEGER AS default_partition, custom_partition <> dp AS moved, n_messages FROM two
"""

PARTITION_COUNT_SWEEP_SQL = KEY_COUNTS + """
, ns AS (SELECT unnest([6, 8, 10, 12, 16, 20, 24, 32]) AS n)
, loads AS (SELECT n, key_hash % n AS partition, sum(n_messages) AS messages, count(*) AS keys FROM placed, ns GROUP BY ALL)
, tot AS (SELECT sum(n_messages) AS t FROM placed)
SELECT ns.n::INTEGER AS n, max(messages)::BIGINT AS max_messages, any_value(t) / ns.n AS mean_messages,
       max(messages) / (any_value(t) / ns.n) AS skew, (ns.n - count(loads.partition))::INTEGER AS n_idle,
       count(*) FILTER (WHERE messages > 2 * t / ns.n)::INTEGER AS n_hot, max(keys)::BIGINT AS max_keys
FROM ns LEFT JOIN loads USING (n), tot GROUP BY ns.n
"""

TOP_KEYS_PER_PARTITION_SQL = """
WITH pk AS (SELECT partition, key, count(*) AS n_messages FROM order_messages GROUP BY ALL),
tot AS (SELECT partition, sum(n_messages) AS t FROM pk GROUP BY ALL),
r AS (SELECT partition, key, n_messages, row_number() OVER (PARTITION BY partition ORDER BY n_messages DESC, key) AS rank
      FROM pk WHERE key IS NOT NULL)
SELECT r.partition, rank::INTEGER AS rank, decode(key) AS key, n_messages, n_messages / t AS share
FROM r JOIN tot USING (partition) WHERE rank <= 5
"""

HEAVY_HITTER_KEYS_SQL = KEY_COUNTS + """
SELECT key, n_messages / (SELECT sum(n_messages) FROM placed) AS est_share FROM placed
WHERE n_messages / (SELECT sum(n_messages) FROM placed) >= 0.01
"""

KEY_HASH_CHECK_SQL = f"""
WITH k AS (SELECT DISTINCT candidate AS key FROM key_candidates WHERE candidate IS NOT NULL)
SELECT key, {murmur2_sql('encode(key)')} AS key_hash, ({murmur2_sql('encode(key)')} % 10)::INTEGER AS partition FROM k
"""

CANDIDATE_PARTITION_SKEW_SQL = f"""
WITH pairs AS (SELECT DISTINCT source, candidate FROM key_candidates WHERE candidate IS NOT NULL),
placed AS (SELECT source, ({murmur2_sql('encode(candidate)')} % 10)::INTEGER AS partition FROM pairs),
grid AS (SELECT s.source, p.range::INTEGER AS partition FROM (SELECT DISTINCT source FROM key_candidates) s, range(10) p),
c AS (SELECT source, partition, count(*) AS n_keys FROM placed GROUP BY ALL),
f AS (SELECT g.source, g.partition, coalesce(c.n_keys, 0)::BIGINT AS n_keys FROM grid g LEFT JOIN c USING (source, partition))
SELECT source, partition, n_keys, n_keys > 1 AS has_collision, n_keys = 0 AS is_idle,
       n_keys > 2 * (sum(n_keys) OVER (PARTITION BY source)) / 10.0 AS is_hot
FROM f
"""

PICK_KEY_PER_PARTITION_SQL = f"""
WITH e AS (SELECT candidate, proposed_at, {murmur2_sql('encode(candidate)')} AS key_hash
           FROM key_candidates WHERE regexp_full_match(candidate, 'CUS_[A-Z0-9]{{8}}')),
r AS (SELECT *, (key_hash % 10)::INTEGER AS partition,
             row_number() OVER (PARTITION BY key_hash % 10 ORDER BY proposed_at, candidate) AS rn FROM e)
SELECT p.range::INTEGER AS partition, r.candidate, r.key_hash, r.proposed_at
FROM range(10) p LEFT JOIN r ON r.partition = p.range AND r.rn = 1
"""

CANDIDATE_IN_USE_SQL = with_parsed("""
, c AS (SELECT candidate, min(proposed_at) AS first_proposed_at FROM key_candidates WHERE candidate IS NOT NULL GROUP BY 1)
, k AS (SELECT key, count(*) AS n FROM parsed WHERE key IS NOT NULL GROUP BY 1)
, cu AS (SELECT customer_id, count(*) AS n FROM parsed WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.candidate, c.first_proposed_at, coalesce(k.n, 0)::BIGINT AS n_as_key, coalesce(cu.n, 0)::BIGINT AS n_as_customer,
       coalesce(k.n, 0) > 0 OR coalesce(cu.n, 0) > 0 AS in_use
FROM c LEFT JOIN k ON k.key = c.candidate LEFT JOIN cu ON cu.customer_id = c.candidate
""")

CUSTOMER_ID_VARIANTS_SQL = with_parsed("""
, raw AS (SELECT customer_id, count(*) AS n FROM parsed WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS normal_id, count(*) AS n_variants, sum(n)::BIGINT AS n_messages
FROM raw GROUP BY 1 HAVING count(*) >= 2
""")

KEY_PAYLOAD_MISMATCH_SQL = with_parsed("""
SELECT key, customer_id, count(*) AS n_messages FROM parsed
WHERE key IS NOT NULL AND (customer_id IS NULL OR customer_id <> key) GROUP BY ALL
""")
