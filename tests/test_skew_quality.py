"""Skew reports, ordered offset checks and sketches, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ordertide.operators import quality, skew

from helpers import messages_df
from test_murmur2 import plain_murmur2

T0 = dt.datetime(2026, 3, 2)


def test_sequential_keys_collide_on_partitions_5_and_7(spark):
    keys = [f"CUS_{i}" for i in range(50, 60)]
    per_key = skew.with_placement(skew.key_counts(messages_df(spark, [(k, "{}", 0, i, T0) for i, k in enumerate(keys)])),
                                  "key_bytes", 10)
    rows = {r.partition: r for r in skew.partition_skew(per_key, 10).collect()}
    assert {p for p, r in rows.items() if r.is_hot} == {5, 7}
    assert {p for p, r in rows.items() if r.is_idle} == {0, 1, 3, 6, 9}
    assert rows[5].n_keys == 3 and rows[7].n_keys == 3 and rows[8].n_keys == 2
    assert all(r.has_collision == (r.n_keys > 1) for r in rows.values())


def test_top_keys_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        p = rnd.randrange(3)
        k = None if rnd.random() < 0.3 else f"K{int(rnd.paretovariate(1.2)) % 40}"
        rows.append((k, "{}", p, i, T0))
    df = messages_df(spark, rows)
    # Keyless rows are passed on too: they must never take a rank.
    per_pk = (df.groupBy("partition", F.col("key").alias("key_bytes")).agg(F.count(F.lit(1)).alias("n_messages"))
              .withColumn("key", F.col("key_bytes").cast("string")))
    got = {(r.partition, r.rank): (r.key, r.n_messages) for r in skew.top_keys(per_pk, 5, salt_buckets=4).collect()}
    counts = {}
    for k, _, p, _, _ in rows:
        if k is not None:
            counts[(p, k)] = counts.get((p, k), 0) + 1
    for p in range(3):
        ranked = sorted(((-c, k) for (pp, k), c in counts.items() if pp == p))[:5]
        for i, (c, k) in enumerate(ranked, 1):
            assert got[(p, i)] == (k, -c)


def greedy(counts, n, k):
    loads = [0] * n
    for key, c in counts.items():
        loads[plain_murmur2(key.encode(), 123) % n] += c
    out = []
    for key, c in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]:
        loads[plain_murmur2(key.encode(), 123) % n] -= c
        t = min(range(n), key=lambda p: (loads[p], p))
        loads[t] += c
        out.append((key, t, c, loads[t]))
    return out


def test_pinned_routes_follow_the_greedy_rule(spark):
    rnd = random.Random(3)
    rows = [(f"CUS_{int(rnd.expovariate(0.05))}", "{}", 0, i, T0) for i in range(2000)]
    counts = {}
    for k, *_ in rows:
        counts[k] = counts.get(k, 0) + 1
    got = sorted(tuple(r) for r in skew.pinned_routes(skew.key_counts(messages_df(spark, rows)), 10, 10).collect())
    assert got == sorted(greedy(counts, 10, 10))


def test_offset_gaps_across_buckets(spark):
    present = [0, 1, 2, 5, 6, 9, 10, 11, 12, 20, 21, 22, 23, 24, 40]
    rows = [("k", "{}", p, o, T0) for p in (0, 1) for o in present if not (p == 1 and o > 12)]
    rows += [("k", "{}", 0, 5, T0)]  # a repeated offset is not a hole
    got = sorted((r.partition, r.gap_start, r.gap_end, r.n_missing)
                 for r in quality.offset_gaps(messages_df(spark, rows), bucket=4).collect())
    assert got == [(0, 3, 4, 2), (0, 7, 8, 2), (0, 13, 19, 7), (0, 25, 39, 15),
                   (1, 3, 4, 2), (1, 7, 8, 2)]


def test_order_inversions_carry_across_buckets(spark):
    times = [5, 1, 7, 7, 6, 8, 2, 9, 9, 3]
    rows = [{"partition": 0, "key": b"k", "offset": i, "event_time": T0 + dt.timedelta(seconds=t)}
            for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "partition int, key binary, offset long, event_time timestamp")
    want = sum(1 for i, t in enumerate(times) if i and t < max(times[:i]))
    for b in (1, 3, 4, 100):
        r = quality.order_inversions(df, bucket=b).first()
        assert (r.n_messages, r.n_out_of_order) == (len(times), want)


def test_order_inversions_with_null_groups_and_values(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([0, 1, None]), rnd.choice([b"k", b"l", None]), i, rnd.choice([None, i, i, i - rnd.randrange(30)])) for i in range(300)]
    want = {}
    for i, (p, k, _, value) in enumerate(rows):
        before = [v for q, l, _, v in rows[:i] if (q, l) == (p, k) and v is not None]
        n, late = want.get((p, k), (0, 0))
        want[p, k] = n + 1, late + (value is not None and value < max(before, default=value))
    df = spark.createDataFrame(rows, "partition int, key binary, offset long, value long")
    for b in (7, 1000):
        got = quality.order_inversions(df, bucket=b, value="value").collect()
        assert {(r.partition, r.key and bytes(r.key)): (r.n_messages, r.n_out_of_order) for r in got} == want


def test_lag_is_send_minus_event_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 1, 0, 500000), dt.datetime(2026, 1, 1))], "s timestamp, e timestamp")
    assert df.select(quality.lag_seconds(F.col("s"), F.col("e")).alias("l")).first().l == 60.5


def window_end(event):
    return event.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)


def test_watermark_drops_match_a_sequential_replay(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        send = T0 + dt.timedelta(seconds=rnd.randrange(0, 600), microseconds=rnd.randrange(3) * 1000)
        event = send - dt.timedelta(seconds=rnd.choice([0, 1, 5, 40, 90, 400]))
        rows.append((send, event))
    df = spark.createDataFrame(rows, "send_time timestamp, event_time timestamp")
    delays = [0, 30, 60, 300]
    for fanouts in ((1000, 1000, 3600), (7,), (2, 3), ()):
        got = {r.delay_seconds: r.n_dropped for r in quality.watermark_drops(df, delays, fanouts).collect()}
        for d in delays:
            want = 0
            for s, e in rows:
                earlier = [ee for ss, ee in rows if ss < s]
                if earlier and window_end(e) <= max(earlier) - dt.timedelta(seconds=d):
                    want += 1
            assert got[d] == want, (fanouts, d)



def test_earlier_max_over_levels_matches_brute_force(spark):
    rnd = random.Random(2)
    buckets = sorted(rnd.sample(range(0, 400), 120))
    vals = {b: rnd.randrange(1000) for b in buckets}
    df = spark.createDataFrame([(b, v) for b, v in vals.items()], "b long, v long")
    for fanouts in [(), (2,), (3, 2), (7, 5, 2)]:
        got = {r.b: r.earlier for r in quality.earlier_max(df, "b", "v", fanouts).collect()}
        for b in buckets:
            prior = [vals[x] for x in buckets if x < b]
            assert got[b] == (max(prior) if prior else None), (fanouts, b)


def test_watermark_drops_with_one_hot_send_time(spark):
    # Made-up burst: many messages share one send time, as a hot source might.
    burst = T0 + dt.timedelta(seconds=100)
    rows = [(T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i)) for i in range(100)]
    rows += [(burst, T0 + dt.timedelta(seconds=s)) for s in range(0, 2000, 3)]
    df = spark.createDataFrame(rows, "send_time timestamp, event_time timestamp")
    got = {r.delay_seconds: (r.n_timed, r.n_dropped) for r in quality.watermark_drops(df, [0, 30]).collect()}
    for d in (0, 30):
        want = sum(1 for s, e in rows
                   if any(ss < s for ss, _ in rows)
                   and window_end(e) <= max(ee for ss, ee in rows if ss < s) - dt.timedelta(seconds=d))
        assert got[d] == (len(rows), want)

