"""Streaming output modes, watermarks and restarts on made-up micro-batches.

One customer on 2025-01-01, one-minute windows and delay.  Each batch is one
file written after the previous one; the stream reads one file per trigger.
Amounts are powers of two, so a sum tells which orders it holds.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest

from ordertide.sources.topic import TopicSource
from ordertide.streaming import topic_jobs

from helpers import messages_df, order_json

DAY = dt.datetime(2025, 1, 1)


def at(h, m, s):
    return (DAY + dt.timedelta(hours=h, minutes=m, seconds=s)).strftime("%Y-%m-%dT%H:%M:%S.%f")


BATCHES = [
    [(at(0, 0, 10), 1), (at(0, 0, 50), 2)],
    [(at(0, 2, 0), 4)],
    [(at(0, 0, 20), 8)],
    [(at(0, 0, 30), 16), (at(0, 1, 10), 32)],
    [(at(0, 3, 0), 64)],
]


def write_batch(spark, folder, batch, first_offset):
    rows = [("C", order_json(first_offset + i, "C", float(a), t), 0, first_offset + i, DAY)
            for i, (t, a) in enumerate(batch)]
    messages_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def totals_by_minute(df):
    return {r.window_start.strftime("%H:%M"): (r.client_orders, int(r.client_amount)) for r in df.collect()}


def test_landing_survives_restarts_without_duplicates(spark, scratch):
    feed = f"{scratch}/feed"
    offset = 0
    for b in BATCHES:
        write_batch(spark, feed, b, offset)
        offset += len(b)
        topic_jobs.land(spark, TopicSource.files(feed, max_per_trigger=1), f"{scratch}/landing",
                        f"{scratch}/ckpt")
    landed = spark.read.parquet(f"{scratch}/landing")
    assert landed.count() == offset
    assert landed.select("partition", "offset").distinct().count() == offset


def test_quarantine_restart_adds_no_duplicates(spark, scratch):
    feed = f"{scratch}/feed"
    # Made-up faulty payloads next to good ones.
    rows = [("C", "not json", 0, 0, DAY), ("C", order_json(1, "C", 1.0, at(0, 0, 1)), 0, 1, DAY),
            ("C", '{"order_id":2,"customer_id":"C","amount":1.0}', 0, 2, DAY), (None, None, 0, 3, DAY)]
    for i, r in enumerate(rows):
        messages_df(spark, [r]).coalesce(1).write.mode("append").parquet(feed)
        time.sleep(0.05)
        topic_jobs.quarantine(spark, TopicSource.files(feed, max_per_trigger=1),
                              f"{scratch}/split", f"{scratch}/ckpt")
    faulty = topic_jobs.faulty_messages(spark, f"{scratch}/split").collect()
    assert sorted((r.offset, r.fault) for r in faulty) == [(0, "unreadable"), (2, "no_event_time"), (3, "unreadable")]
    assert {r.offset: r.value and bytes(r.value).decode() for r in faulty} == {i: rows[i][1] for i in (0, 2, 3)}
    usable = topic_jobs.usable_orders(spark, f"{scratch}/split").collect()
    assert [(r.offset, r.key, r.order_id, r.amount) for r in usable] == [(1, "C", 1, 1.0)]


def test_one_query_splits_the_topic(spark, scratch):
    write_batch(spark, f"{scratch}/feed", BATCHES[0], 0)
    seen = []
    original = topic_jobs.sinks.await_caught_up
    try:
        topic_jobs.sinks.await_caught_up = lambda q: seen.append(original(q)) or q
        topic_jobs.quarantine(spark, TopicSource.files(f"{scratch}/feed"), f"{scratch}/split", f"{scratch}/ckpt")
    finally:
        topic_jobs.sinks.await_caught_up = original
    assert len(seen) == 1 and sum(p["numInputRows"] for p in seen[0].recentProgress) == len(BATCHES[0])
