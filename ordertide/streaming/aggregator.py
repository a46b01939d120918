"""The order aggregator as a program: it follows the topic and keeps per-customer minute totals.

    python -m ordertide follow --brokers HOST:PORT[,...] --out DIR --checkpoint DIR
    python -m ordertide follow --stored TOPIC_DIR --out DIR --checkpoint DIR

It runs until it is stopped (Ctrl-C or SIGTERM), or with ``--once`` until it has read what is
there.  A new checkpoint starts at the oldest message; a known one carries on where the last run
stopped, whether or not the messages read so far still exist.  Offsets that are gone are skipped.
"""

from __future__ import annotations

import argparse
import signal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.session import build_session, run_folder
from ordertide.sources import sinks
from ordertide.sources.topic import TopicSource
from ordertide.streaming.totals import result_of, start, topic_of, windowed_stream


def follow(spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None,
           console_rows: int | None = None) -> StreamingQuery:
    """Starts the aggregator.  Each micro-batch merges the windows it changed into the table at ``out``.

    Late orders count however late, so no window is ever closed.  With ``console_rows`` up to so
    many changed windows of each batch are printed too.
    """
    return start(windowed_stream(spark, source, delay=None), "update", out, checkpoint, trigger, console_rows)


def totals_at(spark: SparkSession, out: str) -> DataFrame:
    """The minute totals that the aggregator keeps at ``out``; may be read while it runs."""
    return result_of(spark, "update", out)


def run_order_aggregator(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None,
                         brokers: str | None = None, topic: str = "orders") -> DataFrame:
    """One run of the aggregator over everything that is there, and the totals after it.

    Reads ``topic`` from ``brokers`` if given, else the stored topic in ``tables_dir``.  Runs
    with the same ``out`` and ``checkpoint`` add up; by default both are new.
    """
    run = run_folder(spark, "order_aggregator")
    out = out or f"{run}/totals"
    source = TopicSource.kafka(brokers, topic) if brokers else topic_of(spark, tables_dir)
    sinks.await_caught_up(follow(spark, source, out, checkpoint or f"{run}/checkpoint"))
    return totals_at(spark, out)


def wait_until_stopped(query: StreamingQuery) -> None:
    """Waits for the query to end, or for SIGINT or SIGTERM, and then stops it; re-raises its failure."""
    stopped = []
    before = {s: signal.signal(s, lambda *_: stopped.append(True)) for s in (signal.SIGINT, signal.SIGTERM)}
    try:
        while not stopped and not query.awaitTermination(1):
            pass
        query.stop()
    finally:
        for s, handler in before.items():
            signal.signal(s, handler)


def main(argv: list[str]) -> int:
    p = argparse.ArgumentParser(prog="python -m ordertide follow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="comma-separated broker addresses")
    source.add_argument("--stored", help="folder of Parquet files with messages; new files are read as they arrive")
    p.add_argument("--topic", default="orders")
    p.add_argument("--out", required=True, help="folder of the totals table")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="stop when everything that is there has been read")
    p.add_argument("--every", default="10 seconds", help="time between micro-batches")
    p.add_argument("--max-per-trigger", type=int, help="most messages (of a stored topic: files) in a micro-batch")
    p.add_argument("--console-rows", type=int, help="also print up to so many changed windows of each micro-batch")
    p.add_argument("--master")
    p.add_argument("--shuffle-partitions", type=int)
    args = p.parse_args(argv)
    spark = build_session("ordertide-follow", args.master, args.shuffle_partitions)
    topic = (TopicSource.kafka(args.brokers, args.topic, args.max_per_trigger) if args.brokers
             else TopicSource.table(args.stored, args.max_per_trigger))
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    wait_until_stopped(follow(spark, topic, args.out, args.checkpoint, trigger, args.console_rows))
    return 0
