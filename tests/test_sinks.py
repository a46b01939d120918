"""Outputs of micro-batches: replayed ones collapse, and a results table keeps each key's latest row."""

from __future__ import annotations

from pyspark.sql import types as T

from ordertide.session import CHECKPOINT_CONF, checkpoint_root, run_folder
from ordertide.sources import sinks

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_latest_snapshot_ignores_a_replayed_batch(spark, scratch):
    write = sinks.batch_log_writer(f"{scratch}/log")
    write(spark.createDataFrame([("a", 1), (None, 2)], SCHEMA), 0)
    snap = spark.createDataFrame([("a", 3), (None, 4), ("b", 5)], SCHEMA)
    write(snap, 1)
    write(snap, 1)  # the same batch again, as after a failure before its commit
    got = sorted((r.k or "", r.v) for r in sinks.latest_snapshot(spark, f"{scratch}/log", ["k"], SCHEMA).collect())
    assert got == [("", 4), ("a", 3), ("b", 5)]


def rows_of(table, spark):
    return sorted((r.k or "", r.v) for r in table.read(spark).collect())


def test_results_table_takes_each_keys_latest_batch(spark, scratch):
    table = sinks.ResultsTable(f"{scratch}/table", ["k"], SCHEMA)
    table.write(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], SCHEMA), 0)
    table.write(spark.createDataFrame([("a", 2), (None, 2)], SCHEMA), 1)
    table.write(spark.createDataFrame([("a", 3)], SCHEMA), 2)
    table.write(spark.createDataFrame([("a", 3)], SCHEMA), 2)  # replayed
    assert rows_of(table, spark) == [("", 2), ("a", 3), ("b", 1)]


def test_results_table_is_the_same_before_and_after_merges(spark, scratch):
    merging = sinks.ResultsTable(f"{scratch}/merging", ["k"], SCHEMA, merge_every=2)
    want = {}
    for batch in range(7):
        rows = [(k, 10 * batch + i) for i, k in enumerate(["a", None, f"k{batch}", f"k{batch // 2}"][batch % 2:])]
        changed = spark.createDataFrame(list(dict(rows).items()), SCHEMA)
        want |= {k or "": v for k, v in rows}
        for _ in range(1 + batch % 3):  # some batches are replayed, also after their merge
            merging.write(changed, batch)
            assert rows_of(merging, spark) == sorted(want.items())
    assert spark.read.parquet(f"{scratch}/merging/merges").count() >= 3
    merging.merge(spark, 6)
    assert rows_of(merging, spark) == sorted(want.items())


def test_an_unfinished_merge_is_not_read(spark, scratch):
    table = sinks.ResultsTable(f"{scratch}/table", ["k"], SCHEMA)
    table.write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(f"{scratch}/table/base-unfinished")
    assert rows_of(table, spark) == [("a", 1)]


def test_empty_log_reads_as_empty_table(spark, scratch):
    assert sinks.latest_snapshot(spark, f"{scratch}/none", ["k"], SCHEMA).count() == 0
    assert sinks.ResultsTable(f"{scratch}/none", ["k"], SCHEMA).read(spark).count() == 0


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job/")
