"""All stages of the corpus pipeline together, on small made-up tables."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))
import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, keep string, text_key int, set string"


def put(spark, folder, documents, benchmark, labels):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def made_up_tables():
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    item = text(30)
    rows, labels = [], []
    for i in range(300):
        bad = i % 4 == 0
        own = text(rnd.randrange(30, 90)) + (" vile awful" if bad else " fine sound")  # made-up marks of bad and good text
        rows.append((i, own, "en", f"s{i % 3}", len(own), f"own {i}", "mine", i, "x"))
        labels.append((i, int(not bad), 0))
    good = [r for r in rows if r[0] % 4]
    rows += [(1000, good[0][1], "en", "s1", 5, "copy", None, None, None), (1001, good[1][1] + " " + item + " fine sound", None, None, None, "benchmark", None, None, None),
             (None, text(40) + " fine sound", "en", "s1", 1, "no id", None, None, None), (1002, None, None, None, None, None, None, None, None), good[2], good[2]]
    return rows, [(1, item), (2, None), (None, "nothing")], labels


def test_every_stage_keeps_columns_and_takes_effect(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows, benchmark, labels = made_up_tables()
    put(spark, scratch, rows, benchmark, labels)
    docs = before = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.schema == before.schema
        kept[name] = Counter(tuple(r) for r in docs.collect())
        assert set(kept[name]) <= {tuple(r) for r in rows}
    ids = {name: Counter(r[0] for r in found.elements()) for name, found in kept.items()}
    good = {i for i in range(300) if i % 4}
    assert len(good & set(ids["quality"])) > 0.95 * len(good) and len({i for i in ids["quality"] if i is not None and i < 300} - good) < 5
    assert 1000 in ids["quality"] and 1000 not in ids["near_duplicates"]
    assert {1001, None} <= set(ids["near_duplicates"]) and 1001 not in ids["decontamination"] and None in ids["decontamination"]
    assert max(ids["near_duplicates"].values()) == 3  # equal rows stay or go together
    places = corpus_pipeline.run(spark, scratch).collect()
    assert Counter(r.doc_id for r in places) == ids["mixing"]
    assert sorted(r.start for r in places)[1:] == [r.start + r.n_tokens for r in sorted(places, key=lambda r: r.start)][:-1]


def test_empty_tables(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    put(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
