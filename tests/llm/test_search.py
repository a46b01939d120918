"""Ranked search against a plain restatement, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
import string

from ordertide.llm import search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, item_id string, score string, rank int, block int"


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_ranking(docs, queries, top):
    held = [(i, terms_of(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms_of(text))
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in w for _, w in held) + 1))) for own in asked.values() for t in own}
    out = set()
    for item, own in asked.items():
        scores = []
        for i, w in held:
            m = 50 + 50 * len(w) * n // max(1, total)
            score = sum(weight[t] * (10**9 * w.count(t) // (1000 * w.count(t) + 20 * m)) for t in own)
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        out |= {(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:top], 1)}
    return out


def made_up_texts(seed=6):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcde") for _ in range(rnd.randrange(1, 4))) for _ in range(90)] + ["Été", "ÉTÉ", "x2"]
    some = lambda n: "-".join(rnd.choice(vocabulary).title() if rnd.random() < 0.2 else rnd.choice(vocabulary) for _ in range(n))
    docs = [(7 * i % 401, some(rnd.randrange(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " ~ "), (2003, some(30_000)), (None, docs[3][1])]
    # Queries that share many terms, repeat an id, or have no text or no term that occurs.
    common = some(12)
    queries = [(i, common + " " + some(rnd.randrange(1, 25))) for i in range(25)] + [(3, some(5)), (50, None), (51, ""), (52, "nowhere"), (None, common), (53, "été")]
    return docs, queries


def test_ranking_matches_a_plain_restatement(spark, scratch, monkeypatch):
    texts, queries = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash", 0, 0) for i, t in texts], SCHEMA).repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = plain_ranking(texts, queries, 20)
    assert {tuple(r) for r in search.rank_documents(docs, asked, f"{scratch}/a", 20).collect()} == want and len(want) > 400
    monkeypatch.setattr(search, "BLOCK_BYTES", 300)
    assert {tuple(r) for r in search.rank_documents(docs, asked, f"{scratch}/b", 20).collect()} == want


def test_repeated_documents_are_ranked_each(spark, scratch):
    docs = spark.createDataFrame([(1, "sea"), (1, "sea"), (2, "land"), (3, "sky"), (4, "sky")], "doc_id long, text string")
    got = search.rank_documents(docs, spark.createDataFrame([("q", "sea")], "item_id string, text string"), f"{scratch}/a").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(got)] == [("q", 1, 1), ("q", 2, 1)]


def test_empty_tables(spark, scratch):
    docs, queries = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    for i, (d, q) in enumerate([(docs.limit(0), queries), (docs, queries.limit(0)), (docs.limit(0), queries.limit(0))]):
        assert search.rank_documents(d, q, f"{scratch}/{i}").count() == 0


def test_shared_terms_are_summed_once():
    shared = "one two three four five six"
    graph = search.query_graph([[f"{shared} seven a{i}"] for i in range(10)] + [[f"{shared} b{i}"] for i in range(10)])
    # Two shared term sets and one set for each query; the first sets are added once for ten queries.
    assert graph.n_sets == 22 and sum(len(a) for a, _ in graph.levels) == 1 and len(graph.parts) == 40
