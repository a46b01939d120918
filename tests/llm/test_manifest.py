"""The manifest against a tree built and folded in plain Python, on small made-up tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordertide.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at long, size long, digest string"


def joined(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))


def tree_with_proofs(leaves):
    """(root, for each leaf the digests left and right of it on every level)."""
    proofs, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        up, above = [], []
        for k in range(0, len(leaves), 16):
            run = leaves[k:k + 16]
            for p in range(len(run)):
                for i in owners[k + p]:
                    proofs[i].append(("".join(run[:p]), "".join(run[p + 1:])))
            up.append(joined(run))
            above.append([i for own in owners[k:k + 16] for i in own])
        leaves, owners = up, above
    return leaves[0], proofs


def restated(rows):
    """Per row: leaf, root of its source, root and proof."""
    sources = defaultdict(list)
    for r in rows:
        sources[r[3]].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    roots, found = [], {}
    for s in order:
        own = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        root, proofs = tree_with_proofs([leaf_of(r) for r in own])
        roots.append(root)
        found[s] = (own, root, proofs)
    root, above = tree_with_proofs(roots)
    return root, sorted(((leaf_of(r), found[s][1], proof + up) for s, up in zip(order, above, strict=True)
                         for r, proof in zip(found[s][0], found[s][2], strict=True)), key=repr)


def made_up_rows():
    sizes = {"hot": 700, None: 17, "é": 16, "z": 1, "": 2, "a": 257} | {f"s{i}": 1 + i % 3 for i in range(20)}
    rows = [(i * 3, f"Text {i}" if i % 9 else None, "en" if i % 4 else None, s, i, "clash", 1, 1, "clash") for s, n in sizes.items() for i in range(n)]
    return [*rows, rows[5], rows[5], (None, "No id", "en", "hot", None, None, None, None, None), (6, "Same id", "en", "hot", 1, None, None, None, None)]


def test_proofs_match_a_plain_tree(spark, scratch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    root, want = restated(rows)
    assert manifest.write_manifest(docs, f"{scratch}/m") == root
    got = manifest.check_rows(docs, f"{scratch}/m").withColumn("all", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted(((r.leaf, r.subroot, [tuple(p) for p in r.proof]) for r in got), key=repr) == want
    assert all(r.verified and r.root == r.folded_root == root and r["all"] == joined(x for p in r.proof for x in p) for r in got)


def test_changed_and_missing_rows_are_found(spark, scratch):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    manifest.write_manifest(docs, f"{scratch}/m")
    # Made up for the test: one text is altered, one row is lost and one is new.
    received = (docs.where("not (source <=> 'a' and doc_id <=> 30)").withColumn("text", F.when(F.expr("source = 'é' and doc_id = 9"), "other").otherwise(F.col("text")))
                .withColumn("tree", F.lit("may change")).union(docs.limit(1).withColumn("doc_id", F.lit(10**9))))
    wrong = manifest.check_rows(received, f"{scratch}/m").where("not verified").collect()
    assert {(r.source, r.doc_id, r.folded_root is None) for r in wrong} == {("a", 30, True), ("é", 9, False)}


@pytest.mark.parametrize("n", [0, 1, 2, 16, 17, 256, 257])
def test_sizes_around_full_levels(spark, scratch, n):
    rows = [(i, str(i), None, "s", 1, None, None, None, None) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    root = manifest.write_manifest(docs, f"{scratch}/m")
    got = manifest.check_rows(docs, f"{scratch}/m").collect()
    assert root == (restated(rows)[0] if n else None) and len(got) == n and all(r.verified for r in got)
