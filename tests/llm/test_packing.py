"""Packed sequences: every id once and in place, no padding, and windows of nearly equal size."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm import packing
from ordertide.llm.token_files import tokenizer_path


def covered(sizes, sequences):
    held = defaultdict(list)
    for s in sequences:
        for d, start, n in s:
            assert n > 0
            held[d].append((start, n))
    for d, size in enumerate(sizes):
        at = 0
        for start, n in sorted(held[d]):
            assert start == at
            at += n
        assert at == size


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 40), st.integers(1, 400)), min_size=1, max_size=60), st.sampled_from([8, 64, 100]))
def test_every_token_is_packed_once(sizes, capacity):
    sequences = packing.pack_documents(np.array(sizes), capacity)
    covered(sizes, sequences)
    lengths = [sum(n for _, _, n in s) for s in sequences]
    short = [n for n in lengths if n != capacity]
    assert max(lengths) <= capacity and sum(short) < capacity and len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_differencing_balances_windows():
    sizes = np.random.default_rng(3).integers(1, 300, 2000)
    totals = np.bincount(packing.differenced(sizes, 160), sizes)
    assert totals.sum() == sizes.sum() and totals.max() - totals.min() <= 4
    assert sorted(np.bincount(packing.differenced(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]  # the method's known result


def test_windows_need_about_one_cut_each():
    sizes = np.random.default_rng(4).integers(1, 900, 1000)
    sequences = packing.pack_documents(sizes)
    assert sum(len(s) for s in sequences) - len(sizes) < 1.1 * len(sequences)


def test_sequences_hold_the_documents_ids(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    rnd, plain = random.Random(1), Tokenizer.from_file(tokenizer_path())
    texts = [" ".join(rnd.choice(["sea", "Land,", "été", "x1"]) for _ in range(rnd.randrange(1, 900))) for _ in range(60)] + ["", None, "a", "a", "long " * 200_000]
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    sequences = packing.packed_sequences(docs, tokenizer_path()).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    held = defaultdict(list)
    for s in sequences:
        own, at = np.frombuffer(s.ids, "<u4"), 0
        assert len(own) == 2048 or len(own) & (len(own) - 1) == 0
        for p in s.pieces:
            assert p.offset == at and p.doc_tokens == len(ids[p.doc_id])
            at += p.length
            assert zlib.crc32(own[p.offset:at].tobytes()) == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
            held[p.doc_id].append((p.start, p.length))
        assert at == len(own)
    assert all(sum(n for _, n in held[i]) == len(ids[i]) == max(a + n for a, n in held[i]) for i in ids)
    no_rows = packing.packed_sequences(docs.limit(0), tokenizer_path())
    assert no_rows.count() == 0
    nameless = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b")], "doc_id long, text string").coalesce(1)
    assert sorted(str(p.doc_id) for s in packing.packed_sequences(nameless, tokenizer_path()).collect() for p in s.pieces for _ in range(p.length)) == ["5"] * 4 + ["None"] * 2
