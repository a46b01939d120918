"""The text jobs against plain restatements, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordertide.llm import (
    byte_repeats,
    contamination,
    edit_prints,
    language,
    line_dedup,
    mixing,
    quality_model,
    set_join,
    token_files,
    word_repeats,
)
from ordertide.llm.components import components
from ordertide.llm.suffixes import equal_suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, bucket string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_documents():
    """Random words with copies, near copies, shared passages, repeats within a text and empty texts."""
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 9))) for _ in range(600)] + ["Été", "naïve", "42"]
    words = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    shared = words(40)
    texts = [words(rnd.randrange(5, 200)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " tail", texts[7].replace(" ", "\n", 3), words(20) + "\n" + shared, shared + " " + words(9),
              shared.upper(), shared + "  " + shared, "x" * 450, "y z " * 80, "", None, " \n\t ", "one", "one", "a b c", words(4000)]
    near = texts[9].split()
    for i in range(0, len(near), 30):
        near[i] = "changed"
    texts.append(" ".join(near))
    rnd.shuffle(texts)
    return [(3 * i, t, "en" if i % 5 else None, None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]


ROWS = made_up_documents()
TEXTS = {r[0]: r[1] for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_bytes(docs, empty, scratch):
    seen, want = set(), {}
    for i, text in sorted(TEXTS.items()):
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            if b[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(b[k:k + 100])
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want[i] = (len(b), int(gone.sum()), spans, digest(np.frombuffer(b, np.uint8)[~gone].tobytes()))
    got = {r[0]: tuple(r[1:]) for r in byte_repeats.remove_repeated_bytes(docs, f"{scratch}/a").collect()}
    assert got == want and sum(v[1] for v in want.values()) > 1000
    assert byte_repeats.remove_repeated_bytes(empty, f"{scratch}/b").count() == 0


def test_equal_suffixes_match_a_dictionary():
    text = np.frombuffer("".join(random.Random(1).choice("ab") for _ in range(3000)).encode() + b"abcabcabc" * 40, np.uint8)
    for width in (12, 40, 100):
        starts = np.arange(len(text) - width + 1)
        groups = defaultdict(list)
        for s in starts.tolist():
            groups[text[s:s + width].tobytes()].append(s)
        member, group = equal_suffixes(text, starts, width)
        got = defaultdict(list)
        for m, g in zip(member.tolist(), group.tolist(), strict=True):
            got[g].append(m)
        assert sorted(got.values()) == sorted(v for v in groups.values() if len(v) > 1)


def test_repeated_words(docs, empty, scratch):
    first = {}
    for i, text in sorted(TEXTS.items()):
        w = plain_words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, text in TEXTS.items():
        w = plain_words(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        want[i] = (len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone).encode()))
    assert {r[0]: tuple(r[1:]) for r in word_repeats.remove_repeated_words(docs, f"{scratch}/a").collect()} == want
    assert word_repeats.remove_repeated_words(empty, f"{scratch}/b").count() == 0


def test_parities_rule_out_what_differs_too_much(spark):
    rnd, rows = random.Random(5), []
    for i in range(300):
        one = {rnd.randrange(10**6) for _ in range(rnd.choice([1, 9, 100, 400]))}
        two = {x for x in one if rnd.random() > i % 30 / 60} | {rnd.randrange(10**6) for _ in range(rnd.choice([0, 1, 9, 60]))}
        words = [[0] * 32, [0] * 32]
        for own, shingles in zip(words, (one, two)):
            for bit in (x % 2048 for x in shingles):
                own[bit // 64] ^= 1 << bit % 64
        unlike = sum((x ^ y).bit_count() for x, y in zip(*words))
        total = len(one) + len(two)
        want = 100 * min(len(one), len(two)) >= 85 * max(len(one), len(two)) and 100 * (total - unlike) >= 85 * (total + unlike)
        rows.append((len(one), len(two), *([x - (x >> 63 << 64) for x in own] for own in words), want))
    pairs = spark.createDataFrame(rows, "n long, m long, x array<long>, y array<long>, want boolean")
    found = pairs.select("want", set_join.may_link(("n", "m"), ("x", "y"), 85).alias("got"))
    assert {(r.want, r.got) for r in found.collect()} == {(True, True), (False, False)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("zip_with(") <= 1  # the slow part is worked out once a pair


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates(docs, empty, scratch, width, percent):
    sets = {}
    for i, text in TEXTS.items():
        w = plain_words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    name = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    got = {r[0]: (r[1], r[2]) for r in set_join.near_duplicates(docs, f"{scratch}/a", width, percent).collect()}
    assert got == {i: (len(s), name[i]) for i, s in sets.items()}
    if width == 4:
        assert set_join.near_duplicates(empty, f"{scratch}/b").count() == 0


def test_documents_without_an_id_still_link_others(spark, scratch):
    text = lambda first: " ".join(f"w{i}" for i in range(first, first + 100))
    rows = [(1, text(0), "x"), (None, text(20), "y"), (2, text(40), "z"), (None, text(900), None), (3, text(920), None)]
    got = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, set string"), f"{scratch}/a", 1, 50).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 1), (0, 3), (1, 1), (2, 1), (3, 3)]


def test_unlike_sets_share_no_signature():
    sizes = np.repeat([300, 1000, 1500, 3000], 10)
    shingles = np.random.default_rng(2).integers(1, 1 << 63, int(sizes.sum())).astype(np.uint64)
    _, found = set_join.signatures(shingles, np.concatenate([[0], np.cumsum(sizes)]), 80)
    assert len(np.unique(found)) >= len(found) - 2


def test_a_common_passage_brings_no_unlike_documents_together(spark, scratch):
    rnd = random.Random(11)
    common = " ".join(f"common{i}" for i in range(10))
    texts = [[f"w{rnd.randrange(1 << 40)}" for _ in range(500)] for _ in range(60)]
    near = [t[:20] + ["changed"] + t[21:] for t in texts[:5]]
    docs = spark.createDataFrame([(i, " ".join([*t, common])) for i, t in enumerate(texts + near)], "doc_id long, text string")
    members = set_join.sharing_groups(docs, 5, 80).groupBy("group").count().agg(F.max("count")).first()[0]
    assert members == 2
    got = {r.doc_id: r.component_id for r in set_join.near_duplicates(docs, f"{scratch}/a").collect()}
    assert got == {i: i if i < 60 else i - 60 for i in range(65)}


def test_components_of_a_long_chain(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(components(edges, f"{scratch}/c").collect())
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_contamination(spark, docs, empty):
    texts = [t for t in TEXTS.values() if t and len(t) > 300]
    items = [(1, " ".join(texts[0].split()[5:40]).upper()), (2, " ".join(texts[1].split()[:13])), (3, "one"), (4, "nowhere to be found"), (5, ""), (6, None),
             (10, " ".join(texts[0].split()[5:40])), (None, "a b c")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    want = {}
    for i, text in TEXTS.items():
        w, hit, found = words(text), set(), set()
        for item, t in items:
            v = words(t)
            n = min(len(v), 13)
            for window in {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if v else ():
                for k in range(len(w) - n + 1):
                    if tuple(w[k:k + n]) == window:
                        hit.update(range(k, k + n))
                        found |= {str(item)} if item is not None else set()
        want[i] = (len(w), len(hit), len(found), digest(",".join(sorted(found)).encode()), bool(hit) and 20 * len(hit) >= len(w))
    bench = spark.createDataFrame(items, "item_id long, text string")
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in contamination.contaminated(docs, bench).collect()} == want
    assert contamination.contaminated(empty, bench).count() == 0
    assert contamination.contaminated(docs, bench.limit(0)).where("contaminated").count() == 0


def test_contamination_in_blocks(docs, spark, monkeypatch):
    bench = spark.createDataFrame([(i, t) for i, t in TEXTS.items() if t], "item_id long, text string")
    repeated = docs.union(docs.where("doc_id % 2 = 0"))
    whole = sorted(contamination.contaminated(repeated, bench).collect())
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 20_000)
    assert sorted(contamination.contaminated(repeated, bench).collect()) == whole and len(whole) == repeated.count()


def test_mix(docs, empty, scratch):
    rows = mixing.mixing_plan(docs, f"{scratch}/a").collect()
    source = {r[0]: r[3] for r in ROWS}
    assert {r.doc_id: r["size"] for r in rows} == {i: len(plain_words(t)) for i, t in TEXTS.items()}
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
        assert r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    mixed = mixing.mixed_documents(docs, f"{scratch}/b")
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.positions) for r in rows if r.positions})
    assert mixing.mixed_documents(empty, f"{scratch}/c").count() == 0


def test_token_file_round_trip(spark, docs, empty, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    marked = dict(enumerate(["one <|endoftext|> two", "<|endoftext|><|endoftext|>'s  \n x\u3000<|endoftext|>\u3000 y  <|endoftext|>", "cut <|endof", "text|> 1"], 1000))
    plain, at, want = Tokenizer.from_file(token_files.tokenizer_path()), 0, {}
    for i, text in sorted((TEXTS | marked).items()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    more = docs.select("doc_id", "text").union(spark.createDataFrame(list(marked.items()), "doc_id long, text string"))
    token_files.write_token_file(more, f"{scratch}/a", token_files.tokenizer_path())
    assert {r[0]: tuple(r[1:]) for r in token_files.read_token_index(spark, f"{scratch}/a").collect()} == want
    token_files.write_token_file(empty, f"{scratch}/b", token_files.tokenizer_path())
    assert token_files.read_token_index(spark, f"{scratch}/b").count() == 0


def test_forgotten_words_are_encoded_again(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_files, "CACHED_WORDS", 60)
    rnd, own = random.Random(2), token_files.WordEncoder(token_files.tokenizer_path())
    words = ["".join(rnd.choice("abcdé") for _ in range(rnd.randrange(1, 7))) for _ in range(500)]
    for _ in range(60):
        text = " ".join(words[int(rnd.random() ** 3 * 500)] for _ in range(rnd.randrange(1, 90)))
        ids, _ = own.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
        assert ids.tolist() == [*own.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_single_tokens_are_found_without_decoding():
    ids = (np.arange(3000, dtype=np.uint64) ** 3 % 20_000_000).astype(np.uint32)
    segment = token_files.Segment(token_files.to_segment(np.array([5, 6]), np.array([0, 10, 3000]), ids))
    assert [segment.token(i) for i in range(0, 3000, 13)] == ids[::13].tolist() and (segment.tokens() == ids).all()


def test_language(spark, empty):
    rnd = random.Random(3)
    parts = {"aa": ["ka", "to", "mi", "lu"], "bb": ["sch", "ung", "ein", "ber"]}
    text = lambda lang, n: " ".join("".join(rnd.choice(parts[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, 3 + i), lang) for i in range(60) for lang in parts]
    model = language.learn_languages(spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(i, text(g, 5), g, 1) for i in range(40) for g in parts] + [(0, None, "und", 1), (0, "12 !", "und", 1), (0, "", "und", 1)],
                                "doc_id long, text string, want string, score int")
    got = language.predict_languages(new, model).collect()
    assert len(got) == 83 and all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)
    assert language.predict_languages(new, language.learn_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_languages_in_many_scripts(spark):
    rnd = random.Random(5)
    # First letter and number of letters of each script; a language uses them unevenly.
    scripts = {"latin": (0x61, 26), "greek": (0x3B1, 24), "cyrillic": (0x430, 32), "hebrew": (0x5D0, 27), "arabic": (0x627, 36), "devanagari": (0x904, 50), "thai": (0xE01, 46),
               "georgian": (0x10D0, 33), "hangul": (0xAC00, 2500), "han": (0x4E00, 4000), "kana": (0x3041, 80)}
    frequency = {g: [1 / (1 + i) for i in range(n)] for g, (_, n) in scripts.items()}

    def text(lang, n):
        first, size = scripts[lang]
        return " ".join("".join(map(chr, rnd.choices(range(first, first + size), frequency[lang], k=rnd.randrange(1, 6)))) for _ in range(n))

    model = language.learn_languages(spark.createDataFrame([(i, text(g, 40), g) for g in scripts for i in range(40)], "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(i, text(g, 12), g) for i in range(40) for g in scripts], "doc_id long, text string, want string")
    right = Counter(r.want for r in language.predict_languages(new, model).collect() if r.lang_pred == r.want)
    assert min(right[g] for g in scripts) >= 38


def test_phrases_match_a_plain_longest_match():
    rnd = random.Random(6)
    some = lambda n, letters: "".join(rnd.choice(letters) for _ in range(n))
    for letters in ("abcde ", "".join(map(chr, range(0x4E00, 0x4E00 + 300)))):
        sample = some(3000, letters)
        learned = language.learn_language("x", [sample])
        texts = [some(rnd.randrange(1, 1500), letters + "Z!") for _ in range(20)]
        known = "".join(chr(c) for c in learned.symbol[[ord(c) for c in sample]])
        want = []
        for t in texts:
            count = 0
            for k in range(0, len(t), 512):
                count, phrase = count + 1, ""
                for c in t[k:k + 512]:
                    c = chr(learned.symbol[ord(c)])
                    if phrase + c in known:
                        phrase += c
                    else:
                        count, phrase = count + 1, c if c in known else ""
            want.append(count)
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        assert language.phrase_counts([learned], points, np.array([len(t) for t in texts]))[:, 0].tolist() == want


def test_fingerprints_follow_edits(docs):
    got = edit_prints.with_fingerprints(docs.select("doc_id", "text", F.concat(F.lit("An edit. "), "text").alias("edited"), F.reverse("text").alias("other")),
                                        {"a": "text", "b": "edited", "c": "other"}, {"near": ("a", "b"), "far": ("a", "c")}).collect()
    by_text = defaultdict(set)
    for r in got:
        by_text[TEXTS[r.doc_id] or ""].add(r.a)
    assert all(len(v) == 1 for v in by_text.values())
    long = [r for r in got if len(set(TEXTS[r.doc_id] or "")) > 5 and len(TEXTS[r.doc_id]) > 200]
    assert sum(r.near for r in long) / len(long) > 2 * sum(r.far for r in long) / len(long)
    pairs = {(r.doc_id, r.near_id) for r in edit_prints.near_copies(docs).collect()}
    same = sorted(i for i, t in TEXTS.items() if list(TEXTS.values()).count(t) == 3)
    assert {(same[1], same[0]), (same[2], same[0])} <= pairs


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    some = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    start, texts = some(80), []
    for size in (256, 512, 300, 150):
        for _ in range(8):
            text = start + some(size - 80)
            texts += [text, text[:size // 2] + "x" + text[size // 2:]]  # one character more, which may change the level
            texts.append(text[:80] + "".join(c if rnd.random() < 0.93 else "y" for c in text[80:]))
    rnd.shuffle(texts)
    prints = edit_prints.fingerprints(pa.array(texts))

    def full_bands(i, level):
        own, digits = prints[i].split(":")
        digits = digits[::1 << (level - int(own, 16))]
        return {(k, digits[k:k + 12]) for k in range(0, len(digits) - 11, 12)}

    got, across = {(r.doc_id, r.near_id): r.likeness for r in edit_prints.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}, 0
    for i, x in enumerate(prints):
        for j, y in enumerate(prints[:i]):
            levels = [int(p.split(":")[0], 16) for p in (x, y)]
            if edit_prints.likeness(x, y) >= 0.6 and full_bands(i, max(levels)) & full_bands(j, max(levels)):
                across += levels[0] != levels[1]
                assert (i, j) in got or any((i, k) in got and (j, k) in got for k in range(j))
    assert across >= 8 and all(v == edit_prints.likeness(prints[i], prints[j]) >= 0.6 and j < i for (i, j), v in got.items())


def test_quality_on_held_out_documents(spark, docs, empty):
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(900):
        text = [rnd.choice(words) for _ in range(rnd.randrange(10, 80))]
        bad = i % 3 == 0
        if bad:
            text[rnd.randrange(len(text))] = rnd.choice(["vile", "awful"])  # made-up marks of bad text
        rows.append((i, " ".join(text), "en", "forum" if rnd.random() < (0.8 if bad else 0.3) else "news", len(text)))
        labels.append((i, 1, int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    known = spark.createDataFrame([x for x in labels if x[0] % 2] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = quality_model.score_quality(table, quality_model.fit_quality(table, known)).where("doc_id % 2 = 0").collect()
    assert sum(r.keep == (r.doc_id % 3 != 0) for r in got) / len(got) > 0.95
    accepting = quality_model.fit_quality(docs, known.limit(0))
    assert quality_model.score_quality(docs, accepting).where("keep").count() == len(ROWS)
    assert quality_model.score_quality(empty, accepting).count() == 0


def test_views_teach_their_surest_documents_of_all(spark):
    rows = [(i, (i * 37 % 5000) / 5000, 0.5) for i in range(5000)]
    scores = spark.createDataFrame(rows, "doc_id long, content double, metadata double").repartition(4)
    order = [i for i, _, _ in sorted(rows, key=lambda r: r[1])]
    taught = {order[0]: 0, order[-2]: 1}
    assert quality_model.most_certain(scores, "content", 3, 2, taught) == {order[1]: 0, order[2]: 0, order[3]: 0, order[-1]: 1, order[-3]: 1}
    assert quality_model.most_certain(scores, "metadata", 3, 2, {}) == {}


def test_lines(spark, docs, empty):
    few = {1000: "four words stand here\nall five words stand there", 1001: "now four words stand here", 1002: "words all there stand",
           1003: "id62423\nid164237"}  # two words with the same 32-bit Murmur3 hash
    seen, want = [], {}
    for i, text in sorted((TEXTS | few).items()):
        kept = []
        for line in [] if text is None else text.split("\n"):
            words = frozenset(re.split(r"\s+", line.lower().strip(" "), flags=re.A))
            if re.search(r"\S", line, re.A):
                again = any(100 * len(words & s) >= 80 * len(words | s) for s in seen)
                seen.append(words)  # a line counts even if it is removed itself
                if again:
                    continue
            kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    assert (want[1001], want[1002], want[1003]) == ("", "", few[1003])
    more = docs.select("doc_id", "text").union(spark.createDataFrame(list(few.items()), "doc_id long, text string"))
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(more).collect()}
    assert got == want
    assert line_dedup.remove_repeated_lines(empty).count() == 0
