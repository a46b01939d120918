"""Document fingerprints that stay close when a text is edited.

A walk copies a text's characters to a longer sequence; after each copy, a random choice shared
by all texts decides from the step and the character whether to move on.  After an edit two
walks soon fall into step again, so texts with few edits give sequences that agree in most
places.  A fingerprint samples such a sequence at regular places, closer together for short
texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import expand, mix, stored, text_pieces
from ordertide.session import run_folder

SAMPLED_CHARS = 128
BAND = 12
ALIKE = 0.6
_END = 255
_PERIOD = 4096
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _choices() -> np.ndarray:
    """Whether to move on, for each step (rows, repeating) and character class; never past the end."""
    go = (mix(np.arange(1, _PERIOD * 256 + 1, dtype=np.uint64)) >> np.uint64(63)).astype(np.int64).reshape(_PERIOD, 256)
    go[:, _END] = 0
    return go


_GO = _choices()


def fingerprints(text: pa.Array) -> list[str]:
    """The fingerprint of every text: its sampling level, then one hex digit for each sample."""
    classes, sizes = [], []
    for _, bounds, data in text_pieces([pa.record_batch({"text": text})], 1 << 21):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        classes.append((mix(points.astype(np.uint64)) % np.uint64(_END)).astype(np.uint8))
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        sizes.append(starts[bounds[1:]] - starts[bounds[:-1]])
    if not sizes:
        return []
    size = np.concatenate(sizes)
    start = np.cumsum(size + 1) - size - 1
    symbols = np.full(int(size.sum()) + len(size), _END, np.uint8)
    symbols[expand(start, size)] = np.concatenate(classes)
    level = np.ceil(np.log2(np.maximum(size, SAMPLED_CHARS) / SAMPLED_CHARS)).astype(np.int64)
    out = [""] * len(size)
    for n in np.unique(level):
        rows = np.flatnonzero(level == n)
        at, samples, step = start[rows].copy(), [], 0
        while True:
            seen = symbols.take(at)
            if step % (1 << n) == 0:
                samples.append(seen)
            if step % 64 == 0 and (seen == _END).all():
                break
            at += _GO[step % _PERIOD].take(seen)
            step += 1
        grid = np.stack(samples, 1)
        digits = _DIGITS[grid % 16]
        count = (grid != _END).sum(1)
        for i, row, k in zip(rows.tolist(), digits, count.tolist(), strict=True):
            out[i] = f"{n:x}:" + row[:k].tobytes().decode()
    return out


def likeness(a: str, b: str) -> float:
    """The share of samples, from 0 to 1, in which two fingerprints agree; 1 for two empty texts."""
    (n, x), (m, y) = (s.split(":") for s in (a, b))
    level = max(int(n, 16), int(m, 16))
    x, y = x[:: 1 << (level - int(n, 16))].encode(), y[:: 1 << (level - int(m, 16))].encode()
    short = min(len(x), len(y))
    same = int((np.frombuffer(x, np.uint8, short) == np.frombuffer(y, np.uint8, short)).sum()) if short else 0
    return same / max(len(x), len(y), 1) if x or y else 1.0


def with_fingerprints(rows: DataFrame, columns: dict[str, str], compared: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints and compare some of them.

    ``columns`` names the text behind each new fingerprint column.  ``compared`` names two of
    these for each new likeness column.  Columns that aren't read as text stay.  A null text
    counts as empty.
    """
    kept = [f for f in rows.schema.fields if f.name not in columns.values()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            found = {name: fingerprints(b.column(text)) for name, text in columns.items()}
            near = {name: [likeness(x, y) for x, y in zip(found[one], found[two], strict=True)] for name, (one, two) in compared.items()}
            yield pa.record_batch([*[b.column(f.name) for f in kept], *[pa.array(v, pa.string()) for v in found.values()],
                                   *[pa.array(v, pa.float64()) for v in near.values()]], names=[*[f.name for f in kept], *found, *near])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *[f"`{c}` string" for c in columns], *[f"`{c}` double" for c in compared]])
    return rows.mapInArrow(read, schema)


def _banded(prints: DataFrame, alike: float, band: int) -> DataFrame:
    """(doc_id, band, own, full): a hash of every band of samples, at a text's own level and at the coarser ones of longer copies."""
    level = F.conv(F.substring_index("fingerprint", ":", 1), 16, 10).cast("int")
    digits = F.substring_index("fingerprint", ":", -1)
    coarser = range(math.ceil(-math.log2(alike)) + 1)
    thinned = F.array(*[F.struct((level + k).alias("level"), F.regexp_replace(digits, f"(.).{{0,{(1 << k) - 1}}}", "$1").alias("digits"), F.lit(k == 0).alias("own")) for k in coarser])
    rows = prints.select("doc_id", F.inline(thinned))
    places = F.sequence(F.lit(0), F.floor((F.length("digits") - 1) / band).cast("int"))
    rows = rows.select("doc_id", "level", "digits", "own", F.explode(places).alias("place"))
    piece = F.col("digits").substr(F.col("place") * band + 1, F.lit(band))
    return rows.select("doc_id", F.xxhash64("level", "place", piece).alias("band"), "own", (F.length(piece) == band).alias("full"))


def _verified(pairs: DataFrame, prints: DataFrame, alike: float) -> DataFrame:
    """(doc_id, near_id, likeness): those ``pairs`` whose fingerprints are alike."""
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = pa.array([likeness(x, y) for x, y in zip(b.column("x").to_pylist(), b.column("y").to_pylist(), strict=True)], pa.float64())
            yield pa.record_batch([b.column("doc_id"), b.column("near_id"), near], names=["doc_id", "near_id", "likeness"])

    both = pairs.join(prints.toDF("doc_id", "x"), "doc_id").join(prints.toDF("near_id", "y"), "near_id").select("doc_id", "near_id", "x", "y")
    return both.mapInArrow(verify, "doc_id long, near_id long, likeness double").where(F.col("likeness") >= alike)


def near_prints(prints: DataFrame, alike: float = ALIKE, band: int = BAND) -> DataFrame:
    """(doc_id, near_id, likeness): fingerprints (doc_id, fingerprint) that are close to one with a smaller id.

    Fingerprints are cut into bands of ``band`` samples.  Two of them are compared at the coarser
    of their levels, and are alike if their likeness is ``alike`` or more.  In every band each is
    first checked against the smallest id with the same digits.  Those that aren't like it are
    then checked against all others with the same digits.  So alike fingerprints that share a
    full band are listed as a pair, or each with the same smallest id.
    """
    folder = run_folder(prints.sparkSession, "near_prints")
    prints = prints.select("doc_id", "fingerprint").where("doc_id is not null and fingerprint not like '%:'")
    banded = _banded(prints, alike, band)
    first = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    members = stored(banded.join(first.drop("last"), "band"), f"{folder}/members")
    later = members.where("first < doc_id")
    found = stored(_verified(later.select("doc_id", F.col("first").alias("near_id")).distinct(), prints, alike), f"{folder}/like_first")
    unlike = later.where("full").join(found.select("doc_id", F.col("near_id").alias("first")), ["doc_id", "first"], "left_anti")
    a, b = unlike.alias("a"), later.alias("b")
    pairs = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.doc_id") != F.col("b.doc_id")) & (F.col("a.own") | F.col("b.own")))
             .select(F.greatest("a.doc_id", "b.doc_id").alias("doc_id"), F.least("a.doc_id", "b.doc_id").alias("near_id")).distinct())
    return found.union(_verified(pairs, prints, alike)).distinct()


def near_copies(docs: DataFrame, alike: float = ALIKE, band: int = BAND) -> DataFrame:
    """(doc_id, near_id, likeness): documents that are close to an earlier one, by :func:`near_prints`.

    Texts without a character, and rows without an id, are left out.
    """
    prints = with_fingerprints(docs.select("doc_id", "text"), {"fingerprint": "text"}, {})
    return near_prints(stored(prints, f"{run_folder(docs.sparkSession, 'fingerprints')}/all"), alike, band)
