"""Finding passages that repeat across a corpus, without comparing documents in pairs.

A passage is a window of ``width`` units (bytes or words).  Every window holds a shortest-hash
seed, and equal windows hold equal seeds at equal places.  Neighbouring windows that share
their seed form a path; the paths of a document cover all of its windows.

1. ``compare_paths``: paths travel, as hashes, to the partition of their seed.  Of equal paths
   only the earliest stays; all others are repeats.  A path that stays is *open* if other paths
   hold its seed, since some of its windows may still repeat.
2. The caller compares the windows inside open paths only, by its own method.
3. ``merged_repeats`` gathers the repeated stretches of each document.

Each task keeps one path of each content before sending, so a passage found in any share of the
corpus sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import (
    NULL_ID,
    PACKED,
    PrefixHash,
    Words,
    bucket_count,
    by_bucket,
    deal,
    ids_of,
    mix,
    pack,
    packed_batches,
    payloads_of,
    starts_of,
    stored,
    text_pieces,
    tidy,
    unpack,
)

_PATH = ["<u8", "<u8", "<i8", "<i4", "<i4"]  # seed, content, document, start, windows
_SLICE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class Passages:
    """What repeats: windows of ``width`` units holding seeds of ``seed`` units.

    ``values`` gives each byte's hash value; separators are 0 if ``words`` is set.  With
    ``within`` a window also repeats an earlier one of its own document.
    """

    width: int
    seed: int
    values: np.ndarray
    words: bool
    within: bool

    def units(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.words:
            return self.values[data], bounds
        found = Words(data, bounds, self.values)
        return found.hash, found.bounds


def paths(values: np.ndarray, bounds: np.ndarray, width: int, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Paths of a piece: (start, windows, seed hash, content hash), starts counted in the piece."""
    for at in range(0, max(1, len(values) - width + 1), _SLICE):
        part = values[at:at + _SLICE + width - 1]
        n = len(part) - width + 1
        if n <= 0:
            return
        hashed = PrefixHash(part)
        seeds = hashed.every(seed)
        least = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
        span, choices = 1, width - seed + 1
        while 2 * span <= choices:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < choices:
            least = np.minimum(least[:span - choices], least[choices - span:])
        anchor = (least & _PLACE).astype(np.int64)
        whole = np.zeros(n + 1, np.int32)  # windows that stay inside one document
        low = np.clip(bounds[:-1] - at, 0, n)
        high = np.maximum(np.clip(bounds[1:] - width + 1 - at, 0, n), low)
        np.add.at(whole, low, 1)
        np.add.at(whole, high, -1)
        whole = np.cumsum(whole[:-1]) > 0
        start = starts_of(anchor, whole)
        count = np.diff(np.append(start, n))
        start, count = start[whole[start]], count[whole[start]]
        yield start + at, count, seeds[anchor[start]], hashed.stretch(start, start + count + width - 1)


def _first_of_each(content: np.ndarray, doc: np.ndarray, start: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """(order, repeat): rows sorted by content and place, and whether each repeats an earlier row."""
    order = np.lexsort((start, doc, content))
    c, d, s = content[order], doc[order], start[order]
    first = starts_of(c)
    size = np.diff(np.append(first, len(c)))
    later = d > np.repeat(d[first], size)
    if within:
        later |= s > np.repeat(s[first], size)
    return order, later


def stretches(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching stretches of each document joined, in order."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    of = np.cumsum(np.isin(np.arange(len(doc)), starts_of(doc))) - 1
    shift = of * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.ones(len(doc), bool)
    new[1:] = (start + shift)[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], (reach - shift)[last]


FOUND = "doc_id long, repeated binary, open binary"
_SPAN = ["<i8", "<i4", "<i4", "<u8"]  # document, start, windows (or minus the length of a repeat), seed


def span_rows(doc: np.ndarray, start: np.ndarray, size: np.ndarray, seed: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    """Stretches packed for the partition of their document."""
    columns = [x.astype(t) for x, t in zip((doc, start, size, seed), _SPAN, strict=True)]
    yield from packed_batches(by_bucket((mix(columns[0].view(np.uint64)) % np.uint64(n)).astype(np.int64), columns, n))


def per_document(spans: DataFrame, n: int) -> DataFrame:
    """One row per document: its repeated stretches and its open paths, packed."""

    @tidy
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, start, size, seed = unpack(payloads_of(batches), _SPAN)
        order = np.lexsort((start, doc))
        doc, start, size, seed = doc[order], start[order], size[order], seed[order]
        gone = size < 0
        d, s, e = stretches(doc[gone], start[gone].astype(np.int64), start[gone].astype(np.int64) - size[gone])
        ids = np.unique(doc)
        repeated = _packed_per(ids, d, [s.astype("<i4"), e.astype("<i4")])
        opened = _packed_per(ids, doc[~gone], [start[~gone], size[~gone], seed[~gone]])
        for i in range(0, len(ids), 10_000):
            yield pa.record_batch({"doc_id": pa.array(ids[i:i + 10_000]), "repeated": pa.array(repeated[i:i + 10_000], pa.binary()),
                                   "open": pa.array(opened[i:i + 10_000], pa.binary())})

    return deal(spans, n).mapInArrow(gather, FOUND)


def _packed_per(ids: np.ndarray, doc: np.ndarray, columns: list[np.ndarray]) -> list[bytes | None]:
    edges = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
    return [pack([c[i:j] for c in columns]) if j > i else None for i, j in zip(*edges, strict=True)]


def document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NULL_ID)))


def compare_paths(docs: DataFrame, kind: Passages, folder: str) -> DataFrame:
    """Per document (one row per partition that knows of it): repeated stretches and open paths."""
    n = bucket_count(docs.sparkSession)

    @tidy
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in _PATH]
        for rows, bounds, data in text_pieces(batches):
            ids = ids_of(rows)
            values, bounds = kind.units(data, bounds)
            for start, count, seed, content in paths(values, bounds, kind.width, kind.seed):
                of = np.searchsorted(bounds, start, "right") - 1
                for k, column in enumerate((seed, content, ids[of], start - bounds[of], count)):
                    found[k].append(column.astype(_PATH[k]))
        seed, content, doc, start, count = (np.concatenate(x) for x in found)
        order, later = _first_of_each(content, doc, start, kind.within)
        # Repeats within this task are settled; they travel as a stretch, with a negative length.
        kept = np.sort(order[~later])
        yield from packed_batches(by_bucket((seed[kept] % np.uint64(n)).astype(np.int64), [x[kept] for x in (seed, content, doc, start, count)], n))
        gone = order[later]
        d, s, e = stretches(doc[gone], start[gone].astype(np.int64), start[gone].astype(np.int64) + count[gone] + kind.width - 1)
        yield from packed_batches(by_bucket(d % n, [np.zeros(len(d), "<u8"), np.zeros(len(d), "<u8"), d, s.astype("<i4"), -(e - s).astype("<i4")], n))

    @tidy
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, content, doc, start, count = unpack(payloads_of(batches), _PATH)
        known = count < 0
        spans = [doc[known], start[known].astype(np.int64), start[known].astype(np.int64) - count[known]]
        seed, content, doc, start, count = (x[~known] for x in (seed, content, doc, start, count))
        order, later = _first_of_each(content, doc, start, kind.within)
        gone, left = order[later], order[~later]
        at = start[gone].astype(np.int64)
        spans = [np.concatenate(x) for x in zip(spans, [doc[gone], at, at + count[gone] + kind.width - 1], strict=True)]
        # Of the paths that stay, those whose seed other contents hold too are open.
        left = left[np.lexsort((content[left], seed[left]))]
        s, c = seed[left], content[left]
        first = starts_of(s)
        new = np.zeros(len(s), np.int64)
        new[starts_of(s, c)] = 1
        if len(s):
            left = left[np.repeat(np.add.reduceat(new, first) > 1, np.diff(np.append(first, len(s))))]
        doc_, start_, end_ = stretches(*spans)
        yield from span_rows(np.concatenate([doc_, doc[left]]), np.concatenate([start_, start[left]]),
                             np.concatenate([start_ - end_, count[left]]), np.concatenate([np.zeros(len(doc_), np.uint64), seed[left]]), n)

    sent = docs.select("doc_id", "text").mapInArrow(send, PACKED)
    return stored(per_document(deal(sent, n).mapInArrow(compare, PACKED), n), f"{folder}/paths")


def open_paths(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that have open paths, with them: (doc_id, text, open)."""
    opened = found.where("open is not null").select(F.col("doc_id").alias("_doc"), "open")
    return (docs.select(document_key().alias("doc_id"), "text")
            .join(opened, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "open"))


def read_open(column: pa.Array) -> tuple[np.ndarray, ...]:
    """(row, start, windows, seed) of every open path of a batch."""
    parts = [x.as_buffer() for x in column]
    found = [unpack([p], ["<i4", "<i4", "<u8"]) for p in parts]
    start, count, seed = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.repeat(np.arange(len(parts)), [len(x[0]) for x in found]), start.astype(np.int64), count.astype(np.int64), seed


def merged_repeats(docs: DataFrame, found: list[DataFrame], finish: Callable, schema: str) -> DataFrame:
    """Every document with its repeated stretches, passed to ``finish(batches)``.

    ``finish`` gets batches of (doc_id, text, repeated), where ``repeated`` lists packed
    stretches that may overlap; :func:`read_repeated` joins them.
    """
    every = found[0].select("doc_id", "repeated")
    for f in found[1:]:
        every = every.unionByName(f.select("doc_id", "repeated"))
    per_doc = (every.where("repeated is not null").groupBy(F.col("doc_id").alias("_doc"))
               .agg(F.collect_list("repeated").alias("repeated")))
    return (docs.select("doc_id", "text").join(per_doc, document_key() == F.col("_doc"), "left")
            .select("doc_id", "text", "repeated").mapInArrow(finish, schema))


def read_repeated(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of the joined repeated stretches of a batch."""
    rows, found = [], [[np.zeros(0, "<i4")] * 2]
    for i, lists in enumerate(column):
        for x in lists.values if lists.is_valid else ():
            found.append(unpack([x.as_buffer()], ["<i4", "<i4"]))
            rows.append(np.full(len(found[-1][0]), i))
    start, end = (np.concatenate(x) for x in zip(*found, strict=True))
    return stretches(np.concatenate([np.zeros(0, np.int64), *rows]), start.astype(np.int64), end.astype(np.int64))
