"""Removal of repeated text spans of any document, found by suffix sorting.

Stretches of ``width`` bytes that also start earlier in the corpus are removed, wherever they
lie in a text.  Equal paths of windows are settled by their hashes (see ``repeats``); where
paths differ, the suffixes that start in them are sorted by their bytes (see ``suffixes``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordertide.llm.arrays import (
    PACKED,
    bucket_count,
    byte_values,
    deal,
    documents,
    expand,
    ids_of,
    pack,
    packed_batches,
    payloads_of,
    starts_of,
    text_pieces,
    tidy,
    unpack,
)
from ordertide.llm.repeats import (
    Passages,
    compare_paths,
    merged_repeats,
    open_paths,
    per_document,
    read_open,
    read_repeated,
    span_rows,
    stretches,
)
from ordertide.llm.suffixes import equal_suffixes
from ordertide.session import run_folder

WINDOW_BYTES = 100
_HEAD = ["<i8", "<i4", "<i4"]  # document, start, windows
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def repeated_suffixes(docs: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Windows inside open paths that also start earlier, by sorting the suffixes that start there."""
    n = bucket_count(docs.sparkSession)

    @tidy
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of() -> Iterator[tuple[int, bytes]]:
            for rows, bounds, data in text_pieces(batches, 1 << 22):
                row, start, count, seed = read_open(rows.column("open"))
                # Rows that share an id share their paths; those that reach past a text aren't its own.
                own = start + count + width - 1 <= (bounds[1:] - bounds[:-1])[row]
                row, start, count, seed = row[own], start[own], count[own], seed[own]
                doc, bucket = ids_of(rows)[row], (seed % np.uint64(n)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(n + 1))
                for b in np.flatnonzero(edges[1:] > edges[:-1]):
                    k = order[edges[b]:edges[b + 1]]
                    head = [c[k].astype(t) for c, t in zip((doc, start, count), _HEAD, strict=True)]
                    yield int(b), pack([np.array([len(k)], "<i4"), *head, data[expand(start[k] + bounds[row[k]], count[k] + width - 1)]])

        yield from packed_batches(rows_of())

    @tidy
    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, texts = [], [np.zeros(0, np.uint8)]
        for p in payloads_of(batches):
            size = 4 + 16 * int(np.frombuffer(p, "<i4", 1)[0])
            heads.append(p.slice(4, size - 4))
            texts.append(np.frombuffer(p, np.uint8, offset=size))
        doc, start, count = unpack(heads, _HEAD)
        text = np.concatenate(texts)
        # Earlier places first: the first member of a group is the one that stays.
        size = count.astype(np.int64) + width - 1
        place = np.cumsum(size) - size
        order = np.lexsort((start, doc))
        doc, start, count, place = doc[order], start[order].astype(np.int64), count[order].astype(np.int64), place[order]
        member, group = equal_suffixes(text, expand(place, count), width)
        later = np.ones(len(member), bool)
        later[starts_of(group)] = False
        doc, start = np.repeat(doc, count), expand(start, count)
        first = np.repeat(member[~later], np.diff(np.append(np.flatnonzero(~later), len(member))))
        later &= (doc[member] != doc[first]) | (start[member] != start[first])
        d, s, e = stretches(doc[member[later]], start[member[later]], start[member[later]] + width)
        yield from span_rows(d, s, s - e, np.zeros(len(d)), n)

    sent = open_paths(docs, found).mapInArrow(send, PACKED)
    return per_document(deal(sent, n).mapInArrow(sort, PACKED), n)


def _without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, bounds, data in text_pieces(batches):
        size = np.diff(bounds)
        row, start, end = read_repeated(rows.column("repeated"))
        start, end = np.minimum(start, size[row]), np.minimum(end, size[row])
        row, start, end = row[end > start], start[end > start], end[end > start]
        kept = np.ones(len(data), bool)
        kept[expand(start + bounds[row], end - start)] = False
        removed = np.bincount(row, end - start, len(size)).astype(np.int64)
        edge = np.concatenate([[0], np.cumsum(size - removed)])
        text = memoryview(data[kept].tobytes())
        yield pa.record_batch({
            "doc_id": rows.column("doc_id").cast(pa.int64()), "n_bytes": pa.array(size), "n_removed": pa.array(removed),
            "n_spans": pa.array(np.bincount(row, minlength=len(size)).astype(np.int64)),
            "kept_sha256": pa.array([hashlib.sha256(text[i:j]).hexdigest() for i, j in zip(edge[:-1], edge[1:], strict=True)])})


def remove_repeated_bytes(docs: DataFrame, folder: str, width: int = WINDOW_BYTES, seed: int = 32) -> DataFrame:
    """Each document without the bytes of every ``width``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document.  A null
    text is empty and a null id sorts before all others.  Rows that repeat an id count as one
    document, so equal rows don't remove each other.  ``folder`` is a new shared folder for
    intermediate tables.
    """
    found = compare_paths(docs, Passages(width, seed, byte_values(), words=False, within=True), folder)
    return merged_repeats(docs, [found, repeated_suffixes(docs, found, width)], _without_repeats, RESULT)


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the size and hash of what is left once repeated spans are removed."""
    return remove_repeated_bytes(documents(spark, tables_dir), run_folder(spark, "byte_repeats"))
