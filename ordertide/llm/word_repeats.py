"""Removal of long passages that repeat across documents.

Every run of k words is a window.  Neighbouring windows that share a seed form a path, and equal
paths are handled as one (see ``repeats``).  Where paths that share a seed differ, their windows
are compared one by one, and the places of every repeated window give the words to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordertide.llm.arrays import (
    PACKED,
    PLAIN_WORDS,
    PrefixHash,
    Words,
    bucket_count,
    by_bucket,
    deal,
    documents,
    expand,
    ids_of,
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
)
from ordertide.session import run_folder

WINDOW_WORDS = 13
_EDGE = ["<u8", "<i8", "<i4"]  # edge, document, start
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _earliest(edge: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, repeat): edges sorted by content and document; whether a smaller document has them."""
    order = np.lexsort((doc, edge))
    first = starts_of(edge[order])
    d = doc[order]
    return order, d > np.repeat(d[first], np.diff(np.append(first, len(d))))


def repeated_edges(docs: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Windows inside open paths that a document with a smaller id holds as well."""
    n = bucket_count(docs.sparkSession)

    @tidy
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in _EDGE]
        for rows, bounds, data in text_pieces(batches):
            words = Words(data, bounds, PLAIN_WORDS)
            row, start, count, _ = read_open(rows.column("open"))
            row, start = np.repeat(row, count), expand(start, count)
            # Rows that share an id share their paths; those that reach past a text aren't its own.
            own = start + width <= (words.bounds[1:] - words.bounds[:-1])[row]
            row, start = row[own], start[own]
            at = start + words.bounds[row]
            for k, c in enumerate((PrefixHash(words.hash).stretch(at, at + width), ids_of(rows)[row], start)):
                edges[k].append(c.astype(_EDGE[k]))
        edge, doc, start = (np.concatenate(x) for x in edges)
        order, later = _earliest(edge, doc, start)
        kept, gone = order[~later], order[later]
        columns = [np.concatenate([x[kept], y]) for x, y in zip((edge, doc, start), (np.zeros(len(gone), "<u8"), doc[gone], start[gone]), strict=True)]
        bucket = np.concatenate([edge[kept] % np.uint64(n), (doc[gone] % n).astype(np.uint64)]).astype(np.int64)
        yield from packed_batches(by_bucket(bucket, columns, n))

    @tidy
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge, doc, start = unpack(payloads_of(batches), _EDGE)
        known = edge == 0
        order, later = _earliest(edge[~known], doc[~known], start[~known])
        gone = np.concatenate([np.flatnonzero(known), np.flatnonzero(~known)[order[later]]])
        yield from span_rows(doc[gone], start[gone], np.full(len(gone), -width), np.zeros(len(gone)), n)

    sent = open_paths(docs, found).mapInArrow(send, PACKED)
    return per_document(deal(sent, n).mapInArrow(compare, PACKED), n)


def _without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, bounds, data in text_pieces(batches):
        words = Words(data, bounds, PLAIN_WORDS)
        row, start, end = read_repeated(rows.column("repeated"))
        size = np.diff(words.bounds)
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, words.bounds[row] + np.minimum(start, size[row]), 1)
        np.add.at(change, words.bounds[row] + np.minimum(end, size[row]), -1)
        kept = np.cumsum(change[:-1]) == 0
        # Each kept word is copied with the byte after it, which becomes the joining space.
        text = np.append(data, np.uint8(32))
        of = np.repeat(np.arange(len(size)), size)
        n_kept = np.bincount(of[kept], minlength=len(size))
        held = words.end - words.start + 1
        joined = text[expand(words.start[kept], held[kept])]
        joined[np.cumsum(held[kept]) - 1] = 32
        edge = np.concatenate([[0], np.cumsum(np.bincount(of[kept], held[kept], len(size)))]).astype(np.int64)
        joined = joined.tobytes()
        yield pa.record_batch({
            "doc_id": rows.column("doc_id").cast(pa.int64()), "n_words": pa.array(size.astype(np.int64)),
            "n_removed": pa.array((size - n_kept).astype(np.int64)),
            "kept_sha256": pa.array([hashlib.sha256(joined[edge[i]:max(edge[i], edge[i + 1] - 1)]).hexdigest() for i in range(len(size))])})


def remove_repeated_words(docs: DataFrame, folder: str, width: int = WINDOW_WORDS, seed: int = 5) -> DataFrame:
    """Each document without the words of every ``width``-word passage that a smaller id also holds.

    Words are separated by ASCII white space and compared unchanged.  A null text has no words.
    A null id sorts before all others.  Rows that repeat an id count as one document, so they
    don't remove each other's words.  ``folder`` is a new shared folder for intermediate tables.
    """
    found = compare_paths(docs, Passages(width, seed, PLAIN_WORDS, words=True, within=False), folder)
    return merged_repeats(docs, [found, repeated_edges(docs, found, width)], _without_repeats, RESULT)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the number and hash of the words left once repeated passages are removed."""
    return remove_repeated_words(documents(spark, tables_dir), run_folder(spark, "word_repeats"))
