"""Packing documents into training sequences of one length, without padding.

Windows are balanced by multiway differencing (Karmarkar-Karp): two partial packings are merged
so that the fullest windows of one meet the emptiest of the other, most uneven packings first.
The number of windows rises while one exceeds its capacity.  The emptiest windows are then cut up
to fill the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.arrays import NULL_ID, documents, tidy
from ordertide.llm.token_files import encoded_runs, tokenizer_path

CAPACITY = 2048
END_ID = 1
PACKED_BYTES = 1 << 21
_PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("offset", pa.int64())])
_SEQUENCE = "sequence_id long, ids binary, pieces array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>"


def differenced(sizes: np.ndarray, n: int) -> np.ndarray:
    """The window, out of ``n``, of each piece, so that window totals come out nearly equal."""
    windows = np.zeros(len(sizes), np.int64)
    if n < 2 or not len(sizes):
        return windows
    # A partial packing has its window totals in ascending order; a single piece fills the last.
    totals: dict[int, np.ndarray] = {}
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []

    def totals_of(i: int, spread: int) -> np.ndarray:
        if i >= len(sizes):
            return totals.pop(i)
        alone = np.zeros(n, np.int64)
        alone[-1] = -spread
        return alone

    while len(heap) > 1:
        (x, a), (y, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = totals_of(a, x) + totals_of(b, y)[::-1]
        order = np.argsort(joined, kind="stable")
        new = len(sizes) + len(merges)
        totals[new] = joined[order]
        merges.append((a, b, order.astype(np.int32)))
        heapq.heappush(heap, (int(totals[new][0] - totals[new][-1]), new))
    places = {heap[0][1]: np.arange(n)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        own = np.empty(n, np.int64)
        own[order] = places.pop(len(sizes) + k)
        for part, at in ((a, own), (b, own[::-1])):
            if part < len(sizes):
                windows[part] = at[-1]
            else:
                places[part] = at
    return windows


def balanced(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(window of each piece, total of each window) with as few windows as differencing needs."""
    n = -(-int(sizes.sum()) // capacity)
    while True:
        windows = differenced(sizes, n)
        totals = np.bincount(windows, sizes, n).astype(np.int64)
        if totals.max(initial=0) <= capacity:
            return windows, totals
        n += max(1, int(np.maximum(totals - capacity, 0).sum()) // capacity)


def pack_documents(sizes: np.ndarray, capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of the documents once.

    All have ``capacity`` tokens, but for a last few whose lengths are different powers of two.
    """
    full = [[(d, start, capacity)] for d, n in enumerate(sizes.tolist()) for start in range(0, n - capacity + 1, capacity)]
    doc = np.flatnonzero(sizes % capacity)
    rest = sizes[doc] % capacity
    window, total = balanced(rest, capacity)
    start = sizes[doc] - rest
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in total]
    for w, *piece in zip(window.tolist(), doc.tolist(), start.tolist(), rest.tolist(), strict=True):
        sequences[w].append(tuple(piece))
    whole, left = divmod(int(total.sum()), capacity)
    order = np.argsort(-total, kind="stable")
    kept = [sequences[w] for w in order[:whole]]
    cut = [piece for w in order[whole:] for piece in sequences[w]][::-1]
    room = (capacity - total[order[:whole]]).tolist()
    for bit in range(left.bit_length() - 1, -1, -1):
        if left >> bit & 1:
            kept.append([])
            room.append(1 << bit)
    for own, free in zip(kept, room, strict=True):
        while free:
            d, at, n = cut.pop()
            own.append((d, at, min(n, free)))
            if n > free:
                cut.append((d, at + free, n - free))
            free -= min(n, free)
    return full + kept


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Training sequences: ``sequence_id``, ``ids`` (unsigned 32-bit, little-endian) and their ``pieces``.

    Each document is encoded, closed by ``end_id`` and packed with about 2 MB of documents
    stored next to it, so nothing is shuffled.  Sequences have ``capacity`` ids, and a few for each such run
    a smaller power of two, so none needs padding.  A piece says which ids of its document it
    holds (``start``, ``length``, out of ``doc_tokens``) and at which ``offset`` of the
    sequence.  A null text is empty and has the end id only; repeated rows are packed each.
    Sequence ids are unique, with gaps.
    """
    @tidy
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for doc_ids, bounds, ids in encoded_runs(batches, tokenizer, end_id, PACKED_BYTES):
            sizes = np.diff(bounds)
            packed = pack_documents(sizes, capacity)
            counts = np.array([len(s) for s in packed])
            doc, start, length = np.array([p for s in packed for p in s], np.int64).T
            before = np.cumsum(length) - length
            first = np.cumsum(counts) - counts
            own = doc_ids[doc]
            raw = memoryview(ids.astype("<u4").tobytes())
            at = (4 * (bounds[doc] + start)).tolist()
            parts = [raw[i:i + 4 * n] for i, n in zip(at, length.tolist(), strict=True)]
            pieces = pa.StructArray.from_arrays([pa.array(own, mask=own == NULL_ID), pa.array(start), pa.array(length), pa.array(sizes[doc]),
                                                 pa.array(before - np.repeat(before[first], counts))], fields=list(_PIECE))
            edges = np.append(first, len(doc))
            yield pa.record_batch({
                "sequence_id": pa.array(next_id + np.arange(len(packed))),
                "ids": pa.array([b"".join(parts[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                "pieces": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces)})
            next_id += len(packed)

    return docs.select("doc_id", "text").mapInArrow(pack, _SEQUENCE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where packing puts every piece of every document, with a checksum of its ids."""
    pieces = packed_sequences(documents(spark, tables_dir), tokenizer_path()).select("sequence_id", "ids", F.inline("pieces"))
    own = F.substring(F.col("ids"), (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return pieces.select("doc_id", "start", "length", F.crc32(own).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
