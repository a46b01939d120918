"""Array helpers shared by the text jobs: Arrow text as bytes, hashing, and packed shuffles.

A document's text is handled as UTF-8 bytes straight from the Arrow buffers.  Hashes are
64-bit polynomial hashes over prefix sums, so the hash of any stretch costs one subtraction.
Large numeric intermediate results cross Spark's shuffle as packed arrays, one row per
sending task and receiving partition, instead of one row per number.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 18
PACKED = "bucket int, payload binary"
NULL_ID = np.iinfo(np.int64).min
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Settings while a result is stored: its shuffle files aren't needed afterwards, so Spark frees
#: them at once, and texts go to Python a few megabytes at a time.
_WHILE_STORING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_ASCII_SPACE = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class PrefixHash:
    """Hashes of any stretch of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(10, int(len(values) + 1).bit_length())
        self.inverse = _powers(_INVERSE, size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, size)[:len(values)], out=self.sums[1:])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, width: int) -> np.ndarray:
        """The hash of ``width`` consecutive values from each position."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def byte_values(lower: bool = False, separators: Iterable[int] = ()) -> np.ndarray:
    """A random 64-bit value per byte; 0 for separators; A-Z valued as a-z if ``lower``."""
    v = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        v[65:91] = v[97:123]
    v[list(separators)] = 0
    return v


PLAIN_WORDS = byte_values(separators=_ASCII_SPACE)
LOWER_WORDS = byte_values(lower=True, separators=_ASCII_SPACE)
#: Words of digits, letters and non-ASCII characters, with A-Z lower-cased.
ALNUM_WORDS = byte_values(lower=True, separators=[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                                                  *range(0x7B, 0x80)])


def text_pieces(batches: Iterable[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[tuple]:
    """Runs of documents of about ``size`` bytes: (rows of the batch, bounds, bytes).

    ``bounds`` has one entry more than there are documents.  A null text is empty.  A
    document longer than ``size`` is a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column("text"), "")
        wide = pa.types.is_large_string(text.type)
        _, offsets, data = text.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset:text.offset + len(text) + 1]
        bounds = bounds.astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(text):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
            yield batch.slice(i, j - i), bounds[i:j + 1] - bounds[i], data[bounds[i]:bounds[j]]
            i = j


def ids_of(batch: pa.RecordBatch, name: str = "doc_id") -> np.ndarray:
    """An integer column as an array; null becomes the smallest integer, so it sorts first."""
    return pc.fill_null(batch.column(name).cast(pa.int64()), int(NULL_ID)).to_numpy(zero_copy_only=False)


class Words:
    """The words of a piece: hashes, byte positions and bounds per document."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, values: np.ndarray):
        v = values[data]
        inside = v != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.hash = PrefixHash(v).stretch(self.start, self.end)
        self.bounds = np.searchsorted(self.start, bounds)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each start and count, one after another."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Positions at which a sorted table's key changes, the first row included."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def pack(columns: list[np.ndarray]) -> bytes:
    return b"".join(np.ascontiguousarray(c).tobytes() for c in columns)


def unpack(payloads: Iterable[bytes], types: list[str]) -> list[np.ndarray]:
    """The columns of all payloads made by :func:`pack`, joined."""
    width = sum(np.dtype(t).itemsize for t in types)
    parts: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in types]
    for p in payloads:
        n, at = len(p) // width, 0
        for k, t in enumerate(types):
            parts[k].append(np.frombuffer(p, t, n, at))
            at += n * np.dtype(t).itemsize
    return [np.concatenate(p) for p in parts]


def by_bucket(bucket: np.ndarray, columns: list[np.ndarray], n: int) -> Iterator[tuple[int, bytes]]:
    """The table's rows packed per bucket, keeping their order within each."""
    order = np.argsort(bucket.astype(np.uint16 if n <= 65536 else np.uint32), kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(n + 1))
    for b in np.flatnonzero(edges[1:] > edges[:-1]):
        rows = order[edges[b]:edges[b + 1]]
        yield int(b), pack([c[rows] for c in columns])


def packed_batches(rows: Iterable[tuple[int, bytes]], size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """(bucket, payload) rows as Arrow batches of about ``size`` bytes."""
    buckets, payloads, held = [], [], 0
    for b, p in rows:
        buckets.append(b)
        payloads.append(p)
        held += len(p)
        if held >= size:
            yield pa.record_batch({"bucket": pa.array(buckets, pa.int32()), "payload": pa.array(payloads, pa.binary())})
            buckets, payloads, held = [], [], 0
    if buckets:
        yield pa.record_batch({"bucket": pa.array(buckets, pa.int32()), "payload": pa.array(payloads, pa.binary())})


def tidy(step: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``step``, a function for ``mapInArrow``, which hands freed memory back to the system when it is done.

    Python processes outlive tasks, and what one holds without use is missing in the next.
    """

    @wraps(step)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
        if trim:
            trim(0)

    return run


def payloads_of(batches: Iterable[pa.RecordBatch], name: str = "payload") -> Iterator[bytes]:
    for b in batches:
        for x in b.column(name):
            if x.is_valid:
                yield x.as_buffer()


def bucket_count(spark: SparkSession) -> int:
    """How many partitions packed rows are dealt to: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(rows: DataFrame, n: int) -> DataFrame:
    """Rows moved to the partition that their bucket names."""
    return rows.repartitionById(n, F.col("bucket"))


def stored(df: DataFrame, path: str, **options: object) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that nothing is computed twice.

    ``options`` go to the writer.
    """
    conf = df.sparkSession.conf
    before = {k: conf.get(k) for k in _WHILE_STORING}
    try:
        for k, v in _WHILE_STORING.items():
            conf.set(k, v)
        df.write.options(**options).parquet(path)
    finally:
        for k, v in before.items():
            conf.set(k, v)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
