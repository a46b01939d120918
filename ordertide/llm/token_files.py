"""Token files: a corpus as ids that can be read at any position without decoding a block.

A token file is a folder of Parquet files.  Each row holds one segment: whole documents in
order, with their ids stored as directly addressable codes.  An id is cut into bytes.  Level 0
holds every id's lowest byte; a bitmap marks the ids that go on, and the next level holds only
those.  A rank directory counts the marks before every block of 512, so one id is found by one
step per level.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.arrays import PrefixHash, bucket_count, byte_values, documents, expand, ids_of, text_pieces, tidy
from ordertide.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEGMENT_BYTES = 1 << 22
#: Text encoded at once; a process needs far more memory for it than its size.
ENCODED_BYTES = 1 << 19
#: Words that a process remembers, about 100 bytes each.
CACHED_WORDS = 400_000
_MARKS = 512
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_WORD = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_SIGN = (np.arange(256) > 32) & (np.arange(256) < 127) & ~_WORD
#: White space outside ASCII, as UTF-8.
_WIDE_SPACE = re.compile(b"\xc2\x85|\xc2\xa0|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
SEGMENT = "shard int, before long, n_tokens long, segment binary"


class WordEncoder:
    """Encodes texts by encoding each distinct word, with the white space before it, once.

    The tokenizer never joins a word with white space or signs after it, so the ids of a text
    are those of its words in a row.  It cuts texts at its added tokens before anything else,
    so each of these is a word of its own.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        self.values = byte_values()
        self.clear()

    def clear(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.at = self.size = self.uses = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a piece, each closed by the end id, and their bounds."""
        space = _SPACE[data]
        first = space.copy()
        first[1:] &= ~space[:-1]
        raw = data.tobytes()
        after = [m.end() for m in _WIDE_SPACE.finditer(raw)]
        first[[i for i in after if i < len(data)]] = False
        first[1:] |= _SIGN[data[1:]] & _WORD[data[:-1]]
        first[bounds[:-1][bounds[:-1] < len(data)]] = True
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            for m in self.added.finditer(raw, i, j):
                first[m.start() + 1:m.end()] = False
                first[m.start()] = first[m.end():m.end() + 1] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))[:len(start)]
        of, word = pd.factorize(PrefixHash(self.values[data]).stretch(start, end), sort=True)
        one = np.zeros(len(word), np.int64)
        one[of] = np.arange(len(of))
        self.learn(word, raw, start[one], end[one])
        known = np.searchsorted(self.words, word)
        self.uses[known] += 1
        where = known[of]
        size = self.size[where]
        ids = self.ids[expand(self.at[where], size)]
        doc = np.searchsorted(bounds, start, "right") - 1
        count = np.bincount(doc, size, len(bounds) - 1).astype(np.int64)
        out = np.full(len(ids) + len(count), end_id, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(count)), count)] = ids
        return out, np.concatenate([[0], np.cumsum(count + 1)])

    def learn(self, word: np.ndarray, raw: bytes, start: np.ndarray, end: np.ndarray) -> None:
        """Encode the words (sorted hashes) that aren't known yet."""
        if len(self.words) + len(word) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.words, word)
        new = np.flatnonzero(np.append(self.words, np.uint64(0))[at] != word) if len(self.words) else np.arange(len(word))
        if not len(new):
            return
        texts = [raw[i:j].decode() for i, j in zip(start[new], end[new], strict=True)]
        # An encoding takes far more memory than its ids, so few are held at a time.
        ids = [np.array(e.ids, np.uint32) for i in range(0, len(texts), 2048)
               for e in self.tokenizer.encode_batch_fast(texts[i:i + 2048], add_special_tokens=False)]
        size = np.array([len(x) for x in ids], np.int64)
        self.at = np.insert(self.at, at[new], len(self.ids) + np.cumsum(size) - size)
        self.size, self.uses = np.insert(self.size, at[new], size), np.insert(self.uses, at[new], 0)
        self.words = np.insert(self.words, at[new], word[new])
        self.ids = np.concatenate([self.ids, *ids])

    def forget(self) -> None:
        """Keep the words used most often, at most half of what fits."""
        n = min(len(self.words), CACHED_WORDS // 2)
        kept = self.uses > max(1, np.partition(self.uses, -n)[-n]) if n else self.uses > 0
        self.ids = self.ids[expand(self.at[kept], self.size[kept])]
        self.words, self.size, self.uses = self.words[kept], self.size[kept], self.uses[kept] // 2
        self.at = np.cumsum(self.size) - self.size


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def encoded_runs(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int = END_ID,
                 size: int = SEGMENT_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc ids, bounds, ids) of runs of documents with about ``size`` bytes of text."""
    held, n = [], 0
    for rows, bounds, data in text_pieces(batches, ENCODED_BYTES):
        ids, ends = encoder(tokenizer).encode(data, bounds, end_id)
        held.append((ids_of(rows), np.diff(ends), ids))
        n += len(data)
        if n >= size:
            yield _run(held)
            held, n = [], 0
    if held:
        yield _run(held)


def _run(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, sizes, ids = (np.concatenate(c) for c in zip(*held, strict=True))
    return doc_ids, np.concatenate([[0], np.cumsum(sizes)]), ids


def to_segment(doc_ids: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> bytes:
    """Documents and their ids as one segment."""
    parts = [np.array([len(doc_ids)], "<u4"), doc_ids.astype("<i8"), np.diff(bounds).astype("<u4")]
    while len(ids):
        rest = ids >> 8
        more = rest > 0
        marks = np.add.reduceat(more, np.arange(0, len(more), _MARKS))
        parts += [np.array([len(ids)], "<u4"), (ids & 255).astype("u1"), np.packbits(more), (np.cumsum(marks) - marks).astype("<u4")]
        ids = rest[more]
    return b"".join(p.tobytes() for p in parts)


class Segment:
    """A segment's documents, with access to single ids (:meth:`token`) and to all (:meth:`tokens`)."""

    def __init__(self, data: bytes):
        n, at = int(np.frombuffer(data, "<u4", 1)[0]), 4
        self.doc_ids = np.frombuffer(data, "<i8", n, at)
        self.bounds = np.concatenate([[0], np.cumsum(np.frombuffer(data, "<u4", n, at + 8 * n), dtype=np.int64)])
        at += 12 * n
        self.levels = []
        while at < len(data):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            chunks = np.frombuffer(data, "u1", n, at + 4)
            marks = np.frombuffer(data, "u1", -(-n // 8), at + 4 + n)
            at += 4 + n + len(marks)
            ranks = np.frombuffer(data, "<u4", -(-n // _MARKS), at)
            at += 4 * len(ranks)
            self.levels.append((chunks, marks, ranks))

    def token(self, i: int) -> int:
        """The id at position ``i`` of the segment."""
        out = 0
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            out |= int(chunks[i]) << (8 * level)
            if not marks[i // 8] >> (7 - i % 8) & 1:
                break
            block = i // _MARKS
            i = int(ranks[block]) + int(np.unpackbits(marks[block * _MARKS // 8:i // 8 + 1])[:i - block * _MARKS].sum())
        return out

    def tokens(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, marks, _ in reversed(self.levels):
            more = np.unpackbits(marks, count=len(chunks)).view(bool)
            out = chunks.astype(np.uint32)
            out[more] |= ids << np.uint32(8)
            ids = out
        return ids


def write_token_file(docs: DataFrame, path: str, tokenizer: str, order: list[str] | None = None) -> None:
    """Encode all documents in ascending ``order`` (``doc_id`` unless given) into a new token file.

    A null text is empty, so it has the end id only.  Rows with equal order keep any order.
    """
    order = order or ["doc_id"]

    @tidy
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for doc_ids, bounds, ids in encoded_runs(batches, tokenizer):
            yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "before": pa.array([before]), "n_tokens": pa.array([len(ids)]),
                                   "segment": pa.array([to_segment(doc_ids, bounds, ids)], pa.binary())})
            before += len(ids)

    placed = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], "doc_id", "text")
    keys = [f"_{i}" for i in range(len(order))]
    (placed.repartitionByRange(bucket_count(docs.sparkSession), *keys).sortWithinPartitions(*keys)
     .select("doc_id", "text").mapInArrow(encode, SEGMENT).write.option("compression", "zstd").parquet(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file back: where each document starts, how many ids it has and their checksum."""

    @tidy
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, before, segment in zip(*(batch.column(c) for c in ("shard", "before", "segment")), strict=True):
                s = Segment(segment.as_buffer())
                raw = memoryview(s.tokens().astype("<u4").tobytes())
                n = len(s.doc_ids)
                yield pa.record_batch({
                    "doc_id": pa.array(s.doc_ids, mask=s.doc_ids == np.iinfo(np.int64).min), "shard": pa.array(np.full(n, shard.as_py(), np.int32)),
                    "before": pa.array(before.as_py() + s.bounds[:-1]), "n_tokens": pa.array(np.diff(s.bounds)),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * i:4 * j]) for i, j in zip(s.bounds[:-1], s.bounds[1:], strict=True)], pa.int64())})

    segments = spark.read.schema(SEGMENT).parquet(path)
    shards = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base")))
    return (segments.select("shard", "before", "segment").mapInArrow(decode, "doc_id long, shard int, before long, n_tokens long, ids_crc32 long")
            .join(shards, "shard").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file and list, from the file, each document's place and checksum."""
    path = run_folder(spark, "token_files")
    write_token_file(documents(spark, tables_dir), path, tokenizer_path())
    return read_token_index(spark, path)
