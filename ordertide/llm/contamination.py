"""Finding benchmark text inside training documents with suffix arrays.

Each task builds suffix arrays over the words of its documents, keeping the suffixes whose
first words occur in the benchmark, since no other can match.  Every benchmark suffix is then
looked up by binary search, which gives the places of all verbatim matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.arrays import ALNUM_WORDS, PrefixHash, Words, documents, expand, pack, text_pieces, tidy, unpack
from ordertide.llm.repeats import stretches

WINDOW_WORDS = 13
LEAD_WORDS = 4
BLOCK_BYTES = 1 << 22
_MATCHES = "n_words long, matches binary, items array<string>"
_HELD = "doc_id long, n_words long, n_hit long, longest long, longest_at long, n_items long, items_sha256 string"


@dataclass
class BenchmarkIndex:
    """The windows of a block of benchmark items, as suffixes cut to the window's length."""

    items: list[str | None]
    item: np.ndarray
    length: np.ndarray
    suffix: np.ndarray  # word hashes, big-endian, as byte strings
    after: np.ndarray  # the same, followed by the highest bytes: past all suffixes that start so
    leads: dict[int, np.ndarray]


def _suffix_rows(words: np.ndarray, start: np.ndarray, length: np.ndarray, width: int, fill: int) -> np.ndarray:
    """``length`` words from each start as one byte string of ``width`` words, padded with ``fill``."""
    place = np.arange(width)
    table = np.append(words, np.uint64(0))[np.minimum(start[:, None] + place, len(words))]
    table = np.where(place < length[:, None], table | np.uint64(1), np.uint64(fill))
    return np.ascontiguousarray(table.astype(">u8")).view(f"S{8 * width}").ravel()


def index_benchmark(rows: list[tuple[str | None, str | None]], width: int) -> BenchmarkIndex:
    texts = [(t or "").encode() for _, t in rows]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    words = Words(np.frombuffer(b"".join(texts), np.uint8), bounds, ALNUM_WORDS)
    size = np.diff(words.bounds)
    count = np.where(size > 0, np.maximum(size - width + 1, 1), 0)
    item = np.repeat(np.arange(len(size)), count)
    start = expand(words.bounds[:-1], count)
    length = np.minimum(size, width)[item]
    hashed, leads = PrefixHash(words.hash), {}
    lead = np.minimum(length, LEAD_WORDS)
    for n in np.unique(lead):
        at = start[lead == n]
        leads[int(n)] = np.unique(hashed.stretch(at, at + n))
    return BenchmarkIndex([i for i, _ in rows], item, length, _suffix_rows(words.hash, start, length, width, 0),
                          _suffix_rows(words.hash, start, length, width, 0xFFFFFFFFFFFFFFFF), leads)


def _occurring(index: BenchmarkIndex, words: Words) -> np.ndarray:
    """Positions whose next words begin some benchmark window."""
    hashed, found = PrefixHash(words.hash), np.zeros(len(words.hash), bool)
    for n, known in index.leads.items():
        marks = np.zeros(1 << 18, bool)
        marks[(known & np.uint64((1 << 18) - 1)).astype(np.int64)] = True
        every = hashed.every(n)
        at = np.flatnonzero(marks[(every & np.uint64((1 << 18) - 1)).astype(np.int64)])
        found[at[known[np.minimum(np.searchsorted(known, every[at]), len(known) - 1)] == every[at]]] = True
    return np.flatnonzero(found)


def matches_in(index: BenchmarkIndex, words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, words, item) of every benchmark window that occurs in a document of the piece."""
    start = _occurring(index, words)
    end = words.bounds[np.searchsorted(words.bounds, start, "right")]
    suffix = _suffix_rows(words.hash, start, np.minimum(end - start, width), width, 0)
    order = np.argsort(suffix, kind="stable")
    suffix, start = suffix[order], start[order]
    low, high = np.searchsorted(suffix, index.suffix), np.searchsorted(suffix, index.after, "right")
    count = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(count)), count)
    return start[expand(low, count)], index.length[window], index.item[window]


def find_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without ``text``, with word count, matched stretches of words and matching items.

    The benchmark is read in blocks of about 4 MB, each sent to all tasks.  Equal rows of
    ``docs`` each come back, however many blocks there are.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = -(-int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], _MATCHES])

    def of_block(b: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        shared = docs.sparkSession.sparkContext.broadcast(index_benchmark([tuple(r) for r in part.collect()], width))

        @tidy
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for rows, bounds, data in text_pieces(batches, 1 << 20):
                words = Words(data, bounds, ALNUM_WORDS)
                at, size, item = matches_in(index, words, width)
                doc = np.searchsorted(words.bounds, at, "right") - 1
                d, s, e = stretches(doc, at - words.bounds[doc], at - words.bounds[doc] + size)
                edges = np.searchsorted(d, np.arange(rows.num_rows + 1))
                found: list[list[str]] = [[] for _ in range(rows.num_rows)]
                for i, k in np.unique(np.column_stack([doc, item]), axis=0).tolist():
                    if index.items[k] is not None:
                        found[i].append(index.items[k])
                yield pa.record_batch(
                    [*[rows.column(f.name) for f in kept], pa.array(np.diff(words.bounds)),
                     pa.array([pack([s[i:j].astype("<i4"), e[i:j].astype("<i4")]) for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                     pa.array(found, pa.list_(pa.string()))],
                    names=[*[f.name for f in kept], "n_words", "matches", "items"])

        return docs.mapInArrow(search, schema)

    out = of_block(0)
    for b in range(1, blocks):
        out = out.unionByName(of_block(b))
    if blocks == 1:
        return out.withColumns({"matches": F.array("matches"), "items": F.array("items")})
    times = F.sequence(F.lit(1), (F.count("*") / blocks).cast("long"))  # equal rows of ``docs`` have one row each for every block
    return (out.groupBy(*[f"`{f.name}`" for f in kept], "n_words")
            .agg(F.collect_set("matches").alias("matches"), F.collect_set("items").alias("items"), times.alias("_times"))
            .withColumn("_times", F.explode("_times")).drop("_times"))


@tidy
def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        hit, longest, at, n_items, digest = [], [], [], [], []
        for matches, items in zip(b.column("matches"), b.column("items"), strict=True):
            start, end = unpack([m.as_buffer() for m in matches.values], ["<i4", "<i4"])
            _, start, end = stretches(np.zeros(len(start), np.int64), start.astype(np.int64), end.astype(np.int64))
            size = end - start
            hit.append(int(size.sum()))
            longest.append(int(size.max(initial=0)))
            at.append(int(start[size.argmax()]) if len(size) else None)
            names = sorted({i for part in items.as_py() for i in part})
            n_items.append(len(names))
            digest.append(hashlib.sha256(",".join(names).encode()).hexdigest())
        yield pa.record_batch([b.column("doc_id").cast(pa.int64()), b.column("n_words"), pa.array(hit, pa.int64()), pa.array(longest, pa.int64()),
                               pa.array(at, pa.int64()), pa.array(n_items, pa.int64()), pa.array(digest, pa.string())],
                              names=["doc_id", "n_words", "n_hit", "longest", "longest_at", "n_items", "items_sha256"])


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: how much of it is benchmark text, and whether that is 5% or more.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  A
    document word is hit if it lies in ``width`` words in a row that an item holds too; an item
    of fewer words must occur whole.  ``longest`` and ``longest_at`` give the longest run of hit
    words and where it starts.  A null text has no words, and items without an id aren't listed.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return (find_matches(keyed, benchmark, width).select("doc_id", "n_words", "matches", "items").mapInArrow(_summed, _HELD)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against every benchmark item."""
    return contaminated(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
