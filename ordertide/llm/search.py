"""Ranked search of many queries at once, sharing the work that they have in common.

Terms that occur in the same queries form one term set, whose score in a document is summed
once.  Sets and sums that several queries need together are added once too, so the queries form
a graph of partial sums.  Each task walks it for its documents and keeps the best of each query.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordertide.llm.arrays import ALNUM_WORDS, NULL_ID, PrefixHash, Words, documents, ids_of, mix, starts_of, text_pieces
from ordertide.session import run_folder

TOP = 50
#: Bytes of query text whose graph is sent to all tasks at once.
BLOCK_BYTES = 1 << 18
_DOCS_AT_ONCE = 256
_MARKS = 1 << 18


@dataclass
class QueryGraph:
    """Partial sums of a block of queries: term sets first, then sums of two earlier ones."""

    terms: np.ndarray  # hashes, sorted
    term_set: np.ndarray  # for each term
    n_sets: int = 0
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    parts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # the sums that make up each query
    part_starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    queries: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # those that have terms

    def __post_init__(self):
        self.marks = np.zeros(_MARKS, bool)
        self.marks[(self.terms & np.uint64(_MARKS - 1)).astype(np.int64)] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, times) for every term that a document of the piece holds."""
        at = np.flatnonzero(self.marks[(words.hash & np.uint64(_MARKS - 1)).astype(np.int64)])
        if not len(self.terms):
            at = at[:0]
        term = np.minimum(np.searchsorted(self.terms, words.hash[at]), len(self.terms) - 1)
        known = self.terms[term] == words.hash[at] if len(at) else np.zeros(0, bool)
        doc = np.searchsorted(words.bounds, at[known], "right") - 1
        pair, times = np.unique(doc * max(1, len(self.terms)) + term[known], return_counts=True)
        return *np.divmod(pair, max(1, len(self.terms))), times

    def sums(self, doc: np.ndarray, term: np.ndarray, score: np.ndarray, n_docs: int) -> np.ndarray:
        """Each query's score in each document, from the scores of single terms."""
        total = np.zeros((self.n_sets + sum(len(a) for a, _ in self.levels), n_docs), np.int64)
        np.add.at(total, (self.term_set[term], doc), score)
        at = self.n_sets
        for a, b in self.levels:
            total[at:at + len(a)] = total[a] + total[b]
            at += len(a)
        return np.add.reduceat(total[self.parts], self.part_starts, axis=0)


def _pairs_in_common(parts: list[set[int]]) -> list[tuple[int, int]]:
    """Pairs of sums that at least two queries add up, most frequent first, no sum in two pairs."""
    times: defaultdict[int, int] = defaultdict(int)
    for p in parts:
        for x in p:
            times[x] += 1
    found = [np.zeros(0, np.int64)]
    for p in parts:
        own = np.array(sorted(x for x in p if times[x] > 1), np.int64)
        i, j = np.triu_indices(len(own), 1)
        found.append(own[i] << 32 | own[j])
    pair, count = np.unique(np.concatenate(found), return_counts=True)
    pair, count = pair[count > 1], count[count > 1]
    chosen, used = [], set()
    for x in pair[np.argsort(-count, kind="stable")].tolist():
        a, b = x >> 32, x & 0xFFFFFFFF
        if a not in used and b not in used:
            chosen.append((a, b))
            used |= {a, b}
    return chosen


def query_graph(texts: list[list[str | None]]) -> QueryGraph:
    """The graph of partial sums of some queries, each given by its texts."""
    raw = [" ".join(t or "" for t in own).encode() for own in texts]
    words = Words(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in raw], dtype=np.int64)]), ALNUM_WORDS)
    query = np.repeat(np.arange(len(raw)), np.diff(words.bounds))
    order = np.lexsort((query, words.hash))
    term, query = words.hash[order], query[order]
    once = starts_of(term, query)
    term, query = term[once], query[once]
    if not len(term):
        return QueryGraph(term, np.zeros(0, np.int64))
    first = starts_of(term)
    _, example, term_set = np.unique(PrefixHash(mix(query.astype(np.uint64) + np.uint64(1))).stretch(first, np.append(first[1:], len(term))),
                                     return_index=True, return_inverse=True)
    ends = np.append(first[1:], len(term))
    parts: list[set[int]] = [set() for _ in raw]
    for s, e in enumerate(example.tolist()):
        for q in query[first[e]:ends[e]].tolist():
            parts[q].add(s)
    levels, at = [], len(example)
    while chosen := _pairs_in_common(parts):
        of = {a: (b, at + i) for i, (a, b) in enumerate(chosen)}
        for p in parts:
            for a in [x for x in p if x in of and of[x][0] in p]:
                p -= {a, of[a][0]}
                p.add(of[a][1])
        levels.append(tuple(np.array(c, np.int64) for c in zip(*chosen, strict=True)))
        at += len(chosen)
    queries = np.array([q for q, p in enumerate(parts) if p], np.int64)
    size = np.array([len(parts[q]) for q in queries], np.int64)
    return QueryGraph(term[first], term_set, len(example), levels, np.array([x for q in queries for x in sorted(parts[q])], np.int64),
                      np.cumsum(size) - size, queries)


class Best:
    """The best documents of each query so far: highest score, then smallest id."""

    def __init__(self, n_queries: int, top: int):
        self.top, self.least = top, np.ones(n_queries, np.int64)
        self.rows = [np.zeros((3, 0), np.int64)]
        self.held = 0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        self.rows.append(np.stack([query, ids[doc], scores[query, doc]]))
        self.held += len(query)
        if self.held > 4 * self.top * len(self.least):
            self.cut()

    def cut(self) -> np.ndarray:
        query, ids, score = np.concatenate(self.rows, axis=1)
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.top - 1
        self.least[query[last]] = score[last]
        self.rows = [np.stack([query, ids, score])[:, rank < self.top]]
        self.held = self.rows[0].shape[1]
        return self.rows[0]


def _dealt(queries: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Queries dealt to blocks of at most ``limit`` bytes; only a longer query has a larger block, alone."""
    n = 1
    while True:
        dealt = queries.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(n)))
        sizes = dealt.groupBy("block", "item_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n"))
        most = sizes.groupBy("block").agg(F.sum("n").alias("n"), F.count("*").alias("queries")).where("queries > 1").agg(F.max("n")).first()[0] or 0
        if most <= limit:
            return dealt, n
        n *= 2


def rank_documents(docs: DataFrame, queries: DataFrame, folder: str, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each query: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  A term
    counts by how rare it is among documents and how often it occurs, less so in long documents.
    Equal scores are ordered by ``doc_id``, null first.  Rows of ``queries`` with one ``item_id``
    (null is one too) are one query with all their terms.  A null text has no terms, and a query
    without terms, or whose terms don't occur, has no rows.  Repeated documents each have a rank.
    ``folder`` is a new shared folder for the results of each block of queries.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    kind = queries.schema["item_id"].dataType
    dealt, blocks = _dealt(queries.select("item_id", "text"), BLOCK_BYTES)

    for block in range(blocks):
        own: defaultdict[object, list[str | None]] = defaultdict(list)
        for r in dealt.where(F.col("block") == block).collect():
            own[r.item_id].append(r.text)
        shared = spark.sparkContext.broadcast(query_graph(list(own.values())))
        names = pa.array(list(own), to_arrow_type(kind))

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            graph = shared.value
            holding, n_docs, n_terms = np.zeros(len(graph.terms), np.int64), 0, 0
            for _, bounds, data in text_pieces(batches, 1 << 20):
                words = Words(data, bounds, ALNUM_WORDS)
                holding += np.bincount(graph.occurrences(words)[1], minlength=len(holding))
                n_docs += int((np.diff(words.bounds) > 0).sum())
                n_terms += len(words.hash)
            yield pa.record_batch({"term": pa.array(np.arange(-2, len(holding))), "n": pa.array(np.concatenate([[n_docs, n_terms], holding]))})

        counts = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        n_docs, n_terms = counts.get(-2, 0), counts.get(-1, 0)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(counts) - 2)], np.int64)

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            graph = shared.value
            best = Best(len(graph.queries), top)
            for rows, bounds, data in text_pieces(batches, 1 << 20):
                words, ids = Words(data, bounds, ALNUM_WORDS), ids_of(rows)
                doc, term, times = graph.occurrences(words)
                length = 50 + 50 * np.diff(words.bounds) * n_docs // max(1, n_terms)
                value = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                held, doc = np.unique(doc, return_inverse=True)
                for i in range(0, len(held), _DOCS_AT_ONCE):
                    a, b = np.searchsorted(doc, [i, i + _DOCS_AT_ONCE])
                    own = held[i:i + _DOCS_AT_ONCE]
                    best.add(ids[own], graph.sums(doc[a:b] - i, term[a:b], value[a:b], len(own)))
            query, ids, found = best.cut()
            yield pa.record_batch({"item_id": pc.take(names, pa.array(graph.queries[query])), "doc_id": pa.array(ids, mask=ids == NULL_ID), "score": pa.array(found)})

        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        (texts.mapInArrow(score, f"item_id {kind.simpleString()}, doc_id long, score long").withColumn("rank", F.row_number().over(order))
         .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder))
        shared.destroy()
    return spark.read.schema(f"item_id {kind.simpleString()}, rank int, doc_id long, score long").parquet(folder)


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    queries = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return rank_documents(documents(spark, tables_dir), queries, run_folder(spark, "search"))
