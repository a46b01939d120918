"""A quality classifier with two views of a page that teach each other.

One view sees a document's text, the other its metadata (source, language, length).  Each is a
logistic regression.  In every round each view labels the unlabelled documents that it is most
certain of, out of all there are, and the other view learns from them.  At the end both are calibrated and combined
on labelled documents that neither has seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.arrays import ALNUM_WORDS, Words, documents, stored, text_pieces, tidy
from ordertide.session import run_folder

#: Most labelled documents to learn from.
SAMPLE_ROWS = 12_000
ROUNDS = 3
#: Most documents that a view labels for the other in a round, chosen from all that have no label.
TAUGHT_ROWS = 600
VOCABULARY = 4096
LEAST_ROWS = 4
_SPACE = 1 << 18
_STATS = 64  # features of character shares, after the words
_VIEWS = ("content", "metadata")
SCORES = ("content_score", "metadata_score", "score", "keep")
_KINDS = {
    "upper": range(65, 91), "digit": range(48, 58), "space": [32], "line": [10],
    "sign": [*range(33, 44), 47, *range(58, 65), *range(91, 97), *range(123, 127)], "stop": [44, 46],
}


def content_features(data: np.ndarray, bounds: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of a piece: its distinct words, and the shares of kinds of characters.

    ``known`` marks the words that matter; without it all count.
    """
    words = Words(data, bounds, ALNUM_WORDS)
    feature = (words.hash % np.uint64(_SPACE)).astype(np.int64)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
    if known is not None:
        kept = known[feature]
        doc, feature = doc[kept], feature[kept]
    both = np.unique(doc * _SPACE + feature)
    docs, features = [both // _SPACE], [both % _SPACE]
    size = np.maximum(np.diff(bounds), 1)
    for k, members in enumerate(_KINDS.values()):
        total = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(members))[data])])
        share = (total[bounds[1:]] - total[bounds[:-1]]) / size
        docs.append(np.arange(len(size)))
        features.append(_SPACE + 10 * k + np.minimum(np.ceil(share * 25), 9).astype(np.int64))
    doc, feature = np.concatenate(docs), np.concatenate(features)
    order = np.argsort(doc, kind="stable")
    return doc[order], feature[order]


def metadata_features(rows: pa.RecordBatch) -> np.ndarray:
    """One feature for each of source, language, length and their pairs; a row per document."""
    source, lang = (rows.column(c).to_pylist() for c in ("source", "lang"))
    length = [None if n is None else max(int(n), 0).bit_length() for n in rows.column("n_chars").to_pylist()]
    return np.array([[zlib.crc32(f"{name}={v}".encode()) % _SPACE for name, v in (
        ("source", s), ("lang", g), ("length", n), ("source,lang", (s, g)), ("lang,length", (g, n)))]
        for s, g, n in zip(source, lang, length, strict=True)], np.int64).reshape(-1, 5)


@dataclass
class View:
    """A logistic regression over yes-or-no features."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_SPACE + _STATS))
    bias: float = 0.0

    def raw(self, doc: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(doc, self.weights[feature], n) + self.bias


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_view(doc: np.ndarray, feature: np.ndarray, label: np.ndarray, used: np.ndarray, steps: int = 150, penalty: float = 1.0) -> View:
    """Fit on documents marked ``used``, with the features that tell good from bad best."""
    kept = used[doc]
    doc, feature = doc[kept], feature[kept]
    good, bad = (np.bincount(feature[label[doc] == k], minlength=_SPACE + _STATS) for k in (1, 0))
    n_good, n_bad = max((used & (label == 1)).sum(), 1), max((used & (label == 0)).sum(), 1)
    p = (good + bad) / (n_good + n_bad)
    clear = np.abs(good / n_good - bad / n_bad) / np.sqrt(p * (1 - p) * (1 / n_good + 1 / n_bad) + 1e-12)
    clear[good + bad < LEAST_ROWS] = 0
    chosen = np.zeros(len(clear), bool)
    chosen[np.argsort(-clear, kind="stable")[:VOCABULARY]] = True
    chosen &= clear > 2
    kept = chosen[feature]
    names, column = np.unique(feature[kept], return_inverse=True)
    rows, doc = np.flatnonzero(used), np.searchsorted(np.flatnonzero(used), doc[kept])
    y = label[rows].astype(float)
    w, bias = np.zeros(len(names)), 0.0
    m, v, mb, vb = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
    for t in range(1, steps + 1):  # Adam
        error = _probability(np.bincount(doc, w[column], len(rows)) + bias) - y
        g, gb = np.bincount(column, error[doc], len(names)) + penalty * w, error.sum()
        m, v, mb, vb = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g, 0.9 * mb + 0.1 * gb, 0.99 * vb + 0.01 * gb * gb
        rate = 0.1 / (1 - 0.9**t)
        w -= rate * m / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
        bias -= rate * mb / (np.sqrt(vb / (1 - 0.99**t)) + 1e-6)
    out = View(bias=float(bias))
    out.weights[names] = w
    return out


@dataclass
class QualityModel:
    views: tuple[View, View]
    scale: np.ndarray  # slope and offset per view
    blend: np.ndarray  # weights of both calibrated views, and the offset


def _calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression on a few dense columns by Newton's method; the offset comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _probability(x @ w)
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def known_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, good): 1 if quality is 1 and the document isn't toxic, 0 if one of them says otherwise."""
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0).when((F.col("quality") == 1) & (F.col("toxic") == 0), 1)
    return known.select(F.col("doc_id").cast("long").alias("doc_id"), good.alias("good")).where("good is not null and doc_id is not null")


def _columns(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang", "n_chars")


def features_of(docs: DataFrame, chosen: DataFrame) -> list:
    """(doc_id, content, metadata): the features of the ``chosen`` documents, of which there are few."""
    @tidy
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, bounds, data in text_pieces(batches):
            doc, feature = content_features(data, bounds)
            edge = np.searchsorted(doc, np.arange(len(bounds)))
            yield pa.record_batch([part.column("doc_id"),
                                   pa.array([feature[i:j].astype("<i4").tobytes() for i, j in zip(edge[:-1], edge[1:], strict=True)], pa.binary()),
                                   pa.array([r.astype("<i4").tobytes() for r in metadata_features(part)], pa.binary())], names=["doc_id", *_VIEWS])

    return sorted(_columns(docs).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").mapInArrow(read, "doc_id long, content binary, metadata binary").collect())


def view_scores(docs: DataFrame, views: tuple[View, ...]) -> DataFrame:
    """(doc_id, content, metadata): how likely each view thinks every document is good."""
    shared = docs.sparkSession.sparkContext.broadcast(views)

    @tidy
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, metadata = shared.value
        for rows, bounds, data in text_pieces(batches):
            n, meta = rows.num_rows, metadata_features(rows)
            raw = (content.raw(*content_features(data, bounds, content.weights[:_SPACE] != 0), n),
                   metadata.raw(np.repeat(np.arange(n), meta.shape[1]), meta.ravel(), n))
            yield pa.record_batch([rows.column("doc_id"), *[pa.array(_probability(x)) for x in raw]], names=["doc_id", *_VIEWS])

    return _columns(docs).mapInArrow(score, "doc_id long, content double, metadata double")


def most_certain(scores: DataFrame, view: str, n_bad: int, n_good: int, taught: dict[int, int]) -> dict[int, int]:
    """The documents that a view is most certain of and hasn't taught yet, with their labels; ties are broken by a hash."""
    out = {}
    for label, n, sure, order in ((0, n_bad, F.col(view) < 0.1, F.asc(view)), (1, n_good, F.col(view) > 0.9, F.desc(view))):
        found = scores.where(sure).orderBy(order, F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(n + len(taught)).collect()
        out |= {i: label for i in [r.doc_id for r in found if r.doc_id not in taught][:n]}
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> QualityModel:
    """Co-train on at most ``rows`` labelled documents, chosen by a hash of their ids, and on all others.

    A document is good if its quality is 1 and it isn't toxic; rows of ``labels`` that leave
    this open are not used.  Without any good or bad document the model accepts everything.  In
    every round both views score all documents without a label.
    """
    known = known_labels(labels)
    label_of = dict(known.join(_columns(docs).select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect())
    found = features_of(docs, docs.sparkSession.createDataFrame(list(label_of.items()), "doc_id long, good int"))
    label = np.array([label_of[r.doc_id] for r in found], np.int64)
    held = np.array([zlib.crc32(str(r.doc_id).encode()) % 4 for r in found], np.int64) == 0
    if not {0, 1} <= set(label[held]) or not {0, 1} <= set(label[~held]):
        held[:] = True  # too few to set any apart
    if not {0, 1} <= set(label):
        return QualityModel((View(), View()), np.array([[0.0, 4.0]] * 2), np.array([0.0, 0.0, 4.0]))
    own = ~held if (~held).any() else held
    taught: list[dict[int, int]] = [{}, {}]  # by each view, for the other

    def fit() -> tuple[View, ...]:
        return tuple(fit_view(*_entries(found, view), np.array([*label, *[taught[1 - k].get(r.doc_id, -1) for r in found[len(label):]]]),
                              np.array([*own, *[r.doc_id in taught[1 - k] for r in found[len(label):]]])) for k, view in enumerate(_VIEWS))

    views = fit()
    share_good = label[own].mean()
    for _ in range(rounds):
        open_ = view_scores(docs, views).join(known, "doc_id", "left_anti").groupBy("doc_id").agg(*[F.min(v).alias(v) for v in _VIEWS])
        scores = stored(open_, run_folder(docs.sparkSession, "view_scores"))
        new = [most_certain(scores, v, int(TAUGHT_ROWS * (1 - share_good)), int(TAUGHT_ROWS * share_good), t) for v, t in zip(_VIEWS, taught, strict=True)]
        seen = taught[0].keys() | taught[1].keys()
        for t, more in zip(taught, new, strict=True):
            t |= more
        ids = [(i,) for i in (new[0].keys() | new[1].keys()) - seen]
        if not new[0] and not new[1]:
            break
        found += features_of(docs, docs.sparkSession.createDataFrame(ids, "doc_id long"))
        views = fit()
    found = found[:len(label)]
    raw = [v.raw(*_entries(found, name), len(found))[held] for v, name in zip(views, _VIEWS, strict=True)]
    y = label[held].astype(float)
    scale = np.array([_calibrate(x[:, None], y) for x in raw])
    return QualityModel(views, scale, _calibrate(np.column_stack([s[0] * x + s[1] for s, x in zip(scale, raw, strict=True)]), y))


def _entries(found: list, view: str) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of one view of some documents."""
    features = [np.frombuffer(r[view], "<i4") for r in found]
    return np.repeat(np.arange(len(found)), [len(x) for x in features]), np.concatenate([np.zeros(0, "<i4"), *features]).astype(np.int64)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the calibrated score of each view, the combined ``score`` and ``keep``.

    Scores are probabilities that a document is good, from its whole text; ``keep`` is true from
    0.5.  Nulls are values like others, and a null text is empty.  The new columns replace any
    of the same names.
    """
    kept = [f for f in docs.schema.fields if f.name not in SCORES]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @tidy
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        known = m.views[0].weights[:_SPACE] != 0
        for rows, bounds, data in text_pieces(batches):
            n = rows.num_rows
            meta = metadata_features(rows)
            raw = np.column_stack([m.views[0].raw(*content_features(data, bounds, known), n),
                                   m.views[1].raw(np.repeat(np.arange(n), meta.shape[1]), meta.ravel(), n)]) * m.scale[:, 0] + m.scale[:, 1]
            both = _probability(raw @ m.blend[:2] + m.blend[2])
            yield pa.record_batch([*[rows.column(f.name) for f in kept], *[pa.array(_probability(x)) for x in raw.T], pa.array(both), pa.array(both >= 0.5)],
                                  names=[*[f.name for f in kept], *SCORES])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "content_score double, metadata_score double, score double, keep boolean"])
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(score, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality scores, and whether to keep it."""
    docs = documents(spark, tables_dir)
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return score_quality(docs, model).drop("text", "lang", "source", "n_chars")
