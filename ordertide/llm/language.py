"""Language identification by cross-parsing: how well each language's text describes a document.

A suffix automaton holds every substring of a language's sample text.  A document is cut
greedily into the longest phrases that the sample contains; fewer phrases mean a closer match.
The automaton is a table, so all documents of a batch are parsed together, one character of
each at a time.  Each language has its own set of characters; any other ends a phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.arrays import documents, expand, text_pieces, tidy

UNKNOWN = "und"
SAMPLE_TEXTS = 48
SAMPLE_CHARS = 800
#: Columns of a table.  The characters of a language with more share some of them.
SYMBOLS = 62
_PAD = SYMBOLS + 1
_WIDTH = SYMBOLS + 2
_ROW = 512


@dataclass
class Language:
    """A language's parsing table, and which column of it each character uses (0: not in the sample)."""

    name: str
    symbol: np.ndarray
    table: np.ndarray
    bits: float  # per phrase


def _automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``; state 0 is the start."""
    link, length, go = [-1], [0], [{}]
    last = 0
    for c in text.tolist():
        new = len(go)
        go.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in go[p]:
            go[p][c] = new
            p = link[p]
        if p >= 0:
            q = go[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(go)
                go.append(dict(go[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and go[p].get(c) == q:
                    go[p][c] = copy
                    p = link[p]
        last = new
    return go


def _symbols(texts: list[str]) -> np.ndarray:
    """A column for each character of some texts, in either case.

    If there are too many, half of the columns go to the most frequent ones and the others share
    the rest by code point.
    """
    common = [ord(c) for c, _ in Counter(c for t in texts for c in t).most_common()]
    alone = SYMBOLS if len(common) <= SYMBOLS else SYMBOLS // 2
    symbol = np.zeros(0x110000, np.uint8)
    for i, c in enumerate(common):
        symbol[c] = i + 1 if i < alone else alone + 1 + c % (SYMBOLS - alone)
    for c in common:
        upper = chr(c).upper()
        if len(upper) == 1 and not symbol[ord(upper)]:
            symbol[ord(upper)] = symbol[c]
    return symbol


def learn_language(name: str, texts: list[str]) -> Language:
    symbol = _symbols(texts)
    text = symbol[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    go = _automaton(text)
    # An entry is twice the next state's row, plus 1 if a phrase ends before the character.
    table = np.zeros((len(go), _WIDTH), np.int32)
    restart = np.ones(_WIDTH, np.int32)
    for c, q in go[0].items():
        restart[c] = 2 * q * _WIDTH + 1
    table[:] = restart
    for s, edges in enumerate(go):
        for c, q in edges.items():
            table[s, c] = 2 * q * _WIDTH
    table[:, _PAD] = 2 * np.arange(len(go)) * _WIDTH
    return Language(name, symbol, table.ravel(), float(np.log2(len(text) + 1)))


def learn_languages(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> list[Language]:
    """Fit on ``texts`` random slices of up to ``chars`` characters for each value of ``lang``.

    Rows without text or language are left out.  A language takes about 15 MB in every task.
    """
    key = F.xxhash64("doc_id", "text")
    at = F.pmod(key, F.greatest(F.length("text") - chars, F.lit(1))) + 1
    sample = (docs.where("text is not null and lang is not null and trim(text) != ''")
              .select("lang", key.alias("key"), F.substring("text", at.cast("int"), F.lit(chars)).alias("text"))
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).where(F.col("n") <= texts)
              .orderBy("lang", "n").collect())
    by: dict[str, list[str]] = {}
    for row in sample:
        by.setdefault(row.lang, []).append(row.text.lower())
    return [learn_language(name, parts) for name, parts in by.items()]


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def phrase_counts(languages: list[Language], points: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Phrases of each document (rows) under each language (columns).

    A parse starts anew every 512 characters, so that long texts are parsed in many places at once.
    """
    rows = -(-size // _ROW)
    place = expand((np.cumsum(rows) - rows) * _ROW, size)
    of = np.repeat(np.arange(len(size)), rows)
    phrases = np.zeros((len(size), len(languages)))
    for k, language in enumerate(languages):
        grid = np.full(len(of) * _ROW, _PAD, np.uint8)
        grid[place] = language.symbol[points]
        grid = np.ascontiguousarray(grid.reshape(-1, _ROW).T).astype(np.int32)
        state, ended = np.zeros(len(of), np.int32), np.ones(len(of), np.int32)
        for symbols in grid:
            found = language.table.take(state + symbols)
            ended += found & 1
            state = found >> 1
        phrases[:, k] = np.bincount(of, ended, len(size))
    return phrases


def predict_languages(docs: DataFrame, languages: list[Language]) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``, from its whole text.

    The score is the lead of the best language over the next, from 0 to 1.  A text that is null
    or has no letter is ``und`` with score 0.  Columns other than ``text`` only pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    kept = [f for f in docs.schema.fields if f.name not in ("text", "lang_pred", "score")]

    @tidy
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*[g.name for g in known], UNKNOWN], object)
        for rows, bounds, data in text_pieces(batches, 1 << 21):
            size = np.add.reduceat(np.append((data & 0xC0) != 0x80, False), bounds[:-1], dtype=np.int64) * (np.diff(bounds) > 0)
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            letters = np.concatenate([[0], np.cumsum(_letters()[points])])
            edge = np.concatenate([[0], np.cumsum(size)])
            told = letters[edge[1:]] > letters[edge[:-1]]
            best, score = np.full(len(size), len(known)), np.zeros(len(size))
            if known:
                rates = phrase_counts(known, points, size) * [g.bits for g in known] / np.maximum(size, 1)[:, None]
                best = np.where(told, rates.argmin(1), best)
                ranked = np.sort(np.column_stack([rates, np.full(len(size), np.inf)]), 1)
                score = np.where(told, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
            yield pa.record_batch([*[rows.column(f.name) for f in kept], pa.array(names[best].tolist(), pa.string()), pa.array(np.clip(score, 0, 1))],
                                  names=[*[f.name for f in kept], "lang_pred", "score"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "lang_pred string", "score double"])
    return docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(predict, schema)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest.

    The choice follows from a checksum of the id; without an id ``held_out`` is false.
    """
    docs = documents(spark, tables_dir).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    return predict_languages(docs.select("doc_id", "held_out", "text"), learn_languages(docs.where("not held_out")))
