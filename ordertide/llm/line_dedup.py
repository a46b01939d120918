"""Removal of lines that repeat or nearly repeat an earlier line, by an exact similarity join.

A line is the set of its words.  Words are ordered by rarity over the corpus; two sets that are
similar enough then share one of their few rarest words (prefix filter).  The places of the
shared word, both sizes and a few bits of each set rule out most other pairs before any sets are
compared.  Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.arrays import documents, stored
from ordertide.operators.joins import broadcast_if_small
from ordertide.session import run_folder

PERCENT = 80
_BUCKETS = 1 << 18
#: Words whose bucket holds at least 2 ** 8 lines' words are frequent.
_FREQUENT = 9
#: A rare word is stored as its rarity and this many bits of its hash.
_WORD_BITS = 56
#: Rare words are joined in so many steps, as the shuffle files of each only last until it ends.
_STEPS = 4


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is worked out once a row, however often later steps and filters use it."""
    return df.withColumn(name, F.explode(F.array(value)))


def line_words(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, words, set) of every line that isn't blank: hashes of its distinct words, and a key of their content."""
    plain = F.regexp_replace(F.lower("text"), r"[\t\x0B\f\r]", " ")
    line = docs.select("doc_id", F.posexplode(F.split(plain, "\n")).alias("line_no", "line"))
    words = F.transform(F.array_remove(F.split("line", " "), ""), lambda w: F.xxhash64(w))
    sets = _computed(line, "words", F.sort_array(F.array_distinct(words))).drop("line").where(F.size("words") > 0)
    return sets.withColumn("set", F.xxhash64("words"))


def word_rarity(lines: DataFrame) -> Column:
    """A constant array: for each of 262,144 hash buckets of words, how many lines' words fall into it, in powers of two.

    Any fixed order keeps the join exact; this one puts rare words first.
    """
    counts = dict(lines.select(F.explode("words").alias("w")).groupBy(F.pmod("w", F.lit(_BUCKETS)).alias("b")).count().collect())
    levels = ",".join(str(counts.get(b, 0).bit_length()) for b in range(_BUCKETS))
    return F.split(F.lit(levels), ",").cast("array<int>")


def _parity(half: int) -> Column:
    """64 bits of a set: whether an odd number of its words fall on each.

    Two sets differ in at least as many words as bits.
    """
    return F.expr(f"aggregate(words, 0L, (bits, w) -> bits ^ if((w & 64) = {64 * half}, shiftleft(1L, cast(w & 63 as int)), 0L))")


def rare_words(lines: DataFrame, percent: int) -> DataFrame:
    """(set, at, n, odd0, odd1, prefix): the first line of every different set, and its rarest words in order of rarity.

    Sets too small to gain a word and still be similar have none: they only resemble equal sets.
    """
    rarity = word_rarity(lines)
    size = F.size("words")
    rank = lambda w: F.element_at(rarity, F.pmod(w, F.lit(_BUCKETS)).cast("int") + 1).cast("long") * (1 << _WORD_BITS) + F.shiftrightunsigned(w, 64 - _WORD_BITS)
    prefix = F.slice(F.sort_array(F.transform("words", rank)), F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    return (lines.where(size * 100 >= (size + 1) * percent)
            .select("set", F.struct("doc_id", "line_no").alias("at"), size.alias("n"), _parity(0).alias("odd0"), _parity(1).alias("odd1"),
                    prefix.alias("prefix"))
            .groupBy("set").agg(F.min("at").alias("at"), *[F.first(c).alias(c) for c in ("n", "odd0", "odd1", "prefix")]))


def by_word(sets: DataFrame) -> DataFrame:
    """(word, doc, line, set, n, odd0, odd1, place): one row for each rare word of a set."""
    return sets.select(F.posexplode("prefix").alias("place", "word"), F.coalesce("at.doc_id", F.lit(-1 << 63)).alias("doc"),
                       F.col("at.line_no").alias("line"), "set", "n", "odd0", "odd1")


def likely_pairs(earlier: DataFrame, later: DataFrame, percent: int) -> DataFrame:
    """(earlier, later, unlike, others): sets that share a rare word and that no filter rules out.

    Nothing before the first shared word agrees, so the shorter remainder from there must hold
    enough words; so must what the parities leave.
    """
    a, b = earlier.alias("a"), later.alias("b")
    total = F.col("a.n") + F.col("b.n")
    rest = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    unlike = F.expr("bit_count(a.odd0 ^ b.odd0) + bit_count(a.odd1 ^ b.odd1)")
    before = (F.col("a.doc") < F.col("b.doc")) | ((F.col("a.doc") == F.col("b.doc")) & (F.col("a.line") < F.col("b.line")))
    return (a.join(b, (F.col("a.word") == F.col("b.word")) & (rest * (100 + percent) >= total * percent)
                   & ((total - unlike) * (100 + percent) >= 2 * total * percent) & before)
            .select(F.col("a.set").alias("earlier"), F.col("b.set").alias("later"), unlike.alias("unlike"), F.lit(False).alias("others")))


def likeliest(pairs: DataFrame) -> DataFrame:
    """``pairs`` with only the likeliest earlier set of each later one, and whether there are ``others``."""
    others = F.bool_or("others") | (F.min("earlier") != F.max("earlier"))
    return pairs.groupBy("later").agg(F.min_by("earlier", "unlike").alias("earlier"), F.min("unlike").alias("unlike"), others.alias("others"))


def stepwise(earlier: DataFrame, later: DataFrame, percent: int, path: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``combine`` over all likely pairs, which are found and combined for one share of the words after another."""
    share = F.pmod("word", F.lit(_STEPS))
    found = [stored(combine(likely_pairs(earlier.where(share == k), later.where(share == k), percent)), f"{path}_{k}") for k in range(_STEPS)]
    return combine(reduce(DataFrame.unionByName, found))


def similar_sets(pairs: DataFrame, lines: DataFrame, folder: str, percent: int) -> DataFrame:
    """(set): the later sets of those ``pairs`` whose Jaccard similarity is high enough."""
    pairs = stored(pairs, f"{folder}_pairs")
    needed, _ = broadcast_if_small(stored(pairs.select(F.col("earlier").alias("set")).union(pairs.select("later")).distinct(), f"{folder}_sets"))
    words = lines.join(needed, "set", "left_semi").groupBy("set").agg(F.first("words").alias("words"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(words.toDF("earlier", "x"), "earlier").join(words.toDF("later", "y"), "later")
            .where(both * 100 >= (F.size("x") + F.size("y") - both) * percent)
            .select(F.col("later").alias("set")).distinct())


def repeated_sets(lines: DataFrame, folder: str, percent: int = PERCENT) -> DataFrame:
    """(set): the sets of words that resemble a different set of an earlier line.

    In a large group of near copies nearly all lines resemble the first one, so sets with
    frequent words are compared with the first set of each such word before anything else.  What
    then remains is compared with every earlier set that the filters leave, the likeliest first.
    """
    rare = stored(rare_words(lines, percent), f"{folder}/rare")
    frequent = by_word(rare).where(F.col("word") >= _FREQUENT << _WORD_BITS)
    first = frequent.groupBy("word").agg(F.min(F.struct("doc", "line", "set", "n", "odd0", "odd1", "place")).alias("first")).select("word", "first.*")
    found = stored(similar_sets(likeliest(likely_pairs(first, frequent, percent)).select("earlier", "later"), lines, f"{folder}/first", percent), f"{folder}/like_first")
    every, open_ = by_word(rare), rare.join(broadcast_if_small(found)[0], "set", "left_anti")
    nearest = stored(stepwise(every, by_word(open_), percent, f"{folder}/near", likeliest), f"{folder}/nearest")
    found = found.union(stored(similar_sets(nearest.select("earlier", "later"), lines, f"{folder}/nearest", percent), f"{folder}/found"))
    unsure = stored(nearest.where("others").select(F.col("later").alias("set")).join(found, "set", "left_anti"), f"{folder}/unsure")
    if unsure.isEmpty():
        return found
    open_ = rare.join(broadcast_if_small(unsure)[0], "set", "left_semi")
    pairs = stepwise(every, by_word(open_), percent, f"{folder}/all", lambda found: found.select("earlier", "later").distinct())
    return found.union(similar_sets(pairs, lines, f"{folder}/unsure", percent))


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_lines, n_removed, text): every document without lines that resemble an earlier one.

    Two lines resemble each other if the Jaccard similarity of their sets of words, split at
    white space and in lower case, is at least ``percent`` in a hundred.  Earlier means in a
    smaller ``doc_id`` (null first) or before it in the same text; a line counts even if it is
    removed itself.  Blank lines stay.  A null text has no lines and stays null.  Words are
    compared by 64-bit hashes.  Rows that repeat an id count as one document.
    """
    folder = run_folder(docs.sparkSession, "line_dedup")
    # A file's words repeat, so a dictionary large enough for all of them takes far less room.
    lines = stored(line_words(docs), f"{folder}/lines", **{"parquet.dictionary.page.size": 1 << 25})
    again = repeated_sets(lines, folder, percent).withColumn("again", F.lit(True))
    places = lines.select("doc_id", "line_no", "set")
    first = places.groupBy("set").agg(F.min(F.struct("doc_id", "line_no")).alias("at"), F.count("*").alias("times"))
    gone = (places.join(first.join(again, "set", "left").where("again or times > 1"), "set")
            .where(F.col("again").isNotNull() | ~F.struct("doc_id", "line_no").eqNullSafe(F.col("at")))
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_gone")))
    gone, _ = broadcast_if_small(stored(gone, f"{folder}/gone"))  # if short, texts stay where they are
    split = F.split("text", "\n")
    kept = F.filter(split, lambda line, i: ~F.array_contains(F.coalesce("_gone", F.array().cast("array<int>")), i))
    n = F.coalesce(F.size(split), F.lit(0))
    counted = (docs.select("doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
               .select("doc_id", "text", "_gone", F.when(F.col("text").isNull(), 0).otherwise(n).cast("long").alias("n_lines")))
    return (_computed(counted, "_kept", kept)
            .select("doc_id", "n_lines", F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long").alias("n_removed"),
                    F.array_join("_kept", "\n").alias("text")))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat or nearly repeat an earlier line."""
    return remove_repeated_lines(documents(spark, tables_dir))
