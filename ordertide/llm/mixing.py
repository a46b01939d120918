"""Mixing sources to target weights, with a curriculum that changes over training.

Every source gets a target number of words.  Its share of the mix may rise or fall over
training, and the integral of that schedule is its cumulative demand.  A source's documents
stand in a fixed random order; the point at which the demand reaches a document is the
document's training position.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.arrays import documents, stored
from ordertide.session import run_folder

WEIGHTS = (5.0, 2.0, 1.0)
#: How a source's share changes from start to end: -0.5 falls from 1.5 to 0.5 times its mean.
SLOPES = (-0.5, 0.0, 0.5)
SHARE = 1.5
MOST_REPEATS = 2
_SLICES = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def _cycle(values: tuple[float, ...], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
                   share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: its size, its target in words and its slope.

    Sources in code point order, null last, take the weights in turn and share ``share`` times
    all words.  No target exceeds ``most`` times its source; the excess goes to the others by
    weight.  With sources ordered by how soon they reach their limit, one running sum finds the
    rate at which the others are filled.
    """
    every = Window.partitionBy()
    soonest = Window.orderBy("limit_rate", "place")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    filled = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", _cycle(weights, F.col("place"))).withColumn("slope", _cycle(slopes, F.col("place")))
              .withColumn("limit_rate", most * F.col("source_size") / F.col("weight"))
              .withColumn("rate", (share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                          / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    open_ = F.when(F.col("limit_rate") > F.col("rate"), F.struct("limit_rate", "place", "rate"))
    return filled.select("source", "source_size", "slope", F.least(
        most * F.col("source_size"), F.coalesce(F.col("weight") * F.min(open_).over(every)["rate"], most * F.col("source_size"))).alias("target"))


def mixing_plan(docs: DataFrame, folder: str, seed: int = 0, most: int = MOST_REPEATS, **targets) -> DataFrame:
    """One row per document: its size and source, the words taken, and its training positions.

    A document is taken whole, at most ``most`` times; ``positions`` holds a number from 0 to 1
    for each time.  A source's words come within half a document of its target.  A null text
    has no words and a null source is a source.  The result doesn't depend on how rows are
    stored.  ``folder`` is a new shared folder for the sizes.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), f"{folder}/sizes")
    # The order within a source is a hash.  Its slices are summed first, so no task orders a whole source.
    key = F.xxhash64("doc_id", F.lit(seed))
    placed = sizes.select("*", key.alias("key"), F.pmod(F.shiftright(key, 40), F.lit(_SLICES)).alias("slice"))
    ordered = Window.partitionBy("source").orderBy("slice")
    slices = (placed.groupBy("source", "slice").agg(F.sum("size").alias("n"))
              .select("source", "slice", (F.sum("n").over(ordered) - F.col("n")).alias("base")))
    slices = slices.alias("s").join(source_targets(sizes, most=most, **targets).alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", "source_size", "target", "slope")
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = placed.withColumn("own", F.sum("size").over(within) - F.col("size") / 2)
    joined = middle.alias("d").join(slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice")))
    demand = F.array(*[(F.col("base") + F.col("own") + F.col("source_size") * i) / F.col("target") for i in range(most)])
    slope = F.col("slope")
    # Demand by time t is t + slope * (t^2 - t); this is its inverse.
    when = lambda u: F.when(slope == 0, u).otherwise((slope - 1 + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * u)) / (2 * slope))
    return joined.select(
        "d.doc_id", "d.source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.transform(F.filter(demand, lambda u: u < 1), when)).otherwise(F.array().cast("array<double>")).alias("positions"),
    ).withColumn("taken", F.col("size") * F.size("positions"))


def mixed_documents(docs: DataFrame, folder: str, **plan) -> DataFrame:
    """The mix itself: documents in training order, repeated as often as they are taken.

    All columns of ``docs`` stay.  Rows that repeat an id are each taken like the first of them.
    """
    taken = (mixing_plan(docs, folder, **plan).groupBy(F.col("doc_id").alias("_id")).agg(F.first("positions").alias("_at")))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_at", F.explode("_at")).orderBy("_at", "doc_id").drop("_id", "_at"))


def curriculum_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when the mix takes each document, in training order; documents left out come last."""
    return (mixing_plan(documents(spark, tables_dir), run_folder(spark, "mixing"))
            .select("doc_id", "size", "source_size", "target", "taken", F.element_at("positions", F.when(F.size("positions") > 0, 1)).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
