"""From raw documents to a training mix in token files, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table, which is stored before the next
stage reads it.  All stages but the last return the columns of ``documents``, further ones
included, whatever their names.  Nulls in any column, repeated rows and empty tables are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.arrays import documents, stored
from ordertide.llm.contamination import contaminated
from ordertide.llm.mixing import mixed_documents
from ordertide.llm.quality_model import SCORES, fit_quality, score_quality
from ordertide.llm.set_join import near_duplicates
from ordertide.llm.token_files import read_token_index, tokenizer_path, write_token_file
from ordertide.operators.joins import broadcast_if_small
from ordertide.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those in ``ids``; texts only move if the list is too long to broadcast."""
    ids = stored(ids, run_folder(docs.sparkSession, "left_out"))
    return docs.join(broadcast_if_small(ids, 16 << 20)[0], "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, accepts: those with a score of 0.5 or more.

    Equal rows get equal scores, and a null is a value like others.
    """
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c in SCORES}
    scored = score_quality(docs.withColumnsRenamed(own), fit_quality(docs, _table(spark, tables_dir, "labels")))
    return scored.where("keep").select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    Rows that repeat that id all stay, and so do rows without an id or without words.
    """
    groups = near_duplicates(docs, run_folder(spark, "near_duplicates"))
    others = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return _without(docs, others)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages to speak of: hit words are less than 5% of theirs.

    A null text holds none.  Rows that share an id go if one of them has to; rows without one stay.
    """
    found = contaminated(docs, _table(spark, tables_dir, "benchmark")).where("contaminated").select("doc_id")
    return _without(docs, found)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents in training order, some more than once, some not at all.

    Documents without words aren't taken.
    """
    return mixed_documents(docs, run_folder(spark, "mix"))


def to_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix in token files, in the order in which its rows are stored; lists each document's place."""
    path = run_folder(spark, "mix_tokens")
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    write_token_file(placed, path, tokenizer_path(), order=["file", "row"])
    return read_token_index(spark, path)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("token_files", to_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over all documents, each stored in a new shared folder."""
    docs, folder = documents(spark, tables_dir), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
