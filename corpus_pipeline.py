"""From raw documents to token files, in five stages.

Each stage takes what the one before it kept, with the columns of ``documents``,
and the last one writes the token files and describes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm import decontaminate, language_id, mixture, ngram_join, token_files
from ridestar.llm.scratch import Scratch


_UNNAMED = 1 << 62


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as (row, doc_id, text, source, lang): ``row`` holds all columns, whatever they are called.

    Rows without a doc_id get one from their text, above all given ones, so that no stage passes them over.
    """
    made = F.lit(_UNNAMED) + F.shiftrightunsigned(F.xxhash64("text"), 3)
    return docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id"), made).alias("doc_id"), "text", "source", "lang")


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that no language model accepts, those without a letter included."""
    docs = _keyed(docs)
    return language_id.predict(docs, language_id.train(docs)).where("language.accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-copies; rows of one doc_id and text are one document."""
    docs = _keyed(docs)
    copies = ngram_join.join_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also a slightly changed one."""
    docs = _keyed(docs)
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that each source comes to its target; some appear twice."""
    return mixture.mixed_documents(_keyed(docs)).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and describe every document from them."""
    return token_files.token_report(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("near-copies", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixture", mixed_sources),
    ("token files", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each stage's result is stored before the next one reads it."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
