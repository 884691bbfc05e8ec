"""Passages that documents share, wherever line ends fall.

The words of a text are cut into pieces at points that depend on the words around
them only, so a passage is cut alike in every document that holds it.  Pieces of
two documents or more that follow each other make up a passage.  The whole pieces
within a shared run of 50 words nearly always come to ``LEAST_WORDS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.llm.paragraphs import repeated_paragraphs
from ridestar.llm.scratch import Scratch
from ridestar.llm.shingles import chunks, mixed, word_hashes

LEAST_WORDS = 20
# A piece begins at a pair of words whose hash is the smallest among so many on either side.
REACH = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64((1 << 64) - 1)


def piece_begins(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where pieces begin in the words of several texts; the first word of a text always begins one."""
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    at = np.arange(len(words)) + REACH * (text + 1)
    # Texts lie so far apart that none has a say in the cuts of the next.
    value = np.full(len(words) + REACH * len(edges), _NONE)
    value[at[:-1]] = np.where(text[1:] == text[:-1], mixed(words[:-1] * _BASE + words[1:]), _NONE)
    own = value[at]
    least = own < _NONE
    for step in range(1, REACH + 1):
        least &= (own < value[at - step]) & (own <= value[at + step])
    least[edges[:-1][np.diff(edges) > 0]] = True
    return np.flatnonzero(least)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, content, text) to (doc_id, content, number, begin, n_words, piece)."""
    for batch in batches:
        done = 0
        for part in chunks(batch.column(2)):
            words, edges = word_hashes(part)
            if len(words):
                begins = piece_begins(words, edges)
                n = np.diff(np.append(begins, len(words)))
                within = np.arange(len(words)) - np.repeat(begins, n)
                piece = mixed(np.add.reduceat(mixed(words + within.astype(np.uint64) * _BASE), begins) + n.astype(np.uint64))
                text = np.searchsorted(edges, begins, side="right") - 1
                first = np.searchsorted(begins, edges[text])
                rows = pa.array(text + done)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(rows), "content": batch.column(1).take(rows), "number": pa.array(np.arange(len(begins)) - first, pa.int32()),
                    "begin": pa.array(begins - edges[text], pa.int32()), "n_words": pa.array(n, pa.int32()), "piece": pa.array(piece.view(np.int64))})
            done += len(part)


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, n_words, first_doc_id, removed) of passages of ``LEAST_WORDS`` or more words that other documents have too.

    ``begin`` counts the words of the text from 0.  ``first_doc_id`` is the first
    document that has any piece of the passage; there it stays, elsewhere it is
    marked as removed.  Null and blank texts have no passages, rows of the same
    doc_id and text count once, and rows without a doc_id are passed over.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
    pieces = Scratch(docs.sparkSession, "passages").keep(
        docs.mapInArrow(_pieces, "doc_id bigint, content bigint, number int, begin int, n_words int, piece bigint"), "pieces")
    shared = (pieces.groupBy("piece").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("piece", "first"))
    text = Window.partitionBy("doc_id", "content").orderBy("number")
    runs = pieces.join(shared, "piece").withColumn("run", F.col("number") - F.dense_rank().over(text))
    found = runs.groupBy("doc_id", "content", "run").agg(
        F.min("begin").alias("begin"), F.max(F.col("begin") + F.col("n_words")).alias("end"), F.min("first").alias("first_doc_id"))
    return (found.withColumn("n_words", F.col("end") - F.col("begin")).where(F.col("n_words") >= LEAST_WORDS)
            .select("doc_id", F.col("begin").cast("long").alias("begin"), F.col("n_words").cast("long").alias("n_words"),
                    "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removed")))


def repeated_text(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``LEAST_WORDS`` or more words that repeat, also nearly, and passages shared across line ends.

    Paragraphs have their line as ``paragraph`` and no ``begin``, passages the other way round.
    """
    lines = repeated_paragraphs(docs, LEAST_WORDS).withColumn("begin", F.lit(None).cast("long"))
    return lines.unionByName(shared_passages(docs), allowMissingColumns=True)


def run_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Repeated paragraphs and passages in every document of the corpus under ``root``."""
    return repeated_text(spark.read.parquet(f"{root}/documents.parquet"))
