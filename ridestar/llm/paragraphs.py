"""Finding paragraphs that repeat, word for word or nearly, within and across documents.

A paragraph is a line with at least one word.  Equal paragraphs are one from the
start, and those of fewer than five words can only be equal or different: their whole
sequence is their only shingle.  The others get MinHash signatures over five-word shingles, cut into as
many bands as it takes to bring together ``RECALL`` of all pairs at the threshold;
paragraphs that collide in a band are verified by their exact Jaccard similarity
and clustered by connected components.  The first paragraph of a cluster stays.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.components import link_sets, shared_signatures
from ridestar.llm.scratch import Scratch
from ridestar.llm.shingles import WORDS, chunks, mixed, shingle_hashes, word_hashes

PERCENT = 75
BAND_ROWS = 3
RECALL = 0.998
BANDS = math.ceil(math.log(1 - RECALL) / math.log(1 - (PERCENT / 100) ** BAND_ROWS))


def _paragraphs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, line number, words, shingles of all lines, first shingle of each line) of lines with words."""
    done = 0
    for part in chunks(texts):
        lines = pc.split_pattern(part, "\n")
        per_text = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
        words, edges = word_hashes(lines.flatten())
        n = np.diff(edges)
        text = np.repeat(np.arange(len(part)), per_text)
        line = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        fit, long = np.flatnonzero(n), np.flatnonzero(n >= WORDS)
        # Shingles of the whole chunk, without those that run over the end of a line.
        every = shingle_hashes(words) if len(words) >= WORDS else np.zeros(0, np.uint64)
        inside = np.zeros(len(every) + 1, np.int32)
        np.add.at(inside, edges[long], 1)
        np.add.at(inside, edges[long + 1] - WORDS + 1, -1)
        count = np.maximum(n[fit] - WORDS + 1, 1)
        begins = np.cumsum(count) - count
        shingles = np.zeros(count.sum(), np.uint64)
        shingles[np.repeat(n[fit] >= WORDS, count)] = every[np.cumsum(inside[:-1]) > 0]
        for size in range(1, WORDS):
            short = n[fit] == size
            if short.any():
                shingles[begins[short]] = shingle_hashes(words, size)[edges[fit[short]]]
        yield text[fit] + done, line[fit], n[fit], shingles, begins
        done += len(part)


def _contents(shingles: np.ndarray, begins: np.ndarray) -> list[bytes]:
    """A 128-bit name of each paragraph's words in order."""
    raw = shingles.tobytes()
    edges = [*(begins * 8).tolist(), len(raw)]
    return [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _sign(least_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to one row per paragraph with its content and, from five words on, the hashes of its bands."""
    for batch in batches:
        for text, line, n, shingles, begins in _paragraphs(batch.column(1)):
            bands = np.zeros((len(text), BANDS), np.uint64)
            for band in range(BANDS if len(text) else 0):
                for row in range(BAND_ROWS):
                    salt = np.uint64((band * BAND_ROWS + row + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
                    least = np.minimum.reduceat(mixed(shingles ^ salt), begins)
                    bands[:, band] = mixed(bands[:, band] + least + np.uint64(band))
            long = n >= WORDS
            flat = pa.array(bands[long].reshape(-1).view(np.int64))
            signed = pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(text)), "paragraph": pa.array(line, pa.int64()), "n_words": pa.array(n, pa.int64()),
                "id": pa.array(_contents(shingles, begins), pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long)) * BANDS, pa.int32()), flat)})
            yield signed.filter(pa.array(n >= least_words))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (id, tokens) of every paragraph."""
    for batch in batches:
        for _, _, _, shingles, begins in _paragraphs(batch.column(1)):
            sets = [np.unique(s).view(np.int64) for s in np.split(shingles, begins[1:])] if len(begins) else []
            yield pa.RecordBatch.from_pydict({"id": pa.array(_contents(shingles, begins), pa.binary()),
                                              "tokens": pa.array(sets, pa.list_(pa.int64()))})


def repeated_paragraphs(docs: DataFrame, least_words: int = 1) -> DataFrame:
    """(doc_id, paragraph, n_words, first_doc_id, first_paragraph, removed) of every paragraph that has a copy or near-copy.

    Lines of fewer than ``least_words`` words are no paragraphs.  ``paragraph``
    counts the lines of the text from 0.  The first of a cluster by
    doc_id and line stays, all others are marked as removed.  Texts that are null
    or have no words give no rows.  Rows with a null doc_id come
    after all others; rows that share a doc_id and a line both count as the first.
    """
    scratch = Scratch(docs.sparkSession, "paragraphs")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = scratch.keep(docs.mapInArrow(
        lambda batches: _sign(least_words, batches), "doc_id bigint, paragraph bigint, n_words bigint, id binary, bands array<bigint>"), "signed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "paragraph"))
    groups = scratch.keep(signed.groupBy("id").agg(first.alias("first"), F.count("*").alias("copies")), "groups")

    one = signed.join(groups.select("id", "first.doc_id", "first.paragraph"), ["id", "doc_id", "paragraph"])
    found = scratch.keep(shared_signatures(one.select(F.explode("bands").alias("signature"), "id")), "found")
    wanted = scratch.keep(found.select("id").distinct(), "wanted")
    holders = groups.join(wanted, "id").select("first.doc_id").distinct()
    sets = (docs.join(holders, "doc_id", "left_semi").mapInArrow(_sets, "id binary, tokens array<bigint>")
            .join(wanted, "id", "left_semi").dropDuplicates(["id"]))
    linked = link_sets(found, scratch.keep(sets, "sets"), scratch, PERCENT)

    named = groups.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    clusters = (named.groupBy("component").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
                .where("copies > 1").select("component", "first"))
    repeated = named.select("id", "component").join(clusters, "component").select("id", "first")
    return signed.select("doc_id", "paragraph", "n_words", "id").join(repeated, "id").select(
        "doc_id", "paragraph", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.paragraph").alias("first_paragraph"),
        (~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("paragraph") == F.col("first.paragraph")))).alias("removed"))


def run_repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Repeated paragraphs in every document of the corpus under ``root``."""
    return repeated_paragraphs(spark.read.parquet(f"{root}/documents.parquet"))
