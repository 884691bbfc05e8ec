"""Dealing documents into shards of bounded size by extendible hashing.

A shard is a prefix of hash bits.  All documents start in one shard; one that
holds more bytes than the limit is split on its next bit, and only such a shard
is.  The directory therefore grows where the data is, a document's shard depends
on nothing but its own hash and the directory, and later growth splits single
shards without moving the rest.

The first 32 bits come from the document id, the other 31 from its text, so that
an id that fills more than a shard by itself is still split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.scratch import Scratch

SHARD_BYTES = 64 << 20
BITS = 63
_EXTRA_BITS = 8


def address() -> Column:
    """63 hash bits of a document as a non-negative number."""
    by_id = F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    by_text = F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 33)
    return F.shiftleft(by_id, 31).bitwiseOR(by_text)


@dataclass
class Directory:
    """Which shard owns which cell: (prefix length of the cells, table of cell and shard), short prefixes first."""

    levels: list[tuple[int, DataFrame]]

    def assign(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a struct ``shard``: its name (``s`` and the prefix bits), bytes and documents."""
        out = docs.select(*[docs[c] for c in docs.columns if c != "shard"], address().alias("_address"))
        for n, (bits, table) in enumerate(self.levels):
            cells = table.select(F.col("cell").alias(f"_cell{n}"), F.col("shard").alias(f"_shard{n}"))
            out = out.join(cells, F.shiftright("_address", BITS - bits) == F.col(f"_cell{n}"), "left")
        shard = F.coalesce(*[F.col(f"_shard{n}") for n in range(len(self.levels))])
        return out.select(*[c for c in docs.columns if c != "shard"], shard.alias("shard"))


def build_directory(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Directory:
    """Split hash prefixes until every shard of ``docs`` (doc_id, text) holds at most ``shard_bytes``.

    Sizes are summed per cell, a prefix a few bits longer than an even deal
    needs, and from cells up to all shorter prefixes; the shortest one that fits
    owns the cell.  Cells that are too large themselves are cut further in the
    next turn, which reads their rows alone.  Wholly equal rows share all bits
    and stay together; only they, or a single longer text, can exceed the limit.
    A null text has no bytes.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = scratch.keep(docs.select(address().alias("address"), size.alias("bytes")), "addresses")
    levels: list[tuple[int, DataFrame]] = []
    bits, shortest = 0, 0
    while True:
        total = rows.agg(F.sum("bytes")).first()[0] or 0
        bits = min(BITS, bits + max(0, math.ceil(math.log2(max(total, 1) / shard_bytes))) + _EXTRA_BITS)
        cells = (rows.groupBy(F.shiftright("address", BITS - bits).alias("cell"))
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs")))
        cells = scratch.keep(cells, "cells")
        prefixes = (cells.withColumn("depth", F.explode(F.sequence(F.lit(shortest), F.lit(bits))))
                    .withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)")))
        fitting = (prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"))
                   .where((F.col("bytes") <= shard_bytes) | (F.col("depth") == BITS)))
        name = F.concat(F.lit("s"), F.expr("if(depth = 0, '', lpad(bin(prefix), depth, '0'))"))
        shard = F.struct(name.alias("name"), F.col("f.bytes").alias("bytes"), F.col("f.docs").alias("docs"))
        owners = (prefixes.alias("p").join(fitting.alias("f"), ["depth", "prefix"])
                  .groupBy("cell").agg(F.min_by(shard, "depth").alias("shard")))
        owners = scratch.keep(owners, "owners")
        levels.append((bits, owners))
        too_large = cells.join(owners, "cell", "left_anti").select("cell")
        if bits == BITS or too_large.isEmpty():
            return Directory(levels)
        rows = scratch.keep(rows.join(too_large, F.shiftright("address", BITS - bits) == too_large["cell"], "left_semi"),
                            "addresses")
        shortest = bits + 1


def write_shards(docs: DataFrame, directory: Directory, path: str) -> None:
    """Write ``docs`` under ``path``, one folder per shard."""
    named = directory.assign(docs).withColumn("shard", F.col("shard.name"))
    named.repartition("shard").write.mode("errorifexists").partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, shard, shard_bytes, shard_docs) for every document."""
    docs = docs.select("doc_id", "text")
    placed = build_directory(docs, shard_bytes).assign(docs)
    return placed.select("doc_id", F.col("shard.name").alias("shard"), F.col("shard.bytes").alias("shard_bytes"),
                         F.col("shard.docs").alias("shard_docs"))


def run_shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Shards of every document of the corpus under ``root``."""
    return shard_report(spark.read.parquet(f"{root}/documents.parquet"))
