"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target size; its documents are then taken ``target /
source size`` times on average.  The whole part of that rate is certain, the
fraction is an inclusion probability.  The cube method turns the fractions into
yes or no such that both totals of a source, its words and its number of
documents, stay where they were: it moves the probabilities of three documents
at a time along the direction that changes neither total, until one of them
reaches 0 or 1.

The work is spread over Spark: documents of a source are dealt by hash into
groups of bounded size, each group is resolved on its own except for at most
two documents, and those leftovers are dealt and resolved again until one
group per source is left.  Only there do the last documents land on 0 or 1 by
their probability.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.llm.scratch import Scratch

WEIGHTS = (3.0, 1.0, 2.0)
SHARE_OF_WORDS = 1.5
MOST_REPEATS = 2.0
GROUP_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"
_EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE_OF_WORDS,
                   most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, n_docs, target) from rows of (source, size).

    ``share`` of all words is dealt by weight; no source gets more than ``most``
    times its size, and what that leaves over goes to the others by weight.
    Weights repeat over the sources in code point order, null last.  One row per
    source takes part in the windows, whatever the number of documents.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    per = per.select("*", weight.alias("w")).select("*", (most * F.col("source_size")).alias("cap"))
    # Sources fill up in the order of cap / weight: with those before a source full, the rest shares by weight.
    full = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("w").over(full.rowsBetween(0, Window.unboundedFollowing))
    level = per.select("*", (left / weight_left).alias("level"), F.row_number().over(full).alias("place"))
    # The first source that fits sets the level; sources with equal ratios are told apart by their place in the order.
    fits = F.col("level") * F.col("w") <= F.col("cap")
    final = F.min(F.when(fits, F.struct("place", "level")))
    shared = level.select("*", final.over(every)["level"].alias("shared"))
    target = F.when(F.col("shared").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("shared") * F.col("w")))
    return shared.select("source", "source_size", "n_docs", target.alias("target"))


def balance(prob: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay fractional; with ``land`` these are drawn by their probability.
    """
    p = prob.astype(float).tolist()
    s = size.astype(float).tolist()
    draws = rng.random(len(p) + 2).tolist()
    open_ = []
    for new in range(len(p)):
        if p[new] <= _EDGE or p[new] >= 1 - _EDGE:
            continue
        open_.append(new)
        while len(open_) == 3 or (len(open_) == 2 and s[open_[0]] == s[open_[1]]):
            i, j = open_[0], open_[1]
            if len(open_) == 2 or s[i] == s[j]:
                move = ((i, 1.0), (j, -1.0))
            else:
                k = open_[2]
                scale = max(abs(s[j] - s[k]), abs(s[k] - s[i]), abs(s[i] - s[j]))
                move = ((i, (s[j] - s[k]) / scale), (j, (s[k] - s[i]) / scale), (k, (s[i] - s[j]) / scale))
            ahead = min((1 - p[x]) / u if u > 0 else -p[x] / u for x, u in move if u)
            back = min(p[x] / u if u > 0 else (p[x] - 1) / u for x, u in move if u)
            step = ahead if draws[new] * (ahead + back) < back else -back
            for x, u in move:
                p[x] += step * u
            for x in [x for x in open_ if p[x] <= _EDGE or p[x] >= 1 - _EDGE]:
                p[x] = float(round(p[x]))
                open_.remove(x)
    if land:
        for n, x in enumerate(open_):
            p[x] = float(draws[len(p) + n] < p[x])
    return np.array(p)


def _resolve(rows: DataFrame, seed: int, land: bool) -> DataFrame:
    """Run ``balance`` in every (source, part)."""
    def one(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "size", "copy"], kind="stable", na_position="last")
        name = f"{seed}:{part['source'].iloc[0]}:{part['part'].iloc[0]}"
        rng = np.random.default_rng(zlib.crc32(name.encode()))
        order = rng.permutation(len(part))
        part = part.iloc[order]
        part["prob"] = balance(part["prob"].to_numpy(), part["size"].to_numpy(), rng, land)
        return part

    return rows.groupBy("source", "part").applyInPandas(one, rows.schema)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE_OF_WORDS,
        most: float = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, source_size, target, times): how often the mix takes each document.

    Null sources form one source of their own.  Null and empty texts have size
    0 and add nothing.  Repeated rows count as documents of their own.  The same
    rows give the same mix on every run.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixture")
    sizes = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = scratch.keep(source_targets(sizes, weights, share, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("sure", F.floor(rate + _EDGE))
              .withColumn("prob", F.greatest(rate - F.col("sure"), F.lit(0.0))))

    # Copies of a document id are told apart by a hash of the row; equal rows are interchangeable.
    parts = F.greatest(F.ceil(F.col("n_docs") / GROUP_ROWS), F.lit(1))
    rows = joined.withColumn("copy", F.xxhash64("doc_id", "size")).withColumn("part", F.pmod("copy", parts))
    most_parts = (targets.agg(F.max("n_docs")).first()[0] or 0) / GROUP_ROWS
    done = None
    while True:
        last = most_parts <= 1
        rows = scratch.keep(_resolve(rows, seed, last), "resolved")
        if last:
            done = rows if done is None else done.unionByName(rows)
            break
        still = F.col("prob").between(_EDGE, 1 - _EDGE)
        settled = rows.where(~still)
        done = settled if done is None else done.unionByName(settled)
        # Two leftovers of each group at most: so many groups fill one group of the next turn.
        most_parts /= GROUP_ROWS / 2
        rows = rows.where(still).withColumn("part", F.floor(F.col("part") / (GROUP_ROWS // 2)))
    return done.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("sure") + F.round("prob")).cast("long").alias("times"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with its columns as they are.

    Rows that share a doc_id are all taken as often as they are on average.
    """
    times = mix(docs).groupBy("doc_id").agg(F.round(F.avg("times")).cast("int").alias("_times")).withColumnRenamed("doc_id", "_id")
    taken = docs.join(times.where("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*[docs[c] for c in docs.columns])


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("times")).alias("taken"), "times")


def run_mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """The mixture over every document of the corpus under ``root``."""
    return mixture_report(spark.read.parquet(f"{root}/documents.parquet"))
