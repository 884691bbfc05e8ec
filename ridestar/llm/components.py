"""Connected components of a graph, and of sets that resemble each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.crowds import CROWD, close_crowds, crowd_pairs, with_pivots
from ridestar.llm.scratch import Scratch

SINGLE_TURNS = 2
# Signatures of each set by which a candidate pair is recognised before it is made again.
FIRST_SIGNATURES = 8


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); a component is named by its smallest id.

    Alternating stars: every node ties its larger neighbours to its smallest
    one, then its smaller neighbours, until only stars are left.  The number of
    turns grows with the logarithm of the longest path, and minima are taken
    before rows are shuffled, so a node with very many neighbours does no harm.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = scratch.keep(links, "links")
    mark = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = scratch.keep(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = scratch.keep(small.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == mark:
            break
        mark = now
    tops = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.toDF("id", "component").union(tops)


def alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays without repeats have a Jaccard similarity of at least ``percent``."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def _resembling(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are alike."""
    a, b = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(a, "a").join(b, "b").where(alike(F.col("set_a"), F.col("set_b"), percent)).select("a", "b")


def sketch(tokens: np.ndarray) -> bytes:
    """For every place of a bitmap, whether an odd number of ``tokens`` falls on it; it has 4 to 8 bits a token."""
    bits = max(64, 1 << (4 * len(tokens)).bit_length())
    return np.packbits(np.bincount(tokens & (bits - 1), minlength=bits) & 1).tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, tokens) to (id, size, sketch)."""
    for batch in batches:
        tokens = [t.values.to_numpy() for t in batch.column(1)]
        yield pa.RecordBatch.from_pydict({"id": batch.column(0), "size": pa.array([len(t) for t in tokens], pa.int64()),
                                          "sketch": pa.array([sketch(t) for t in tokens], pa.binary())})


def least_difference(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For each pair of sketches, a number of tokens that at least are in only one of its sets.

    A token of both sets changes both bitmaps alike, so each bit that differs has
    a token of its own.  The longer bitmap is folded to the length of the shorter.
    """
    out = np.zeros(len(a), np.int64)
    lengths = np.array([[len(x), len(y)] for x, y in zip(a, b, strict=True)], np.int64).reshape(-1, 2)
    for pair in np.unique(lengths, axis=0):
        rows = np.flatnonzero((lengths == pair).all(axis=1))
        folded = [np.bitwise_xor.reduce(np.frombuffer(b"".join(side[i] for i in rows), np.uint8).reshape(len(rows), -1, pair.min()), axis=1)
                  for side in (a, b)]
        out[rows] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1)
    return out


def _possible(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, sizes, sketch_a, sketch_b) to those (a, b) whose sketches don't rule out that their sets are alike."""
    for batch in batches:
        apart = least_difference(batch.column(3).to_pylist(), batch.column(4).to_pylist())
        fit = apart * (100 + percent) <= batch.column(2).to_numpy() * (100 - percent)
        yield batch.select([0, 1]).filter(pa.array(fit))


def _without_unlike(pairs: DataFrame, sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """``pairs`` (a, b) without most of those whose sets are not alike, and with all others."""
    kind = sets.schema["id"].dataType.simpleString()
    short = scratch.keep(sets.select("id", "tokens").mapInArrow(_sketches, f"id {kind}, size bigint, sketch binary"), "sketches")
    both = (pairs.join(short.toDF("a", "size_a", "sketch_a"), "a").join(short.toDF("b", "size_b", "sketch_b"), "b")
            .select("a", "b", F.col("size_a") + F.col("size_b"), "sketch_a", "sketch_b"))
    return both.mapInArrow(lambda batches: _possible(percent, batches), f"a {kind}, b {kind}")


def shared_signatures(signatures: DataFrame) -> DataFrame:
    """Those of (signature, id) whose signature belongs to more than one id, with the number of its rows ``n``."""
    shared = (signatures.groupBy("signature").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"))
              .where("lo < hi").select("signature", "n"))
    return signatures.join(shared, "signature").select("signature", "id", "n").distinct()


def link_sets(found: DataFrame, sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """(id, component) of sets that are linked with any other.

    ``found`` (from ``shared_signatures``) names the candidates: two sets that
    share a signature are compared, unless other links already join them.  First
    every set is compared with one other at a time, the busiest of those beside
    it and then some drawn by hash, which joins large groups of copies in a
    number of comparisons that grows with the group and not with its square.
    Then all candidate pairs that are still apart are compared, so no link
    between two components is lost.  In crowds they are only those that
    their differences from a common set allow, so their number doesn't grow
    with the square of a crowd; small sketches rule out most of the others
    that are not alike before whole sets are joined to them.
    """
    busy = found.groupBy("id").agg(F.sum("n").alias("busy"))
    sizes = sets.select("id", F.size("tokens").alias("size")).distinct()
    part = scratch.keep(found.join(busy, "id").join(sizes, "id")
                        .select("signature", "id", "size", F.col("id").alias("component"), "busy"), "apart")
    links = None
    for turn in range(SINGLE_TURNS):
        draw = F.col("busy") if turn == 0 else F.xxhash64("id", F.lit(turn))
        hubs = part.groupBy("signature").agg(F.max(F.struct(draw, "id", "component")).alias("hub"))
        beside = (part.join(hubs, "signature").where("component != hub.component").groupBy("id", "hub.id").count()
                  .toDF("a", "b", "count").groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b")))
        new = _resembling(beside, sets, percent)
        links = scratch.keep(new if links is None else links.union(new), "alike")
        joined = connected_components(links, scratch).withColumnRenamed("component", "top")
        part = part.join(joined, "id", "left").withColumn("component", F.coalesce("top", "id")).drop("top")
        apart = (part.groupBy("signature").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                 .where("lo < hi").select("signature"))
        part = scratch.keep(part.join(apart, "signature"), "apart")

    part = scratch.keep(with_pivots(part), "pivots")
    members = part.select("pivot", "id", "component").distinct()
    crowded = scratch.keep(close_crowds(members, sets, percent, CROWD), "crowded")
    certain, pairs = crowd_pairs(members.join(crowded, "pivot"), sets, scratch, percent)
    part = part.join(crowded, "pivot", "left_anti")

    first = part.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("signature")), 1, FIRST_SIGNATURES).alias("first"))
    part = scratch.keep(part.select("signature", "id", "size", "component").join(first, "id")
                        .select("signature", "id", "size", "component", "first"), "last")
    x = part.toDF("signature", "a", "size_a", "in_a", "first_a")
    y = part.toDF("signature", "b", "size_b", "in_b", "first_b")
    # Sets of too different sizes cannot be alike, whatever they share. A pair comes from the smallest signature that
    # is among the first of both, so that it isn't made once for every signature shared; without one, from all of them.
    few = x.join(y, "signature").where(f"""in_a < in_b and 100 * size_a >= {percent} * size_b
                                           and 100 * size_b >= {percent} * size_a
                                           and coalesce(array_min(array_intersect(first_a, first_b)), signature) = signature
                                           """).select("a", "b").distinct()
    pairs = scratch.keep(_without_unlike(pairs.union(few), sets, scratch, percent).distinct(), "pairs")
    links = scratch.keep(links.union(certain).union(_resembling(pairs, sets, percent)), "alike")
    return connected_components(links, scratch)
