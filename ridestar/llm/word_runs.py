"""Periodic runs: stretches of words that repeat one block four times or more.

Boilerplate loops ("to be or to be or to be or ...") teach a model to repeat
itself.  A run has a smallest period q, a length of at least ``max(6, 4 q)``
words, and no neighbouring word that carries the period on.

A run of period q from word s on is a pair of equal texts at s and s + q that
cannot be made longer on either side: a maximal pair whose length is at least
three times its distance.  All of them come out of the tree of common prefixes
of a document's suffixes.  It is walked from the leaves up, and every node keeps
the places of its suffixes in text order, each with the word left of it.  Where
two children meet, places of different left words form the maximal pairs of
that length.  Equal texts so close to each other lie one period apart, so only
neighbouring places need a look.

Suffixes whose first five words occur once in a document cannot take part and
never enter the tree; most documents have none left.  Documents are independent
and are spread over Spark as they lie; a task holds some million bytes of text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.llm.shingles import chunks, mixed

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Words that two suffixes share at least where they belong to one run (6 words of period 1).
_SHARED = LEAST_WORDS - 1

RUN = "struct<start: bigint, length: bigint, period: bigint>"


# -- suffixes of one document --------------------------------------------------------------------
def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, 8... words, until no two are equal."""
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    n, width = len(words), 1
    while levels[-1].max(initial=0) < n - 1:
        last = levels[-1]
        second = np.zeros(n, np.int64)
        second[:n - width] = last[width:] + 1
        levels.append(np.unique(last * (n + 1) + second, return_inverse=True)[1])
        width *= 2
    return levels


def _shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common, pair by pair."""
    n = len(levels[0])
    a, b, out = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        width = 1 << level
        inside = (np.maximum(a, b) + width <= n)
        same = np.zeros(len(a), bool)
        same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        for x in (a, b, out):
            x[same] += width
    return out


def find_runs(words: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    ``words`` are numbers, equal for equal words; ``places`` are the suffixes
    whose first five words occur more than once.
    """
    if len(places) < 2:
        return []
    levels = _ranks(words)
    order = places[np.argsort(levels[-1][places])]
    shared = _shared_words(levels, order[:-1], order[1:]).tolist()
    left = np.append(-1, words[:-1]).tolist()
    least: dict[tuple[int, int], int] = {}

    def meet(length: int, low: int, high: int) -> None:
        """Note the pair of places if it is one that makes a run."""
        period = high - low
        if left[low] != left[high] and length + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
            key = (low, length + period)
            least[key] = min(period, least.get(key, period))

    def joined(length: int, one: list[int], other: list[int]) -> list[int]:
        """Places of both children; each of the smaller one meets its neighbours in the larger one."""
        if len(one) < len(other):
            one, other = other, one
        found = [bisect_left(one, p) for p in other]
        for at, place in zip(found, other, strict=True):
            if at:
                meet(length, one[at - 1], place)
            if at < len(one):
                meet(length, place, one[at])
        if len(other) == 1:
            one.insert(found[0], other[0])
        else:
            one.extend(other)
            one.sort()
        return one

    # Open nodes from the root down: (shared words, places below them).
    nodes: list[tuple[int, list[int]]] = []
    for place, common in zip(order.tolist(), [*shared, 0], strict=True):
        below = [place]
        while nodes and nodes[-1][0] > common:
            length, before = nodes.pop()
            below = joined(length, before, below)
        if common < _SHARED:
            nodes.clear()
        elif nodes and nodes[-1][0] == common:
            nodes[-1] = (common, joined(common, nodes[-1][1], below))
        else:
            nodes.append((common, below))
    return sorted((start, length, period) for (start, length), period in least.items())


# -- batches of documents ------------------------------------------------------------------------
def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words of all texts, edges of each text among them)."""
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    filled = np.asarray(pc.binary_length(flat)) > 0
    upto = np.append(0, np.cumsum(filled))
    edges = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))).astype(np.int64)
    return flat.filter(pa.array(filled)), upto[edges]


def _repeated(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Places whose next five words occur again in the same text."""
    n = len(codes) - _SHARED + 1
    if n < 2:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    inside = np.flatnonzero(text[:n] == text[_SHARED - 1:])
    key = mixed(text[inside].astype(np.uint64) + np.uint64(1))
    for i in range(_SHARED):
        key = mixed(key + codes[inside + i].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return inside[again]


def _described(texts: pa.Array) -> tuple[list[list[dict]], pa.Array]:
    """(runs of each text, each text without the repeats)."""
    words, edges = _words(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    places = _repeated(codes, edges)
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    dropped = np.zeros(len(codes) + 1, np.int64)
    bounds = np.searchsorted(places, edges)
    for i in np.flatnonzero(np.diff(bounds) > 1):
        first = edges[i]
        for start, length, period in find_runs(codes[first:edges[i + 1]], places[bounds[i]:bounds[i + 1]] - first):
            runs[i].append({"start": start, "length": length, "period": period})
            dropped[first + start + period] += 1
            dropped[first + start + length] -= 1
    kept = np.cumsum(dropped[:-1]) == 0
    upto = np.append(0, np.cumsum(kept))[edges]
    lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), words.filter(pa.array(kept)))
    return runs, pc.binary_join(lists, " ")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` are sorted by start and period.  ``collapsed`` holds the words,
    joined by one space, without those that any run contains after its first
    period.  Null and empty texts have no runs and collapse to an empty text;
    repeated rows are documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<{RUN}>, collapsed string"
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                runs, collapsed = _described(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(runs, run), collapsed],
                                                 names=["doc_id", "runs", "collapsed"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its most repeated one, and hashes of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    # The greatest length / period wins, then the first start, then the smallest period: compared as whole numbers.
    best = F.reduce("runs", F.element_at("runs", 1), lambda a, r: F.when(
        r["length"] * a["period"] > a["length"] * r["period"], r).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
