"""Joining documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

The join is exact.  Equal sets are one set from the start.  Of the others, most
can be ruled out by a part of their shingles: two sets that are alike must share
some of the smallest hashes of each, so a set that shares too few of its own with
any other has no partner.

What remains is joined by prefixes with token combinations.  Shingles are ordered
rare ones first, and a set is indexed by a prefix long enough that a partner must
share part of it: single shingles where they are rare, and pairs of shingles of
one class where they are frequent, for which the prefix is extended.  Frequent
shingles thus never bring documents together one by one.  Candidates are verified
on their whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.components import link_sets, shared_signatures
from ridestar.llm.scratch import Scratch
from ridestar.llm.shingles import mixed, shingle_sets

PERCENT = 75
# A shingle is frequent in so many sets, and in this share of them. The share bounds the number of frequent
# shingles by 1000 times the mean size of a set, however large the corpus is.
FREQUENT, FREQUENT_SHARE = 16, 0.001


def _missing(n: int) -> int:
    """Shingles of a set of ``n`` that a partner may lack."""
    return n * (100 - PERCENT) // 100


def _smallest_partner(n: int) -> int:
    return -(-n * PERCENT // 100)


def _surplus(n: int) -> int:
    """Shingles by which a set's part exceeds those that a partner may lack."""
    return n // 10 + 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, n, content, shared_least, part): the smallest hashes of each set."""
    for batch in batches:
        n, content, least, part = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            n.append(len(s))
            content.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            least.append(_surplus(_smallest_partner(len(s))))
            part.append(s[:_missing(len(s)) + _surplus(len(s))].view(np.int64))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n": pa.array(n, pa.int64()), "content": pa.array(content, pa.binary()),
            "shared_least": pa.array(least, pa.int64()), "part": pa.array(part, pa.list_(pa.int64()))})


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_pydict({"id": batch.column(0), "tokens": pa.array(sets, pa.list_(pa.int64()))})


def prefix_signatures(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of one set, given its sorted distinct ``tokens`` and the sorted frequent ones of all sets.

    Frequent tokens fall into classes by hash; a class counts for one token less
    than the prefix holds of it, as only two shared tokens make a shared pair.
    The number of classes follows the size of the set, in steps of two, and sets
    near a step are indexed on both sides of it.
    """
    n = len(tokens)
    need = _missing(n) + 1
    is_frequent = np.append(frequent, np.uint64(0))[np.searchsorted(frequent, tokens)] == tokens
    rare = tokens[~is_frequent][:need]
    out = [mixed(rare)]
    need -= len(rare)
    if need:
        common = mixed(tokens[is_frequent])
        common.sort()
        for step in range(_smallest_partner(n).bit_length(), (n * 100 // PERCENT).bit_length() + 1):
            kind = common % np.uint64(max(1, (1 << step) // 16))
            first = np.zeros(len(common), bool)
            first[np.unique(kind, return_index=True)[1]] = True
            enough = int(np.searchsorted(np.cumsum(~first), need)) + 1
            order = np.lexsort((common[:enough], kind[:enough]))
            token, kind = common[order], kind[order]
            for apart in range(1, len(token)):
                same = kind[apart:] == kind[:-apart]
                if not same.any():
                    break
                out.append(mixed(token[:-apart][same] * np.uint64(31) + token[apart:][same] + np.uint64(step)))
    return np.concatenate(out)


def _index(frequent: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, tokens) to (signature, id)."""
    for batch in batches:
        made, n = [np.zeros(0, np.uint64)], []
        for tokens in batch.column(1):
            made.append(prefix_signatures(tokens.values.to_numpy().view(np.uint64), frequent))
            n.append(len(made[-1]))
        ids = np.repeat(batch.column(0).to_numpy(), n)
        yield pa.RecordBatch.from_pydict({"signature": pa.array(np.concatenate(made).view(np.int64)), "id": pa.array(ids)})


def join_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to.  Null, empty and
    blank texts have no shingles and link with nothing.  Rows that share a
    doc_id count as one document with the links of all; a row without a doc_id
    takes part through rows of the same text only.
    """
    scratch = Scratch(docs.sparkSession, "ngram_join")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = scratch.keep(docs.mapInArrow(
        _describe, "doc_id bigint, n bigint, content binary, shared_least bigint, part array<bigint>"), "described")
    sizes = scratch.keep(described.select("doc_id", "n", "content"), "sizes")
    # Each distinct set once. A set of one shingle has no partner but its equals.
    groups = scratch.keep(described.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("id")), "groups")
    one = described.where("n > 1").join(groups.toDF("content", "id"), "content").where("doc_id = id").dropDuplicates(["id", "content"])
    one = scratch.keep(one.select("id", "shared_least", "part"), "distinct")
    scratch.drop("described")

    # Sets that share enough of their part with others.
    parts = one.select("id", F.explode("part").alias("token"))
    shared = parts.groupBy("token").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("token")
    counts = parts.join(scratch.keep(shared, "shared_tokens"), "token", "left_semi").groupBy("id").count()
    likely = counts.join(one.select("id", "shared_least"), "id").where("count >= shared_least")
    likely = scratch.keep(likely.select(F.col("id").alias("doc_id")).distinct(), "likely")
    scratch.drop("distinct", "shared_tokens")

    sets = scratch.keep(docs.join(likely, "doc_id", "left_semi").mapInArrow(_whole_sets, "id bigint, tokens array<bigint>"), "sets")
    least = max(FREQUENT, int(FREQUENT_SHARE * sets.count()))
    often = sets.select(F.explode("tokens").alias("token")).groupBy("token").count().where(F.col("count") >= least)
    often = scratch.keep(often.select("token"), "often").toPandas()["token"]
    often = np.sort(often.to_numpy(np.int64).view(np.uint64))
    frequent = docs.sparkSession.sparkContext.broadcast(often)
    signatures = scratch.keep(sets.mapInArrow(lambda batches: _index(frequent.value, batches), "signature bigint, id bigint"), "signatures")
    found = scratch.keep(shared_signatures(signatures), "shared")
    scratch.drop("signatures")
    linked = link_sets(found, sets, scratch, PERCENT)
    scratch.drop("shared", "sets")

    component = F.coalesce("component", groups["id"])
    named = scratch.keep(groups.join(linked, "id", "left").select("content", component.alias("component_id")), "named")
    return sizes.join(named, "content", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def run_join_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among every document of the corpus under ``root``."""
    return join_documents(spark.read.parquet(f"{root}/documents.parquet"))
