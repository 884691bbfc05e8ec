"""Packing token ids into training sequences of one length, with few documents cut.

A document longer than the window fills as many sequences of its own as it can.
What is left of all documents is grouped by length into 64 classes, and every
combination of up to four classes that fills a window exactly is a pattern.
Non-negative least squares tells how often to use each pattern so that the
classes are used up; the numbers are rounded down, and documents take the places
of their class's patterns in order.  As classes are rounded up to whole 32 ids,
little room stays free; documents without a place fill it, one after another,
cut where a room ends.  Patterns are used only as far as there are ids for all
of their windows, so no padding is needed: the last ids go into sequences whose
lengths are powers of two, which are never padded.

Spark holds and numbers the documents.  Only one row for each class reaches the
program that solves for the patterns, however large the corpus is.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ridestar.llm.scratch import Scratch
from ridestar.llm.shingles import chunks, text_bytes

VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
WINDOW = 2048
CLASSES = 64
DEPTH = 4
CACHED_WORDS = 1_500_000
CHUNK_BYTES = 4_000_000
_STEP = WINDOW // CLASSES
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
#: Ids of the line of free rooms that one task matches with documents.
_BLOCK = 1 << 19


# -- patterns ------------------------------------------------------------------------------------
def fillings(total: int, depth: int, most: int | None = None) -> Iterator[tuple[int, ...]]:
    """All falling sequences of up to ``depth`` whole numbers with this sum."""
    if not total:
        yield ()
    elif depth:
        for first in range(min(total, most or total), 0, -1):
            for rest in fillings(total - first, depth - 1, first):
                yield (first, *rest)


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that brings ``a @ x`` closest to ``b`` (active sets); at most ``len(b)`` of it are above 0."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    edge = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0.0))
    for _ in range(10 * len(b)):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(slope))
        if slope[best] <= edge:
            break
        used[best] = True
        while True:
            goal = np.zeros_like(x)
            goal[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (goal <= 1e-12)
            if not below.any():
                x = goal
                break
            step = np.min(x[below] / np.maximum(x[below] - goal[below], 1e-300))
            x = x + step * (goal - x)
            used &= x > 1e-12
            x[~used] = 0.0
    return x


def choose_patterns(documents: np.ndarray, ids: int) -> list[tuple[tuple[int, ...], int]]:
    """(classes, repeats) of the patterns to use.

    ``documents`` counts those of class 1, 2...; ``ids`` is how many ids they have together.
    """
    patterns = list(fillings(CLASSES, DEPTH))
    uses = np.zeros((CLASSES, len(patterns)))
    for j, classes in enumerate(patterns):
        np.add.at(uses[:, j], np.array(classes) - 1, 1.0)
    total = max(int(documents.sum()), 1)
    repeats = np.floor(least_squares(uses, documents / total) * total + 1e-6)
    repeats = np.floor(repeats * min(1.0, (ids // WINDOW) / max(repeats.sum(), 1.0)))
    left, chosen = documents.astype(float), []
    for j in np.flatnonzero(repeats):
        need = uses[:, j]
        times = int(min(repeats[j], np.min(left[need > 0] // need[need > 0])))
        if times:
            left -= times * need
            chosen.append((patterns[j], times))
    return chosen


# -- token ids -----------------------------------------------------------------------------------
_BLANK, _LETTER, _MARK, _OTHER = range(4)


@lru_cache(maxsize=1)
def _byte_kinds() -> np.ndarray:
    """Kind of every byte.  Apostrophes may join letters, and bars belong to names of special ids."""
    kinds = np.full(256, _OTHER, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = _BLANK if c in " \t\n\v\f\r" else _LETTER if c.isalpha() else _MARK if c in _MARKS else _OTHER
    return kinds


class ByteEncoder:
    """Encodes texts by encoding each distinct word, with the blanks before it, once.

    The vocabulary splits a text before it joins characters, so the text may be
    cut at such splits.  Words seen before are kept, ``CACHED_WORDS`` at most.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words = pa.array([], pa.string())
        self.lengths, self.pool = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    @staticmethod
    def _cuts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where the vocabulary's own split certainly has an edge.

        That is at the start of a text, between a visible character and a blank,
        between a letter and a mark, and after a line end between two visible ones.
        """
        kind = _byte_kinds()[data]
        seen = kind != _BLANK
        # Some characters of these first bytes are blanks of two or three bytes.
        seen[2:] &= data[:-2] != 0xC2
        seen[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        begins = np.zeros(len(data), bool)
        begins[1:] = (seen[:-1] & (kind[1:] == _BLANK)) | ((kind[:-1] == _LETTER) & (kind[1:] == _MARK))
        begins[2:] |= seen[:-2] & (data[1:-1] == 0x0A) & ((kind[2:] == _LETTER) | (kind[2:] == _MARK))
        begins[edges[:-1][edges[:-1] < len(data)]] = True
        return np.flatnonzero(begins)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text) of an array without nulls."""
        data, edges = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cuts = self._cuts(data, edges)
        offsets = np.append(cuts, len(data)).astype(np.int32)
        coded = pa.Array.from_buffers(pa.string(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(place.is_null())
        place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.words) + np.arange(len(new))
        made = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        lengths = np.append(self.lengths, np.array([len(m) for m in made], np.int32))
        pool = np.append(self.pool, np.fromiter(chain.from_iterable(made), np.uint32))
        if len(lengths) <= CACHED_WORDS:
            self.words, self.lengths, self.pool = pa.concat_arrays([self.words, new]), lengths, pool
        begins = np.cumsum(lengths, dtype=np.int64) - lengths
        place = place[coded.indices.to_numpy(zero_copy_only=False)]
        n = lengths[place].astype(np.int64)
        upto = np.append(0, np.cumsum(n))
        ids = pool[np.arange(upto[-1]) + np.repeat(begins[place] - upto[:-1], n)]
        return ids, np.diff(upto[np.searchsorted(cuts, edges)])


_encoders: dict[int, ByteEncoder] = {}


def _encoder(vocabulary: str) -> ByteEncoder:
    """One encoder per worker process and vocabulary."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[key] = ByteEncoder(vocabulary)
    return _encoders[key]


def encoded(docs: DataFrame, vocabulary_file: str, end_id: int = END_ID) -> DataFrame:
    """(part, row, doc_id, n, ids): little-endian uint32 ids of every document, end id included; null texts are empty."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row, part = _encoder(vocabulary.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1), CHUNK_BYTES):
                ids, n = encoder.encode(texts)
                data = np.insert(ids, np.cumsum(n), end_id).astype("<u4")
                offsets = np.append(0, np.cumsum(n + 1) * 4).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(texts), part, np.int32)), pa.array(np.arange(row, row + len(texts))),
                     batch.column(0).slice(at, len(texts)), pa.array(n + 1), binary], names=["part", "row", "doc_id", "n", "ids"])
                at, row = at + len(texts), row + len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"part int, row bigint, doc_id {kind}, n bigint, ids binary")


# -- places --------------------------------------------------------------------------------------
def _sum_before(rows: DataFrame, value: Column, name: str, block: str, order: str, *keys: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same keys, in the order of block and ``order``.

    Rows are summed within their block; only one row per block and key is summed across blocks.
    """
    rows = rows.withColumn("_value", value)
    blocks = rows.groupBy(*keys, block).agg(F.sum("_value").alias("_total"))
    across = F.sum("_total").over(Window.partitionBy(*keys).orderBy(block)) - F.col("_total")
    within = F.sum("_value").over(Window.partitionBy(*keys, block).orderBy(order)) - F.col("_value")
    return (rows.withColumn("_within", within).join(blocks.select(*keys, block, across.alias("_across")), [*keys, block])
            .withColumn(name, F.col("_across") + F.col("_within")).drop("_value", "_within", "_across"))


def _in_blocks(rows: DataFrame, begin: str, size: str) -> DataFrame:
    """Each stretch of the line once for every block that it touches, with the place ``at`` where it begins there."""
    touched = F.sequence(F.floor(F.col(begin) / _BLOCK), F.floor((F.col(begin) + F.col(size) - 1) / _BLOCK))
    return rows.withColumn("block", F.explode(touched)).withColumn("at", F.greatest(begin, F.col("block") * _BLOCK))


def _poured(loose: DataFrame, rooms: DataFrame) -> DataFrame:
    """Pour documents into rooms: both are stretches of one line, and a piece ends where either of them does."""
    documents = _in_blocks(loose, "line", "rest").select(
        "block", "at", F.struct("part", "row", "done", "line", "rest").alias("doc"), F.lit(None).alias("room"))
    free = _in_blocks(rooms, "line", "free").select(
        "block", "at", F.lit(None).alias("doc"), F.struct("sequence_id", "filled", "line", "free").alias("room"))
    order = Window.partitionBy("block").orderBy("at")
    both = documents.select("block", "at", "doc", F.lit(None).cast(free.schema["room"].dataType).alias("room")).unionByName(
        free.select("block", "at", F.lit(None).cast(documents.schema["doc"].dataType).alias("doc"), "room"))
    cut = both.select("block", "at", F.last("doc", ignorenulls=True).over(order).alias("doc"),
                      F.last("room", ignorenulls=True).over(order).alias("room"), F.lead("at").over(order).alias("next"))
    ends = F.least("next", F.col("doc.line") + F.col("doc.rest"), F.col("room.line") + F.col("room.free"), (F.col("block") + 1) * _BLOCK)
    return cut.withColumn("length", ends - F.col("at")).where("length > 0").select(
        "doc.part", "doc.row", (F.col("doc.done") + F.col("at") - F.col("doc.line")).alias("start"), "length", "room.sequence_id",
        (F.col("room.filled") + F.col("at") - F.col("room.line")).alias("offset"))


def placed(sizes: DataFrame, scratch: Scratch) -> DataFrame:
    """(part, row, start, length, sequence_id, offset) of all pieces of the documents (part, row, n)."""
    spark = sizes.sparkSession
    sizes = sizes.select("part", "row", (F.floor(F.col("n") / WINDOW) * WINDOW).alias("done"), (F.col("n") % WINDOW).alias("rest"))
    rests = sizes.where("rest > 0").withColumn("class", F.ceil(F.col("rest") / _STEP).cast("int"))
    histogram, ids = np.zeros(CLASSES, np.int64), 0
    for r in rests.groupBy("class").agg(F.count("*").alias("n"), F.sum("rest").alias("ids")).collect():
        histogram[r["class"] - 1], ids = r["n"], ids + r["ids"]

    # Which documents of a class, by number, take which place of which pattern: at most 64 patterns of 4 places.
    slots, taken, sequences = [], np.zeros(CLASSES + 1, np.int64), 0
    for classes, times in choose_patterns(histogram, ids):
        for slot, c in enumerate(classes):
            slots.append((c, int(taken[c]), int(taken[c]) + times, sequences, slot))
            taken[c] += times
        sequences += times
    slots = spark.createDataFrame(slots, "_class int, _from bigint, _to bigint, _first bigint, slot int")
    ranked = _sum_before(rests, F.lit(1), "rank", "part", "row", "class")
    fits = (F.col("class") == F.col("_class")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to"))
    dealt = scratch.keep(ranked.join(F.broadcast(slots), fits, "left").select(
        "part", "row", "done", "rest", "slot", (F.col("_first") + F.col("rank") - F.col("_from")).alias("sequence_id")), "dealt")

    whole = dealt.where("slot is not null")
    earlier = F.sum("rest").over(Window.partitionBy("sequence_id").orderBy("slot")) - F.col("rest")
    whole_pieces = whole.select("part", "row", F.col("done").alias("start"), F.col("rest").alias("length"), "sequence_id",
                                earlier.alias("offset"))

    # Free rooms on one line: new sequences first, then the last ids in powers of two, then what the patterns left open.
    more = ids - sequences * WINDOW
    new = spark.range(more // WINDOW).select(
        (F.col("id") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("filled"),
        (F.col("id") * WINDOW).alias("line"), F.lit(WINDOW).cast("long").alias("free"))
    line, sequences, last = more // WINDOW * WINDOW, sequences + more // WINDOW, []
    for size in [1 << b for b in range(WINDOW.bit_length() - 1, -1, -1) if (more % WINDOW) >> b & 1]:
        last.append((sequences, 0, line, size))
        line, sequences = line + size, sequences + 1
    open_ = (whole.groupBy("sequence_id").agg(F.sum("rest").alias("filled")).withColumn("free", WINDOW - F.col("filled"))
             .where("free > 0").withColumn("many", F.floor(F.col("sequence_id") / 65536)))
    open_ = _sum_before(open_, F.col("free"), "line", "many", "sequence_id").withColumn("line", F.col("line") + line)
    columns = ["sequence_id", "filled", "line", "free"]
    rooms = new.unionByName(spark.createDataFrame(last, new.schema)).unionByName(open_.select(columns))
    loose = _sum_before(dealt.where("slot is null"), F.col("rest"), "line", "part", "row")

    windows = _sum_before(sizes.where("done > 0"), F.col("done") / WINDOW, "first", "part", "row")
    full = windows.select("part", "row", "first", F.explode(F.sequence(F.lit(0), (F.col("done") / WINDOW - 1).cast("long"))).alias("i"))
    full_pieces = full.select("part", "row", (F.col("i") * WINDOW).alias("start"), F.lit(WINDOW).cast("long").alias("length"),
                              (F.col("first").cast("long") + F.col("i") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole_pieces.unionByName(_poured(loose, rooms)).unionByName(full_pieces)


# -- results -------------------------------------------------------------------------------------
def packed_pieces(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids) of every piece of every document.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its sequence.  Null and
    empty texts are an end id alone; repeated rows are documents of their own.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    texts = scratch.keep(encoded(docs, vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), "ids", "zstd")
    pieces = placed(texts.select("part", "row", "n"), scratch)
    # A document's ids travel once, however many pieces it has.
    lists = pieces.groupBy("part", "row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    ids = F.transform("pieces", lambda p: p.withField("ids", F.substring(
        F.col("ids"), (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))))
    cut = texts.join(lists, ["part", "row"]).select("doc_id", F.col("n").alias("doc_tokens"), ids.alias("pieces"))
    return (cut.select("doc_id", "doc_tokens", F.explode("pieces").alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids"))


def packed_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """(sequence_id, ids, n): whole sequences as little-endian uint32 ids, padded unless their length is a power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    rows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), parts.alias("parts"))
    joined = F.reduce("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), (WINDOW - F.col("n")).cast("int")))
    whole = F.bit_count("n") == 1
    return rows.select("sequence_id", F.when(whole, joined).otherwise(F.concat(joined, pad)).alias("ids"), "n")


def packing_report(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Every piece with a checksum of its ids."""
    return packed_pieces(docs, vocabulary_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Packs every document of the corpus under ``root``."""
    return packing_report(spark.read.parquet(f"{root}/documents.parquet"))
