"""Removing every run of 50 or more bytes that an earlier document already has.

The index is a family of suffix arrays.  A suffix is cut after 50 bytes, all that
a match needs, and ordered by a 64-bit fingerprint, which keeps equal ones side by
side.  Documents come in batches by rising doc_id; a batch gets its own sorted
array, is scanned against all existing levels, and then joins them: levels of like
size merge, so their sizes grow geometrically and each suffix is merged only a
logarithmic number of times.  A level remembers the first document of each suffix.

The family is spread over tasks by content.  The smallest hash of the 16-byte
strings within a suffix names its place, so equal suffixes always meet, and
neighbouring suffixes mostly travel together as one span of text.  A first pass
finds the places that occur more than once; spans of all others, the bulk of a
corpus, stay where they are.  Where all spans of a place are equal, as in the middle
of repeated passages, a hash of each travels instead of its text.  What the first
pass found is kept in bitmaps of fixed size: as a corpus outgrows them more unique
spans and more text travel along, and no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.scratch import Scratch
from ridestar.llm.shingles import chunks, mixed, text_bytes

MATCH_BYTES = 50
GRAM_BYTES = 16
BUCKET_BITS = 8
BITMAP_BITS = 27
PACK_BYTES = 8_000_000
#: Each part of the index is worked through in 2**SLOT_BITS slots, one after another.
SLOT_BITS = 4
#: Texts handled at once; their hashes take many times that.
CHUNK_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LAST = np.iinfo(np.int64).max


def fingerprints(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on, where that many follow."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    power, width = _VALUES[data], 1
    out, done = None, 0
    while True:
        if size & width:
            part = power[done:done + len(data) - size + 1]
            out = part.copy() if out is None else out * np.uint64(pow(_BASE, width, 1 << 64)) + part
            done += width
        if done == size:
            return mixed(out)
        power = power[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + power[width:]
        width *= 2


class SuffixLevels:
    """Sorted arrays of suffix fingerprints with the first document of each, in geometrically growing sizes."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def first_documents(self, keys: np.ndarray) -> np.ndarray:
        """First document of every key in all levels; the largest number where there is none."""
        out = np.full(len(keys), _LAST)
        for level, documents in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            out = np.where(level[at] == keys, np.minimum(out, documents[at]), out)
        return out

    def add(self, keys: np.ndarray, documents: np.ndarray) -> None:
        """Add sorted distinct keys as a new level, merging it with those that are no larger."""
        while self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            level, first = self.levels.pop()
            keys, documents = distinct_first(np.concatenate([level, keys]), np.concatenate([first, documents]))
        if len(keys):
            self.levels.append((keys, documents))


def distinct_first(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the smallest document of each."""
    order = np.argsort(keys, kind="stable")
    keys, documents = keys[order], documents[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[begins], np.minimum.reduceat(documents, begins) if len(begins) else documents


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts, edges of texts, place, begin and number of suffixes of every span)."""
    data, edges = text_bytes(texts)
    grams = fingerprints(data, GRAM_BYTES)
    n = len(data) - MATCH_BYTES + 1
    nothing = np.zeros(0, np.int64)
    if n <= 0:
        return data, edges, np.zeros(0, np.uint64), nothing, nothing
    width, least = 1, grams
    while width * 2 <= MATCH_BYTES - GRAM_BYTES + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = MATCH_BYTES - GRAM_BYTES + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])[:n]
    whole = np.ones(n + 1, bool)
    whole[n] = False
    for end in edges[1:-1].tolist():
        whole[max(0, end - MATCH_BYTES + 1):min(end, n)] = False
    change = np.append(True, least[1:] != least[:-1])
    begins = np.flatnonzero(whole[:-1] & (change | ~np.append(False, whole[:-2])))
    ends = np.flatnonzero(whole[:-1] & (np.append(change[1:], True) | ~whole[1:]))
    return data, edges, least[begins], begins, ends - begins + 1


def _span_hashes(data: np.ndarray, begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A hash of each span, made of those of its suffixes."""
    upto = np.append(np.uint64(0), np.cumsum(fingerprints(data, MATCH_BYTES), dtype=np.uint64))
    return mixed(upto[begin + n] - upto[begin] + n.astype(np.uint64))


# -- places that occur more than once --------------------------------------------------------------
def _list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, content, text) to (bucket, places): per bucket 32 bits of each place and of its span's hash, repeated ones twice."""
    low = np.uint64(0xFFFFFFFF)
    for batch in batches:
        places, hashes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for part in chunks(batch.column(2), CHUNK_BYTES):
            data, _, place, begin, n = _spans(part)
            places.append(place)
            hashes.append(_span_hashes(data, begin, n) & low)
        place = np.concatenate(places)
        key = (place >> np.uint64(32 - BUCKET_BITS) << np.uint64(32)) | np.concatenate(hashes)
        bucket = place >> np.uint64(64 - BUCKET_BITS)
        parts = []
        order = np.argsort(bucket, kind="stable")
        for keys in np.split(key[order], np.searchsorted(bucket[order], np.arange(1, 1 << BUCKET_BITS, dtype=np.uint64))):
            keys, n = np.unique(keys, return_counts=True)
            parts.append(np.repeat(keys, np.minimum(n, 2)).astype("<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(1 << BUCKET_BITS), pa.int32()), "places": pa.array(parts, pa.binary())})


def _mark_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, places) to (bucket, bits): which places of the bucket occur more than once, then which with unlike spans.

    Rows come in the order of their buckets, so only one bucket's places are held at a time.
    """
    def packed(bucket: int, marks: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "bits": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    current, known, marks = None, SuffixLevels(), None
    for batch in batches:
        for bucket, places in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if bucket != current:
                if current is not None:
                    yield packed(current, marks)
                current, known, marks = bucket, SuffixLevels(), np.zeros((2, 1 << (BITMAP_BITS - BUCKET_BITS)), bool)
            found = np.frombuffer(places.as_buffer(), "<u8")
            # The level keeps one span hash of each place; any other one there differs from it.
            span = (found & np.uint64(0xFFFFFFFF)).astype(np.int64)
            keys, begins, n = np.unique(found >> np.uint64(32), return_index=True, return_counts=True)
            if not len(keys):
                continue
            least, most, before = span[begins], span[begins + n - 1], known.first_documents(keys)
            again = (n > 1) | (before < _LAST)
            unlike = (least != most) | ((before < _LAST) & (before != least))
            for mark, where in zip(marks, (again, unlike), strict=True):
                mark[(keys[where] >> np.uint64(32 - BITMAP_BITS + BUCKET_BITS)).astype(np.int64)] = True
            known.add(keys, least)
    if current is not None:
        yield packed(current, marks)


def repeated_places(docs: DataFrame) -> np.ndarray:
    """Two bitmaps over hash prefixes of places: those that occur more than once, and with unlike spans; 32 MB whatever the corpus."""
    found = (docs.mapInArrow(_list_places, "bucket int, places binary").repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_mark_repeated, "bucket int, bits binary"))
    bitmaps = np.zeros((2, 1 << BUCKET_BITS, 1 << (BITMAP_BITS - BUCKET_BITS - 3)), np.uint8)
    for row in Scratch(docs.sparkSession, "repeated_places").keep(found, "places").toLocalIterator():
        bitmaps[:, row["bucket"]] = np.frombuffer(row["bits"], np.uint8).reshape(2, -1)
    return bitmaps.reshape(2, -1)


def _marked(bitmap: np.ndarray, place: np.ndarray) -> np.ndarray:
    bit = place >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[(bit >> np.uint64(3)).view(np.int64)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


# -- matches ---------------------------------------------------------------------------------------
def _send_spans(bitmaps: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, content, text) to (place, doc_id, content, begin, suffixes, span) of spans that may repeat.

    Of equal spans in one batch only the first document's is sent with its text;
    the others are known to repeat, which keeps common passages from piling up.
    Where the spans of a place are all equal, ``span`` is an 8-byte hash.
    """
    for batch in batches:
        done = 0
        for part in chunks(batch.column(2), CHUNK_BYTES):
            data, edges, place, begin, n = _spans(part)
            some = np.flatnonzero(_marked(bitmaps[0], place))
            place, begin, n = place[some], begin[some], n[some]
            text = np.searchsorted(edges, begin, side="right") - 1
            document = pc.fill_null(batch.column(0).slice(done, len(part)), _LAST).to_numpy(zero_copy_only=False)[text]
            raw = data.tobytes()
            hashes = _span_hashes(data, begin, n).tobytes() if len(begin) else b""
            spans = [raw[a:b] if unlike else hashes[8 * i:8 * i + 8] for i, (a, b, unlike) in enumerate(
                zip(begin.tolist(), (begin + n + MATCH_BYTES - 1).tolist(), _marked(bitmaps[1], place).tolist(), strict=True))]
            first: dict[bytes, int] = {}
            for i in np.argsort(document, kind="stable").tolist():
                first.setdefault(spans[i], i)
            owner = document[np.fromiter((first[s] for s in spans), np.int64, len(spans))]
            sent = [s if first[s] == i or owner[i] == document[i] else None for i, s in enumerate(spans)]
            rows = pa.array(text + done)
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(place.view(np.int64)), "doc_id": batch.column(0).take(rows), "content": batch.column(1).take(rows),
                "begin": pa.array(begin - edges[text]), "suffixes": pa.array(n), "span": pa.array(sent, pa.binary())})
            done += len(part)


def _packed(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to (part, packed): those of many documents that go to one part of the index, compressed together."""
    waiting, size = [], 0

    def pack() -> pa.RecordBatch:
        spans = pa.Table.from_batches(waiting).combine_chunks()
        # A span without text needs no place of its own; its document and position spread such rows.
        place = spans["place"].to_numpy().view(np.uint64)
        document = pc.fill_null(spans["doc_id"], 0).to_numpy().view(np.uint64)
        spread = mixed(document * np.uint64(_BASE) + spans["begin"].to_numpy().view(np.uint64))
        part = (np.where(pc.is_null(spans["span"]).to_numpy(), spread, mixed(place)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        slot = pa.array((mixed(place) >> np.uint64(64 - SLOT_BITS)).astype(np.int8))
        spans = spans.drop_columns("place").append_column("slot", slot).take(pa.array(order)).combine_chunks()
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(edges))
        packed = []
        for i in filled.tolist():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, spans.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(spans.slice(edges[i], edges[i + 1] - edges[i]))
            packed.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_pydict({"part": pa.array(filled, pa.int32()), "packed": pa.array(packed, pa.binary())})

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
        if size > PACK_BYTES:
            yield pack()
            waiting, size = [], 0
    if waiting:
        yield pack()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, packed) to the spans."""
    for batch in batches:
        for packed in batch.column(1):
            yield from pa.ipc.open_stream(packed.as_buffer())


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans in the order of their slots and documents to (doc_id, content, begin, end) of bytes that an earlier document has.

    Equal suffixes share a slot, so the levels of a slot are dropped once the next one begins.
    """
    current, levels, whole = None, SuffixLevels(), SuffixLevels()
    for spans in batches:
        slots = spans.column("slot").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(slots)) + 1).tolist(), len(slots)]
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            if first == last:
                continue
            if slots[first] != current:
                current, levels, whole = slots[first], SuffixLevels(), SuffixLevels()
            yield from _match_slot(levels, whole, spans.slice(first, last - first))


def _match_slot(levels: SuffixLevels, whole: SuffixLevels, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Matches of some spans of one slot with earlier ones in ``levels``, or in ``whole`` where hashes stand for spans."""
    known = batch.filter(batch.column("span").is_null())
    found = [(known.column("doc_id"), known.column("content"), known.column("begin").to_numpy(),
              known.column("begin").to_numpy() + known.column("suffixes").to_numpy() + MATCH_BYTES - 1)]
    length = pc.fill_null(pc.binary_length(batch.column("span")), 0)
    hashed = batch.filter(pc.equal(length, 8))
    if hashed.num_rows:
        keys = np.frombuffer(b"".join(hashed.column("span").to_pylist()), np.uint64)
        document = pc.fill_null(hashed.column("doc_id"), _LAST).to_numpy(zero_copy_only=False)
        own, first = distinct_first(keys, document)
        first = np.minimum(first, whole.first_documents(own))
        whole.add(own, first)
        again = hashed.filter(pa.array(first[np.searchsorted(own, keys)] < document))
        found.append((again.column("doc_id"), again.column("content"), again.column("begin").to_numpy(),
                      again.column("begin").to_numpy() + again.column("suffixes").to_numpy() + MATCH_BYTES - 1))
    new = batch.filter(pc.greater_equal(length, MATCH_BYTES))
    if new.num_rows:
        n = new.column("suffixes").to_numpy()
        data = np.frombuffer(b"".join(new.column("span").to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = within + np.repeat(np.cumsum(n + MATCH_BYTES - 1) - (n + MATCH_BYTES - 1), n)
        keys = fingerprints(data, MATCH_BYTES)[at]
        document = pc.fill_null(new.column("doc_id"), _LAST).to_numpy(zero_copy_only=False)[row]
        own, first = distinct_first(keys, document)
        first = np.minimum(first, levels.first_documents(own))
        again = first[np.searchsorted(own, keys)] < document
        levels.add(own, first)
        # Neighbouring suffixes that repeat cover one stretch of bytes.
        same = np.append(False, row[1:] == row[:-1])
        begins = np.flatnonzero(again & ~(same & np.append(False, again[:-1])))
        ends = np.flatnonzero(again & ~np.append(same[1:] & again[1:], False))
        offset = new.column("begin").to_numpy()[row]
        rows = pa.array(row[begins])
        found.append((new.column("doc_id").take(rows), new.column("content").take(rows), (offset + within)[begins],
                      (offset + within)[ends] + MATCH_BYTES))
    for doc_id, content, begin, end in found:
        yield pa.RecordBatch.from_pydict({"doc_id": doc_id, "content": content, "begin": pa.array(begin, pa.int64()), "end": pa.array(end, pa.int64())})


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, content, begin, end): stretches of bytes, possibly overlapping, that an earlier document has."""
    bitmaps = docs.sparkSession.sparkContext.broadcast(repeated_places(docs))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.mapInArrow(lambda batches: _packed(parts, _send_spans(bitmaps.value, batches)), "part int, packed binary")
    return (packed.repartitionById(parts, F.col("part"))
            .mapInArrow(_unpacked, "doc_id bigint, content bigint, begin bigint, suffixes bigint, span binary, slot tinyint")
            .sortWithinPartitions("slot", F.col("doc_id").asc_nulls_last())
            .mapInArrow(_match, "doc_id bigint, content bigint, begin bigint, end bigint"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, stretches) to (doc_id, kept, n_bytes, n_removed, n_spans)."""
    for batch in batches:
        kept, n_bytes, n_removed, n_spans = [], [], [], []
        for text, stretches in zip(batch.column(1), batch.column(2), strict=True):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            pieces, done, runs = [], 0, 0
            if stretches.is_valid:
                begin, end = (stretches.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
                for a, b in zip(begin[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist(), strict=True):
                    pieces.append(raw[done:a])
                    done, runs = b, runs + 1
            pieces.append(raw[done:])
            kept.append(b"".join(pieces))
            n_bytes.append(len(raw))
            n_removed.append(len(raw) - len(kept[-1]))
            n_spans.append(runs)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(n_bytes, pa.int64()),
                                          "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64())})


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs`` (doc_id, text).

    ``kept`` has the bytes that remain; a cut may leave part of a character.
    Matches never cross documents and are judged on the texts as they came.  A
    null text is empty.  Of rows that share a doc_id none is earlier, and a row
    without a doc_id comes after all others.
    """
    content = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("content")
    docs = docs.select(F.col("doc_id").cast("long"), content, F.coalesce("text", F.lit("")).alias("text"))
    stretches = repeated_stretches(docs).groupBy("doc_id", "content").agg(F.collect_list(F.struct("begin", "end")).alias("stretches"))
    stretches = Scratch(docs.sparkSession, "repeated_bytes").keep(stretches.toDF("_doc", "_content", "stretches"), "stretches")
    joined = docs.join(stretches, docs["doc_id"].eqNullSafe(F.col("_doc")) & (docs["content"] == F.col("_content")), "left")
    return joined.select("doc_id", "text", "stretches").mapInArrow(
        _cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def removal_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document."""
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_removal_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated bytes removed from every document of the corpus under ``root``."""
    return removal_report(spark.read.parquet(f"{root}/documents.parquet"))
