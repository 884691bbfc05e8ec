"""Removed bytes against a dictionary of all 50-byte strings."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from ridestar.llm import repeated_bytes, shingles
from ridestar.llm.repeated_bytes import SuffixLevels, distinct_first, removal_report


def plain_removal(rows):
    first = {}
    for i, t in sorted(rows):
        raw = t.encode()
        for p in range(len(raw) - 49):
            first.setdefault(raw[p:p + 50], i)
    out = {}
    for i, t in rows:
        raw = t.encode()
        gone = np.zeros(len(raw) + 1, bool)
        for p in range(len(raw) - 49):
            if first[raw[p:p + 50]] < i:
                gone[p:p + 50] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        out[i] = (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("chunk", [4_000_000, 700])
def test_removal_equals_all_substrings(make_docs, monkeypatch, chunk):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", chunk)
    rng = np.random.default_rng(9)
    text = lambda n: "".join(rng.choice(list("abé \n"), int(n)))
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    rows = []
    for i in range(240):
        parts = [text(rng.integers(0, 120)) for _ in range(3)]
        parts.insert(1, shared[i % 5])
        if i % 4 == 0 and i:
            parts = [rows[int(rng.integers(0, i))][1][5:]]
        rows.append((i, "".join(parts)))
    rows += [(240, ""), (241, "a" * 5000), (242, "b" + "a" * 300 + "b"), (243, rows[7][1]), (244, "x" * 49)]
    order = rng.permutation(len(rows))
    got = removal_report(make_docs([rows[i] for i in order]).repartition(5)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain_removal(rows)


def test_copied_passages_travel_as_hashes(make_docs):
    rng = np.random.default_rng(3)
    passage = "".join(rng.choice(list("abcdefgh "), 4000))
    docs = make_docs([(i, f"{i} {passage} {i}") for i in range(20)]).selectExpr("doc_id", "0L as content", "text")
    bitmaps = repeated_bytes.repeated_places(docs)
    sent = [b for part in docs.toArrow().to_batches(max_chunksize=1) for b in repeated_bytes._send_spans(bitmaps, [part])]
    size = sum(len(s) for b in sent for s in b.column("span").to_pylist() if s)
    assert 0 < size < 20 * len(passage)


def test_one_bucket_of_places_is_held_at_a_time():
    def rows():
        for bucket in range(3):
            for places in ([7 << 32 | 1, 9 << 32 | 1], [7 << 32 | 1, 9 << 32 | 2]):
                begun.append(bucket)
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "places": [np.array(places, "<u8").tobytes()]})

    begun = []
    marked = [(b["bucket"][0].as_py(), begun[-1]) for b in repeated_bytes._mark_repeated(rows())]
    assert marked == [(0, 1), (1, 2), (2, 2)]


def test_levels_of_a_slot_are_dropped_with_it(monkeypatch):
    def spans(slot):
        rng = np.random.default_rng(slot)
        return pa.RecordBatch.from_pydict({
            "doc_id": [1, 2], "content": [0, 0], "begin": [0, 5], "suffixes": [11, 11],
            "span": [bytes(rng.integers(97, 120, 60).tolist())] * 2, "slot": pa.array([slot] * 2, pa.int8())})

    held, add = [], SuffixLevels.add
    monkeypatch.setattr(SuffixLevels, "add", lambda self, *new: (add(self, *new), held.append(sum(len(k) for k, _ in self.levels))))
    batch = pa.Table.from_batches([spans(i) for i in range(4)]).combine_chunks().to_batches()[0]
    found = [r for b in repeated_bytes._match(iter([batch])) for r in b.to_pylist()]
    assert found == [{"doc_id": 2, "content": 0, "begin": 5, "end": 65}] * 4
    assert max(held) == 11


def test_levels_grow_geometrically():
    rng = np.random.default_rng(1)
    levels, first = SuffixLevels(), {}
    for batch in range(200):
        keys = rng.integers(0, 5000, 30).astype(np.uint64)
        levels.add(*distinct_first(keys, np.full(30, batch)))
        for k in keys.tolist():
            first.setdefault(k, batch)
    assert len(levels.levels) < 12
    every = np.array(sorted(first), np.uint64)
    assert levels.first_documents(every).tolist() == [first[k] for k in every.tolist()]


def test_odd_rows_and_empty_table(make_docs):
    long = "some words that are longer than fifty bytes, all in all, yes"
    got = removal_report(make_docs([(1, None), (3, long), (3, long), (None, long), (2, "other " + long), (2, long)])).collect()
    assert sorted((r["doc_id"] or 99, r["n_bytes"], r["n_removed"]) for r in got) == [
        (1, 0, 0), (2, 60, 0), (2, 66, 0), (3, 60, 60), (3, 60, 60), (99, 60, 60)]
    assert removal_report(make_docs([])).count() == 0
