"""Packed sequences against plain encoding of every text."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ridestar.llm.packing import (
    CLASSES,
    VOCABULARY,
    WINDOW,
    choose_patterns,
    fillings,
    least_squares,
    packed_pieces,
    packed_sequences,
    packing_report,
)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def made_texts():
    rng = random.Random(4)
    blanks = [" ", " ", " ", "  ", "   ", "\n", " \n ", " ", "  ", "　 ", "  ", "\x85 ", "\t", "\x1c ", "’ "]
    words = ["the", "it's", "naïve", "été", "über", "12", "3.14", "!?", "😀", "don't", "日本", "x_y", "<|endoftext|>", "’"]
    texts = [None, "", " ", "   ", "a", " a", "a ", "a  ", "\n\n a"]
    for _ in range(300):
        texts.append("".join(rng.choice(words) + rng.choice(blanks) for _ in range(rng.choice([3, 30, 300, 900]))))
    return [*texts, "long text " * 30_000]


def check(docs, rows, tokenizer):
    """Every id lies in exactly one piece and sequences have no holes; returns the lengths of the sequences."""
    report = packing_report(docs).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in report:
        part = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (r["length"], r["ids_crc32"]) and r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for i, found in pieces.items():
        times = sum(j == i for j, _ in rows)
        assert sum(n for _, n in found) == times * len(ids[i])
    for found in [*sequences.values(), *(p for i, p in pieces.items() if sum(j == i for j, _ in rows) == 1)]:
        found.sort()
        assert [a for a, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
    return [sum(n for _, n in s) for s in sequences.values()]


def test_every_id_once_without_padding(make_docs, tokenizer):
    texts = made_texts()
    rows = list(enumerate(texts)) + [(30, texts[30])] * 3
    lengths = check(make_docs(rows).repartition(5), rows, tokenizer)
    assert all(n <= WINDOW and n & (n - 1) == 0 for n in lengths)


def test_most_short_documents_stay_whole(make_docs, tokenizer):
    rng = random.Random(8)
    rows = [(i, " word" * rng.randint(1, 1500)) for i in range(3000)]
    docs = make_docs(rows)
    lengths = check(docs, rows, tokenizer)
    assert all(n & (n - 1) == 0 for n in lengths)
    whole = packed_pieces(docs).where("length = doc_tokens").count()
    # Joining all documents and cutting every 2048 ids would cut about one in three of them.
    assert whole > 0.85 * len(rows)


def test_sequences_and_small_tables(make_docs, tokenizer):
    assert packing_report(make_docs([])).count() == 0
    for rows in ([(1, None)], [(1, "")] * 5000, [(1, " word" * (WINDOW - 1))] * 3):
        docs = make_docs(rows)
        found = packed_sequences(packed_pieces(docs)).collect()
        assert all(len(r["ids"]) == 4 * r["n"] for r in found)
        assert sum(r["n"] for r in found) == sum(len(tokenizer.encode(t or "").ids) + 1 for _, t in rows)


def test_least_squares_uses_up_a_mixed_histogram():
    patterns = list(fillings(6, 3))
    assert sorted(patterns) == [(2, 2, 2), (3, 2, 1), (3, 3), (4, 1, 1), (4, 2), (5, 1), (6,)]
    rng = np.random.default_rng(1)
    a = rng.integers(0, 3, (8, 30)).astype(float)
    x = least_squares(a, a @ np.maximum(rng.normal(size=30), 0))
    assert (x >= 0).all() and (x > 0).sum() <= 8
    counts = np.random.default_rng(2).integers(100, 1000, CLASSES)
    ids = int((counts * (np.arange(CLASSES) * 32 + 16)).sum())
    chosen = choose_patterns(counts, ids)
    used = np.zeros(CLASSES, int)
    for classes, times in chosen:
        for c in classes:
            used[c - 1] += times
    assert (used <= counts).all() and used.sum() > 0.8 * counts.sum()
