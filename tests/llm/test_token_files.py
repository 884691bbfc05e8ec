"""Exact round trips: grammar, random access, and files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ridestar.llm import token_files
from ridestar.llm.scratch import Scratch
from ridestar.llm.token_files import VOCABULARY, WordEncoder, compress, decode, read_token_files, write_token_files

VOCABULARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(VOCABULARY_FILE, encoding="utf-8") as f:
        return WordEncoder(f.read())


@pytest.mark.parametrize("ids", [[], [5], [3] * 1000, list(range(50)) * 60, [1, 2, 3, 1, 2, 4] * 500])
def test_grammar_round_trip(ids):
    ids = np.array(ids, np.uint32)
    packed = compress(ids, 100)
    assert np.array_equal(decode(*packed, 100), ids)
    assert len(packed[0]) <= max(1, len(ids) // 2) or len(ids) < 100
    for start, stop in ((0, 7), (13, 14), (500, 777), (990, 5000)):
        assert np.array_equal(decode(*packed, 100, start, stop), ids[start:stop])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'saéΣİ́ ")))),
                min_size=1, max_size=6))
def test_words_encode_as_whole_texts(tokenizer, encoder, texts):
    import pyarrow as pa
    ids, n = encoder.encode(pa.array(texts, pa.string()))
    got = [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("text", [
    "T\u0308x t\u0308x H\u05b0\u0331", "DON'T rock'N'roll !'s x'sb 'Tis", "\u0130. I\u0307, =\u0338a <\u0338", "a\u00d7b \u00c9T\u00c9! \u00f7,",
    "x<|endoftext|>Y, z", "x<|ENDOFTEXT|>Y, z", "(A1b2)$$$c d\u00a0E\u2003f\x1cG"])
def test_words_and_marks_encode_as_whole_texts(tokenizer, encoder, text):
    import pyarrow as pa
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_their_case_and_marks():
    import pyarrow as pa
    with open(VOCABULARY_FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    encoder.encode(pa.array(["River river, RIVER. (river)", "rivi\u00e8re, river,"]))
    assert sorted(encoder.words.to_pylist()) == ["(", ")", ",", ".", "river", "rivi\u00e8re"]


@pytest.mark.parametrize("shard_ids", [4_000_000, 300])
def test_files(spark, make_docs, tokenizer, monkeypatch, shard_ids):
    monkeypatch.setattr(token_files, "SHARD_IDS", shard_ids)
    texts = [None, "", "One two, THREE's", "é😀 don't stop\n", "word " * 20_000, " ", "a b c " * 50]
    rows = [(i * 7 % 50, texts[i % len(texts)]) for i in range(50)] + [(3, "again"), (3, "again")]
    path = f"{Scratch(spark, 'test').root}/ids"
    write_token_files(make_docs(rows).repartition(4), path, VOCABULARY_FILE)
    got = sorted(read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted(i for i, _ in rows)
    start, texts_of = 0, {}
    for i, t in rows:
        texts_of.setdefault(i, []).append(t)
    for r in got:
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts_of[r["doc_id"]]]
        assert r["ids"] in want and r["start"] == start and r["n_tokens"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]


def test_shards_of_long_texts_stay_small(spark, make_docs, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50_000)
    path = f"{Scratch(spark, 'test').root}/ids"
    write_token_files(make_docs([(i, "word " * 20_000) for i in range(100)]).coalesce(1), path, VOCABULARY_FILE)
    sizes = spark.read.parquet(path).selectExpr("aggregate(lengths, 0L, (a, x) -> a + x) as n").toPandas()["n"]
    assert sizes.sum() > 2_000_000 and sizes.max() < 600_000


def test_empty_table(make_docs):
    assert token_files.token_report(make_docs([]), VOCABULARY_FILE).count() == 0
