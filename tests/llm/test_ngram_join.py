"""The join against all pairs of a small corpus with copies, shared passages and odd texts."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from ridestar.llm import ngram_join
from ridestar.llm.ngram_join import join_documents
from test_components import union_find


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def corpus(seed):
    rng = np.random.default_rng(seed)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 3000, n)]
    passage, base, rows = word(60), [word(int(n)) for n in (30, 90, 200, 400)], []
    for i in range(160):
        text = list(base[i % 4])
        for at in rng.integers(0, len(text), int(rng.integers(0, max(2, len(text) // 22)))):
            text[at] = "changed"
        rows.append(text if i % 3 else word(int(rng.integers(1, 120))) + passage)
    rows += [["a", "b", "c", "d", "e", "f", "g"], ["a", "b", "c", "d", "e", "f", "g", "h"], ["A", "b"], ["a", "B"], ["a"]]
    texts = [" ".join(r) for r in rows] + [None, "", " \n", "word " * 30_000, "word " * 29_000]
    return list(enumerate(texts)) + [(500 + i, texts[i]) for i in range(0, 40, 3)]


@pytest.mark.parametrize(("seed", "frequent"), [(1, 16), (2, 3)])
def test_components_equal_all_pairs(make_docs, monkeypatch, seed, frequent):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    rows = corpus(seed)
    sets = {i: plain_set(t) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = union_find(sets, links)
    got = {r["doc_id"]: r for r in join_documents(make_docs(rows)).collect()}
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len(set(want.values())) < len(rows) - 40


def test_repeated_rows_and_empty_table(make_docs):
    got = join_documents(make_docs([(3, "a b c"), (3, "a b c"), (None, "a b c"), (4, None)])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in got) == [(-1, 3), (3, 3), (3, 3), (4, 4)]
    assert join_documents(make_docs([])).count() == 0
