"""Components and linked sets against union-find on all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from ridestar.llm.components import connected_components, least_difference, link_sets, shared_signatures, sketch
from ridestar.llm.crowds import crowd_pairs
from ridestar.llm.scratch import Scratch
from ridestar.llm.shingles import shingle_sets, word_hashes


def union_find(nodes, edges):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = np.random.default_rng(2)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(i, i + 1) for i in range(500, 560)] + [(700, i) for i in range(701, 760)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test")).collect())
    want = union_find({n for e in edges for n in e}, edges)
    assert got == {n: c for n, c in want.items() if n in got}
    assert all(n in got for a, b in edges if a != b for n in (a, b))


def test_linked_sets_lose_no_link(spark):
    rng = np.random.default_rng(3)
    base = [rng.permutation(1000)[:40] for _ in range(6)]
    sets = [np.unique(np.where(rng.random(40) < 0.12, rng.integers(1000, 9000, 40), base[i % 6])) for i in range(120)]
    signatures = [(int(t), i) for i, s in enumerate(sets) for t in s]
    rows = [(i, [int(t) for t in s]) for i, s in enumerate(sets)]
    got = dict(link_sets(shared_signatures(spark.createDataFrame(signatures, "signature long, id long")),
                         spark.createDataFrame(rows, "id long, tokens array<long>"), Scratch(spark, "test"), 75).collect())
    links = [(i, j) for i, j in itertools.combinations(range(120), 2)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    want = union_find(range(120), links)
    assert {i: got.get(i, i) for i in range(120)} == want


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(4)
    pairs = []
    for n in (1, 3, 15, 16, 17, 200, 3000):
        a = rng.integers(-2**62, 2**62, n)
        pairs += [(a, np.append(a[k:], rng.integers(-2**62, 2**62, extra))) for k in (0, n // 4, n) for extra in (0, 1, n)]
    least = least_difference([sketch(a) for a, _ in pairs], [sketch(b) for _, b in pairs])
    apart = np.array([len(np.setxor1d(a, b)) for a, b in pairs])
    assert (least <= apart).all() and (least >= 0.6 * apart).mean() > 0.7
    assert (least[apart == 0] == 0).all() and (apart == 0).any()


def test_shingles():
    texts = ["The cat  sat on\tthe mat", "the CAT sat on the", "sat on the mat", "", " ", "é😀 x", "the cat sat on the mat the cat sat on the mat"]
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(texts).slice(0))]
    assert [len(s) for s in sets] == [2, 1, 1, 0, 0, 1, 6]
    assert sets[1] < sets[0] < sets[6]
    tail = [set(s.tolist()) for s in shingle_sets(pa.array(texts).slice(1, 3))]
    assert tail == sets[1:4]
    words, edges = word_hashes(pa.array(["a b", "b", "", "ab"]))
    assert edges.tolist() == [0, 2, 3, 3, 4] and words[1] == words[2] and len(set(words.tolist())) == 3


def test_crowds_lose_no_link(spark, monkeypatch):
    """A family whose members mostly lie just below the threshold, with pairs beyond it far from the middle."""
    monkeypatch.setattr("ridestar.llm.components.CROWD", 4)
    rng = np.random.default_rng(8)
    base, sets = np.arange(60), []
    for i in range(150):
        if i % 5 == 4:
            s = sets[-1 - i % 3].copy()
            s[rng.integers(0, len(s), 4)] = rng.integers(100, 9000, 4)
        else:
            s = np.where(rng.random(60) < rng.choice([0.05, 0.15, 0.25]), rng.integers(100, 9000, 60), base)
        sets.append(np.unique(s))
    rows = [(i, [int(t) for t in s]) for i, s in enumerate(sets)]
    found = shared_signatures(spark.createDataFrame([(t, i) for i, s in rows for t in s], "signature long, id long"))
    got = dict(link_sets(found, spark.createDataFrame(rows, "id long, tokens array<long>"), Scratch(spark, "test"), 75).collect())
    links = [(i, j) for i, j in itertools.combinations(range(150), 2)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    want = union_find(range(150), links)
    assert {i: got.get(i, i) for i in range(150)} == want
    assert 10 < len(set(want.values())) < 140


def test_crowd_pairs_are_few_and_complete(spark):
    """Without earlier links: every pair that is alike is joined by certain links or is a candidate."""
    rng = np.random.default_rng(9)
    sets = [np.unique(np.where(rng.random(80) < rng.choice([0.04, 0.17, 0.2]), rng.integers(100, 10**6, 80), np.arange(80))) for _ in range(120)]
    sets += [np.unique(np.append(s[3:], rng.integers(100, 10**6, 3))) for s in sets[::6]]
    rows = [(i, [int(t) for t in s]) for i, s in enumerate(sets)]
    members = spark.createDataFrame([(p, i, i) for i in range(len(sets)) for p in (0, 7)], "pivot long, id long, component long")
    certain, pairs = crowd_pairs(members, spark.createDataFrame(rows, "id long, tokens array<long>"), Scratch(spark, "test"), 75)
    certain, pairs = [tuple(r) for r in certain.collect()], {tuple(r) for r in pairs.collect()}
    similar = lambda i, j: 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))
    assert all(similar(a, b) for a, b in certain)
    top = union_find(range(len(sets)), certain)
    alike = [p for p in itertools.combinations(range(len(sets)), 2) if similar(*p)]
    assert all(top[a] == top[b] or (a, b) in pairs for a, b in alike)
