"""Targets against a plain water-filling loop, and the balance of the mix."""

from __future__ import annotations

import numpy as np
import pytest
from ridestar.llm import mixture
from ridestar.llm.mixture import balance, mix, mixed_documents, mixture_report, source_targets


def shared_out(sizes, share=1.5, most=2.0):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
            free.discard(s)
        left = share * sum(sizes.values()) - sum(target.values())
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 500, "é": 90, "z": 1000, None: 30, "c": 0, "B": 7},
    {"a": 300, "b": 100, "c": 200},  # equal ratios of limit to weight
    {"a": 300, "b": 100, "c": 200, "d": 30, "e": 10, "f": 9000},
    {"a": 0, "b": 0},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    want = shared_out(sizes)
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got.keys() == want.keys()
    for s, t in want.items():
        assert got[s] == pytest.approx(t), s


def test_balance_keeps_both_totals():
    rng = np.random.default_rng(1)
    size = rng.integers(1, 2000, 5000)
    out = balance(np.full(5000, 0.3), size, rng, land=True)
    assert set(out) <= {0.0, 1.0}
    assert abs(out.sum() - 1500) <= 3
    assert abs((out * size).sum() - 0.3 * size.sum()) <= 2 * size.max()
    same = balance(np.full(10, 0.5), np.full(10, 4), rng, land=True)
    assert same.sum() == 5


@pytest.mark.parametrize("group_rows", [20_000, 40])
def test_mix_meets_targets_and_repeats(make_docs, monkeypatch, group_rows):
    monkeypatch.setattr(mixture, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(3)
    rows = [(i, "word " * int(rng.integers(0, 40))) for i in range(900)] + [(900, None), (901, ""), (5, "word"), (5, "word")]
    sources = {i: [None, "a", "b", "c"][min(i % 7, 3)] for i in range(902)}
    docs = make_docs(rows, sources=sources)
    got = mixture_report(docs).collect()
    assert len(got) == len(rows)
    for target in {r["target"] for r in got}:
        mine = [r for r in got if r["target"] == target]
        assert abs(sum(r["taken"] for r in mine) - target) <= 80
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    again = mixture_report(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_rows_repeat_as_the_mix_says(make_docs):
    docs = make_docs([(i, "word " * (i % 9)) for i in range(200)] + [(None, "no id")], sources={i: "ab"[i % 2] for i in range(200)})
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns
    count = {r["doc_id"]: r["count"] for r in rows.groupBy("doc_id").count().collect()}
    assert count == {r["doc_id"]: r["times"] for r in mix(docs).collect() if r["times"]}


def test_empty(make_docs):
    assert mixed_documents(make_docs([])).count() == 0
    assert mixture_report(make_docs([])).count() == 0
    assert [r["taken"] for r in mixture_report(make_docs([(1, None)])).collect()] == [0]
