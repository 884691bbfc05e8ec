"""The model against a plain Kneser-Ney formula, held-out accuracy, and odd texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from ridestar.llm.language_id import DISCOUNT, fit_model, language_report, sequences


def plain_probability(counts: Counter, gram: str, order: int) -> float:
    """Interpolated Kneser-Ney by its definition, from counts of four-character strings."""
    if order == 0:
        return 2.0 ** -16
    level = counts
    for n in range(3, order - 1, -1):
        level = Counter(g[-n:] for g in level)
    same = {g: c for g, c in level.items() if g[:-1] == gram[:-1]}
    shorter = plain_probability(counts, gram[1:], order - 1)
    if not same:
        return shorter
    total = sum(same.values())
    return max(same.get(gram, 0) - DISCOUNT, 0) / total + DISCOUNT * len(same) / total * shorter


def test_model_equals_formula():
    text = "   the cat sat on the mat and the rat ate the oat"
    counts = Counter(text[i - 3:i + 1] for i in range(3, len(text)))
    pack = lambda g: sum(ord(c) << 16 * (3 - i) for i, c in enumerate(g))
    model = fit_model(pd.DataFrame({"lang": "en", "packed": [pack(g) for g in counts], "n": list(counts.values())}))
    grams = [*counts, "the!", "zzzz", "xthe", " cab", "matz"]
    got = model.score(np.array([pack(g) for g in grams], np.uint64))[:, 0]
    for g, x in zip(grams, got, strict=True):
        assert math.exp(x) == pytest.approx(plain_probability(counts, g, 4), rel=1e-4), g


def test_sequences_do_not_cross_texts():
    both, begins = sequences(["Ab,  c", None, "é1d"])
    alone = [sequences([t])[0] for t in ("Ab,  c", "", "é1d")]
    for part, one in zip(np.split(both, begins[1:]), alone, strict=True):
        assert part[:len(one)].tolist() == one.tolist()


def test_held_out_accuracy_and_odd_texts(spark, make_docs):
    rng = np.random.default_rng(5)
    words = {"en": "the and of house water green with light".split(), "de": "der und von haus wasser grün mit licht".split(),
             "fr": "le et de maison eau vert avec lumière".split()}
    langs = {i: ("en", "de", "fr")[i % 3] for i in range(600)}
    rows = [(i, " ".join(rng.choice(words[langs[i]], rng.integers(3, 80)))) for i in range(600)]
    odd = [(600, None), (601, ""), (602, "12 34 !!"), (603, "Ж" * 300), (604, "the"), (605, "the water " * 30_000), (5, rows[5][1])]
    got = {r["doc_id"]: r for r in language_report(make_docs(rows + odd, langs=langs | {603: None})).collect()}
    assert len(got) == 606
    test = [i for i in range(600) if got[i]["held_out"]]
    assert 120 < len(test) < 280
    assert np.mean([got[i]["lang_pred"] == langs[i] for i in test]) > 0.97
    assert all(got[i]["accepted"] for i in range(600))
    assert [got[i]["lang_pred"] for i in (600, 601, 602)] == ["und"] * 3
    assert [got[i]["accepted"] for i in range(600, 606)] == [False, False, False, False, True, True]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_no_labels_and_empty_table(spark, make_docs):
    assert language_report(make_docs([])).count() == 0
    unlabelled = language_report(make_docs([(1, "some text")], langs={1: None})).collect()
    assert [r["lang_pred"] for r in unlabelled] == ["und"]
