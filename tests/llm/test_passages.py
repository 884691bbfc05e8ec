"""Shared passages against all runs of 50 words that documents have in common."""

from __future__ import annotations

import numpy as np
from ridestar.llm.passages import repeated_text, shared_passages


def test_shared_runs_are_found_and_others_left_alone(make_docs):
    rng = np.random.default_rng(12)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 4000, n)]
    passages, rows = [word(55) for _ in range(60)], []
    for i in range(240):
        text = word(int(rng.integers(0, 90))) + (passages[i % 60] if i < 180 else []) + word(int(rng.integers(0, 90)))
        breaks = rng.random(len(text)) < 0.1
        rows.append((i, "".join(w + ("\n" if b else " ") for w, b in zip(text, breaks, strict=True))))
    found = {r["doc_id"]: r for r in shared_passages(make_docs(rows)).collect()}
    assert len(found) >= 0.9 * 180 and max(found) < 180
    assert all(r["n_words"] <= 57 and r["first_doc_id"] == i % 60 and r["removed"] == (i >= 60) for i, r in found.items())


def test_odd_rows(make_docs):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, "first " + text), (3, None), (4, ""), (5, " \n "), (None, text), (6, "x " * 30_000), (7, "Read more"), (8, "Read more")]
    docs = make_docs(rows)
    found = sorted((r["doc_id"], r["first_doc_id"], r["removed"]) for r in shared_passages(docs).collect())
    assert found == [(1, 1, False), (2, 1, True)]
    assert {r["doc_id"] for r in repeated_text(docs).collect()} == {None, 1, 2}
    assert repeated_text(make_docs([])).count() == 0
