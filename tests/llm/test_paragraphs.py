"""Repeated paragraphs against all pairs of lines."""

from __future__ import annotations

import itertools

import numpy as np
from ridestar.llm.paragraphs import repeated_paragraphs
from test_components import union_find
from test_ngram_join import plain_set


def test_clusters_equal_all_pairs(make_docs):
    rng = np.random.default_rng(6)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 5000, n)]
    shared = [word(70) for _ in range(8)]
    rows = []
    for i in range(150):
        lines = [word(int(n)) for n in rng.integers(1, 60, int(rng.integers(0, 6)))]
        copy = list(shared[i % 8])
        if i % 3:
            copy[int(rng.integers(0, 70))] = "Changed"
        lines.insert(int(rng.integers(0, len(lines) + 1)), copy)
        rows.append((i, "\n".join(" ".join(x) for x in lines)))
    rows += [(150, None), (151, ""), (152, "\n\n"), (153, "one two three four"), (154, "a b c d e\r\na  B c d e\nx"), (155, "long " * 20_000)]
    lines = {(i, n): plain_set(x) for i, t in rows for n, x in enumerate((t or "").split("\n")) if len(x.split()) >= 5}
    links = [(a, b) for a, b in itertools.combinations(sorted(lines), 2)
             if 100 * len(lines[a] & lines[b]) >= 75 * len(lines[a] | lines[b])]
    want = union_find(lines, links)
    got = {(r["doc_id"], r["paragraph"]): r for r in repeated_paragraphs(make_docs(rows)).collect()}
    assert {k: (r["first_doc_id"], r["first_paragraph"]) for k, r in got.items()} == {k: want[k] for pair in links for k in pair}
    assert all(r["removed"] == (k != want[k]) for k, r in got.items())


def test_equal_short_lines_are_found(make_docs):
    rows = [(1, "Read more\none two three four\nHome"), (2, "a b c d e f\nread  MORE\nread\nmore"), (3, "home\n\none two three\nread more now"),
            (4, "one two three four\none two three four five")]
    got = {(r["doc_id"], r["paragraph"]): (r["n_words"], r["first_doc_id"], r["first_paragraph"], r["removed"]) for r in repeated_paragraphs(make_docs(rows)).collect()}
    assert got == {(1, 0): (2, 1, 0, False), (2, 1): (2, 1, 0, True), (1, 1): (4, 1, 1, False), (4, 0): (4, 1, 1, True),
                   (1, 2): (1, 1, 2, False), (3, 0): (1, 1, 2, True)}


def test_empty_table(make_docs):
    assert repeated_paragraphs(make_docs([])).count() == 0
