"""Periodic runs against a search over all periods."""

from __future__ import annotations

import hashlib
import random
import re

from ridestar.llm.word_runs import collapse_runs, run_report


def searched(words):
    """Runs of a word list, found by following every period from left to right."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q - i), q)
            i = end
    return sorted((s, length, q) for (s, length), q in found.items())


def made_texts():
    rng = random.Random(3)
    texts = [None, "", " \t\n ", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x\x1cy " * 5, "é ü " * 4 + "é", "a b " * 9]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(3, 80):
            block = [rng.choice("abc") for _ in range(rng.randint(1, 6))]
            words += block * rng.choice([1, 1, 4, 5, 9])
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_equals_search_over_all_periods(make_docs):
    texts = made_texts()
    rows = list(enumerate(texts)) + [(5, texts[5])]
    docs = make_docs(rows)
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    report = run_report(docs).collect()
    assert len(report) == len(rows)
    for r in report:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = searched(words)
        assert [tuple(x) for x in found[r["doc_id"]]["runs"]] == runs, words
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[r["doc_id"]]["collapsed"] == kept
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        listed = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        assert tuple(r)[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_long_texts_and_empty_table(make_docs):
    word, block = "same " * 100_000, " ".join(f"w{i}" for i in range(9000))
    rows = [(1, word), (2, " ".join([block] * 5)), (3, " ".join(f"common phrase of five words {i}" for i in range(20_000)))]
    got = {r["doc_id"]: r for r in run_report(make_docs(rows)).collect()}
    assert [got[i]["n_runs"] for i in (1, 2, 3)] == [1, 1, 0]
    assert (got[1]["length"], got[1]["period"], got[2]["length"], got[2]["period"]) == (100_000, 1, 45_000, 9000)
    assert run_report(make_docs([])).count() == 0
