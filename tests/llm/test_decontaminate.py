"""Edit distances against the plain table, recall on changed passages, and clean texts left alone."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from ridestar.llm import decontaminate
from ridestar.llm.decontaminate import edits_within, find_leaks


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


@given(st.text("abc ", min_size=1, max_size=12), st.text("abc ", max_size=25))
def test_edits_equal_table(item, text):
    assert edits_within(item, text)[0] == plain_edits(item, text)


def test_changed_items_are_found_and_clean_texts_are_not(spark, make_docs, monkeypatch):
    rng = np.random.default_rng(8)
    word = lambda n: ["".join(rng.choice(list("aeioutrnsl"), int(k))) for k in rng.integers(2, 9, n)]
    items = {i: word(int(rng.integers(15, 60))) for i in range(30)} | {30: ["Short", "one", "here"]}
    rows, want = [], set()
    for i in range(400):
        text = word(int(rng.integers(0, 300)))
        if i % 2:
            n = i // 2 % 31
            passage = list(items[n])
            if n != 30:
                for at in rng.choice(len(passage), len(passage) // 10, replace=False):
                    passage[at] = [passage[at] + "x", "", passage[at][:-1]][int(rng.integers(0, 3))]
            at = int(rng.integers(0, len(text) + 1))
            text[at:at] = passage
            want.add((i, n))
        rows.append((i, " \n".join(text).upper() if i % 5 == 0 else " ".join(text)))
    rows += [(400, None), (401, ""), (402, " ".join(items[3]) + " pad" * 40_000), (1, rows[1][1])]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(40, None), (41, ""), (None, "a b"), (3, " ".join(items[3]))],
                                  "item_id int, text string")
    docs = make_docs(rows)
    for portion in (16 << 20, 1000):
        monkeypatch.setattr(decontaminate, "ITEM_BYTES", portion)
        found = find_leaks(docs, table).collect()
        got = {(r["doc_id"], r["item_id"]) for r in found}
        assert not got - want - {(402, 3)}
        assert len(got & want) >= 0.98 * len(want) and (402, 3) in got
        assert len(found) == len(got) + 1


def test_no_item_within_the_edits_is_missed(spark, make_docs):
    rng = np.random.default_rng(3)
    word = lambda n: ["".join(rng.choice(list("aeioutrnsl"), int(k))) for k in rng.integers(4, 9, n)]
    items = {n: word(n) for n in range(2, 61)}
    rows, want = [], set()
    for n, words in items.items():
        for every in (1, 2, 3, 5):
            passage = list(words)
            for at in range(every - 1, n, every):
                letter = int(rng.integers(0, len(passage[at])))
                passage[at] = passage[at][:letter] + "\u00e9" * int(rng.integers(0, 3)) + passage[at][letter + 1:]
            rows.append((len(rows), " ".join(word(20) + passage + word(20))))
    for i, text in rows:
        for n, words in items.items():
            item = " ".join(words)
            if edits_within(item, text)[0] <= len(item) // 5:
                want.add((i, n, edits_within(item, text)[0]))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    found = find_leaks(make_docs(rows), table).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == want
    assert len(want) > 200 and all(r["first_word"] in (19, 20, 21) for r in found if r["doc_id"] // 4 == r["item_id"] - 2)


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert find_leaks(make_docs([]), items).count() == 0
    assert find_leaks(make_docs([(1, "a b c")]), items.limit(0)).count() == 0
