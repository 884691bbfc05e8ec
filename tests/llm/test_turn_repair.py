"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from ridestar.llm.turn_repair import cheapest_edits, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def searched(rows):
    """(cost, audit, repaired lines) by trying edits in the order of cost, then of letters.

    ``rows`` are (role, text, fault) in order.
    """
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, lines
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        for r in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + r[0], (*lines, f"{r}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + late, audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for r in ("user", "assistant"):
                    heapq.heappush(heap, (cost + late + 1, audit + "R", at + 1, roles + r[0], (*lines, f"{r}:{text}")))


def expected(rows):
    """The report of one conversation from its (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, marked = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
        marked.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(marked)]
    cost, audit, lines = searched(marked)
    count = [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *count, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, run string"


def test_equals_search_over_all_edits(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", None, "Fine. \r\n", " ", "Ends. here", "é?"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, "", "USER"]
    talks = {i: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {k}.")
                 for k in range(rng.randint(1, 8))] for i in range(150)}
    talks[900] = [(k, "user", "Same.") for k in range(9)]
    talks[None] = [(0, "user", "Hello?"), (1, "assistant", "Hello.")]
    rows = [(i, *r, "x", "y") for i, t in talks.items() for r in t]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*talks, 901]], "conv_id bigint")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(got) == {*talks, 901}
    assert got.pop(901) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for i, row in got.items():
        assert row == expected(talks[i]), (i, talks[i])


def test_long_runs_equal_single_rows():
    assert cheapest_edits("") == (0, "")
    for runs in ("u1001 a3", "a700 u700", "s5 U64 A65", "x4096 u1", "o333 S2 a1"):
        singles = " ".join(f"{r[0]}1" for r in runs.split() for _ in range(int(r[1:])))
        assert cheapest_edits(runs) == cheapest_edits(singles)
    cost, edits = cheapest_edits("u1000001")
    assert len(edits) == 1_000_001 and cost == 500_000 + 2


def test_very_long_conversation_and_empty_table(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, k, "user", long if k == 0 else f"Line {k}.", "", "") for k in range(5000)]
    row = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row["gaps"], row["illegal"], row["cost"], len(row["audit"])) == (0, 4999, 2500, 5000)
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
