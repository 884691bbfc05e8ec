"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn.  Every row is kept (K, free), given another role (R,
costs 1) or deleted (D, costs 2); an empty turn may be inserted anywhere (I,
costs 5), and a cut-off turn that stays costs 5 more.  Blank turns and turns
said before have to go.  The cheapest edits win, among equally cheap ones those
whose letters come first in the alphabet.

Only four states matter while a conversation is read (nothing yet, after the
system, after a user, after an assistant), so a row is a 4 by 4 table of costs
that are added along a path and compared between paths.  Equal neighbouring
rows are one run: its table is the power of one row's, put together from
tables of 1, 2, 4, 8... rows that are computed once.  The edits are then read
off run by run, again in halves that are remembered.

Spark numbers, compares and groups the rows; Python sees one short string of
runs for each conversation.  A conversation's edits are one value of the result,
so memory grows with that string, never with the texts.

Rows of one turn number come in the order of role and text, null turns first.
A null role or text is one space.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestar.llm.scratch import Scratch

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
VISIBLE = r"[^\x20\x09-\x0D]"
_NEVER = 1 << 60
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a turn of the other speaker is added, by the state before it.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Cost of completing the last pair at the end, by state.
_AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


# -- cheapest edits of a sequence of runs --------------------------------------------------------
def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) for one row, in the alphabetical order of D, K and R.

    Symbols are the role's initial (``o`` for other roles), in capitals for
    cut-off turns, or ``x`` for a row that has to go.  Letters ``u`` and ``a``
    stand for a role changed to user or assistant.
    """
    yield "D", DELETE, state
    if symbol == "x":
        return
    late = CUT_OFF if symbol.isupper() else 0
    if symbol.lower() == "s" and state == _START:
        yield "K", late, _SYSTEM
    elif symbol.lower() == ("a" if state == _USER else "u"):
        yield "K", late, _NEXT[state]
    yield ("a" if state == _USER else "u"), REROLE + late, _NEXT[state]


@lru_cache(maxsize=4096)
def _table(symbol: str, power: int) -> tuple[Costs, ...]:
    """Cheapest way from each state to each other one over ``2 ** power`` rows of one symbol."""
    if power:
        half = _table(symbol, power - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in range(4)) for b in range(4)) for a in range(4))
    table = [[_NEVER] * 4 for _ in range(4)]
    for first in range(4):
        state = first
        for inserted in range(3):
            for _, cost, after in _edits(symbol, state):
                table[first][after] = min(table[first][after], inserted * INSERT + cost)
            state = _NEXT[state]
    return tuple(tuple(row) for row in table)


def _before(table: tuple[Costs, ...], after: Costs) -> Costs:
    return tuple(min(row[b] + after[b] for b in range(4)) for row in table)


def _powers(n: int) -> list[int]:
    return [b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


@lru_cache(maxsize=4096)
def _unroll(symbol: str, power: int, state: int, after: Costs) -> tuple[str, int]:
    """(edits, last state) over ``2 ** power`` equal rows, given what each state costs after them."""
    if power:
        middle = _level(_before(_table(symbol, power - 1), after))
        left, state = _unroll(symbol, power - 1, state, middle)
        right, state = _unroll(symbol, power - 1, state, after)
        return left + right, state
    best, done = _before(_table(symbol, 0), after), ""
    while True:
        options = [(letter, to) for letter, cost, to in _edits(symbol, state) if cost + after[to] == best[state]]
        if options and options[0][0] == "D":
            return done + "D", state
        if INSERT + best[_NEXT[state]] == best[state]:
            done += "A" if state == _USER else "U"
            state = _NEXT[state]
            continue
        letter, to = options[0]
        return done + letter, to


def _level(costs: Costs) -> Costs:
    """The same costs with the least one at 0: choices depend on differences alone."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=65536)
def cheapest_edits(runs: str) -> tuple[int, str]:
    """(cost, edits) of runs such as ``s1 u1 x2 a1``.

    Edits are D, K, ``u`` or ``a`` for a changed role, and ``U`` or ``A`` for an
    inserted turn of a user or an assistant.
    """
    steps = [(r[0], int(r[1:])) for r in runs.split()]
    after, later = _AT_END, []
    for symbol, n in reversed(steps):
        for power in reversed(_powers(n)):
            later.append((symbol, power, _level(after)))
            after = _before(_table(symbol, power), after)
    state, edits = _START, []
    for symbol, power, costs in reversed(later):
        part, state = _unroll(symbol, power, state, costs)
        edits.append(part)
    while _AT_END[state]:
        edits.append("A" if state == _USER else "U")
        state = _NEXT[state]
    return after[_START], "".join(edits)


# -- rows ----------------------------------------------------------------------------------------
def marked_turns(turns: DataFrame) -> DataFrame:
    """Rows in order with their first fault: (conv_id, place, turn, role, text, fault, symbol, ...).

    ``fault`` is blank, duplicate, truncated or null; ``run`` numbers runs of one symbol;
    ``illegal`` marks a role that may not follow the one before; ``new_turn`` the first row of a turn number.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    by_turn = F.col("turn").asc_nulls_first()
    said = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn))
    rows = rows.repartition("conv_id").withColumn("said", said)
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("said") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    order = Window.partitionBy("conv_id").orderBy(by_turn, "role", "text", "said")
    before = F.lag("initial").over(order)
    changed = (F.col("symbol") != F.lag("symbol").over(order)).cast("int")
    return (rows.withColumn("fault", fault).withColumn("initial", initial).withColumn("symbol", symbol)
            .select("conv_id", F.row_number().over(order).alias("place"), "turn", "role", "text", "said", "fault", "symbol",
                    F.coalesce(changed, F.lit(0)).alias("changed"),
                    F.coalesce(~F.concat(before, "initial").isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
                    (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
            .withColumn("run", F.sum("changed").over(order)).drop("changed", "said"))


def _solved(runs: Column) -> Column:
    @F.pandas_udf("cost long, edits string")
    def solve(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(v) for v in values], columns=["cost", "edits"])

    return solve(runs)


def plan_repairs(marked: DataFrame) -> DataFrame:
    """Per conversation: counts of faults, the cost of its cheapest edits, and the edits (see ``cheapest_edits``)."""
    def faults(name: str) -> Column:
        return F.count_if(F.col("fault").eqNullSafe(F.lit(name))).alias(name)

    names = ("blank", "duplicate", "truncated")
    runs = marked.groupBy("conv_id", "run").agg(
        F.first("symbol").alias("symbol"), F.count("*").alias("n"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count_if("new_turn").alias("turns"), F.count_if("illegal").alias("illegal"), *[faults(n) for n in names])
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("run", "symbol", "n"))),
                                    lambda r: F.concat(r["symbol"], r["n"].cast("string"))), " ")
    gaps = F.max("high") - F.min("low") + 1 - F.sum("turns")
    per = runs.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"),
                                      *[F.sum(n).alias(n) for n in (*names, "illegal")], text.alias("runs"))
    return per.withColumn("plan", _solved(F.col("runs"))).select("conv_id", "gaps", *names, "illegal", "plan.cost", "plan.edits")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of the repaired conversations: (conv_id, place, step, edit, turn, role, text).

    ``place`` and ``step`` give their order.  Inserted turns have no turn number and an empty text.
    """
    # One piece of the edits belongs to each row: what is inserted before it, then what happens to it.
    pieces = plans.select(F.col("conv_id").alias("_conv"), F.posexplode(
        F.regexp_extract_all("edits", F.lit("[UA]*[DKua]|[UA]+$"), F.lit(0))).alias("_at", "_piece"))
    joined = pieces.join(marked, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_at") + 1 == F.col("place")), "left")
    letters = joined.select("_conv", "_at", "turn", "role", "text",
                            F.posexplode(F.split("_piece", "")).alias("step", "letter")).where("letter not in ('D', '')")
    inserted = F.col("letter").isin("U", "A")
    role = (F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role")))
    return letters.select(
        F.col("_conv").alias("conv_id"), (F.col("_at") + 1).alias("place"), "step",
        F.translate("letter", "UAua", "IIRR").alias("edit"), F.when(~inserted, F.col("turn")).alias("turn"),
        role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of all ``role:text`` joined by line ends, fed to the hash one by one."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            names, sums = [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is not None and conv == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        names.append(current)
                        sums.append(state.hexdigest())
                    current, state = conv, hashlib.sha256()
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.column(0).type), pa.array(sums, pa.string())],
                                             names=["conv_id", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([state.hexdigest()])],
                                             names=["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "place", "step")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
            .mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its repair, and a hash of the repaired text.

    ``conversations`` (conv_id) adds those that have no turns left; they cost nothing.
    """
    scratch = Scratch(turns.sparkSession, "turn_repair")
    marked = scratch.keep(marked_turns(turns), "marked")
    plans = scratch.keep(plan_repairs(marked), "plans")
    digests = _digests(repaired_turns(marked, plans)).withColumnRenamed("conv_id", "_hashed")
    ids = plans.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(plans.select("conv_id"))
    ids = ids.distinct().withColumnRenamed("conv_id", "_id")
    zero = F.lit(0).cast("long")
    return (ids.join(plans, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .join(digests, F.col("_id").eqNullSafe(F.col("_hashed")), "left")
            .select(F.col("_id").alias("conv_id"),
                    *[F.coalesce(c, zero).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    F.coalesce(F.translate("edits", "UAua", "IIRR"), F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256")))
