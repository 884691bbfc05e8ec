"""Incremental loading: high-water marks, keyed upserts and column sync.

These are the building blocks of the staged tables: a run reads only raw rows
above the stored table's high-water mark, reduces them to the latest row per
key and upserts them, deleting nothing.  Only one scalar (the mark) and a few
counts ever reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ridestar.operators.dedup import latest_per_key
from ridestar.operators.joins import broadcast_if_small

_PART = "__part"


def high_water_mark(target: DataFrame | None, cursor: str):
    """Greatest non-NULL cursor value of the stored table; None when absent or empty.

    A timestamp comes as microseconds since the epoch: as a Python datetime it
    would be ambiguous where the local clock is set back.
    """
    if target is None:
        return None
    top = F.max(cursor)
    return target.agg(F.unix_micros(top) if target.schema[cursor].dataType == TimestampType() else top).first()[0]


def rows_above(source: DataFrame, cursor: str, mark, lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows strictly above ``mark`` (all rows when there is no mark).

    With ``lookback`` the threshold is ``mark - lookback`` so late versions
    landing within that window are read again.
    """
    if mark is None:
        return source
    if source.schema[cursor].dataType != TimestampType():
        return source.where(F.col(cursor) > F.lit(mark if lookback is None else mark - lookback))
    if lookback is not None:
        mark -= lookback // dt.timedelta(microseconds=1)
    return source.where(F.col(cursor) > F.timestamp_micros(F.lit(mark)))


def align_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """``target`` with exactly the batch's columns and types.

    New batch columns appear as typed NULLs, columns the batch no longer has
    are dropped, and changed types are cast to the batch's type.
    """
    have = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for f in batch.schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] != f.dataType:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return target.select(*cols)


def merge_parts(parts: list[DataFrame], key: str, order: str | None = None, small: bool = False) -> DataFrame:
    """One table from its first rows and the parts that came later, each with one row per key.

    Of equal keys the row with the greatest ``order`` counts (see
    :func:`ridestar.operators.dedup.latest_per_key`), or that of the last part if
    ``order`` is None.  The last part sets the columns.  ``small`` says that the
    keys of the later parts may be broadcast: then the first rows, by far the
    most, are never shuffled.
    """
    first, *later = [align_columns(part, parts[-1]) for part in parts]
    changes = later[0].withColumn(_PART, F.lit(0))
    for i, part in enumerate(later[1:], 1):
        changes = changes.unionByName(part.withColumn(_PART, F.lit(i)))
    keys = changes.select(key).where(F.col(key).isNotNull()).distinct()
    keys = F.broadcast(keys) if small else keys
    if order is None and len(later) == 1:
        current = later[0]
    elif order is None:
        current = latest_per_key(changes, key, _PART, tie_break=[]).drop(_PART)
    else:
        current = latest_per_key(first.join(keys, key, "left_semi").select(*first.columns).unionByName(changes.drop(_PART)), key, order)
    return first.join(keys, key, "left_anti").select(*first.columns).unionByName(current)


def upsert(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows replace stored rows with the same key; new keys are added; nothing is deleted.

    The result has the batch's columns (see :func:`align_columns`).
    """
    if target is None:
        return batch
    keys = broadcast_if_small(batch.select(key).where(F.col(key).isNotNull()))
    kept = align_columns(target, batch).join(keys, key, "left_anti")
    return kept.unionByName(batch)


def guarded_upsert(target: DataFrame | None, batch: DataFrame, key: str, version: str,
                   tie_break: list[str] | None = None) -> DataFrame:
    """Upsert in which a stored row is replaced only by a row that ranks at least as high.

    Rows rank by ``version`` (NULL lowest), then, among equal versions, by
    the ``tie_break`` columns (default: all other columns) in the same order
    :func:`ridestar.operators.dedup.latest_per_key` uses.  So however batches
    are split, ordered or replayed, the table converges to the full load's
    rows.  ``batch`` must already hold one row per key.
    """
    if target is None:
        return batch
    if tie_break is None:
        tie_break = [c for c in batch.columns if c not in (key, version)]
    aligned = align_columns(target, batch)
    stored = aligned.select(F.col(key), F.col(version).alias("__sv"), F.struct(*tie_break).alias("__st"),
                            F.lit(True).alias("__stored"))
    cand = batch.join(stored, key, "left")
    new_v, old_v = F.col(version), F.col("__sv")
    newer = (new_v > old_v) | (new_v.isNotNull() & old_v.isNull())
    # latest_per_key keeps the smallest tie-break tuple among equal versions.
    tied_and_first = new_v.eqNullSafe(old_v) & (F.struct(*tie_break) <= F.col("__st"))
    winners = cand.where(F.col("__stored").isNull() | newer | tied_and_first).drop(
        "__stored", "__sv", "__st")
    keys = broadcast_if_small(winners.select(key))
    kept = aligned.join(keys, key, "left_anti")
    return kept.unionByName(winners)


@dataclass(frozen=True)
class UpsertCounts:
    rows_before: int
    rows_inserted: int
    rows_replaced: int
    rows_after: int


def upsert_counts(target: DataFrame | None, batch: DataFrame, key: str) -> tuple[int, int, int]:
    """(rows_before, inserted, replaced) of upserting ``batch`` (one row per key) into ``target``."""
    if target is None:
        return 0, batch.count(), 0
    stored = target.select(key).withColumn("__stored", F.lit(True))
    r = (
        batch.select(key).join(stored, key, "left")
        .agg(F.count_if(F.col("__stored").isNull()).alias("ins"),
             F.count_if(F.col("__stored")).alias("rep"))
        .first()
    )
    return target.count(), r["ins"], r["rep"]
