"""Incremental loading of the staged tables.

A load run of one table:

1. reads the stored table's high-water mark (one scalar);
2. takes the raw rows whose cursor is strictly above the mark (all rows for
   a new or empty table; ``lookback`` re-reads a window below the mark);
3. cleans them and keeps the latest row per key;
4. adds them to the table as a part, with the batch's columns.

Readers get the latest row of every key over all parts, so an older row never
replaces a newer one.  A run writes as much as its batch holds.  A rerun after a
stop reads the same batch again and ends with the same table.  Rows landing
late at or below the mark are missed until a full reload, as with any strict
cursor; :func:`late_version_loss` measures that loss and ``lookback`` bounds it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import utc_date
from ridestar.operators.dedup import latest_per_key
from ridestar.operators.incremental import (
    high_water_mark,
    rows_above,
    upsert_counts,
)
from ridestar.plans.staging import CLEANERS
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import KEYS
from ridestar.sources.store import TableStore, new_run_folder

INCREMENTAL_TABLES = ["trips", "payments", "riders", "driver_status_events"]


def staged_name(table: str) -> str:
    return f"staged_{table}"


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_before: int
    rows_inserted: int
    rows_replaced: int
    rows_after: int


def load_table(store: TableStore, table: str, raw: DataFrame, lookback: dt.timedelta | None = None,
               count: bool = False, step: str | None = None) -> LoadResult | None:
    """One incremental run of ``table`` from the raw rows in ``raw``; adds one part to the stored table.

    ``count`` also reports how many keys were inserted and replaced.  A named ``step`` runs once.
    """
    key, cursor = KEYS[table]
    name = staged_name(table)
    mark = high_water_mark(store.read_all(name, cursor), cursor)
    batch = latest_per_key(CLEANERS[table](rows_above(raw, cursor, mark, lookback)), key, cursor)
    if count:
        before, inserted, replaced = upsert_counts(store.read(name), batch, key)
    store.append(name, batch, key, cursor, step)
    return LoadResult(table, before, inserted, replaced, store.row_count(name)) if count else None


def load_from_raw(spark: SparkSession, raw_root: str, store: TableStore, table: str) -> DataFrame:
    """Run one incremental load of ``table`` from the raw folder and return the stored table."""
    load_table(store, table, read_raw(spark, raw_root, table))
    return store.read(staged_name(table))


def load_all(spark: SparkSession, raw_root: str, store: TableStore,
             tables: list[str] | None = None, raw: dict[str, DataFrame] | None = None) -> DataFrame:
    """The regular production run: load every incremental source and report what changed.

    Returns one row per table: rows before, keys inserted, keys replaced, rows after.
    """
    results = []
    for t in tables or INCREMENTAL_TABLES:
        src = raw[t] if raw is not None else read_raw(spark, raw_root, t)
        results.append(load_table(store, t, src, count=True))
    return spark.createDataFrame(
        [(r.table_name, r.rows_before, r.rows_inserted, r.rows_replaced, r.rows_after) for r in results],
        "table_name string, rows_before bigint, rows_inserted bigint, rows_replaced bigint, rows_after bigint",
    )


def _full_load(spark: SparkSession, raw_root: str, table: str, job: str) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, job))
    return load_from_raw(spark, raw_root, store, table)


def run_stage_trips_incremental(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load raw trips into a new staged trips table (a first run loads everything)."""
    return _full_load(spark, raw_root, "trips", "stage_trips")


def run_stage_payments_incremental(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load raw payments into a new staged payments table."""
    return _full_load(spark, raw_root, "payments", "stage_payments")


def run_stage_riders_incremental(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load raw riders into a new staged riders table."""
    return _full_load(spark, raw_root, "riders", "stage_riders")


def run_stage_driver_events_incremental(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load raw driver status events into a new staged events table."""
    return _full_load(spark, raw_root, "driver_status_events", "stage_driver_events")


# -- backfill -----------------------------------------------------------------

_MONTH = "__load_month"


def backfill_by_month(spark: SparkSession, raw: DataFrame, store: TableStore, table: str = "trips") -> DataFrame:
    """Backfill a staged table one calendar month (UTC) of its cursor at a time, oldest first.

    The raw rows are first written once, partitioned by month, so each run
    reads only its own month (partition pruning) instead of rescanning the
    raw table.  Each run commits its part, which carries the month's name, before
    the next starts; a restarted backfill goes on with the first month that has
    none.  Rows with a NULL cursor go into a final run, where the strict cursor
    loads them only into an empty table.
    """
    _, cursor = KEYS[table]
    landing_name = f"backfill_input_{table}"
    landed = store.read(landing_name)
    if landed is None:
        landed = store.write(
            landing_name,
            raw.withColumn(_MONTH, F.date_format(utc_date(cursor), "yyyy-MM")),
            partition_by=[_MONTH],
        )
    months = [r[0] for r in landed.select(_MONTH).distinct().where(F.col(_MONTH).isNotNull())
              .orderBy(_MONTH).collect()]
    for m in months + [None]:
        step = f"month-{m or 'none'}"
        if store.applied(staged_name(table), step) is not None:
            continue
        part = landed.where(F.col(_MONTH).isNull() if m is None else F.col(_MONTH) == m).drop(_MONTH)
        load_table(store, table, part, step=step)
    return store.read(staged_name(table))


def run_backfill_staged_trips_monthly(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> DataFrame:
    """Backfill staged trips month by month through the incremental loader; a given ``store`` is continued."""
    store = store or TableStore(spark, new_run_folder(spark, "backfill_trips"))
    return backfill_by_month(spark, read_raw(spark, raw_root, "trips"), store, "trips")


# -- late rows ----------------------------------------------------------------

def late_version_loss(loaded: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Trips whose loaded row is missing or older than their latest raw version.

    Compares the incrementally loaded staged trips with the latest raw
    ``updated_at`` per trip (an aggregate, so partial aggregation absorbs hot
    keys).  Ties at equal ``updated_at`` are not misses.
    """
    latest = (raw_trips.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
              .agg(F.max("updated_at").alias("latest_updated_at")))
    got = loaded.select("trip_id", F.col("updated_at").alias("loaded_updated_at"), F.lit(True).alias("__loaded"))
    j = latest.join(got, "trip_id", "left")
    # A loaded row may lack updated_at itself: then any dated version is newer.
    newer = F.col("latest_updated_at").isNotNull() & (
        F.col("loaded_updated_at").isNull() | (F.col("loaded_updated_at") < F.col("latest_updated_at")))
    return j.where(F.col("__loaded").isNull() | newer).select("trip_id", "loaded_updated_at", "latest_updated_at")
