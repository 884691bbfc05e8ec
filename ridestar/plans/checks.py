"""Data-quality checks as Spark jobs.

Row-level checks of one table share one scan: every row emits a small
``(check, value)`` item for each check it fails, items are pre-aggregated
per map task, and a second tiny aggregation turns them into one failure
count per check.  Only those counts (one row per check) reach the Spark
driver.  Relationship checks pre-aggregate the child values before the
anti-join with the parent keys, so a hot foreign key costs one row per task.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridestar.plans.declared_checks import (
    ALL_CHECKS,
    DRIVER_STATUSES,
    EVENT_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_PROVIDERS,
    PAYMENT_STATUSES,
    RAW_CHECKS,
    TRIP_STATUSES,
)
from ridestar.operators.history import scd2_merge
from ridestar.plans.history import HISTORY_TABLE
from ridestar.plans.models import RawModels
from ridestar.plans.pipeline import build_star
from ridestar.plans.staging import clean_drivers
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import KEYS
from ridestar.sources.store import TableStore, new_run_folder

CHECK_RESULT_SCHEMA = ("layer string, table_name string, check_type string, column_name string, "
                       "failures bigint, status string")

_ITEM = "__item"


def _status(failures: Column) -> Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def _item(check_idx: int, fails: Column, value: Column | None = None) -> Column:
    v = F.lit("") if value is None else value.cast("string")
    return F.when(fails, F.struct(F.lit(check_idx).alias("i"), v.alias("v")))


def _fails(kind: str, col: str, arg: object) -> Column:
    """Whether a row fails a check; for ``unique``, whether its value counts at all."""
    if kind in ("not_null", "unique"):
        fails = F.col(col).isNull() if kind == "not_null" else F.col(col).isNotNull()
        return fails & F.coalesce(F.expr(arg), F.lit(False)) if arg else fails
    if kind == "accepted_values":
        return F.col(col).isNotNull() & ~F.col(col).isin(list(arg))
    if kind == "accepted_range":
        return F.coalesce(~F.col(col).between(*arg), F.lit(False))
    if kind == "rows":
        return F.coalesce(F.expr(arg), F.lit(False))
    raise ValueError(f"unknown check type {kind}")


def write_checked(store: TableStore, layer: str, table: str, df: DataFrame, checks: list[tuple],
                  known: dict[int, int]) -> DataFrame:
    """Write a table and count, in the same pass, the rows that fail its declared checks.

    Adds the failures to ``known`` by the place of the check in ``checks``.
    What one row cannot tell stays open: repeated keys, missing parents, and how many
    different values lie outside a list (unless there are none).
    """
    mine = [(i, kind, col, arg) for i, (lay, tab, kind, col, arg) in enumerate(checks)
            if (lay, tab) == (layer, table) and kind not in ("unique", "relationships")]
    if not mine:
        return store.write(f"{layer}_{table}", df)
    counted = Observation(f"{layer}_{table}")
    out = store.write(f"{layer}_{table}", df.observe(
        counted, *[F.count_if(_fails(kind, col, arg)).alias(str(i)) for i, kind, col, arg in mine]))
    known.update({i: counted.get[str(i)] for i, kind, _, _ in mine if kind != "accepted_values" or not counted.get[str(i)]})
    return out


def repeated_values(df: DataFrame, idx: int, col: str, arg: object) -> DataFrame:
    """(id, failures) of one ``unique`` check: how many values occur in more than one row that counts."""
    return (df.where(_fails("unique", col, arg)).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .agg(F.lit(idx).alias("i"), F.count(F.lit(1)).alias("failures")))


def table_check_failures(df: DataFrame, checks: list[tuple[int, str, str, object]]) -> DataFrame:
    """Failure counts of one table's checks.

    ``checks`` holds (id, type, column, argument) with types ``not_null``,
    ``unique``, ``accepted_values``, ``accepted_range`` and ``rows``.
    Returns (id, failures) for checks with at least one failure.

    Row-level checks share one scan.  Nearly every row counts for a ``unique``
    check, so each of those groups its own column instead, read alone.
    """
    items = [_item(idx, _fails(kind, col, arg), F.col(col) if kind == "accepted_values" else None)
             for idx, kind, col, arg in checks if kind != "unique"]
    failures = df.sparkSession.createDataFrame([], "i int, failures bigint")
    if items:
        exploded = df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias(_ITEM))
        per_value = exploded.groupBy(F.col(f"{_ITEM}.i").alias("i"), F.col(f"{_ITEM}.v").alias("v")).count()
        is_values = F.col("i").isin([i for i, kind, _, _ in checks if kind == "accepted_values"] or [-1])
        failures = per_value.groupBy("i").agg(
            F.sum(F.when(is_values, F.lit(1).cast("bigint")).otherwise(F.col("count"))).alias("failures"))
    for idx, kind, col, arg in checks:
        if kind == "unique":
            failures = failures.unionByName(repeated_values(df, idx, col, arg))
    return failures.where(F.col("failures") > 0)


def orphan_values(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows carrying each."""
    values = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("value")).count()
    parents = parent.select(F.col(parent_col).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(parents, "value", "left_anti").withColumnRenamed("count", "row_count")


def run_checks(spark: SparkSession, tables: dict[tuple[str, str], DataFrame],
               checks: list[tuple] = ALL_CHECKS, known: dict[int, int] | None = None) -> DataFrame:
    """Run declared checks against ``tables`` keyed by (layer, table); one row per check.

    ``known`` holds failures that were counted before (see :func:`write_checked`), by the place of the check.
    """
    known = known or {}
    declared = [(i, *c) for i, c in enumerate(checks)]
    by_table = defaultdict(list)
    rel_parts = []
    for i, layer, table, kind, col, arg in declared:
        if i in known:
            continue
        if kind == "relationships":
            parent_table, parent_col = arg
            orphans = orphan_values(tables[(layer, table)], col, tables[(layer, parent_table)], parent_col)
            rel_parts.append(orphans.agg(F.lit(i).alias("i"),
                                         F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("failures")))
        else:
            by_table[(layer, table)].append((i, kind, col, arg))
    parts = [table_check_failures(tables[t], cs) for t, cs in by_table.items()] + rel_parts
    failures = spark.createDataFrame(list(known.items()), "i int, failures bigint")
    for p in parts:
        failures = failures.unionByName(p)
    listing = spark.createDataFrame(
        [(i, layer, table, kind, col) for i, layer, table, kind, col, _ in declared],
        "i int, layer string, table_name string, check_type string, column_name string")
    out = F.broadcast(listing).join(failures, "i", "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint"))
    return out.withColumn("status", _status(F.col("failures"))).orderBy("i").drop("i")


# -- raw table checks ---------------------------------------------------------

RAW_TABLES = ["trips", "drivers", "riders", "payments", "driver_status_events", "cities"]


def run_raw_source_tests(spark: SparkSession, raw_root: str) -> DataFrame:
    """The checks declared on the raw sources: one row per check with failures and pass/fail."""
    tables = {("raw", t): read_raw(spark, raw_root, t) for t in RAW_TABLES}
    return run_checks(spark, tables, RAW_CHECKS).select(
        "check_type", "table_name", "column_name", "failures", "status")


def run_check_not_null_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """NULL counts of every column the raw tables declare as required (one aggregate per table)."""
    parts = []
    by_table = defaultdict(list)
    for _, table, kind, col, _ in RAW_CHECKS:
        if kind == "not_null":
            by_table[table].append(col)
    for table, cols in by_table.items():
        df = read_raw(spark, raw_root, table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_count")) for c in cols])).alias("s")).select("s.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("null_count")))


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).count()
            .where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", F.col("count").alias("row_count")))


def run_check_duplicate_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Key values occurring in more than one raw row, per table."""
    parts = [duplicate_keys(read_raw(spark, raw_root, t), t, KEYS[t][0]) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ACCEPTED_VALUE_LISTS = {
    "trips": {"status": TRIP_STATUSES, "payment_method": PAYMENT_METHODS},
    "drivers": {"driver_status": DRIVER_STATUSES},
    "payments": {"payment_status": PAYMENT_STATUSES, "payment_provider": PAYMENT_PROVIDERS},
    "driver_status_events": {"status": EVENT_STATUSES},
}


def accepted_value_violations(df: DataFrame, layer: str, table: str, lists: dict[str, list[str]]) -> DataFrame:
    """Values outside the allowed lists (exact comparison; NULL passes), with row counts; one scan."""
    items = [
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(vals),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, vals in lists.items()
    ]
    exploded = df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("s")).select("s.*")
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name", "value", "row_count")


def run_check_accepted_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """Category values outside the declared lists, in the raw tables and after staging."""
    m = RawModels(spark, raw_root)
    staged = {"trips": m.staged_trips, "drivers": m.staged_drivers, "payments": m.staged_payments,
              "driver_status_events": m.staged_events}
    parts = []
    for table, lists in ACCEPTED_VALUE_LISTS.items():
        parts.append(accepted_value_violations(m.raw(table), "raw", table, lists))
        parts.append(accepted_value_violations(staged[table], "staged", table, lists))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RELATIONSHIPS = [
    ("trips", "rider_id", "riders", "rider_id"),
    ("trips", "driver_id", "drivers", "driver_id"),
    ("trips", "city_id", "cities", "city_id"),
    ("drivers", "city_id", "cities", "city_id"),
    ("payments", "trip_id", "trips", "trip_id"),
    ("driver_status_events", "driver_id", "drivers", "driver_id"),
]


def run_check_orphan_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Staged foreign-key values with no staged parent, for the six declared relationships."""
    m = RawModels(spark, raw_root)
    staged = {"trips": m.staged_trips, "drivers": m.staged_drivers, "payments": m.staged_payments,
              "driver_status_events": m.staged_events, "riders": m.staged_riders, "cities": m.staged_cities}
    parts = []
    for child, col, parent, pcol in RELATIONSHIPS:
        parts.append(orphan_values(staged[child], col, staged[parent], pcol).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Freshness limits per source: (loaded-at column, warn after hours, error after hours).
FRESHNESS_LIMITS = {
    "trips": ("updated_at", 2, 2),
    "drivers": ("updated_at", 4, 8),
    "riders": ("created_at", 4, 8),
    "payments": ("created_at", 3, 6),
    "driver_status_events": ("event_timestamp", 2, 4),
}


def run_source_freshness(spark: SparkSession, raw_root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Per raw source: newest load time, its age in hours and pass / warn / error."""
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    parts = []
    for table, (col, warn, error) in FRESHNESS_LIMITS.items():
        parts.append(read_raw(spark, raw_root, table).agg(F.max(col).alias("max_loaded_at")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("loaded_at_column"), "max_loaded_at",
            F.lit(warn).alias("_warn"), F.lit(error).alias("_error")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(now_col) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3_600_000_000.0)
    out = out.withColumn("age_hours", age)
    status = (F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > F.col("_error")), "error")
              .when(F.col("age_hours") > F.col("_warn"), "warn").otherwise("pass"))
    return out.withColumn("status", status).select(
        "table_name", "loaded_at_column", "max_loaded_at", "age_hours", "status")


# -- assertions over models ---------------------------------------------------

def negative_revenue(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("is_revenue_realised") & (F.col("net_revenue") < 0)).select("trip_id", "net_revenue")


def non_positive_duration(fct: DataFrame) -> DataFrame:
    return fct.where((F.col("trip_status") == "completed") & (F.col("trip_duration_minutes") <= 0)).select(
        "trip_id", "trip_duration_minutes", "pickup_at", "dropoff_at")


def unpaid_completed_trips(fct: DataFrame, include_missing: bool = False) -> DataFrame:
    """Completed trips whose collapsed payment status is not success.

    By default, as declared, trips without any payment record (NULL status)
    are not reported; ``include_missing`` adds them.
    """
    status = F.col("payment_status")
    unpaid = status.isNotNull() & (status != "success")
    if include_missing:
        unpaid = status.isNull() | unpaid
    return fct.where((F.col("trip_status") == "completed") & unpaid).select(
        "trip_id", "trip_status", "payment_status", "payment_availability")


def completed_without_duration(enriched: DataFrame) -> DataFrame:
    """Completed trips with both times but no duration: dropoff not after pickup."""
    return enriched.where(
        (F.col("status") == "completed") & F.col("pickup_at").isNotNull() & F.col("dropoff_at").isNotNull()
        & F.col("trip_duration_minutes").isNull()
    ).select("trip_id", "pickup_at", "dropoff_at")


def run_test_negative_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    return negative_revenue(RawModels(spark, raw_root).unflagged_trips)


def run_test_non_positive_duration(spark: SparkSession, raw_root: str) -> DataFrame:
    return non_positive_duration(RawModels(spark, raw_root).unflagged_trips)


def run_test_unpaid_completed_trips(spark: SparkSession, raw_root: str) -> DataFrame:
    return unpaid_completed_trips(RawModels(spark, raw_root).unflagged_trips)


def run_completed_trips_without_successful_payment(spark: SparkSession, raw_root: str) -> DataFrame:
    return unpaid_completed_trips(RawModels(spark, raw_root).unflagged_trips, include_missing=True)


def run_check_completed_trip_duration(spark: SparkSession, raw_root: str) -> DataFrame:
    return completed_without_duration(RawModels(spark, raw_root).enriched)


def run_declared_tests(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """All declared checks across raw, staged, intermediate, mart and history tables.

    Every table is built once, from the stored tables before it, and checked while it is written.
    """
    store = TableStore(spark, new_run_folder(spark, "declared_tests"))
    known: dict[int, int] = {}

    def put(layer: str, table: str, df: DataFrame) -> DataFrame:
        return write_checked(store, layer, table, df, ALL_CHECKS, known)

    raw = {t: read_raw(spark, raw_root, t) for t in RAW_TABLES}
    tables = build_star(raw, put, as_of) | {("raw", t): df for t, df in raw.items()}
    history = scd2_merge(None, clean_drivers(raw["drivers"]), "driver_id", "updated_at")
    tables["history", HISTORY_TABLE] = put("history", HISTORY_TABLE, history)
    return run_checks(spark, tables, ALL_CHECKS, known)


# -- the same results in DuckDB SQL (bodies over a ``fct`` or ``enriched`` view) ----------------

NEGATIVE_REVENUE_BODY = "select trip_id, net_revenue from fct where is_revenue_realised and net_revenue < 0"

NON_POSITIVE_DURATION_BODY = (
    "select trip_id, trip_duration_minutes, pickup_at, dropoff_at from fct "
    "where trip_status = 'completed' and trip_duration_minutes <= 0")

UNPAID_COMPLETED_BODY = (
    "select trip_id, trip_status, payment_status, payment_availability from fct "
    "where trip_status = 'completed' and payment_status is not null and payment_status <> 'success'")

NO_SUCCESSFUL_PAYMENT_BODY = (
    "select trip_id, trip_status, payment_status, payment_availability from fct "
    "where trip_status = 'completed' and (payment_status is null or payment_status <> 'success')")

COMPLETED_WITHOUT_DURATION_BODY = (
    "select trip_id, pickup_at, dropoff_at from enriched where status = 'completed' "
    "and pickup_at is not null and dropoff_at is not null and trip_duration_minutes is null")
