"""The scheduled run: take in newly landed rows and bring every table of the star schema up to date.

A run compares with the tables as the last finished run left them, whose
versions it finds in the store, and rebuilds only what new rows touch:

* trips that are new, have a newer version, or gained or lost a payment;
* the totals of their drivers and riders, before and after the change;
* the online hours of drivers with new status events.

All trips are built anew only where every one of them is affected: when the
surge threshold or a city moved.  Days since the last trip follow from the
stored date of that trip, so a new reporting day reads no trips.  The list of
versions is written last; a run that stopped before is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import days_between
from ridestar.operators.joins import broadcast_if_small
from ridestar.plans import drivers, marts, pipeline, riders, staging, trips
from ridestar.plans.loads import INCREMENTAL_TABLES, staged_name
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import KEYS
from ridestar.sources.store import TableStore, new_run_folder

RUNS = "finished_runs"
CHANGES = "changed_rows"
CHANGE_SCHEMA = "table_name string, row_key bigint, change string"


def _of(rows: DataFrame, keys: DataFrame | None, key: str) -> DataFrame:
    """The rows of these keys, NULL included; all rows if ``keys`` is None."""
    if keys is None:
        return rows
    return rows.join(keys, rows[key].eqNullSafe(keys[key]), "left_semi")


def _keys(key: str, *frames: DataFrame) -> DataFrame:
    """The distinct keys of some tables."""
    out = frames[0].select(key)
    for f in frames[1:]:
        out = out.unionByName(f.select(key))
    return broadcast_if_small(out.distinct())


def _renewed(old: DataFrame, fresh: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``old`` with all rows of these keys replaced by ``fresh``; keys without fresh rows vanish."""
    return old.join(keys, old[key].eqNullSafe(keys[key]), "left_anti").unionByName(fresh)


def _on_day(summary: DataFrame, as_of: dt.date | str | None, **flags: Column) -> DataFrame:
    """A summary with its recency columns as they are on the reporting day."""
    days = days_between(drivers.as_of_date(as_of), F.col("last_trip_date"))
    return summary.withColumn("days_since_last_trip", days).withColumns(flags).select(*summary.columns)


def _changes(name: str, key: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """(table_name, row_key, change) of the rows of ``new`` that ``old`` lacks or holds with other values."""
    old = old.select(F.col(key).alias("_key"), F.struct(*[F.col(c) for c in new.columns]).alias("_old"))
    rows = new.select(F.col(key).alias("row_key"), F.struct(*new.columns).alias("_new"))
    change = F.when(F.col("_key").isNull(), "inserted").when(~F.col("_new").eqNullSafe(F.col("_old")), "updated")
    return (rows.join(old, F.col("row_key") == F.col("_key"), "left").withColumn("change", change).where("change is not null")
            .select(F.lit(name).alias("table_name"), "row_key", "change"))


def finish_run(store: TableStore) -> None:
    """Note the current versions of all tables as those of a finished run."""
    now = [(name, store.current_version(name)) for name in pipeline.STAR_TABLES]
    store.write(RUNS, store.spark.createDataFrame(now, "table_name string, version bigint"))


def update_star_schema(store: TableStore, raw: dict[str, DataFrame], as_of: dt.date | str | None = None) -> DataFrame:
    """Bring the fifteen tables in ``store`` up to date with the raw tables; return the mart rows that changed.

    ``store`` must hold the tables of a full refresh followed by :func:`finish_run`.
    """
    work = TableStore(store.spark, new_run_folder(store.spark, "update_star_schema"))
    seen = {r["table_name"]: r["version"] for r in store.read(RUNS).collect()}
    before = {name: store.read(name, below=version + 1) for name, version in seen.items()}
    for t in INCREMENTAL_TABLES:
        pipeline.add_rows(store, t, pipeline.new_rows(store, t, raw[t]))
    now, added, replaced = {}, {}, {}
    for t in INCREMENTAL_TABLES:
        name, key = staged_name(t), KEYS[t][0]
        now[t], rows = store.read(name), store.added_since(name, seen[name])
        added[t] = now[t] if rows is None else rows
        replaced[t] = _of(before[name], _keys(key, added[t]), key)

    # Statistics over all trips, and cities.
    cities = staging.stage_cities(raw["cities"])
    name = staged_name("trips")
    counts = pipeline.current_counts(store, store.added_since(name, seen[name]), seen[name], f"count-{seen[name]}",
                                     f"count-{store.current_version(name)}")
    thresholds = store.write("surge_thresholds", trips.thresholds_from_counts(counts))
    same_p99 = before["surge_thresholds"].first()["p99_surge"] == thresholds.first()["p99_surge"]
    all_trips = not same_p99 or not marts.dim_cities(cities).exceptAll(before["dim_cities"]).isEmpty()

    # Tables with a row for each trip.
    touched = None if all_trips else broadcast_if_small(work.write("touched_trips", _keys(
        "trip_id", added["trips"], added["payments"], replaced["payments"])))
    def put(name: str, rows: DataFrame) -> DataFrame:
        return store.write(name, rows) if all_trips else store.append(name, rows, "trip_id")

    enriched = put("trips_enriched", trips.enrich_trips(_of(now["trips"], touched, "trip_id"), cities))
    priced = work.write("priced_trips", trips.priced_trips(enriched, _of(now["payments"], touched, "trip_id"), thresholds))
    fact = trips.fact_columns(priced)
    pipeline.validate_key(fact, "trip_id", "fct_trips")
    for name, rows in {"trips_flagged": trips.flagged_columns(priced), "trips_revenue": trips.revenue_columns(priced),
                       "fct_trips": fact}.items():
        put(name, rows)
    enriched = store.read("trips_enriched")

    # Totals of the drivers and riders touched.
    city_moved = [enriched] if all_trips else []
    ids = _keys("driver_id", added["trips"], replaced["trips"], *city_moved)
    old = _on_day(before["driver_trip_summary"], as_of,
                  is_churned=F.coalesce(F.col("days_since_last_trip") > drivers.CHURN_AFTER_DAYS, F.lit(False)))
    summary = store.write("driver_trip_summary", _renewed(
        old, drivers.driver_trip_summary(_of(enriched, ids, "driver_id"), as_of), ids, "driver_id"))
    ids = _keys("driver_id", added["driver_status_events"], replaced["driver_status_events"])
    sessions = drivers.online_sessions(_of(now["driver_status_events"], ids, "driver_id"))
    activity = store.write("driver_activity", _renewed(before["driver_activity"], drivers.driver_activity(sessions), ids, "driver_id"))
    ids = _keys("rider_id", added["trips"], replaced["trips"], added["riders"], *city_moved)
    old = _on_day(before["rider_lifetime_value"], as_of,
                  is_active=F.coalesce(F.col("days_since_last_trip") <= riders.ACTIVE_WITHIN_DAYS, F.lit(False)))
    value = store.write("rider_lifetime_value", _renewed(old, riders.rider_lifetime_value(
        _of(enriched, ids, "rider_id"), _of(now["riders"], ids, "rider_id"), as_of), ids, "rider_id"))

    dims = {"dim_drivers": marts.dim_drivers(staging.stage_drivers(raw["drivers"]), summary, activity),
            "dim_riders": marts.dim_riders(value), "dim_cities": marts.dim_cities(cities)}
    dims = {name: pipeline.write_mart(store, name, df) for name, df in dims.items()}
    changes = _changes("fct_trips", "trip_id", _of(before["fct_trips"], touched, "trip_id"), fact)
    for name in ("dim_drivers", "dim_riders"):
        changes = changes.unionByName(_changes(name, pipeline.MART_KEYS[name], before[name], dims[name]))
    changes = store.write(CHANGES, changes)
    finish_run(store)
    return changes


def run_update_star_schema(spark: SparkSession, raw_root: str, store: TableStore, as_of: dt.date | str | None = None) -> DataFrame:
    """Take in what has landed under ``raw_root`` since the last run on ``store``."""
    return update_star_schema(store, {t: read_raw(spark, raw_root, t) for t in pipeline.STAGES}, as_of)
