"""Building and storing the star schema.

``full_refresh`` rebuilds every staged, intermediate and mart table from the
raw tables in dependency order.  Each layer is written as a new table version
and the next layer reads the stored files, so every model is computed once
and lineage stays short.  ``refresh_fct_trips`` brings a stored fact up to
date after new trip and payment rows land, rebuilding only the affected
trips unless the surge threshold moved.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.dedup import latest_per_key
from ridestar.operators.incremental import high_water_mark, rows_above
from ridestar.operators.joins import broadcast_if_small
from ridestar.plans import drivers, marts, riders, staging, trips
from ridestar.plans.loads import staged_name
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import KEYS, PAYMENTS
from ridestar.sources.store import TableStore, new_run_folder, shared_work_root


def validate_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when ``key`` is NULL or repeated in ``df`` (one aggregate; only two counts reach the driver)."""
    r = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"),
               (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats")).first()
    if r["nulls"] or r["repeats"]:
        raise ValueError(f"{table}.{key}: {r['nulls']} NULL and {r['repeats']} repeated values")


def mart_store(spark: SparkSession, raw_root: str) -> TableStore:
    """The place of the marts built from ``raw_root``: the same one on every run, under the shared work folder."""
    return TableStore(spark, f"{shared_work_root(spark)}/ridestar/marts/{zlib.crc32(raw_root.encode()):08x}")


def write_mart(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace a mart; the old one stays current if the new one's key is NULL or repeated anywhere."""
    return store.write(name, df, check=lambda written: validate_key(written, MART_KEYS[name], name))


def run_build_fct_trips(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> DataFrame:
    """Build the trip fact from raw trips, cities and payments and replace the stored one."""
    from ridestar.plans.models import fact_models

    return write_mart(store or mart_store(spark, raw_root), "fct_trips", fact_models(spark, raw_root).fct_trips)


def run_build_dim_drivers(spark: SparkSession, raw_root: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    from ridestar.plans.models import RawModels

    return write_mart(store or mart_store(spark, raw_root), "dim_drivers", RawModels(spark, raw_root, as_of).dim_drivers)


def run_build_dim_riders(spark: SparkSession, raw_root: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    from ridestar.plans.models import RawModels

    return write_mart(store or mart_store(spark, raw_root), "dim_riders", RawModels(spark, raw_root, as_of).dim_riders)


def run_build_dim_cities(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> DataFrame:
    from ridestar.plans.models import RawModels

    return write_mart(store or mart_store(spark, raw_root), "dim_cities", RawModels(spark, raw_root).dim_cities)


# -- full refresh ---------------------------------------------------------------

STAR_TABLES = [
    "staged_trips", "staged_payments", "staged_riders", "staged_driver_status_events",
    "trips_enriched", "surge_thresholds", "trips_flagged", "trips_revenue", "driver_trip_summary",
    "driver_activity", "rider_lifetime_value", "fct_trips", "dim_drivers", "dim_riders", "dim_cities",
]

STAGES = {
    "trips": staging.stage_trips, "payments": staging.stage_payments, "riders": staging.stage_riders,
    "driver_status_events": staging.stage_driver_status_events, "drivers": staging.stage_drivers, "cities": staging.stage_cities,
}

MART_KEYS = {"fct_trips": "trip_id", "dim_drivers": "driver_id", "dim_riders": "rider_id", "dim_cities": "city_id"}


def build_star(raw: dict[str, DataFrame], put: Callable[[str, str, DataFrame], DataFrame],
               as_of: dt.date | str | None = None) -> dict[tuple[str, str], DataFrame]:
    """All tables from the six raw ones, by (layer, table), in dependency order, each made from what ``put`` returned for those before it.

    ``put(layer, table, df)`` stores a table and returns it read back.
    """
    made: dict[tuple[str, str], DataFrame] = {}

    def keep(layer: str, table: str, df: DataFrame) -> DataFrame:
        made[layer, table] = put(layer, table, df)
        return made[layer, table]

    staged = {t: keep("staged", t, clean(raw[t])) for t, clean in STAGES.items()}
    enriched = keep("intermediate", "trips_enriched", trips.enrich_trips(staged["trips"], staged["cities"]))
    thresholds = keep("intermediate", "surge_thresholds", trips.surge_thresholds(staged["trips"], exact=True))
    # Trips and payments are joined once; three tables are column choices of the result.
    priced = put("work", "priced_trips", trips.priced_trips(enriched, staged["payments"], thresholds))
    keep("intermediate", "trips_flagged", trips.flagged_columns(priced))
    keep("intermediate", "trips_revenue", trips.revenue_columns(priced))
    summary = keep("intermediate", "driver_trip_summary", drivers.driver_trip_summary(enriched, as_of))
    activity = keep("intermediate", "driver_activity", drivers.driver_activity(drivers.online_sessions(staged["driver_status_events"])))
    value = keep("intermediate", "rider_lifetime_value", riders.rider_lifetime_value(enriched, staged["riders"], as_of))
    keep("mart", "fct_trips", trips.fact_columns(priced))
    keep("mart", "dim_drivers", marts.dim_drivers(staged["drivers"], summary, activity))
    keep("mart", "dim_riders", marts.dim_riders(value))
    keep("mart", "dim_cities", marts.dim_cities(staged["cities"]))
    return made


def full_refresh(spark: SparkSession, raw_root: str, store: TableStore, as_of: dt.date | str | None = None,
                 raw: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild and write all fifteen tables; return (table_name, row_count) per table.

    Staged drivers and cities are small and recomputed from raw on read.
    Thresholds use exact percentiles so flags are reproducible.  Rerunning
    after a stop writes every table again as a new version and ends with the
    same contents.  A mart becomes current only after its key has been checked.
    ``raw`` gives the raw tables where they are not those under ``raw_root``.
    """
    rows = {}

    def put(layer: str, table: str, df: DataFrame) -> DataFrame:
        name = staged_name(table) if layer == "staged" else table
        if layer == "work":
            return work.write(table, df)
        if name not in STAR_TABLES:
            return df
        counted = Observation(name)
        df = df.observe(counted, F.count(F.lit(1)).alias("n"))
        out = write_mart(store, name, df) if layer == "mart" else store.write(name, df)
        rows[name] = counted.get["n"]
        return out

    work = TableStore(spark, new_run_folder(spark, "full_refresh"))
    build_star(raw or {t: read_raw(spark, raw_root, t) for t in STAGES}, put, as_of)
    return spark.createDataFrame([(name, rows[name]) for name in STAR_TABLES], "table_name string, row_count bigint")


def run_full_refresh_star_schema(spark: SparkSession, raw_root: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    return full_refresh(spark, raw_root, store or mart_store(spark, raw_root), as_of)


# -- incremental fact refresh --------------------------------------------------------

FACT = "fct_trips"
THRESHOLDS = "surge_thresholds"
COUNTS = "surge_counts"


def add_rows(store: TableStore, table: str, raw_batch: DataFrame, step: str | None = None) -> None:
    """Clean ``raw_batch`` and add it to the stored staged table; an older row never replaces a newer one."""
    key, cursor = KEYS[table]
    if not raw_batch.isEmpty():
        store.append(staged_name(table), latest_per_key(staging.CLEANERS[table](raw_batch), key, cursor), key, cursor, step)


def _touched(rows: DataFrame | None, by: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among those of ``by``."""
    keys = broadcast_if_small(by.select(key).distinct())
    return keys.limit(0) if rows is None else rows.join(keys, key, "left_semi")


def current_counts(store: TableStore, added: DataFrame | None, seen: int, last: str | None, step: str) -> DataFrame:
    """Trips of each surge multiplier: those of the step ``last``, changed by the trips added since version ``seen``.

    Where so much was added that the parts of the table were joined, one column of it is
    counted instead: finding the trips replaced would bring old and new ones together.
    """
    name = staged_name("trips")
    counts = store.written_by(COUNTS, last)
    if counts is None or added is None or store.in_one_piece(name):
        return store.write(COUNTS, trips.surge_counts(store.read(name)), step=step)
    key, cursor = KEYS["trips"]
    columns = [key, cursor, "surge_multiplier"]
    replaced = _touched(store.read(name, below=seen + 1), added, key).select(added.columns)
    now = latest_per_key(replaced.unionByName(added), key, cursor)
    changes = (now.select(*columns, F.lit(1).alias("n")).unionByName(replaced.select(*columns, F.lit(-1).alias("n")))
               .where(F.col("surge_multiplier").isNotNull()).select("surge_multiplier", F.col("n").cast("long")))
    counts = counts.unionByName(changes).groupBy("surge_multiplier").agg(F.sum("n").alias("n")).where("n != 0")
    return store.write(COUNTS, counts, step=step)


def update_fact(store: TableStore, raw_cities: DataFrame) -> DataFrame | None:
    """Bring the stored trip fact up to date with the stored staged trips and payments.

    The fact's last step names the versions of both tables that it was made from.
    What they gained since is all that counts, whichever job added it and
    however many runs stopped in between:

    1. affected trips are those added, and the trips of payments added or replaced;
    2. the number of trips of each surge multiplier changes by the added trips,
       and the exact surge thresholds follow from it;
    3. if p99 moved, or there is no fact yet, the whole fact is built; otherwise
       only the affected trips are built and added to it.

    No trip is ever deleted.  Returns None while there are no trips.
    """
    names = [staged_name("trips"), staged_name("payments")]
    current = [store.current_version(n) or 0 for n in names]
    if not current[0]:
        return None
    step = "trips-{}-payments-{}".format(*current)
    last = store.last_step(FACT)
    if last == step:
        return store.read(FACT)
    seen = [int(v) for v in re.fullmatch(r"trips-(\d+)-payments-(\d+)", last).groups()] if last else [0, 0]
    staged_trips, payments = (store.read(n) for n in names)
    if payments is None:
        payments = staging.stage_payments(store.spark.createDataFrame([], PAYMENTS))
        added_payments = payments
    else:
        added_payments = store.added_since(names[1], seen[1])
    added_trips = store.added_since(names[0], seen[0])

    counts = current_counts(store, added_trips, seen[0], last, step)
    thresholds = store.write(THRESHOLDS, trips.thresholds_from_counts(counts), step=step)
    before = store.written_by(THRESHOLDS, last)
    moved = before is None or before.first()["p99_surge"] != thresholds.first()["p99_surge"]
    cities = staging.stage_cities(raw_cities)
    if moved or added_trips is None or added_payments is None:
        store.write(FACT, trips.fct_trips(trips.enrich_trips(staged_trips, cities), payments, thresholds), step=step)
        return store.read(FACT)

    replaced = _touched(store.read(names[1], below=seen[1] + 1), added_payments, "payment_id")
    affected = added_trips.select("trip_id").unionByName(added_payments.select("trip_id"))
    if "trip_id" in replaced.columns:
        affected = affected.unionByName(replaced.select("trip_id"))
    affected = store.write("affected_trips", affected.where(F.col("trip_id").isNotNull()).distinct(), step=step)
    rebuilt = trips.fct_trips(trips.enrich_trips(_touched(staged_trips, affected, "trip_id"), cities),
                              _touched(payments, affected, "trip_id"), thresholds)
    store.append(FACT, rebuilt, "trip_id", step=step)
    return store.read(FACT)


def apply_trip_changes(store: TableStore, trips_batch: DataFrame, payments_batch: DataFrame,
                       raw_cities: DataFrame, step: str | None = None) -> DataFrame | None:
    """Add new raw trips and payments to the staged tables and bring the fact up to date; a named ``step`` adds them once."""
    add_rows(store, "trips", trips_batch, step)
    add_rows(store, "payments", payments_batch, step)
    return update_fact(store, raw_cities)


def new_rows(store: TableStore, table: str, raw: DataFrame) -> DataFrame:
    """Raw rows above the staged table's high-water mark, and rows without a time whose key is not stored yet."""
    key, cursor = KEYS[table]
    stored = store.read_all(staged_name(table), cursor)
    mark = None if stored is None else high_water_mark(stored, cursor)
    if mark is None:
        return raw
    untimed = raw.where(F.col(cursor).isNull() & F.col(key).isNotNull())
    known = _touched(store.read_all(staged_name(table), key), untimed, key).distinct()
    return rows_above(raw, cursor, mark).unionByName(untimed.join(known, key, "left_anti").select(raw.columns))


def refresh_fct_trips(store: TableStore, raw_trips: DataFrame, raw_payments: DataFrame,
                      raw_cities: DataFrame) -> DataFrame | None:
    """Load what is new in the raw trips and payments and bring the stored trip fact up to date.

    A run may stop anywhere: the next one loads what is still missing and
    updates the fact by everything added since it was last written.
    """
    return apply_trip_changes(store, new_rows(store, "trips", raw_trips), new_rows(store, "payments", raw_payments), raw_cities)


def run_refresh_fct_trips(spark: SparkSession, raw_root: str, store: TableStore) -> DataFrame:
    """Refresh the trip fact kept in ``store`` from the raw tables in ``raw_root``."""
    return refresh_fct_trips(store, read_raw(spark, raw_root, "trips"), read_raw(spark, raw_root, "payments"),
                             read_raw(spark, raw_root, "cities"))
