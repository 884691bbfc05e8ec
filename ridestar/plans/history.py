"""Driver history (type 2) and point-in-time views of drivers.

The history holds one row per driver and distinct version time, valid from
that time until the driver's next version.  It is produced by
:func:`ridestar.operators.history.scd2_merge`, which a scheduled snapshot
run applies to the current staged drivers; a backfill applies it once to all
staged driver versions, which yields exactly the history that one snapshot
run per version time would have produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.history import as_of, point_in_time_join, scd2_merge
from ridestar.plans.staging import clean_drivers, stage_drivers, stage_trips
from ridestar.sources.raw import read_raw
from ridestar.sources.store import TableStore, new_run_folder

HISTORY_TABLE = "drivers_history"
HISTORY_REPORT = "drivers_history_report"
DRIVER_STATUSES_IN_HISTORY = ["active", "suspended", "inactive", "pending"]

#: Rules that single versions have to keep; NULL passes.
VERSION_RULES = {
    "rating_out_of_range": "rating not between 0 and 5",
    "unknown_status": "driver_status not in ({})".format(", ".join(f"'{x}'" for x in DRIVER_STATUSES_IN_HISTORY)),
}


def snapshot_drivers(store: TableStore, staged_or_versions: DataFrame) -> DataFrame:
    """Merge driver versions into the stored history and report the rules that they break.

    A history with two open versions of a driver never becomes current.  Bad
    ratings and statuses are kept, as they were reported; every run adds one row per
    rule to the stored report: (run, history_version, rule, failures).
    """
    merged = scd2_merge(store.read(HISTORY_TABLE), staged_or_versions, "driver_id", "updated_at")
    counted = Observation("history")
    broken = [F.count_if(F.expr(rule)).alias(name) for name, rule in VERSION_RULES.items()]
    out = store.write(HISTORY_TABLE, merged.observe(counted, *broken), check=validate_history)
    version = store.current_version(HISTORY_TABLE)
    report = [(f"{version}:{name}", version, name, counted.get[name]) for name in VERSION_RULES]
    store.append(HISTORY_REPORT, store.spark.createDataFrame(
        report, "run string, history_version bigint, rule string, failures bigint"), "run")
    return out


def validate_history(history: DataFrame) -> None:
    """Fail when a driver has more than one open version (point-in-time lookups would fan out)."""
    bad = open_version_violations(history).limit(1).count()
    if bad:
        raise ValueError("driver history has drivers with more than one open version")


def open_version_violations(history: DataFrame) -> DataFrame:
    """Drivers with two or more open versions."""
    return (history.where(F.col("valid_to").isNull()).groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("open_versions"))
            .where(F.col("open_versions") > 1))


def rating_out_of_range(history: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """History versions whose rating lies outside [low, high]; NULL passes."""
    return history.where(~F.col("rating").between(low, high)).select("driver_id", "valid_from", "rating")


def build_history(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> DataFrame:
    """Backfill the driver history from every cleaned raw driver version."""
    store = store or TableStore(spark, new_run_folder(spark, "drivers_history"))
    return snapshot_drivers(store, clean_drivers(read_raw(spark, raw_root, "drivers")))


def run_snapshot_driver_history(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> DataFrame:
    """The driver history built from all driver versions, then merged with the current staged drivers.

    The second merge is the regular snapshot run; on unchanged input it
    changes nothing, which the stored result demonstrates.
    """
    store = store or TableStore(spark, new_run_folder(spark, "drivers_history"))
    build_history(spark, raw_root, store)
    return snapshot_drivers(store, stage_drivers(read_raw(spark, raw_root, "drivers")))


def run_drivers_as_of(spark: SparkSession, raw_root: str, ts: dt.datetime | str | None = None) -> DataFrame:
    """Each driver's profile as it stood at ``ts`` (default: now)."""
    history = build_history(spark, raw_root)
    return as_of(history, ts if ts is not None else dt.datetime.now(dt.timezone.utc))


def trips_with_driver_state(staged_trips: DataFrame, history: DataFrame) -> DataFrame:
    """Per trip: the driver's status, rating, home city and vehicle when the trip was requested."""
    facts = staged_trips.select("trip_id", "driver_id", "requested_at")
    h = history.select("driver_id", "valid_from", "valid_to", "driver_status", "rating",
                       F.col("city_id").alias("driver_city_id"), F.col("vehicle_id").alias("driver_vehicle_id"))
    return point_in_time_join(
        facts, h, "driver_id", "requested_at",
        ["driver_status", "rating", "driver_city_id", "driver_vehicle_id"], spread_by="trip_id",
    ).select("trip_id", "driver_id", "requested_at", "driver_status", "rating", "driver_city_id",
             "driver_vehicle_id")


def run_trips_with_driver_state(spark: SparkSession, raw_root: str) -> DataFrame:
    history = build_history(spark, raw_root)
    return trips_with_driver_state(stage_trips(read_raw(spark, raw_root, "trips")), history)


def run_check_history_open_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers with more than one open version in a freshly built history (empty when correct)."""
    store = TableStore(spark, new_run_folder(spark, "drivers_history"))
    history = scd2_merge(None, clean_drivers(read_raw(spark, raw_root, "drivers")), "driver_id", "updated_at")
    return open_version_violations(store.write(HISTORY_TABLE, history))


def run_check_rating_range(spark: SparkSession, raw_root: str) -> DataFrame:
    """History versions with a rating outside 0 to 5."""
    return rating_out_of_range(build_history(spark, raw_root))


# -- the same results in DuckDB SQL (used by tests) --------------------------

def history_sql() -> str:
    """Closed form of the history: one row per driver and distinct version time."""
    from ridestar.plans.staging import CLEAN_DRIVERS_SQL, _DRIVER_COLS
    from ridestar.plans.sqlparts import latest_sql

    cols = ", ".join(_DRIVER_COLS)
    per_time = latest_sql(
        f"select *, driver_id || '|' || coalesce(cast(epoch_us(updated_at) as varchar), 'null') as vkey "
        f"from ({CLEAN_DRIVERS_SQL})", "vkey", "updated_at", ["vkey"] + _DRIVER_COLS)
    return f"""
with v as (select {cols} from ({per_time})),
timed as (select {cols}, updated_at as valid_from,
            lead(updated_at) over (partition by driver_id order by updated_at) as valid_to
          from v where updated_at is not null),
untimed as (select {cols}, cast(null as timestamptz) as valid_from, cast(null as timestamptz) as valid_to
            from v where updated_at is null and driver_id not in (select driver_id from timed))
select * from timed union all select * from untimed"""
