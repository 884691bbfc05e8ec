"""Staging models: clean each raw table and keep the latest version of every key.

Every staging model drops rows with a NULL key, normalises text and time
columns and keeps one row per key (the greatest version time, NULL lowest).
Trips, payments, riders and status events are loaded incrementally into
stored tables (see :mod:`ridestar.plans.loads`); drivers and cities are small
enough to be recomputed from raw on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import lower_trim, standardize_timestamp, upper_trim
from ridestar.operators.dedup import latest_per_key
from ridestar.plans.sqlparts import latest_sql, trim_sql
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import KEYS


def _std(df: DataFrame, name: str, strict: bool = True):
    return standardize_timestamp(F.col(name), df.schema[name].dataType, strict).alias(name)


# -- cleaning (row-level, no deduplication) -----------------------------------

def clean_trips(raw: DataFrame) -> DataFrame:
    """Trip rows with a key; status and payment method lower-cased but, as declared, not trimmed."""
    return raw.where(F.col("trip_id").isNotNull()).select(
        "trip_id", "rider_id", "driver_id", "vehicle_id", "city_id",
        _std(raw, "requested_at"), _std(raw, "pickup_at"), _std(raw, "dropoff_at"),
        F.lower("status").alias("status"),
        "estimated_fare", "actual_fare",
        F.col("surge_multiplier").cast("double").alias("surge_multiplier"),
        F.lower("payment_method").alias("payment_method"),
        F.col("is_corporate").cast("boolean").alias("is_corporate"),
        _std(raw, "created_at"), _std(raw, "updated_at"),
    )


def clean_drivers(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("driver_id").isNotNull()).select(
        "driver_id", "onboarding_date",
        lower_trim("driver_status").alias("driver_status"),
        "city_id", "vehicle_id",
        F.col("rating").cast("double").alias("rating"),
        _std(raw, "created_at"), _std(raw, "updated_at"),
    )


def clean_riders(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("rider_id").isNotNull()).select(
        "rider_id", _std(raw, "signup_date"),
        lower_trim("country").alias("country"),
        "referral_code", _std(raw, "created_at"),
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("payment_id").isNotNull()).select(
        "payment_id", "trip_id",
        lower_trim("payment_status").alias("payment_status"),
        lower_trim("payment_provider").alias("payment_provider"),
        F.col("amount").cast("decimal(38,9)").alias("amount"),
        F.col("fee").cast("decimal(38,9)").alias("fee"),
        upper_trim("currency").alias("currency"),
        _std(raw, "created_at"),
    )


def clean_cities(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("city_id").isNotNull()).select(
        "city_id",
        lower_trim("city_name").alias("city_name"),
        lower_trim("country").alias("country"),
        _std(raw, "launch_date"),
    )


def clean_driver_status_events(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("event_id").isNotNull()).select(
        "event_id", "driver_id",
        lower_trim("status").alias("status"),
        _std(raw, "event_timestamp"),
    )


CLEANERS = {
    "trips": clean_trips,
    "drivers": clean_drivers,
    "riders": clean_riders,
    "payments": clean_payments,
    "cities": clean_cities,
    "driver_status_events": clean_driver_status_events,
}


# -- staging models -----------------------------------------------------------

def stage(raw: DataFrame, table: str) -> DataFrame:
    """Clean a raw table and keep the latest version of every key."""
    key, version = KEYS[table]
    return latest_per_key(CLEANERS[table](raw), key, version)


def stage_trips(raw: DataFrame) -> DataFrame:
    return stage(raw, "trips")


def stage_drivers(raw: DataFrame) -> DataFrame:
    return stage(raw, "drivers")


def stage_riders(raw: DataFrame) -> DataFrame:
    return stage(raw, "riders")


def stage_payments(raw: DataFrame) -> DataFrame:
    return stage(raw, "payments")


def stage_cities(raw: DataFrame) -> DataFrame:
    return stage(raw, "cities")


def stage_driver_status_events(raw: DataFrame) -> DataFrame:
    return stage(raw, "driver_status_events")


def staged_from_raw(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """A staged model computed from raw (a view-like relation, recomputed on each read)."""
    return stage(read_raw(spark, raw_root, table), table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a relation under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def run_stage_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current driver profiles, recomputed from raw and published as the ``staged_drivers`` view."""
    return publish_view(staged_from_raw(spark, raw_root, "drivers"), "staged_drivers")


def run_stage_cities(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current city list, recomputed from raw and published as the ``staged_cities`` view."""
    return publish_view(staged_from_raw(spark, raw_root, "cities"), "staged_cities")


# -- the same results in DuckDB SQL (over the raw tables as views; used by tests) ---------------------

_TRIP_COLS = ["trip_id", "rider_id", "driver_id", "vehicle_id", "city_id", "requested_at", "pickup_at",
              "dropoff_at", "status", "estimated_fare", "actual_fare", "surge_multiplier",
              "payment_method", "is_corporate", "created_at", "updated_at"]
STAGED_TRIPS_SQL = latest_sql(
    "select trip_id, rider_id, driver_id, vehicle_id, city_id, requested_at, pickup_at, dropoff_at, "
    "lower(status) as status, estimated_fare, actual_fare, cast(surge_multiplier as double) as surge_multiplier, "
    "lower(payment_method) as payment_method, cast(is_corporate as boolean) as is_corporate, created_at, updated_at "
    "from trips where trip_id is not null",
    "trip_id", "updated_at", _TRIP_COLS)

_DRIVER_COLS = ["driver_id", "onboarding_date", "driver_status", "city_id", "vehicle_id", "rating",
                "created_at", "updated_at"]
CLEAN_DRIVERS_SQL = (
    f"select driver_id, onboarding_date, lower({trim_sql('driver_status')}) as driver_status, city_id, vehicle_id, "
    "cast(rating as double) as rating, created_at, updated_at from drivers where driver_id is not null"
)
STAGED_DRIVERS_SQL = latest_sql(CLEAN_DRIVERS_SQL, "driver_id", "updated_at", _DRIVER_COLS)

_RIDER_COLS = ["rider_id", "signup_date", "country", "referral_code", "created_at"]
STAGED_RIDERS_SQL = latest_sql(
    f"select rider_id, timezone('UTC', cast(signup_date as timestamp)) as signup_date, lower({trim_sql('country')}) as country, "
    "referral_code, created_at from riders where rider_id is not null",
    "rider_id", "created_at", _RIDER_COLS)

_PAYMENT_COLS = ["payment_id", "trip_id", "payment_status", "payment_provider", "amount", "fee", "currency",
                 "created_at"]
STAGED_PAYMENTS_SQL = latest_sql(
    f"select payment_id, trip_id, lower({trim_sql('payment_status')}) as payment_status, "
    f"lower({trim_sql('payment_provider')}) as payment_provider, cast(amount as decimal(38,9)) as amount, "
    f"cast(fee as decimal(38,9)) as fee, upper({trim_sql('currency')}) as currency, created_at "
    "from payments where payment_id is not null",
    "payment_id", "created_at", _PAYMENT_COLS)

_CITY_COLS = ["city_id", "city_name", "country", "launch_date"]
STAGED_CITIES_SQL = latest_sql(
    f"select city_id, lower({trim_sql('city_name')}) as city_name, lower({trim_sql('country')}) as country, "
    "timezone('UTC', cast(launch_date as timestamp)) as launch_date from cities where city_id is not null",
    "city_id", "launch_date", _CITY_COLS)

_EVENT_COLS = ["event_id", "driver_id", "status", "event_timestamp"]
STAGED_EVENTS_SQL = latest_sql(
    f"select event_id, driver_id, lower({trim_sql('status')}) as status, event_timestamp "
    "from driver_status_events where event_id is not null",
    "event_id", "event_timestamp", _EVENT_COLS)

STAGED_SQL = {
    "staged_trips": STAGED_TRIPS_SQL,
    "staged_drivers": STAGED_DRIVERS_SQL,
    "staged_riders": STAGED_RIDERS_SQL,
    "staged_payments": STAGED_PAYMENTS_SQL,
    "staged_cities": STAGED_CITIES_SQL,
    "staged_driver_status_events": STAGED_EVENTS_SQL,
}
