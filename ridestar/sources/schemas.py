"""Declared schemas of the raw ride-hailing tables.

Raw tables are append-only copies landed from the operational database, so a
key can occur in several versions and nothing is enforced on landing.  Every
field is nullable here; constraints are verified afterwards by the data checks
in :mod:`ridestar.plans.checks`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID, _TS, _STR, _MONEY = LongType(), TimestampType(), StringType(), DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRIPS = _schema(
    ("trip_id", _ID), ("rider_id", _ID), ("driver_id", _ID), ("vehicle_id", _ID), ("city_id", _ID),
    ("requested_at", _TS), ("pickup_at", _TS), ("dropoff_at", _TS), ("status", _STR),
    ("estimated_fare", _MONEY), ("actual_fare", _MONEY), ("surge_multiplier", DoubleType()),
    ("payment_method", _STR), ("is_corporate", BooleanType()), ("created_at", _TS), ("updated_at", _TS),
)

CITIES = _schema(("city_id", _ID), ("city_name", _STR), ("country", _STR), ("launch_date", DateType()))

DRIVERS = _schema(
    ("driver_id", _ID), ("onboarding_date", DateType()), ("driver_status", _STR), ("city_id", _ID),
    ("vehicle_id", _ID), ("rating", DoubleType()), ("created_at", _TS), ("updated_at", _TS),
)

RIDERS = _schema(
    ("rider_id", _ID), ("signup_date", DateType()), ("country", _STR), ("referral_code", _STR),
    ("created_at", _TS),
)

PAYMENTS = _schema(
    ("payment_id", _ID), ("trip_id", _ID), ("payment_status", _STR), ("payment_provider", _STR),
    ("amount", _MONEY), ("fee", _MONEY), ("currency", _STR), ("created_at", _TS),
)

DRIVER_STATUS_EVENTS = _schema(
    ("event_id", _ID), ("driver_id", _ID), ("status", _STR), ("event_timestamp", _TS),
)

FRAUD_REVIEWS = _schema(
    ("review_id", _ID), ("trip_id", _ID), ("source", _STR), ("verdict", _STR), ("reviewed_at", _TS),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "trips": TRIPS,
    "cities": CITIES,
    "drivers": DRIVERS,
    "riders": RIDERS,
    "payments": PAYMENTS,
    "driver_status_events": DRIVER_STATUS_EVENTS,
    "fraud_reviews": FRAUD_REVIEWS,
}

# Key and version (cursor) column of every raw table.
KEYS: dict[str, tuple[str, str]] = {
    "trips": ("trip_id", "updated_at"),
    "cities": ("city_id", "launch_date"),
    "drivers": ("driver_id", "updated_at"),
    "riders": ("rider_id", "created_at"),
    "payments": ("payment_id", "created_at"),
    "driver_status_events": ("event_id", "event_timestamp"),
}
