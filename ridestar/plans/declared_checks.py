"""The declared data checks, as data.

Each entry is (layer, table, check type, column, argument).  Check types:
``not_null`` (argument: optional SQL scope, only matching rows are checked),
``unique`` (argument: optional SQL scope), ``accepted_values`` (argument: the allowed values),
``relationships`` (argument: (parent table, parent column) in the same
layer), ``accepted_range`` (argument: (low, high), inclusive) and ``rows``
(argument: a row-level assertion; every row it returns is a failure).
"""

from __future__ import annotations

TRIP_STATUSES = ["completed", "cancelled", "no_show"]
PAYMENT_METHODS = ["card", "wallet", "cash"]
DRIVER_STATUSES = ["active", "suspended", "inactive"]
PAYMENT_STATUSES = ["success", "failed"]
PAYMENT_PROVIDERS = ["stripe", "paypal"]
EVENT_STATUSES = ["online", "offline"]
RISK_TIERS = ["clean", "low", "medium", "high"]
REVENUE_TYPES = ["corporate", "personal"]
PAYMENT_AVAILABILITY = ["no_payment_record", "payment_failed", "payment_success"]
HISTORY_DRIVER_STATUSES = ["active", "inactive", "pending", "suspended"]


def _not_null(layer, table, *cols):
    return [(layer, table, "not_null", c, None) for c in cols]


# Checks declared on the six raw tables (33).
RAW_CHECKS = [
    *_not_null("raw", "trips", "trip_id", "rider_id", "driver_id", "vehicle_id", "city_id", "requested_at",
               "created_at", "updated_at"),
    ("raw", "trips", "accepted_values", "status", TRIP_STATUSES),
    ("raw", "trips", "accepted_values", "payment_method", PAYMENT_METHODS),
    *_not_null("raw", "cities", "city_id", "city_name"),
    *_not_null("raw", "drivers", "driver_id", "city_id", "vehicle_id", "onboarding_date", "created_at",
               "updated_at"),
    ("raw", "drivers", "unique", "driver_id", None),
    ("raw", "drivers", "accepted_values", "driver_status", DRIVER_STATUSES),
    *_not_null("raw", "riders", "rider_id", "signup_date", "created_at"),
    *_not_null("raw", "payments", "payment_id", "trip_id", "created_at"),
    ("raw", "payments", "accepted_values", "payment_status", PAYMENT_STATUSES),
    ("raw", "payments", "accepted_values", "payment_provider", PAYMENT_PROVIDERS),
    *_not_null("raw", "driver_status_events", "event_id", "driver_id", "event_timestamp"),
    ("raw", "driver_status_events", "unique", "event_id", None),
    ("raw", "driver_status_events", "accepted_values", "status", EVENT_STATUSES),
]

# Checks declared on the staged tables (44).
STAGED_CHECKS = [
    *_not_null("staged", "trips", "trip_id"),
    ("staged", "trips", "unique", "trip_id", None),
    *_not_null("staged", "trips", "rider_id"),
    ("staged", "trips", "relationships", "rider_id", ("riders", "rider_id")),
    *_not_null("staged", "trips", "driver_id"),
    ("staged", "trips", "relationships", "driver_id", ("drivers", "driver_id")),
    *_not_null("staged", "trips", "vehicle_id", "city_id"),
    ("staged", "trips", "relationships", "city_id", ("cities", "city_id")),
    *_not_null("staged", "trips", "requested_at"),
    ("staged", "trips", "accepted_values", "status", TRIP_STATUSES),
    ("staged", "trips", "accepted_values", "payment_method", PAYMENT_METHODS),
    *_not_null("staged", "trips", "is_corporate", "created_at", "updated_at"),
    *_not_null("staged", "drivers", "driver_id"),
    ("staged", "drivers", "unique", "driver_id", None),
    *_not_null("staged", "drivers", "onboarding_date"),
    ("staged", "drivers", "accepted_values", "driver_status", DRIVER_STATUSES),
    *_not_null("staged", "drivers", "city_id"),
    ("staged", "drivers", "relationships", "city_id", ("cities", "city_id")),
    *_not_null("staged", "drivers", "vehicle_id", "created_at", "updated_at"),
    *_not_null("staged", "riders", "rider_id"),
    ("staged", "riders", "unique", "rider_id", None),
    *_not_null("staged", "riders", "signup_date", "country", "created_at"),
    *_not_null("staged", "payments", "payment_id"),
    ("staged", "payments", "unique", "payment_id", None),
    *_not_null("staged", "payments", "trip_id"),
    ("staged", "payments", "relationships", "trip_id", ("trips", "trip_id")),
    ("staged", "payments", "accepted_values", "payment_status", PAYMENT_STATUSES),
    ("staged", "payments", "accepted_values", "payment_provider", PAYMENT_PROVIDERS),
    *_not_null("staged", "payments", "currency", "created_at"),
    *_not_null("staged", "driver_status_events", "event_id"),
    ("staged", "driver_status_events", "unique", "event_id", None),
    *_not_null("staged", "driver_status_events", "driver_id"),
    ("staged", "driver_status_events", "relationships", "driver_id", ("drivers", "driver_id")),
    ("staged", "driver_status_events", "accepted_values", "status", EVENT_STATUSES),
    *_not_null("staged", "driver_status_events", "status", "event_timestamp"),
]

# Checks declared on the intermediate models (31).
INTERMEDIATE_CHECKS = [
    *_not_null("intermediate", "trips_enriched", "trip_id"),
    ("intermediate", "trips_enriched", "unique", "trip_id", None),
    ("intermediate", "trips_enriched", "not_null", "trip_duration_minutes",
     "status = 'completed' and pickup_at is not null and dropoff_at is not null"),
    *_not_null("intermediate", "trips_enriched", "is_surge"),
    *_not_null("intermediate", "surge_thresholds", "p95_surge", "p99_surge"),
    *_not_null("intermediate", "trips_flagged", "trip_id"),
    ("intermediate", "trips_flagged", "unique", "trip_id", None),
    *_not_null("intermediate", "trips_flagged", "fraud_signal_score", "risk_tier"),
    ("intermediate", "trips_flagged", "accepted_values", "risk_tier", RISK_TIERS),
    *_not_null("intermediate", "trips_revenue", "trip_id"),
    ("intermediate", "trips_revenue", "unique", "trip_id", None),
    *_not_null("intermediate", "trips_revenue", "revenue_type"),
    ("intermediate", "trips_revenue", "accepted_values", "revenue_type", REVENUE_TYPES),
    *_not_null("intermediate", "trips_revenue", "payment_availability"),
    ("intermediate", "trips_revenue", "accepted_values", "payment_availability", PAYMENT_AVAILABILITY),
    *_not_null("intermediate", "trips_revenue", "is_revenue_realised"),
    *_not_null("intermediate", "driver_trip_summary", "driver_id"),
    ("intermediate", "driver_trip_summary", "unique", "driver_id", None),
    *_not_null("intermediate", "driver_trip_summary", "total_trips", "is_churned", "days_since_last_trip"),
    *_not_null("intermediate", "driver_activity", "driver_id"),
    ("intermediate", "driver_activity", "unique", "driver_id", None),
    *_not_null("intermediate", "driver_activity", "total_online_hours", "total_online_sessions"),
    *_not_null("intermediate", "rider_lifetime_value", "rider_id"),
    ("intermediate", "rider_lifetime_value", "unique", "rider_id", None),
    ("intermediate", "rider_lifetime_value", "not_null", "total_spent", "completed_trips > 0"),
    ("intermediate", "rider_lifetime_value", "not_null", "is_active", "total_trips is not null"),
]

# Checks declared on the marts (18).
MART_CHECKS = [
    *_not_null("mart", "fct_trips", "trip_id"),
    ("mart", "fct_trips", "unique", "trip_id", None),
    *_not_null("mart", "fct_trips", "trip_date", "trip_status"),
    ("mart", "fct_trips", "accepted_values", "trip_status", TRIP_STATUSES),
    *_not_null("mart", "fct_trips", "is_revenue_realised", "fraud_signal_score", "risk_tier"),
    ("mart", "fct_trips", "accepted_values", "risk_tier", RISK_TIERS),
    *_not_null("mart", "fct_trips", "driver_id", "rider_id", "city_id"),
    *_not_null("mart", "dim_cities", "city_id"),
    ("mart", "dim_cities", "unique", "city_id", None),
    *_not_null("mart", "dim_riders", "rider_id"),
    ("mart", "dim_riders", "unique", "rider_id", None),
    *_not_null("mart", "dim_drivers", "driver_id"),
    ("mart", "dim_drivers", "unique", "driver_id", None),
]

# Checks declared on the driver history (4).  Once history exists a driver has
# several versions, so uniqueness is checked over open versions only.
HISTORY_CHECKS = [
    ("history", "drivers_history", "unique", "driver_id", "valid_to is null"),
    *_not_null("history", "drivers_history", "driver_id"),
    ("history", "drivers_history", "accepted_values", "driver_status", HISTORY_DRIVER_STATUSES),
    ("history", "drivers_history", "accepted_range", "rating", (0, 5)),
]

# Row-level assertions on the trip fact (3).
ASSERTION_CHECKS = [
    ("mart", "fct_trips", "rows", "negative_revenue", "is_revenue_realised and net_revenue < 0"),
    ("mart", "fct_trips", "rows", "non_positive_duration",
     "trip_status = 'completed' and trip_duration_minutes <= 0"),
    ("mart", "fct_trips", "rows", "unpaid_completed_trips",
     "trip_status = 'completed' and payment_status is not null and payment_status <> 'success'"),
]

ALL_CHECKS = RAW_CHECKS + STAGED_CHECKS + INTERMEDIATE_CHECKS + MART_CHECKS + HISTORY_CHECKS + ASSERTION_CHECKS
