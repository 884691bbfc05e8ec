"""Star-schema marts: the trip fact and the driver, rider and city dimensions.

Dimensions join pre-aggregated metrics on a key that is unique on both sides,
so no join here can fan out or concentrate a hot key.  Missing metrics stay
NULL; nothing is filled with zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridestar.plans.sqlparts import with_views
from ridestar.plans.staging import STAGED_CITIES_SQL, STAGED_DRIVERS_SQL, STAGED_EVENTS_SQL
from ridestar.plans.drivers import ACTIVITY_BODY, SESSIONS_BODY, driver_trip_summary_sql
from ridestar.plans.riders import rider_lifetime_value_sql

DIM_DRIVER_COLUMNS = [
    "driver_id", "onboarding_date", "driver_status", "city_id", "vehicle_id", "rating",
    "total_trips", "completed_trips", "cancelled_trips", "no_show_trips", "total_revenue",
    "avg_trip_duration_minutes", "completion_rate_pct", "first_trip_date", "last_trip_date",
    "days_since_last_trip", "is_churned", "total_online_hours", "total_online_sessions",
    "avg_session_duration_minutes", "first_online_date", "last_online_date",
]

DIM_RIDER_COLUMNS = [
    "rider_id", "signup_date", "country", "referral_code", "total_trips", "completed_trips",
    "total_spent", "avg_fare_per_trip", "first_trip_date", "last_trip_date", "days_since_last_trip",
    "is_active", "days_to_first_trip",
]

DIM_CITY_COLUMNS = ["city_id", "city_name", "country", "launch_date"]


def dim_drivers(staged_drivers: DataFrame, trip_summary: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per staged driver: profile, lifetime trip metrics and online activity."""
    profile = staged_drivers.select("driver_id", "onboarding_date", "driver_status", "city_id", "vehicle_id",
                                    "rating")
    return (profile.join(trip_summary, "driver_id", "left")
            .join(activity, "driver_id", "left")
            .select(*DIM_DRIVER_COLUMNS))


def dim_riders(rider_ltv: DataFrame) -> DataFrame:
    """One row per staged rider: profile plus lifetime value, recency and conversion."""
    return rider_ltv.select(*DIM_RIDER_COLUMNS)


def dim_cities(staged_cities: DataFrame) -> DataFrame:
    return staged_cities.select(*DIM_CITY_COLUMNS)


# -- the same results in DuckDB SQL (used by tests) --------------------------

def dim_drivers_sql(as_of: str) -> str:
    summary = driver_trip_summary_sql(as_of)
    return with_views({
        "staged_drivers": STAGED_DRIVERS_SQL,
        "summary": summary,
        "staged_events": STAGED_EVENTS_SQL,
        "sessions": SESSIONS_BODY,
        "activity": ACTIVITY_BODY,
    }, f"""
select d.driver_id, d.onboarding_date, d.driver_status, d.city_id, d.vehicle_id, d.rating,
  s.total_trips, s.completed_trips, s.cancelled_trips, s.no_show_trips, s.total_revenue,
  s.avg_trip_duration_minutes, s.completion_rate_pct, s.first_trip_date, s.last_trip_date,
  s.days_since_last_trip, s.is_churned, a.total_online_hours, a.total_online_sessions,
  a.avg_session_duration_minutes, a.first_online_date, a.last_online_date
from staged_drivers d left join summary s on d.driver_id = s.driver_id
left join activity a on d.driver_id = a.driver_id""")


def dim_riders_sql(as_of: str) -> str:
    return with_views({"ltv": rider_lifetime_value_sql(as_of)}, f"select {', '.join(DIM_RIDER_COLUMNS)} from ltv")


DIM_CITIES_SQL = with_views({"staged_cities": STAGED_CITIES_SQL},
                            f"select {', '.join(DIM_CITY_COLUMNS)} from staged_cities")
