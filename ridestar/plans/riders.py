"""Rider lifetime value: spend, recency, activity and conversion per registered rider.

Trips are aggregated per rider first (partial aggregation absorbs a corporate
account holding a large share of all trips), then joined to the staged riders
on a key that is unique on both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.functions import days_between, round_half_up, round_money, utc_date
from ridestar.plans.drivers import as_of_date
from ridestar.plans.sqlparts import rounded, with_views
from ridestar.plans.staging import STAGED_RIDERS_SQL
from ridestar.plans.trips import ENRICHED_TRIPS_SQL

ACTIVE_WITHIN_DAYS = 30


def rider_lifetime_value(enriched: DataFrame, staged_riders: DataFrame,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """One row per staged rider with lifetime trip metrics; riders without trips keep NULL metrics."""
    completed = F.col("status") == "completed"
    per_rider = enriched.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(completed).alias("completed_trips"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_trips"),
        F.sum(F.when(completed, F.col("actual_fare")).otherwise(F.lit(0))).alias("_spent"),
        F.avg(F.when(completed, F.col("actual_fare"))).alias("_avg_fare"),
        F.min("requested_at").alias("_first"),
        F.max("requested_at").alias("_last"),
    )
    r = staged_riders.select("rider_id", "signup_date", "country", "referral_code")
    j = r.join(per_rider, "rider_id", "left")
    days = days_between(as_of_date(as_of), utc_date("_last"))
    return j.select(
        "rider_id", "signup_date", "country", "referral_code",
        "total_trips", "completed_trips", "cancelled_trips",
        round_money(F.col("_spent")).alias("total_spent"),
        round_half_up(F.col("_avg_fare"), 2).alias("avg_fare_per_trip"),
        utc_date("_first").alias("first_trip_date"),
        utc_date("_last").alias("last_trip_date"),
        days.alias("days_since_last_trip"),
        F.coalesce(days <= ACTIVE_WITHIN_DAYS, F.lit(False)).alias("is_active"),
        days_between(utc_date("_first"), utc_date("signup_date")).alias("days_to_first_trip"),
    )


def rider_lifetime_value_sql(as_of: str) -> str:
    last = "cast(timezone('UTC', t._last) as date)"
    first = "cast(timezone('UTC', t._first) as date)"
    return with_views({"enriched": ENRICHED_TRIPS_SQL, "staged_riders": STAGED_RIDERS_SQL}, f"""
select r.rider_id, r.signup_date, r.country, r.referral_code, t.total_trips, t.completed_trips,
  t.cancelled_trips, cast(round(t._spent, 2) as decimal(38,2)) as total_spent,
  {rounded('t._avg_fare', 2)} as avg_fare_per_trip,
  {first} as first_trip_date, {last} as last_trip_date,
  date_diff('day', {last}, date '{as_of}') as days_since_last_trip,
  coalesce(date_diff('day', {last}, date '{as_of}') <= 30, false) as is_active,
  date_diff('day', cast(r.signup_date as date), {first}) as days_to_first_trip
from staged_riders r left join (
  select rider_id, count(*) as total_trips, count(*) filter (where status = 'completed') as completed_trips,
    count(*) filter (where status = 'cancelled') as cancelled_trips,
    sum(case when status = 'completed' then actual_fare else 0 end) as _spent,
    avg(case when status = 'completed' then actual_fare end) as _avg_fare,
    min(requested_at) as _first, max(requested_at) as _last
  from enriched group by rider_id) t on r.rider_id = t.rider_id""")
