"""Driver models: trip summary, online sessions and online activity.

All per-driver metrics are grouped aggregates, so partial aggregation runs
before the shuffle and a fleet account with a large share of all trips or
events sends only one pre-aggregated row per map task.  Sessions come from
:func:`ridestar.operators.sequence.with_next_time`, which never gathers all
events of one driver into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.functions import days_between, minutes_between, round_half_up, round_money, utc_date
from ridestar.operators.sequence import with_next_time
from ridestar.plans.sqlparts import rounded, with_views
from ridestar.plans.staging import STAGED_EVENTS_SQL
from ridestar.plans.trips import ENRICHED_TRIPS_SQL

CHURN_AFTER_DAYS = 30


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting day as a date column; today when not given."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _status_is(word: str) -> Column:
    return F.col("status") == F.lit(word)


def driver_trip_summary(enriched: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per driver with trips: counts by status, completed-fare revenue, duration, dates, recency, churn."""
    agg = enriched.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(_status_is("completed")).alias("completed_trips"),
        F.count_if(_status_is("cancelled")).alias("cancelled_trips"),
        F.count_if(_status_is("no_show")).alias("no_show_trips"),
        F.sum(F.when(_status_is("completed"), F.col("actual_fare")).otherwise(F.lit(0))).alias("_revenue"),
        F.avg("trip_duration_minutes").alias("_avg_duration"),
        F.min("requested_at").alias("_first"),
        F.max("requested_at").alias("_last"),
    )
    days = days_between(as_of_date(as_of), utc_date("_last"))
    return agg.select(
        "driver_id", "total_trips", "completed_trips", "cancelled_trips", "no_show_trips",
        round_money(F.col("_revenue")).alias("total_revenue"),
        round_half_up(F.col("_avg_duration"), 2).alias("avg_trip_duration_minutes"),
        utc_date("_first").alias("first_trip_date"),
        utc_date("_last").alias("last_trip_date"),
        days.alias("days_since_last_trip"),
        F.coalesce(days > CHURN_AFTER_DAYS, F.lit(False)).alias("is_churned"),
        round_half_up(F.col("completed_trips") / F.col("total_trips") * 100, 2).alias("completion_rate_pct"),
    )


def online_sessions(staged_events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each ``online`` event whose driver's next event (any status) is strictly later becomes a session.

    Events are ordered per driver by time, then event id.  Two onlines in a
    row make two sessions; a trailing online and an online followed by an
    event at the same time make none.  NULL driver ids form one driver.
    Events without a time never start or end a session (they sort before all
    timed events and cannot be compared).
    """
    ev = staged_events.select("driver_id", "event_id", "status", "event_timestamp")
    seq = with_next_time(ev, ["driver_id"], "event_timestamp", "next_ts", tie_break=["event_id"],
                         bucket_seconds=bucket_seconds)
    return seq.where(
        (F.col("status") == "online") & F.col("next_ts").isNotNull()
        & (F.col("next_ts") > F.col("event_timestamp"))
    ).select(
        "driver_id",
        F.col("event_timestamp").alias("online_at"),
        F.col("next_ts").alias("offline_at"),
        minutes_between("event_timestamp", "next_ts").alias("session_duration_minutes"),
    )


def driver_activity(sessions: DataFrame) -> DataFrame:
    """Per driver with a session: online hours, session count, mean session length, first and last online dates."""
    agg = sessions.groupBy("driver_id").agg(
        F.sum("session_duration_minutes").alias("_minutes"),
        F.count(F.lit(1)).alias("total_online_sessions"),
        F.avg("session_duration_minutes").alias("_avg"),
        F.min("online_at").alias("_first"),
        F.max("online_at").alias("_last"),
    )
    return agg.select(
        "driver_id",
        round_half_up(F.col("_minutes") / 60, 2).alias("total_online_hours"),
        "total_online_sessions",
        round_half_up(F.col("_avg"), 2).alias("avg_session_duration_minutes"),
        utc_date("_first").alias("first_online_date"),
        utc_date("_last").alias("last_online_date"),
    )


def driver_city_performance(enriched: DataFrame) -> DataFrame:
    """Per driver and city: trips, completed trips, completed-fare revenue and completion rate."""
    agg = enriched.groupBy("driver_id", "city_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(_status_is("completed")).alias("completed_trips"),
        F.sum(F.when(_status_is("completed"), F.col("actual_fare")).otherwise(F.lit(0))).alias("_revenue"),
    )
    return agg.select(
        "driver_id", "city_id", "total_trips", "completed_trips",
        round_money(F.col("_revenue")).alias("total_revenue"),
        round_half_up(F.col("completed_trips") / F.col("total_trips") * 100, 2).alias("completion_rate_pct"),
    )


# -- the same results in DuckDB SQL (used by tests) --------------------------

def driver_trip_summary_sql(as_of: str) -> str:
    return with_views({"enriched": ENRICHED_TRIPS_SQL}, f"""
select driver_id, count(*) as total_trips,
  count(*) filter (where status = 'completed') as completed_trips,
  count(*) filter (where status = 'cancelled') as cancelled_trips,
  count(*) filter (where status = 'no_show') as no_show_trips,
  cast(round(sum(case when status = 'completed' then actual_fare else 0 end), 2) as decimal(38,2)) as total_revenue,
  {rounded('avg(trip_duration_minutes)', 2)} as avg_trip_duration_minutes,
  cast(timezone('UTC', min(requested_at)) as date) as first_trip_date,
  cast(timezone('UTC', max(requested_at)) as date) as last_trip_date,
  date_diff('day', cast(timezone('UTC', max(requested_at)) as date), date '{as_of}') as days_since_last_trip,
  coalesce(date_diff('day', cast(timezone('UTC', max(requested_at)) as date), date '{as_of}') > 30, false)
    as is_churned,
  {rounded("count(*) filter (where status = 'completed') / count(*) * 100", 2)} as completion_rate_pct
from enriched group by driver_id""")


SESSIONS_BODY = """
select driver_id, event_timestamp as online_at, next_ts as offline_at,
  cast(trunc((epoch_us(next_ts) - epoch_us(event_timestamp)) / 60000000.0) as bigint) as session_duration_minutes
from (select *, lead(event_timestamp) over (partition by driver_id
        order by event_timestamp asc nulls first, event_id) as next_ts
      from staged_events)
where status = 'online' and next_ts > event_timestamp
"""

ONLINE_SESSIONS_SQL = with_views({"staged_events": STAGED_EVENTS_SQL}, SESSIONS_BODY)

ACTIVITY_BODY = f"""
select driver_id, {rounded('sum(session_duration_minutes) / 60', 2)} as total_online_hours,
  count(*) as total_online_sessions,
  {rounded('avg(session_duration_minutes)', 2)} as avg_session_duration_minutes,
  cast(timezone('UTC', min(online_at)) as date) as first_online_date,
  cast(timezone('UTC', max(online_at)) as date) as last_online_date
from sessions group by driver_id
"""

DRIVER_ACTIVITY_SQL = with_views({"staged_events": STAGED_EVENTS_SQL, "sessions": SESSIONS_BODY}, ACTIVITY_BODY)

DRIVER_CITY_PERFORMANCE_SQL = with_views({"enriched": ENRICHED_TRIPS_SQL}, f"""
select driver_id, city_id, count(*) as total_trips,
  count(*) filter (where status = 'completed') as completed_trips,
  cast(round(sum(case when status = 'completed' then actual_fare else 0 end), 2) as decimal(38,2)) as total_revenue,
  {rounded("count(*) filter (where status = 'completed') / count(*) * 100", 2)} as completion_rate_pct
from enriched group by driver_id, city_id""")
