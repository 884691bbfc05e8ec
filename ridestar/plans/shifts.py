"""When drivers are online, what they do with that time, and where they are missing.

Sessions and rides are cut at hour or day borders first, so the many sessions
of one fleet account are computed in as many tasks as they cover days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.functions import utc_date
from ridestar.operators.history import point_in_time_join
from ridestar.operators.intervals import DAY, HOUR, period_start, split_by_period
from ridestar.plans.drivers import SESSIONS_BODY
from ridestar.plans.history import build_history, history_sql
from ridestar.plans.models import RawModels
from ridestar.plans.sqlparts import with_views
from ridestar.plans.staging import STAGED_EVENTS_SQL, STAGED_TRIPS_SQL

_HOUR_US = 3_600_000_000


def daily_online_hours(sessions: DataFrame) -> DataFrame:
    """Per driver and UTC day: hours online, sessions with time on that day, its first and last online time."""
    days = split_by_period(sessions, "online_at", "offline_at", DAY).groupBy("driver_id", "period_us").agg(
        F.sum(F.col("to_us") - F.col("from_us")).alias("online_us"), F.count("*").alias("session_count"),
        F.min("from_us").alias("first_us"), F.max("to_us").alias("last_us"))
    return days.select(
        "driver_id", utc_date(F.timestamp_micros("period_us")).alias("activity_date"),
        (F.col("online_us") / _HOUR_US).alias("online_hours"), "session_count",
        F.timestamp_micros("first_us").alias("first_online_at"), F.timestamp_micros("last_us").alias("last_online_at"))


def driver_utilisation(sessions: DataFrame, staged_trips: DataFrame) -> DataFrame:
    """Per driver: time online, time with a rider aboard, and fares per hour online.

    Every start and end becomes a step up or down; between two steps of a
    driver's day, the sums so far tell whether a session and a ride are running.
    Overlapping rides count once.  A fare counts as earned online if its pickup
    lies in a session.
    """
    rides = staged_trips.where("status = 'completed'").select("driver_id", "pickup_at", "dropoff_at", "actual_fare")
    rides = split_by_period(rides.where("driver_id is not null"), "pickup_at", "dropoff_at", DAY)
    online = split_by_period(sessions.where("driver_id is not null"), "online_at", "offline_at", DAY)

    def steps(df: DataFrame, session: int, ride: int, fare) -> DataFrame:
        up = df.select("driver_id", "period_us", F.col("from_us").alias("at"), F.lit(session).alias("session"),
                       F.lit(ride).alias("ride"), fare.cast("decimal(18,2)").alias("fare"))
        down = df.select("driver_id", "period_us", "to_us", F.lit(-session), F.lit(-ride), F.lit(None))
        return up.union(down)

    starts_here = F.col("from_us") == F.unix_micros("pickup_at")
    both = steps(online, 1, 0, F.lit(None)).union(steps(rides, 0, 1, F.when(starts_here, F.col("actual_fare"))))
    # Steps of one moment are summed together: a session that ends there is over, one that starts there runs.
    day = Window.partitionBy("driver_id", "period_us").orderBy("at")
    both = both.select("driver_id", "fare", (F.sum("session").over(day) > 0).alias("in_session"),
                       (F.sum("ride").over(day) > 0).alias("in_ride"), (F.lead("at").over(day) - F.col("at")).alias("us"))

    def hours(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("us"))), F.lit(0)) / _HOUR_US

    totals = both.groupBy("driver_id").agg(
        hours("in_session").alias("online_hours"), hours("in_session and in_ride").alias("ride_hours_online"),
        hours("in_ride and not in_session").alias("ride_hours_offline"),
        F.coalesce(F.sum(F.when(F.col("in_session"), F.col("fare"))), F.lit(0)).cast("decimal(38,2)").alias("online_fares"))
    return totals.select(
        "driver_id", "online_hours", "ride_hours_online", "ride_hours_offline",
        F.try_divide("ride_hours_online", "online_hours").alias("utilisation"), "online_fares",
        F.try_divide(F.col("online_fares").cast("double"), F.col("online_hours")).alias("fares_per_online_hour"))


def _hourly_supply(sessions: DataFrame) -> DataFrame:
    """Per city and hour: drivers online and their time, from sessions with a city.

    A driver's sessions do not overlap, so one that fills a whole hour is the only
    one of its driver there.  Such hours are not listed for each session: a city's
    count goes up where a session begins to fill hours and down where it stops.
    Only the first and the last hour of a session are gathered by driver.
    """
    online = sessions.where("online_at < offline_at").select(
        "driver_id", "city_id", F.unix_micros("online_at").alias("from_us"), F.unix_micros("offline_at").alias("to_us"))
    first, last = period_start(F.col("from_us") + _HOUR_US - 1, HOUR), period_start(F.col("to_us"), HOUR)

    # Time before the first whole hour and after the last one; a session without a whole hour may lie within one hour.
    within = first > last
    ends = F.when(within, F.array(F.struct(last.alias("hour_us"), (F.col("to_us") - F.col("from_us")).alias("us")))).otherwise(
        F.array(F.struct((first - _HOUR_US).alias("hour_us"), (first - F.col("from_us")).alias("us")),
                F.struct(last.alias("hour_us"), (F.col("to_us") - last).alias("us"))))
    parts = (online.select("driver_id", "city_id", F.inline(ends)).where("us > 0")
             .groupBy("city_id", "hour_us", "driver_id").agg(F.sum("us").alias("us"))
             .groupBy("city_id", "hour_us").agg(F.count("driver_id").alias("drivers_online"), F.sum("us").alias("online_us")))

    known = F.col("driver_id").isNotNull().cast("long")
    turns = F.array(F.struct(first.alias("hour_us"), F.lit(1).cast("long").alias("sessions"), known.alias("drivers")),
                    F.struct(last.alias("hour_us"), F.lit(-1).cast("long").alias("sessions"), (-known).alias("drivers")))
    turns = (online.where(first < last).select("city_id", F.inline(turns)).groupBy("city_id", "hour_us")
             .agg(F.sum("sessions").alias("sessions"), F.sum("drivers").alias("drivers")))
    by_hour = Window.partitionBy("city_id").orderBy("hour_us")
    runs = turns.select("city_id", "hour_us", F.lead("hour_us").over(by_hour).alias("until_us"),
                        F.sum("sessions").over(by_hour).alias("sessions"), F.sum("drivers").over(by_hour).alias("drivers_online"))
    hours = F.sequence("hour_us", F.col("until_us") - _HOUR_US, F.lit(_HOUR_US))
    whole = runs.where("sessions > 0").select("city_id", F.explode(hours).alias("hour_us"), "drivers_online",
                                              (F.col("sessions") * _HOUR_US).alias("online_us"))
    return parts.unionByName(whole).groupBy("city_id", "hour_us").agg(
        F.sum("drivers_online").alias("drivers_online"), F.sum("online_us").alias("online_us"))


def supply_and_demand(staged_trips: DataFrame, sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Per city and UTC hour: requests, completed trips and surge beside the drivers online.

    A session counts for the city where its driver was at home when it began;
    NULL is a city of its own.
    """
    hour = period_start(F.unix_micros("requested_at"), HOUR)
    demand = staged_trips.where("requested_at is not null").groupBy("city_id", hour.alias("hour_us")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == "completed").alias("completed_trips"),
        F.avg("surge_multiplier").alias("avg_surge_multiplier"))
    supply = _hourly_supply(point_in_time_join(sessions, history, "driver_id", "online_at", ["city_id"]))

    def either(name: str):
        return F.coalesce(F.max(name), F.lit(0))

    # At most one row from each side, so the maximum is that side's value.
    return demand.unionByName(supply, allowMissingColumns=True).groupBy("city_id", "hour_us").agg(
        either("requests").alias("requests"), either("completed_trips").alias("completed_trips"),
        F.max("avg_surge_multiplier").alias("avg_surge_multiplier"), either("drivers_online").alias("drivers_online"),
        (either("online_us") / _HOUR_US).alias("online_hours"),
    ).select("city_id", F.timestamp_micros("hour_us").alias("hour_start"), "requests", "completed_trips",
             "avg_surge_multiplier", "drivers_online", "online_hours")


def run_daily_online_hours(spark: SparkSession, raw_root: str) -> DataFrame:
    return daily_online_hours(RawModels(spark, raw_root).sessions)


def run_driver_utilisation(spark: SparkSession, raw_root: str) -> DataFrame:
    models = RawModels(spark, raw_root)
    return driver_utilisation(models.sessions, models.staged_trips)


def run_supply_and_demand(spark: SparkSession, raw_root: str) -> DataFrame:
    models = RawModels(spark, raw_root)
    return supply_and_demand(models.staged_trips, models.sessions, build_history(spark, raw_root))


# -- the same results in DuckDB SQL (used by tests) --------------------------

_SESSIONS = {"staged_events": STAGED_EVENTS_SQL, "s": SESSIONS_BODY}


def _cut_sql(micros: int) -> str:
    """Sessions cut at every multiple of ``micros``."""
    return f"""
select *, greatest(epoch_us(online_at), n * {micros}) as a, least(epoch_us(offline_at), (n + 1) * {micros}) as b
from (select *, unnest(range(epoch_us(online_at) // {micros}, (epoch_us(offline_at) - 1) // {micros} + 1)) as n from {{}})"""


DAILY_ONLINE_HOURS_SQL = with_views(_SESSIONS | {"d": _cut_sql(24 * _HOUR_US).format("s")}, """
select driver_id, date '1970-01-01' + cast(n as integer) as activity_date, sum(b - a) / 3600000000.0 as online_hours,
  count(*) as session_count, make_timestamp(min(a)) as first_online_at, make_timestamp(max(b)) as last_online_at
from d group by driver_id, n""")

DRIVER_UTILISATION_SQL = with_views(_SESSIONS | {
    "t": STAGED_TRIPS_SQL,
    "r": "select * from t where status = 'completed' and dropoff_at > pickup_at",
    "p": "select driver_id, online_at as a from s union select driver_id, offline_at from s "
         "union select driver_id, pickup_at from r union select driver_id, dropoff_at from r",
    "g": "select *, lead(a) over (partition by driver_id order by a) as b from p where driver_id is not null",
    "c": """select driver_id, coalesce(epoch_us(b) - epoch_us(a), 0) / 3600000000.0 as h,
              exists (select 1 from s where s.driver_id = g.driver_id and online_at <= a and a < offline_at) as online,
              exists (select 1 from r where r.driver_id = g.driver_id and pickup_at <= a and a < dropoff_at) as riding
            from g""",
    "f": """select driver_id, sum(actual_fare) as fares from r where exists (
              select 1 from s where s.driver_id = r.driver_id and online_at <= pickup_at and pickup_at < offline_at) group by 1""",
    "o": """select driver_id, coalesce(sum(h) filter (where online), 0) as online_hours,
              coalesce(sum(h) filter (where online and riding), 0) as ride_hours_online,
              coalesce(sum(h) filter (where riding and not online), 0) as ride_hours_offline from c group by 1"""}, """
select o.driver_id, online_hours, ride_hours_online, ride_hours_offline,
  ride_hours_online / nullif(online_hours, 0) as utilisation, coalesce(fares, 0) as online_fares,
  cast(coalesce(fares, 0) as double) / nullif(online_hours, 0) as fares_per_online_hour
from o left join f on o.driver_id = f.driver_id""")

SUPPLY_AND_DEMAND_SQL = with_views(_SESSIONS | {
    "t": STAGED_TRIPS_SQL, "h": history_sql(),
    "home": "select s.*, h.city_id from s left join h on s.driver_id = h.driver_id and valid_from <= online_at "
            "and (valid_to is null or valid_to > online_at)",
    "cut": _cut_sql(_HOUR_US).format("home"),
    "supply": "select city_id, n, count(distinct driver_id) as drivers, sum(b - a) / 3600000000.0 as hours from cut group by 1, 2",
    "demand": "select city_id, epoch_us(requested_at) // 3600000000 as n, count(*) as requests, "
              "count(*) filter (where status = 'completed') as completed, avg(surge_multiplier) as surge "
              "from t where requested_at is not null group by 1, 2"}, """
select coalesce(d.city_id, s.city_id) as city_id, make_timestamp(coalesce(d.n, s.n) * 3600000000) as hour_start,
  coalesce(requests, 0) as requests, coalesce(completed, 0) as completed_trips, surge as avg_surge_multiplier,
  coalesce(drivers, 0) as drivers_online, coalesce(hours, 0) as online_hours
from demand d full join supply s on coalesce(d.city_id, -1) = coalesce(s.city_id, -1) and d.n = s.n""")
