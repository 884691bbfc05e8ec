"""For planning and campaigns: expected demand, rider segments, and rides that cannot all be real."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.ranks import with_rows_upto
from ridestar.operators.sequence import with_next_time, with_running_sums
from ridestar.plans.models import RawModels
from ridestar.plans.sqlparts import with_views
from ridestar.plans.staging import STAGED_TRIPS_SQL
from ridestar.sources.store import TableStore, new_run_folder

# -- demand -------------------------------------------------------------------

WEEKS_OF_HISTORY = 8
HOURS_OF_WEEK = 168


def demand_forecast(staged_trips: DataFrame, start: dt.datetime, days: int = 28) -> DataFrame:
    """(city_id, hour_start, expected_requests) for every hour of ``days`` from ``start`` on.

    A city keeps the weekly number of requests it had in the last eight weeks, or in as many as there are.
    How they spread over the hours of a week is taken from all cities together, as single cities have few
    requests in an hour.  Later trips have no influence.
    """
    begin = F.unix_seconds(F.lit(start).cast("timestamp"))
    past = (staged_trips.where(F.col("city_id").isNotNull() & (F.col("requested_at") < F.lit(start).cast("timestamp")))
            .select("city_id", (begin - F.unix_seconds("requested_at")).alias("ago")))
    week = 7 * 86400
    recent = F.col("ago") <= WEEKS_OF_HISTORY * week
    # Hours are counted from ``start``: the last hour before it is the last one of a week.
    hour = F.pmod(-F.ceil(F.col("ago") / 3600), F.lit(HOURS_OF_WEEK))
    cities = past.groupBy("city_id").agg(F.count_if(recent).alias("requests"))
    weeks = past.agg(F.least(F.ceil(F.max("ago") / week), F.lit(WEEKS_OF_HISTORY)).alias("weeks"))
    shape = past.where(recent).groupBy(hour.alias("hour_of_week")).agg(F.count("*").alias("n"))
    total = shape.agg(F.sum("n").alias("total"))
    hours = (staged_trips.sparkSession.range(days * 24).select(F.col("id").alias("hour"), (F.col("id") % HOURS_OF_WEEK).alias("hour_of_week"))
             .join(shape, "hour_of_week", "left").crossJoin(total).crossJoin(weeks))
    share = F.coalesce(F.col("n") / F.col("total"), F.lit(0.0))
    return cities.crossJoin(F.broadcast(hours)).select(
        "city_id", F.timestamp_seconds(begin + F.col("hour") * 3600).alias("hour_start"),
        (F.col("requests") / F.col("weeks") * share).alias("expected_requests"))


def run_demand_forecast(spark: SparkSession, raw_root: str, start: dt.datetime | None = None) -> DataFrame:
    """The next four weeks from ``start``, by default from today's midnight in UTC."""
    today = dt.datetime.now(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    return demand_forecast(RawModels(spark, raw_root).staged_trips, start or today)


# -- riders -------------------------------------------------------------------

def _score(riders: DataFrame, value: str, name: str) -> DataFrame:
    """(value, name): 1 to 5 by the share of riders with a lower value."""
    counts = with_rows_upto(riders.groupBy(value).agg(F.count("*").alias("n")), value)
    return counts.select(F.col(value).alias(f"_{name}"), (1 + F.floor(5 * (F.col("upto") - F.col("n")) / F.col("total"))).cast("int").alias(name))


def rider_segments(rider_ltv: DataFrame, store: TableStore) -> DataFrame:
    """Riders with trips, scored from 1 to 5 on how recently, how often and for how much they ride.

    Equal riders get equal scores.  ``store`` keeps the values while they are ranked.
    """
    def known(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(-1e18))

    riders = store.write("rider_values", rider_ltv.where("total_trips is not null").select(
        "rider_id", known(F.unix_date("last_trip_date")).alias("recency"), known(F.col("completed_trips")).alias("frequency"),
        F.coalesce(F.col("total_spent").cast("double"), F.lit(0.0)).alias("spend")))
    names = ["recency_score", "frequency_score", "spend_score"]
    out = riders
    for value, name in zip(["recency", "frequency", "spend"], names, strict=True):
        out = out.join(_score(riders, value, name), F.col(value) == F.col(f"_{name}"))
    return out.select("rider_id", *names, F.concat(*[F.col(n).cast("string") for n in names]).alias("segment"))


def run_rider_segments(spark: SparkSession, raw_root: str) -> DataFrame:
    return rider_segments(RawModels(spark, raw_root).rider_ltv, TableStore(spark, new_run_folder(spark, "rider_segments")))


# -- rides --------------------------------------------------------------------

def overlapping_rides(staged_trips: DataFrame, store: TableStore) -> DataFrame:
    """Completed rides that share time with another ride of the same driver.

    Returns (trip_id, driver_id, overlapping_rides, overlap_minutes).  Pairs of
    rides are never formed: running counts of starts and ends along a driver's
    time tell how many rides meet one, and how long two or more ran at once.
    ``store`` keeps the steps in between.
    """
    rides = staged_trips.where("driver_id is not null and status = 'completed' and dropoff_at > pickup_at")
    marks = store.write("marks", rides.select("trip_id", "driver_id", F.inline(F.array(
        F.struct(F.col("pickup_at").alias("at"), F.lit(1).alias("start")), F.struct(F.col("dropoff_at").alias("at"), F.lit(0).alias("start"))))))
    points = marks.groupBy("driver_id", "at").agg(F.sum("start").alias("starts"), F.sum(1 - F.col("start")).alias("ends"))
    points = store.write("points", with_running_sums(store.write("times", points), "driver_id", "at", {"started": "starts", "ended": "ends"}))
    shared = F.when(F.col("started") - F.col("ended") > 1, F.unix_micros("next_at") - F.unix_micros("at")).otherwise(0)
    points = store.write("shared", with_next_time(points, ["driver_id"], "at", "next_at", bucket_seconds=86400).withColumn("shared", shared))
    points = with_running_sums(points, "driver_id", "at", {"shared_upto": "shared"})
    begins = F.col("start") == 1
    before = F.col("shared_upto") - F.col("shared")
    return (marks.join(points, ["driver_id", "at"]).groupBy("trip_id", "driver_id").agg(
        # Rides that started before this one's end, without those that had ended by its start and without itself.
        (F.sum(F.when(begins, -F.col("ended")).otherwise(F.col("started") - F.col("starts"))) - 1).alias("overlapping_rides"),
        (F.sum(F.when(begins, -before).otherwise(before)) / 60_000_000).alias("overlap_minutes")).where("overlapping_rides > 0"))


def run_overlapping_rides(spark: SparkSession, raw_root: str) -> DataFrame:
    return overlapping_rides(RawModels(spark, raw_root).staged_trips, TableStore(spark, new_run_folder(spark, "overlapping_rides")))


# -- the same results in DuckDB SQL (used by tests) --------------------------

OVERLAPPING_RIDES_SQL = with_views({
    "r": f"select trip_id, driver_id, pickup_at as a, dropoff_at as b from ({STAGED_TRIPS_SQL}) "
         "where driver_id is not null and status = 'completed' and dropoff_at > pickup_at",
    "p": "select x.trip_id, x.driver_id, greatest(x.a, y.a) as a, least(x.b, y.b) as b "
         "from r x join r y on x.driver_id = y.driver_id and x.trip_id <> y.trip_id and x.a < y.b and y.a < x.b",
    "q": "select *, max(b) over (partition by trip_id order by a, b rows between unbounded preceding and 1 preceding) as done from p"}, """
select trip_id, driver_id, count(*) as overlapping_rides,
  sum(greatest(epoch_us(b) - epoch_us(greatest(a, coalesce(done, a))), 0)) / 60000000 as overlap_minutes
from q group by all""")


def rider_segments_sql(rider_ltv_sql: str) -> str:
    scores = ", ".join(
        f"cast(1 + floor(5 * ((select count(*) from v y where y.{c} < v.{c}) / (select count(*) from v))) as int) as {name}"
        for c, name in (("a", "recency_score"), ("b", "frequency_score"), ("c", "spend_score")))
    return with_views({
        "v": "select rider_id, coalesce(last_trip_date, date '1000-01-01') as a, coalesce(completed_trips, -1) as b, "
             f"coalesce(total_spent, 0) as c from ({rider_ltv_sql}) where total_trips is not null",
        "s": f"select rider_id, {scores} from v"},
        "select *, concat(recency_score, frequency_score, spend_score) as segment from s")
