"""How many riders of each signup month still take trips, month after month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import utc_date
from ridestar.plans.models import RawModels
from ridestar.plans.sqlparts import with_views
from ridestar.plans.staging import STAGED_RIDERS_SQL, STAGED_TRIPS_SQL


def _month(ts: str) -> Column:
    """Months since year 0 of a timestamp's UTC date."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def rider_cohort_retention(staged_riders: DataFrame, staged_trips: DataFrame) -> DataFrame:
    """Per signup month and month since then: riders who signed up, and those with a completed trip.

    Every month up to the latest one with a completed trip has a row, also
    without activity.  Trips are reduced to one row per rider and month before
    they meet the riders, so an account with very many trips does no harm.
    """
    riders = staged_riders.where("signup_date is not null").select("rider_id", _month("signup_date").alias("cohort"))
    active = (staged_trips.where("status = 'completed' and requested_at is not null")
              .select("rider_id", _month("requested_at").alias("month")).distinct())
    last = active.agg(F.max("month").alias("last"))
    months = (riders.groupBy("cohort").agg(F.count("*").alias("cohort_size")).crossJoin(last).where("cohort <= last")
              .select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("since")))
    counts = (active.join(riders, "rider_id").where("month >= cohort")
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(F.count("*").alias("active")))
    return months.join(counts, ["cohort", "since"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("since").alias("months_since_signup"), "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active_riders"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size") * 100).alias("retention_pct"))


def run_rider_cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    models = RawModels(spark, raw_root)
    return rider_cohort_retention(models.staged_riders, models.staged_trips)


# -- the same result in DuckDB SQL (used by tests) ---------------------------

RIDER_COHORT_RETENTION_SQL = with_views({
    "r": f"select rider_id, date_trunc('month', timezone('UTC', signup_date)) as cohort from ({STAGED_RIDERS_SQL}) "
         "where signup_date is not null",
    "t": f"select rider_id, date_trunc('month', timezone('UTC', requested_at)) as m from ({STAGED_TRIPS_SQL}) "
         "where status = 'completed' and requested_at is not null",
    "c": "select cohort, count(*) as n from r group by 1",
    "g": "select cohort, n, unnest(range(0, date_diff('month', cohort, (select max(m) from t)) + 1)) as k from c"}, """
select cast(cohort as date) as cohort_month, k as months_since_signup, n as cohort_size, active as active_riders,
  active / n * 100 as retention_pct
from (select *, (select count(distinct r.rider_id) from r join t on r.rider_id = t.rider_id
                 where r.cohort = g.cohort and date_diff('month', r.cohort, t.m) = g.k) as active from g)""")
