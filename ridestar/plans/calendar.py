"""Date dimension: every day between the first and last trip date, with the day's trip count.

The calendar is generated from two scalars (first and last date) with
``sequence``/``explode``, so its size depends on the date span only; trip
counts per day come from a grouped aggregate with partial aggregation and
are attached with a join on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import utc_date
from ridestar.plans.sqlparts import with_views
from ridestar.plans.staging import STAGED_TRIPS_SQL, stage_trips
from ridestar.sources.raw import read_raw


def date_dimension(staged_trips: DataFrame) -> DataFrame:
    days = staged_trips.where(F.col("requested_at").isNotNull()).select(utc_date("requested_at").alias("d"))
    per_day = days.groupBy("d").agg(F.count(F.lit(1)).alias("trips"))
    span = per_day.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_day"))
    dow = ((F.dayofweek("date_day") + 5) % 7) + 1  # ISO: Monday 1 .. Sunday 7
    return (
        calendar.join(per_day.withColumnRenamed("d", "date_day"), "date_day", "left")
        .select(
            "date_day",
            F.year("date_day").alias("year"),
            F.month("date_day").alias("month"),
            F.dayofmonth("date_day").alias("day_of_month"),
            dow.alias("day_of_week"),
            (dow >= 6).alias("is_weekend"),
            F.date_sub("date_day", dow - 1).alias("week_start"),
            F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        )
    )


def run_date_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    return date_dimension(stage_trips(read_raw(spark, raw_root, "trips")))


DATE_DIMENSION_SQL = with_views({"staged_trips": STAGED_TRIPS_SQL}, """
select d.date_day, cast(year(d.date_day) as integer) as year, cast(month(d.date_day) as integer) as month,
  cast(day(d.date_day) as integer) as day_of_month, cast(isodow(d.date_day) as integer) as day_of_week,
  isodow(d.date_day) >= 6 as is_weekend, cast(date_trunc('week', d.date_day) as date) as week_start,
  coalesce(t.trips, 0) as trips
from (select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as date_day
      from (select cast(timezone('UTC', requested_at) as date) as day from staged_trips
            where requested_at is not null) having count(*) > 0) d
left join (select cast(timezone('UTC', requested_at) as date) as day, count(*) as trips
           from staged_trips where requested_at is not null group by 1) t on d.date_day = t.day""")
