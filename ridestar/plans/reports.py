"""Ready-made reports over the trip fact and the driver and rider dimensions.

Each report is one grouped aggregate over a mart (partial aggregation before
the shuffle, a handful of output rows); only ``top_drivers`` sorts, and it
keeps the ten best rows per task before merging (a top-k, not a full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.functions import round_half_up, round_money
from ridestar.plans.marts import dim_drivers_sql, dim_riders_sql
from ridestar.plans.sqlparts import rounded, with_views
from ridestar.plans.trips import FCT_TRIPS_VIEWS


def daily_city_revenue(fct: DataFrame) -> DataFrame:
    """Per trip date and city: trips, paid trips, realised net and gross revenue; newest first."""
    realised = F.col("is_revenue_realised")
    return (
        fct.groupBy("trip_date", "city_id").agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_if(realised).alias("paid_trips"),
            round_money(F.sum(F.when(realised, F.col("net_revenue")))).alias("total_net_revenue"),
            round_money(F.sum(F.when(realised, F.col("gross_revenue")))).alias("total_gross_revenue"),
        )
        .orderBy(F.col("trip_date").desc_nulls_last(), F.col("total_trips").desc(),
                 F.col("city_id").asc_nulls_last())
    )


def revenue_split(fct: DataFrame) -> DataFrame:
    """Corporate versus personal: trips, realised net revenue and its mean per realised trip."""
    realised = F.col("is_revenue_realised")
    return fct.groupBy("revenue_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        round_money(F.sum(F.when(realised, F.col("net_revenue")))).alias("total_net_revenue"),
        round_half_up(F.avg(F.when(realised, F.col("net_revenue"))), 2).alias("avg_net_revenue_per_trip"),
    )


def top_drivers(dim_drivers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the highest lifetime completed-trip revenue (ties broken by driver id)."""
    return (
        dim_drivers.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("driver_id").asc())
        .limit(k)
        .select("driver_id", "total_trips", "completed_trips", "total_revenue", "completion_rate_pct",
                "total_online_hours", "is_churned")
    )


def rider_value(dim_riders: DataFrame) -> DataFrame:
    """Riders with trips, by activity: count, mean spend, mean completed trips, mean days to first trip."""
    return dim_riders.where(F.col("total_trips").isNotNull()).groupBy("is_active").agg(
        F.count(F.lit(1)).alias("rider_count"),
        round_half_up(F.avg("total_spent"), 2).alias("avg_lifetime_spend"),
        round_half_up(F.avg("completed_trips"), 1).alias("avg_completed_trips"),
        round_half_up(F.avg("days_to_first_trip"), 0).alias("avg_days_to_first_trip"),
    )


def payment_failure_rate(fct: DataFrame) -> DataFrame:
    """Per provider: trips with a payment status, failed ones and the failure rate (trips, not attempts)."""
    agg = fct.where(F.col("payment_status").isNotNull()).groupBy("payment_provider").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(F.col("payment_status") == "failed").alias("failed_payments"),
    )
    return agg.withColumn(
        "failure_rate_pct", round_half_up(F.col("failed_payments") / F.col("total_payments") * 100, 2))


def surge_impact(fct: DataFrame) -> DataFrame:
    """Completed trips by surge or not: count, mean multiplier, total and mean revenue due to surge."""
    return fct.where(F.col("trip_status") == "completed").groupBy("is_surge").agg(
        F.count(F.lit(1)).alias("total_trips"),
        round_half_up(F.avg("surge_multiplier"), 2).alias("avg_surge_multiplier"),
        # Each trip's amount has two decimals: as decimals they add up exactly.
        F.sum(F.col("surge_revenue_impact").cast("decimal(28,2)")).cast("double").alias("total_surge_revenue"),
        round_half_up(F.avg("surge_revenue_impact"), 2).alias("avg_surge_per_trip"),
    )


def fraud_monitor(fct: DataFrame) -> DataFrame:
    """Per risk tier: trips and how many carry each fraud signal; largest tier first."""
    return (
        fct.groupBy("risk_tier").agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if("is_extreme_surge").alias("extreme_surge_count"),
            F.count_if("is_completed_with_failed_payment").alias("failed_payment_count"),
            F.count_if("has_duplicate_payment").alias("duplicate_payment_count"),
            F.count_if("is_suspicious_duration").alias("suspicious_duration_count"),
            F.count_if("is_zero_fare_completed").alias("zero_fare_count"),
        )
        .orderBy(F.col("trip_count").desc(), F.col("risk_tier"))
    )


def driver_churn(dim_drivers: DataFrame) -> DataFrame:
    """Drivers by churn flag and status: count, mean days inactive, mean lifetime trips; churned first."""
    return (
        dim_drivers.groupBy("is_churned", "driver_status").agg(
            F.count(F.lit(1)).alias("driver_count"),
            round_half_up(F.avg("days_since_last_trip"), 0).alias("avg_days_inactive"),
            round_half_up(F.avg("total_trips"), 1).alias("avg_lifetime_trips"),
        )
        .orderBy(F.col("is_churned").desc_nulls_last(), F.col("driver_count").desc(),
                 F.col("driver_status").asc_nulls_last())
    )


# -- the same results in DuckDB SQL (used by tests) --------------------------

DAILY_CITY_REVENUE_SQL = with_views(FCT_TRIPS_VIEWS, """
select trip_date, city_id, count(*) as total_trips,
  count(*) filter (where is_revenue_realised) as paid_trips,
  cast(round(sum(net_revenue) filter (where is_revenue_realised), 2) as decimal(38,2)) as total_net_revenue,
  cast(round(sum(gross_revenue) filter (where is_revenue_realised), 2) as decimal(38,2)) as total_gross_revenue
from fct group by trip_date, city_id
order by trip_date desc nulls last, total_trips desc, city_id asc nulls last""")

REVENUE_SPLIT_SQL = with_views(FCT_TRIPS_VIEWS, f"""
select revenue_type, count(*) as total_trips,
  cast(round(sum(net_revenue) filter (where is_revenue_realised), 2) as decimal(38,2)) as total_net_revenue,
  {rounded('avg(net_revenue) filter (where is_revenue_realised)', 2)} as avg_net_revenue_per_trip
from fct group by revenue_type""")

PAYMENT_FAILURE_RATE_SQL = with_views(FCT_TRIPS_VIEWS, f"""
select payment_provider, count(*) as total_payments,
  count(*) filter (where payment_status = 'failed') as failed_payments,
  {rounded("count(*) filter (where payment_status = 'failed') / count(*) * 100", 2)} as failure_rate_pct
from fct where payment_status is not null group by payment_provider""")

SURGE_IMPACT_SQL = with_views(FCT_TRIPS_VIEWS, f"""
select is_surge, count(*) as total_trips, {rounded('avg(surge_multiplier)', 2)} as avg_surge_multiplier,
  {rounded('sum(surge_revenue_impact)', 2)} as total_surge_revenue,
  {rounded('avg(surge_revenue_impact)', 2)} as avg_surge_per_trip
from fct where trip_status = 'completed' group by is_surge""")

FRAUD_MONITOR_SQL = with_views(FCT_TRIPS_VIEWS, """
select risk_tier, count(*) as trip_count,
  count(*) filter (where is_extreme_surge) as extreme_surge_count,
  count(*) filter (where is_completed_with_failed_payment) as failed_payment_count,
  count(*) filter (where has_duplicate_payment) as duplicate_payment_count,
  count(*) filter (where is_suspicious_duration) as suspicious_duration_count,
  count(*) filter (where is_zero_fare_completed) as zero_fare_count
from fct group by risk_tier order by trip_count desc, risk_tier""")


def top_drivers_sql(as_of: str) -> str:
    return with_views({"dim": dim_drivers_sql(as_of)}, """
select driver_id, total_trips, completed_trips, total_revenue, completion_rate_pct, total_online_hours, is_churned
from dim order by total_revenue desc nulls last, driver_id limit 10""")


def driver_churn_sql(as_of: str) -> str:
    return with_views({"dim": dim_drivers_sql(as_of)}, f"""
select is_churned, driver_status, count(*) as driver_count,
  {rounded('avg(days_since_last_trip)', 0)} as avg_days_inactive,
  {rounded('avg(total_trips)', 1)} as avg_lifetime_trips
from dim group by is_churned, driver_status
order by is_churned desc nulls last, driver_count desc, driver_status asc nulls last""")


def rider_value_sql(as_of: str) -> str:
    return with_views({"dim": dim_riders_sql(as_of)}, f"""
select is_active, count(*) as rider_count, {rounded('avg(total_spent)', 2)} as avg_lifetime_spend,
  {rounded('avg(completed_trips)', 1)} as avg_completed_trips,
  {rounded('avg(days_to_first_trip)', 0)} as avg_days_to_first_trip
from dim where total_trips is not null group by is_active""")
