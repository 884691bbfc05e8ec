"""Trip-grain models: enrichment, payment collapse, surge thresholds, fraud flags, revenue, fact.

Physical plan at scale: staged trips come out of a window partitioned by
``trip_id`` and collapsed payments out of an aggregate grouped by
``trip_id``, so the one trip/payment join reuses both partitionings and needs
no further exchange.  Cities (a fixed, tiny table) are broadcast after a size
check, and the one-row surge statistics are attached with a broadcast
nested-loop join that is safe because a global aggregate always yields
exactly one row.  The fact is assembled by adding columns to that single join
instead of re-joining three trip-grain tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.functions import minutes_between, round_money, utc_date
from ridestar.operators.joins import broadcast_if_small
from ridestar.operators.ranks import with_rows_upto
from ridestar.plans.sqlparts import with_views
from ridestar.plans.staging import STAGED_CITIES_SQL, STAGED_PAYMENTS_SQL, STAGED_TRIPS_SQL

COMPLETED = "completed"

# Fraud rule constants.
EXTREME_SURGE_MULTIPLIER = 10.0
MIN_PLAUSIBLE_MINUTES = 2
MAX_PLAUSIBLE_MINUTES = 480


def _completed() -> Column:
    return F.col("status") == F.lit(COMPLETED)


def _flag(cond: Column) -> Column:
    """Two-valued flag: an unknown condition counts as false."""
    return F.coalesce(cond, F.lit(False))


# -- payments -----------------------------------------------------------------

def collapse_payments(staged_payments: DataFrame) -> DataFrame:
    """One row per trip: the greatest value of each payment column, taken independently, and the attempt count.

    Strings compare by code point, so one ``success`` hides every failure of
    the trip.  Partial aggregation runs before the shuffle, so a trip with
    many attempts sends one row per map task.
    """
    return staged_payments.groupBy("trip_id").agg(
        F.max("payment_id").alias("payment_id"),
        F.max("payment_status").alias("payment_status"),
        F.max("payment_provider").alias("payment_provider"),
        F.max("amount").alias("amount"),
        F.max("fee").alias("fee"),
        F.max("currency").alias("currency"),
        F.count(F.lit(1)).alias("payment_count"),
    )


# -- enrichment ---------------------------------------------------------------

def enrich_trips(staged_trips: DataFrame, staged_cities: DataFrame) -> DataFrame:
    """Staged trips plus city name and country, duration in minutes and the surge breakdown of the fare."""
    cities = broadcast_if_small(staged_cities.select(
        "city_id", "city_name", F.col("country").alias("city_country")))
    t = staged_trips.join(cities, "city_id", "left")
    surge = F.col("surge_multiplier")
    fare = F.col("actual_fare")
    duration = F.when(
        _completed() & F.col("pickup_at").isNotNull() & F.col("dropoff_at").isNotNull()
        & (F.col("dropoff_at") > F.col("pickup_at")),
        minutes_between("pickup_at", "dropoff_at"),
    )
    # Exact decimal quotient of fare and multiplier; NULL for a NULL or zero multiplier.
    quotient = F.when(surge != 0, fare / surge.cast("decimal(24,10)"))
    return t.select(
        *staged_trips.columns,
        "city_name", "city_country",
        duration.cast("bigint").alias("trip_duration_minutes"),
        (surge > 1.0).alias("is_surge"),
        F.round(quotient, 2).cast("double").alias("base_fare"),
        F.round(fare - quotient, 2).cast("double").alias("surge_revenue_impact"),
    )


# -- surge statistics ---------------------------------------------------------

def surge_thresholds(staged_trips: DataFrame, exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row: 95th and 99th percentile, mean and maximum surge multiplier, and the trip count.

    Over trips of any status that have a multiplier.  The approximate form
    uses Spark's quantile sketch (relative rank error ``1/accuracy``) with
    partial aggregation.  The exact form returns, for p in (0.95, 0.99), the
    smallest multiplier v such that at least p of all multipliers are <= v, from
    one row for each distinct multiplier.
    """
    s = staged_trips.select(F.col("surge_multiplier").alias("m")).where(F.col("m").isNotNull())
    if not exact:
        return s.agg(
            F.percentile_approx("m", [0.95, 0.99], accuracy).alias("q"),
            F.avg("m").alias("avg_surge"),
            F.max("m").alias("max_surge"),
            F.count(F.lit(1)).alias("total_trips_analysed"),
        ).select(
            F.get("q", 0).alias("p95_surge"), F.get("q", 1).alias("p99_surge"),
            "avg_surge", "max_surge", "total_trips_analysed",
        )
    return thresholds_from_counts(surge_counts(staged_trips))


def surge_counts(staged_trips: DataFrame) -> DataFrame:
    """How many trips have each surge multiplier: (surge_multiplier, n), without trips that lack one."""
    return (staged_trips.where(F.col("surge_multiplier").isNotNull()).groupBy("surge_multiplier")
            .agg(F.count(F.lit(1)).alias("n")))


def thresholds_from_counts(counts: DataFrame) -> DataFrame:
    """The exact surge statistics from the number of trips of each multiplier."""
    m = F.col("surge_multiplier")
    return with_rows_upto(counts, "surge_multiplier").agg(
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * 95, m)).alias("p95_surge"),
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * 99, m)).alias("p99_surge"),
        (F.sum(m * F.col("n")) / F.sum("n")).alias("avg_surge"),
        F.max(m).alias("max_surge"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_trips_analysed"),
    )


# -- flags and revenue as column steps over one trip/payment join -----------

def join_payments(enriched: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Enriched trips with their collapsed payment columns (NULL without payments); no trip is lost."""
    p = collapsed.select(
        "trip_id", "payment_id", "payment_status", "payment_provider",
        F.col("fee").alias("collapsed_fee"), "currency", "payment_count")
    return enriched.join(p, "trip_id", "left")


def add_flag_columns(joined: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Five fraud signals (never NULL), their count and the risk tier."""
    th = F.broadcast(thresholds.select(F.col("p99_surge").alias("__p99")))
    t = joined.crossJoin(th)
    surge = F.col("surge_multiplier")
    dur = F.col("trip_duration_minutes")
    fare = F.col("actual_fare")
    flags = {
        "is_extreme_surge": _flag((surge > EXTREME_SURGE_MULTIPLIER) | (surge > F.col("__p99"))),
        "is_completed_with_failed_payment": _flag(_completed() & (F.col("payment_status") == "failed")),
        "has_duplicate_payment": _flag(F.col("payment_count") > 1),
        "is_suspicious_duration": _flag(
            _completed() & ((dur < MIN_PLAUSIBLE_MINUTES) | (dur > MAX_PLAUSIBLE_MINUTES))),
        "is_zero_fare_completed": _flag(_completed() & ((fare == 0) | fare.isNull())),
    }
    t = t.withColumns(flags)
    score = sum((F.col(n).cast("bigint") for n in flags), F.lit(0).cast("bigint"))
    t = t.withColumn("fraud_signal_score", score)
    tier = (F.when(F.col("fraud_signal_score") == 0, "clean")
            .when(F.col("fraud_signal_score") == 1, "low")
            .when(F.col("fraud_signal_score") == 2, "medium")
            .otherwise("high"))
    return t.withColumn("risk_tier", tier).drop("__p99")


def add_revenue_columns(joined: DataFrame) -> DataFrame:
    """Revenue type, payment availability, gross, fee, net and realised revenue.

    Money is added across currencies without conversion.
    """
    pstatus = F.col("payment_status")
    fee = F.coalesce(F.col("collapsed_fee"), F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)")
    return joined.withColumns({
        "revenue_type": F.when(F.col("is_corporate") == F.lit(True), "corporate").otherwise("personal"),
        "payment_availability": (
            F.when(F.col("payment_id").isNull(), "no_payment_record")
            .when(pstatus == "failed", "payment_failed")
            .when(pstatus == "success", "payment_success")),
        "gross_revenue": F.col("actual_fare"),
        "payment_fee": fee,
    }).withColumns({
        "net_revenue": F.when(pstatus == "success", round_money(F.col("actual_fare") - F.col("payment_fee")))
        .otherwise(F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)"),
        "is_revenue_realised": _flag(_completed() & (pstatus == "success")),
    })


FLAGGED_COLUMNS = [
    "trip_id", "rider_id", "driver_id", "city_id", "city_name", "status", "actual_fare", "surge_multiplier",
    "trip_duration_minutes", "requested_at", "payment_status", "is_extreme_surge",
    "is_completed_with_failed_payment", "has_duplicate_payment", "is_suspicious_duration",
    "is_zero_fare_completed", "fraud_signal_score", "risk_tier",
]

def _revenue_columns() -> list:
    return [
        "trip_id", "rider_id", "driver_id", "city_id", "city_name", "city_country",
        F.col("status").alias("trip_status"), "is_corporate", "payment_method", "requested_at",
        "surge_multiplier", "is_surge", "revenue_type", "payment_id", "payment_status", "payment_provider",
        "currency", "payment_availability", "gross_revenue", "payment_fee", "net_revenue",
        "is_revenue_realised", "surge_revenue_impact", "base_fare",
    ]

FLAG_COLUMNS = [
    "is_extreme_surge", "is_completed_with_failed_payment", "has_duplicate_payment", "is_suspicious_duration",
    "is_zero_fare_completed", "fraud_signal_score", "risk_tier",
]


def _fact_columns() -> list:
    return [
        "trip_id", "rider_id", "driver_id", "city_id", utc_date("requested_at").alias("trip_date"),
        F.col("status").alias("trip_status"), "payment_method", "is_corporate", "surge_multiplier", "is_surge",
        "requested_at", "pickup_at", "dropoff_at", "trip_duration_minutes", "estimated_fare", "actual_fare",
        "base_fare", "surge_revenue_impact", "gross_revenue", "net_revenue", "payment_fee", "revenue_type",
        "payment_status", "payment_provider", "payment_availability", "is_revenue_realised", "currency",
        *FLAG_COLUMNS, "created_at", "updated_at",
    ]


def priced_trips(enriched: DataFrame, staged_payments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Enriched trips with all payment, revenue and fraud columns, from one join of trips and payments.

    The flagged trips, the trip revenue and the trip fact are column choices of
    this table: store it where more than one of them is needed.
    """
    joined = join_payments(enriched, collapse_payments(staged_payments))
    return add_flag_columns(add_revenue_columns(joined), thresholds)


def flagged_columns(priced: DataFrame) -> DataFrame:
    return priced.select(*FLAGGED_COLUMNS)


def revenue_columns(priced: DataFrame) -> DataFrame:
    return priced.select(*_revenue_columns())


def fact_columns(priced: DataFrame) -> DataFrame:
    return priced.select(*_fact_columns())


def flag_trips(enriched: DataFrame, staged_payments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per trip: five rule-based fraud signals, their count and a risk tier."""
    joined = join_payments(enriched, collapse_payments(staged_payments))
    return flagged_columns(add_flag_columns(joined, thresholds))


def trips_revenue(enriched: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Per trip: gross, fee, net and realised revenue from the fare and the collapsed payments."""
    return revenue_columns(add_revenue_columns(join_payments(enriched, collapse_payments(staged_payments))))


def fct_trips(enriched: DataFrame, staged_payments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The trip fact: one row per staged trip with times, fares, revenue and fraud signals."""
    return fact_columns(priced_trips(enriched, staged_payments, thresholds))


def fct_trips_without_flags(enriched: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """The trip fact without its fraud columns, which alone need statistics over all trips."""
    joined = add_revenue_columns(join_payments(enriched, collapse_payments(staged_payments)))
    return joined.select(*[c for c in _fact_columns() if not (isinstance(c, str) and c in FLAG_COLUMNS)])


# -- the same results in DuckDB SQL (used by tests) --------------------------

COLLAPSED_PAYMENTS_SQL = (
    "select trip_id, max(payment_id) as payment_id, max(payment_status) as payment_status, "
    "max(payment_provider) as payment_provider, max(amount) as amount, max(fee) as fee, "
    "max(currency) as currency, count(*) as payment_count from staged_payments group by trip_id"
)

ENRICHED_TRIPS_BODY = """
select t.*, c.city_name, c.country as city_country,
  case when t.status = 'completed' and t.pickup_at is not null and t.dropoff_at is not null
        and t.dropoff_at > t.pickup_at
       then cast(trunc((epoch_us(t.dropoff_at) - epoch_us(t.pickup_at)) / 60000000.0) as bigint) end
    as trip_duration_minutes,
  t.surge_multiplier > 1.0 as is_surge,
  case when t.surge_multiplier <> 0 then
    cast(round(cast(t.actual_fare / t.surge_multiplier as decimal(28,9)), 2) as double) end as base_fare,
  case when t.surge_multiplier <> 0 then
    cast(round(cast(t.actual_fare - t.actual_fare / t.surge_multiplier as decimal(28,9)), 2) as double) end
    as surge_revenue_impact
from staged_trips t left join staged_cities c on t.city_id = c.city_id
"""

ENRICHED_TRIPS_SQL = with_views(
    {"staged_trips": STAGED_TRIPS_SQL, "staged_cities": STAGED_CITIES_SQL}, ENRICHED_TRIPS_BODY)

EXACT_THRESHOLDS_BODY = """
select
  (select min(m) from (select m, sum(n) over (order by m) as cum, sum(n) over () as total
     from (select surge_multiplier as m, count(*) as n from staged_trips
           where surge_multiplier is not null group by 1)) where cum * 100 >= total * 95) as p95_surge,
  (select min(m) from (select m, sum(n) over (order by m) as cum, sum(n) over () as total
     from (select surge_multiplier as m, count(*) as n from staged_trips
           where surge_multiplier is not null group by 1)) where cum * 100 >= total * 99) as p99_surge,
  avg(surge_multiplier) as avg_surge, max(surge_multiplier) as max_surge,
  count(surge_multiplier) as total_trips_analysed
from staged_trips
"""

EXACT_THRESHOLDS_SQL = with_views({"staged_trips": STAGED_TRIPS_SQL}, EXACT_THRESHOLDS_BODY)

_FACT_VIEWS = {
    "staged_trips": STAGED_TRIPS_SQL,
    "staged_cities": STAGED_CITIES_SQL,
    "staged_payments": STAGED_PAYMENTS_SQL,
    "enriched": ENRICHED_TRIPS_BODY,
    "collapsed": COLLAPSED_PAYMENTS_SQL,
    "thresholds": EXACT_THRESHOLDS_BODY,
    "joined": """
select e.*, p.payment_id, p.payment_status, p.payment_provider, p.fee as collapsed_fee, p.currency,
  p.payment_count, th.p99_surge
from enriched e left join collapsed p on e.trip_id = p.trip_id cross join thresholds th""",
    "scored": """
select *,
  coalesce(surge_multiplier > 10 or surge_multiplier > p99_surge, false) as is_extreme_surge,
  coalesce(status = 'completed' and payment_status = 'failed', false) as is_completed_with_failed_payment,
  coalesce(payment_count > 1, false) as has_duplicate_payment,
  coalesce(status = 'completed' and (trip_duration_minutes < 2 or trip_duration_minutes > 480), false)
    as is_suspicious_duration,
  coalesce(status = 'completed' and (actual_fare = 0 or actual_fare is null), false) as is_zero_fare_completed,
  case when is_corporate = true then 'corporate' else 'personal' end as revenue_type,
  case when payment_id is null then 'no_payment_record' when payment_status = 'failed' then 'payment_failed'
       when payment_status = 'success' then 'payment_success' end as payment_availability,
  actual_fare as gross_revenue,
  cast(coalesce(collapsed_fee, 0) as decimal(38,9)) as payment_fee,
  cast(case when payment_status = 'success' then round(actual_fare - coalesce(collapsed_fee, 0), 2) else 0 end
       as decimal(38,2)) as net_revenue,
  coalesce(status = 'completed' and payment_status = 'success', false) as is_revenue_realised
from joined""",
    "final": """
select *,
  cast(is_extreme_surge as bigint) + cast(is_completed_with_failed_payment as bigint)
  + cast(has_duplicate_payment as bigint) + cast(is_suspicious_duration as bigint)
  + cast(is_zero_fare_completed as bigint) as fraud_signal_score
from scored""",
}

_TIER_SQL = ("case fraud_signal_score when 0 then 'clean' when 1 then 'low' when 2 then 'medium' "
             "else 'high' end as risk_tier")

FLAGGED_TRIPS_SQL = with_views(_FACT_VIEWS, f"""
select trip_id, rider_id, driver_id, city_id, city_name, status, actual_fare, surge_multiplier,
  trip_duration_minutes, requested_at, payment_status, is_extreme_surge, is_completed_with_failed_payment,
  has_duplicate_payment, is_suspicious_duration, is_zero_fare_completed, fraud_signal_score, {_TIER_SQL}
from final""")

TRIPS_REVENUE_SQL = with_views(_FACT_VIEWS, """
select trip_id, rider_id, driver_id, city_id, city_name, city_country, status as trip_status, is_corporate,
  payment_method, requested_at, surge_multiplier, is_surge, revenue_type, payment_id, payment_status,
  payment_provider, currency, payment_availability, gross_revenue, payment_fee, net_revenue,
  is_revenue_realised, surge_revenue_impact, base_fare
from final""")

FCT_TRIPS_BODY = f"""
select trip_id, rider_id, driver_id, city_id, cast(timezone('UTC', requested_at) as date) as trip_date,
  status as trip_status, payment_method, is_corporate, surge_multiplier, is_surge, requested_at, pickup_at,
  dropoff_at, trip_duration_minutes, estimated_fare, actual_fare, base_fare, surge_revenue_impact,
  gross_revenue, net_revenue, payment_fee, revenue_type, payment_status, payment_provider,
  payment_availability, is_revenue_realised, currency, is_extreme_surge, is_completed_with_failed_payment,
  has_duplicate_payment, is_suspicious_duration, is_zero_fare_completed, fraud_signal_score, {_TIER_SQL},
  created_at, updated_at
from final"""

FCT_TRIPS_SQL = with_views(_FACT_VIEWS, FCT_TRIPS_BODY)
FCT_TRIPS_VIEWS = {**_FACT_VIEWS, "fct": FCT_TRIPS_BODY}
