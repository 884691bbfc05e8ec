"""Payment attempts in order, and what each trip still owes.

The collapsed payment record of a trip mixes its attempts; these two models
keep them apart, for finance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.plans.models import RawModels
from ridestar.plans.sqlparts import with_views
from ridestar.plans.staging import STAGED_PAYMENTS_SQL, STAGED_TRIPS_SQL


def payment_attempts(staged_payments: DataFrame) -> DataFrame:
    """Every payment of a trip with its place in the trip's attempts.

    Attempts are ordered by time (unknown times first), then id.  A success
    after a failure is a successful retry if it is the trip's first success;
    every later success is a double charge.
    """
    order = Window.partitionBy("trip_id").orderBy(F.col("created_at").asc_nulls_first(), "payment_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    success = F.coalesce(F.col("payment_status") == "success", F.lit(False))
    return (staged_payments.where("trip_id is not null")
            .withColumns({
                "attempt_number": F.row_number().over(order).cast("bigint"),
                "_failed": F.count_if(F.col("payment_status") == "failed").over(before),
                "_paid": F.count_if(success).over(before)})
            .select("trip_id", "attempt_number", "payment_id", "payment_status", "payment_provider", "amount",
                    "currency", "created_at",
                    (success & (F.col("_failed") > 0) & (F.col("_paid") == 0)).alias("is_successful_retry"),
                    (success & (F.col("_paid") > 0)).alias("is_double_charge")))


def trip_balances(staged_trips: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Per trip the fare against all successful charges; a positive balance is owed by the rider.

    Payments for an unknown trip are listed too.  Currencies are not converted.
    """
    success = F.col("payment_status") == "success"
    charged = staged_payments.where("trip_id is not null").groupBy("trip_id").agg(
        F.sum(F.when(success, F.col("amount"))).cast("decimal(38,2)").alias("charged"),
        F.count_if(success & F.col("amount").isNull()).alias("_open"))
    fares = staged_trips.select("trip_id", F.col("actual_fare").cast("decimal(18,2)").alias("fare"), F.lit(True).alias("_known"))
    none = F.lit(0).cast("decimal(38,2)")
    both = fares.join(charged, "trip_id", "full").withColumn("charged", F.coalesce("charged", none))
    both = both.withColumn("balance", (F.coalesce("fare", none) - F.col("charged")).cast("decimal(38,2)"))
    state = (F.when(F.col("_known").isNull(), "unknown_trip").when(F.col("_open") > 0, "unclear")
             .when(F.col("balance") == 0, "settled").when(F.col("balance") > 0, "underpaid").otherwise("overpaid"))
    return both.select("trip_id", "fare", "charged", "balance", state.alias("balance_state"))


def run_payment_attempts(spark: SparkSession, raw_root: str) -> DataFrame:
    return payment_attempts(RawModels(spark, raw_root).staged_payments)


def run_trip_balances(spark: SparkSession, raw_root: str) -> DataFrame:
    models = RawModels(spark, raw_root)
    return trip_balances(models.staged_trips, models.staged_payments)


# -- the same results in DuckDB SQL (used by tests) --------------------------

PAYMENT_ATTEMPTS_SQL = with_views({"p": STAGED_PAYMENTS_SQL}, """
select trip_id, attempt_number, payment_id, payment_status, payment_provider, amount, currency, created_at,
  coalesce(payment_status = 'success', false) and failed > 0 and paid = 0 as is_successful_retry,
  coalesce(payment_status = 'success', false) and paid > 0 as is_double_charge
from (select a.*, (select count(*) from p b where b.trip_id = a.trip_id and (coalesce(epoch_us(b.created_at), -1), b.payment_id)
                   <= (coalesce(epoch_us(a.created_at), -1), a.payment_id)) as attempt_number,
        (select count(*) from p b where b.trip_id = a.trip_id and b.payment_status = 'failed'
           and (coalesce(epoch_us(b.created_at), -1), b.payment_id) < (coalesce(epoch_us(a.created_at), -1), a.payment_id)) as failed,
        (select count(*) from p b where b.trip_id = a.trip_id and b.payment_status = 'success'
           and (coalesce(epoch_us(b.created_at), -1), b.payment_id) < (coalesce(epoch_us(a.created_at), -1), a.payment_id)) as paid
      from p a where a.trip_id is not null)""")

TRIP_BALANCES_SQL = with_views({"t": STAGED_TRIPS_SQL, "p": STAGED_PAYMENTS_SQL}, """
select id as trip_id, fare, charged, coalesce(fare, 0) - charged as balance,
  case when id not in (select trip_id from t) then 'unknown_trip' when unclear then 'unclear'
       when coalesce(fare, 0) = charged then 'settled' when coalesce(fare, 0) > charged then 'underpaid'
       else 'overpaid' end as balance_state
from (select ids.id, any_value(t.actual_fare) as fare,
        coalesce(sum(p.amount) filter (where p.payment_status = 'success'), 0) as charged,
        count(*) filter (where p.payment_status = 'success' and p.amount is null) > 0 as unclear
      from (select trip_id as id from t union select trip_id from p where trip_id is not null) ids
      left join t on t.trip_id = ids.id left join p on p.trip_id = ids.id group by ids.id)""")
