"""What reviewers found: how good the fraud signals are, and a fraud score learned from verdicts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import lower_trim
from ridestar.plans.models import fact_models
from ridestar.plans.sqlparts import trim_sql, with_views
from ridestar.plans.trips import FLAGGED_TRIPS_SQL
from ridestar.sources.raw import read_raw
from ridestar.sources.store import new_run_folder

SIGNALS = ["is_extreme_surge", "is_completed_with_failed_payment", "has_duplicate_payment", "is_suspicious_duration",
           "is_zero_fare_completed"]
SCORE_LEVELS = (1, 2, 3)
VERDICTS = ["fraud", "legitimate"]


def deciding_reviews(raw_reviews: DataFrame) -> DataFrame:
    """(trip_id, verdict, source, reviewed_at): the newest verdict on each trip.

    Undecided reviews and those without an id or a trip don't count.  On a tie
    ``fraud`` wins, then the first source.  Replays change nothing.
    """
    reviews = raw_reviews.select("review_id", "trip_id", lower_trim("source").alias("source"),
                                 lower_trim("verdict").alias("verdict"), "reviewed_at")
    newest_first = F.coalesce(-F.unix_micros("reviewed_at"), F.lit((1 << 63) - 1)).alias("age")
    first = F.min(F.struct(newest_first, "verdict", F.isnull("source").alias("unnamed"), "source", "reviewed_at"))
    return (reviews.where(F.col("review_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("verdict").isin(VERDICTS))
            .groupBy("trip_id").agg(first.alias("r")).select("trip_id", "r.verdict", "r.source", "r.reviewed_at"))


def signal_accuracy(flagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per fraud signal or score level and source of the reviews: hits, misses, precision and recall."""
    signals = [F.struct(F.lit(s).alias("signal"), F.col(s).alias("flagged")) for s in SIGNALS]
    signals += [F.struct(F.lit(f"score_{n}").alias("signal"), (F.col("fraud_signal_score") >= n).alias("flagged"))
                for n in SCORE_LEVELS]
    rows = flagged.join(reviews, "trip_id").select("source", "verdict", F.inline(F.array(*signals)))

    def trips(is_flagged: bool, verdict: str) -> Column:
        return F.count_if((F.col("flagged") == is_flagged) & (F.col("verdict") == verdict))

    counts = rows.groupBy("signal", "source").agg(*[
        trips(is_flagged, v).alias(f"{'flagged' if is_flagged else 'unflagged'}_{v}") for is_flagged in (True, False) for v in VERDICTS])
    hits = F.col("flagged_fraud")
    return counts.withColumns({"precision": F.try_divide(hits, hits + F.col("flagged_legitimate")),
                               "recall": F.try_divide(hits, hits + F.col("unflagged_fraud"))})


def run_signal_accuracy(spark: SparkSession, raw_root: str) -> DataFrame:
    """The five signals and the score against all verdicts under ``raw_root``."""
    return signal_accuracy(fact_models(spark, raw_root).fct_trips, deciding_reviews(read_raw(spark, raw_root, "fraud_reviews")))


# -- learned score ------------------------------------------------------------

def _is(column: str, value: str) -> Column:
    return F.col(column).eqNullSafe(F.lit(value))


def trip_features(fct: DataFrame) -> DataFrame:
    """The trip fact with ``features``: signals, amounts, times and payment details of each trip as one vector."""
    fare, estimate = F.coalesce(F.col("actual_fare").cast("double"), F.lit(0.0)), F.col("estimated_fare").cast("double")
    minutes = F.coalesce(F.col("trip_duration_minutes").cast("double"), F.lit(0.0))
    surge = F.coalesce("surge_multiplier", F.lit(1.0))
    hour = F.coalesce(F.pmod(F.unix_seconds("requested_at") / 3600, F.lit(24)), F.lit(12)) * 3.141592653589793 / 12
    parts = [*[F.col(s) for s in SIGNALS], F.log1p(F.greatest(fare, F.lit(0.0))), F.log1p(F.greatest(minutes, F.lit(0.0))),
             F.coalesce(F.least(F.try_divide(fare, estimate), F.lit(10.0)), F.lit(1.0)),
             F.log1p(F.greatest(surge, F.lit(0.0))), surge > 3, minutes < 5, F.sin(hour), F.cos(hour),
             F.coalesce("is_corporate", F.lit(False)), F.isnull("payment_status"), _is("payment_status", "failed"),
             _is("payment_provider", "paypal"), _is("payment_method", "card"), _is("payment_method", "cash"), _is("trip_status", "completed")]
    return fct.withColumn("features", array_to_vector(F.array(*[p.cast("double") for p in parts])))


def fraud_scores(fct: DataFrame, reviews: DataFrame, learn_share: float = 0.7) -> DataFrame:
    """(trip_id, fraud_probability, fraud_signal_score, verdict, learned_from) of every trip.

    A logistic regression learns from the earliest ``learn_share`` of the verdicts;
    later ones, with ``learned_from`` false, show how good it is.  Without verdicts of
    both kinds to learn from, the probability is NULL.
    """
    known = reviews.where("reviewed_at is not null")
    until = known.agg(F.percentile_approx("reviewed_at", learn_share)).first()[0]
    learned_from = F.col("reviewed_at") <= F.lit(until).cast("timestamp")
    rows = trip_features(fct).join(reviews, "trip_id", "left").select(
        "trip_id", "features", "fraud_signal_score", "verdict", learned_from.alias("learned_from"))
    sample = rows.where("learned_from").withColumn("label", _is("verdict", "fraud").cast("double"))
    if sample.select("label").distinct().count() < 2:
        return rows.select("trip_id", F.lit(None).cast("double").alias("fraud_probability"), "fraud_signal_score", "verdict", "learned_from")
    # A fitted model holds its session, which can't go to tasks once the session has tags; a stored one doesn't.
    path = f"{new_run_folder(fct.sparkSession, 'fraud_model')}/model"
    LogisticRegression(regParam=0.001, maxIter=50).fit(sample).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(rows).select("trip_id", vector_to_array("probability")[1].alias("fraud_probability"),
                                        "fraud_signal_score", "verdict", "learned_from")


def run_fraud_scores(spark: SparkSession, raw_root: str) -> DataFrame:
    """A learned fraud probability for every trip."""
    return fraud_scores(fact_models(spark, raw_root).fct_trips, deciding_reviews(read_raw(spark, raw_root, "fraud_reviews")))


# -- the same result in DuckDB SQL (used by tests) ---------------------------

SIGNAL_ACCURACY_SQL = with_views({
    "flagged": FLAGGED_TRIPS_SQL,
    "r": f"select *, row_number() over (partition by trip_id order by reviewed_at desc nulls last, verdict, source nulls last) as k "
         f"from (select trip_id, reviewed_at, lower({trim_sql('verdict')}) as verdict, lower({trim_sql('source')}) as source "
         "from fraud_reviews where review_id is not null and trip_id is not null) where verdict in ('fraud', 'legitimate')",
    "j": "select source, verdict = 'fraud' as fraud, unnest([" + ", ".join(
        [f"{{s: '{s}', f: {s}}}" for s in SIGNALS] + [f"{{s: 'score_{n}', f: fraud_signal_score >= {n}}}" for n in SCORE_LEVELS])
         + "]) as x from flagged join r using (trip_id) where k = 1",
    "c": "select x.s as signal, source, count(*) filter (x.f and fraud) as flagged_fraud, "
         "count(*) filter (x.f and not fraud) as flagged_legitimate, count(*) filter (not x.f and fraud) as unflagged_fraud, "
         "count(*) filter (not x.f and not fraud) as unflagged_legitimate from j group by all"}, """
select *, flagged_fraud / nullif(flagged_fraud + flagged_legitimate, 0) as precision,
  flagged_fraud / nullif(flagged_fraud + unflagged_fraud, 0) as recall from c""")
