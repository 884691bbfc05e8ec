"""Fraud signals against verdicts, the learned score, demand, rider segments and overlapping rides."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, duck

from ridestar.plans import fraud, planning, riders
from ridestar.plans.models import RawModels
from ridestar.sources.store import TableStore


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_models_match_duckdb_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    assert_same_rows(fraud.run_signal_accuracy(spark, root), con, fraud.SIGNAL_ACCURACY_SQL)
    assert_same_rows(planning.run_overlapping_rides(spark, root), con, planning.OVERLAPPING_RIDES_SQL)
    assert_same_rows(planning.run_rider_segments(spark, root), con,
                     planning.rider_segments_sql(riders.rider_lifetime_value_sql("2026-07-01")))


def test_learned_score_beats_the_fixed_one_on_later_verdicts(spark):
    scores = fraud.run_fraud_scores(spark, str(data_dir() / "sf0.1")).where("verdict is not null and not learned_from")
    rows = scores.select((F.col("verdict") == "fraud").cast("double").alias("label"), "fraud_probability",
                         F.col("fraud_signal_score").cast("double").alias("fixed")).toPandas()
    rows = spark.createDataFrame(rows)
    learned, fixed = (BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(rows) for c in ("fraud_probability", "fixed"))
    assert learned > fixed and learned > 0.7, (learned, fixed)


def test_learned_score_in_a_session_with_tags(spark, sf001):
    tagged = spark.newSession()
    tagged.addTag("nightly")
    scores = fraud.run_fraud_scores(tagged, sf001)
    assert scores.count() == scores.where("fraud_probability between 0 and 1").count() > 0


def test_no_verdicts_no_probability(spark, odd):
    fct = fraud.fact_models(spark, odd).fct_trips
    none = spark.createDataFrame([], "trip_id bigint, verdict string, source string, reviewed_at timestamp")
    assert fraud.fraud_scores(fct, none).where("fraud_probability is not null").count() == 0


def test_forecast_beats_repeating_the_last_week(spark):
    start, hour = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), F.date_trunc("hour", "requested_at")
    staged = RawModels(spark, str(data_dir() / "sf0.1")).staged_trips
    forecast = planning.demand_forecast(staged, start)
    counts = staged.groupBy("city_id", hour.alias("hour_start")).agg(F.count("*").alias("n"))
    last = counts.select("city_id", (F.unix_seconds("hour_start")).alias("h"), F.col("n").alias("last"))
    first = int(start.timestamp())
    rows = (forecast.join(counts, ["city_id", "hour_start"], "left")
            .withColumn("h", F.lit(first - 7 * 86400) + (F.unix_seconds("hour_start") - first) % (7 * 86400))
            .join(last, ["city_id", "h"], "left").fillna(0, ["n", "last"]))
    r = rows.agg(F.avg(F.pow(F.col("n") - F.col("expected_requests"), 2)).alias("ours"), F.avg(F.pow(F.col("n") - F.col("last"), 2)).alias("repeated"),
                 F.count("*").alias("rows"), F.count_distinct("city_id").alias("cities"), F.min("expected_requests").alias("least")).first()
    assert r["rows"] == 672 * r["cities"] and r["least"] >= 0
    assert r["ours"] <= 0.6 * r["repeated"], r
    assert planning.demand_forecast(staged.limit(0), start).count() == 0


def test_overlaps_of_hand_made_rides(spark, tmp_path):
    def at(minute):
        return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)

    rides = [(1, 7, 0, 30), (2, 7, 10, 20), (3, 7, 15, 25), (4, 7, 30, 40), (5, 8, 0, 30), (6, 7, 1430, 1460), (7, 7, 1439, 3000), (8, None, 0, 9)]
    df = spark.createDataFrame([(t, d, "completed", at(a), at(b)) for t, d, a, b in rides],
                               "trip_id bigint, driver_id bigint, status string, pickup_at timestamp, dropoff_at timestamp")
    got = {r["trip_id"]: (r["overlapping_rides"], r["overlap_minutes"]) for r in
           planning.overlapping_rides(df, TableStore(spark, str(tmp_path))).collect()}
    assert got == {1: (2, 15.0), 2: (2, 10.0), 3: (2, 10.0), 6: (1, 21.0), 7: (1, 21.0)}
