"""Payment, shift and retention models: equal to DuckDB SQL over whole tables, and right on small rows worked by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from support import assert_same_rows, duck

from ridestar.plans import payments, retention, shifts

CASES = {
    "payment_attempts": (payments.run_payment_attempts, payments.PAYMENT_ATTEMPTS_SQL),
    "trip_balances": (payments.run_trip_balances, payments.TRIP_BALANCES_SQL),
    "daily_online_hours": (shifts.run_daily_online_hours, shifts.DAILY_ONLINE_HOURS_SQL),
    "driver_utilisation": (shifts.run_driver_utilisation, shifts.DRIVER_UTILISATION_SQL),
    "supply_and_demand": (shifts.run_supply_and_demand, shifts.SUPPLY_AND_DEMAND_SQL),
    "rider_cohort_retention": (retention.run_rider_cohort_retention, retention.RIDER_COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_model_matches_duckdb_sql(spark, request, root_name, case):
    root = request.getfixturevalue(root_name)
    build, sql = CASES[case]
    assert_same_rows(build(spark, root), duck(root), sql)


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_retries_and_double_charges(spark):
    rows = [(i, 1, status, "stripe", Decimal(5), "GBP", at(1, i)) for i, status in
            enumerate(["failed", "success", "failed", "success", None], start=1)]
    rows.append((9, 2, "success", "stripe", None, "GBP", None))
    df = spark.createDataFrame(rows, "payment_id bigint, trip_id bigint, payment_status string, payment_provider string, "
                                     "amount decimal(38,9), currency string, created_at timestamp")
    got = {r.payment_id: (r.attempt_number, r.is_successful_retry, r.is_double_charge) for r in payments.payment_attempts(df).collect()}
    assert got == {1: (1, False, False), 2: (2, True, False), 3: (3, False, False), 4: (4, False, True),
                   5: (5, False, False), 9: (1, False, False)}


def test_overlapping_rides_count_once_and_sessions_split_at_midnight(spark):
    sessions = spark.createDataFrame([(1, at(1, 22), at(2, 2)), (1, at(2, 2), at(3, 0))],
                                     "driver_id bigint, online_at timestamp, offline_at timestamp")
    days = {r.activity_date.day: (r.online_hours, r.session_count) for r in shifts.daily_online_hours(sessions).collect()}
    assert days == {1: (2.0, 1), 2: (24.0, 2)}
    rides = spark.createDataFrame(
        [(1, "completed", at(1, 21), at(1, 23), Decimal(7)), (1, "completed", at(1, 22, 30), at(2, 1), Decimal(10)),
         (1, "completed", at(3, 0), at(3, 1), Decimal(20)), (2, "completed", at(1, 1), at(1, 2), Decimal(3)),
         (3, "cancelled", at(1, 1), at(1, 2), Decimal(3))],
        "driver_id bigint, status string, pickup_at timestamp, dropoff_at timestamp, actual_fare decimal(18,2)")
    got = {r.driver_id: tuple(r)[1:] for r in shifts.driver_utilisation(sessions, rides).collect()}
    assert got == {1: (26.0, 3.0, 2.0, 3 / 26, Decimal("10.00"), 10 / 26), 2: (0.0, 0.0, 1.0, None, Decimal("0.00"), None)}


def test_hourly_supply_equals_counting_hour_by_hour(spark):
    rng, hour, rows, want = random.Random(4), 3_600_000_000, [], {}
    for driver in [None, *range(12)]:
        at = rng.randrange(5 * hour)
        for _ in range(6):
            start = at + rng.choice([0, rng.randrange(3 * hour), -at % hour])
            at = start + rng.choice([1, rng.randrange(1, hour), rng.randrange(1, 40 * hour), hour - start % hour])
            city = rng.choice([None, 1, 2])
            rows.append((driver, city, start, at))
            for h in range(start // hour, (at - 1) // hour + 1):
                drivers, online = want.setdefault((city, h * hour), (set(), []))
                drivers.update([] if driver is None else [driver])
                online.append(min(at, (h + 1) * hour) - max(start, h * hour))
    sessions = spark.createDataFrame(rows, "driver_id long, city_id long, s long, e long").selectExpr(
        "driver_id", "city_id", "timestamp_micros(s) as online_at", "timestamp_micros(e) as offline_at")
    got = {(r["city_id"], r["hour_us"]): (r["drivers_online"], r["online_us"]) for r in shifts._hourly_supply(sessions).collect()}
    assert got == {k: (len(drivers), sum(online)) for k, (drivers, online) in want.items()}
