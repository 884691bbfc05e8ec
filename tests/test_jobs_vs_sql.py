"""Stateful, streaming and check jobs compared with DuckDB SQL or with the batch models."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, duck, spark_rows

from ridestar.plans import calendar, checks, drivers, history, loads, models, pipeline, staging, trips
from ridestar.plans.sqlparts import with_views
from ridestar.streaming import fact_stream, session_stream, staging_stream


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_streamed_staging_equals_full_load(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    assert_same_rows(staging_stream.run_stream_stage_trips(spark, root), con, staging.STAGED_TRIPS_SQL)
    assert_same_rows(staging_stream.run_stream_stage_payments(spark, root), con, staging.STAGED_PAYMENTS_SQL)
    assert_same_rows(staging_stream.run_stream_stage_driver_events(spark, root), con, staging.STAGED_EVENTS_SQL)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_streamed_sessions_and_fact_equal_batch(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    assert_same_rows(session_stream.run_stream_driver_sessions(spark, root), con, drivers.ONLINE_SESSIONS_SQL)
    assert_same_rows(fact_stream.run_stream_fct_trips(spark, root), con, trips.FCT_TRIPS_SQL)


def test_incremental_loads_equal_full_load(spark, sf001):
    con = duck(sf001)
    assert_same_rows(loads.run_stage_riders_incremental(spark, sf001), con, staging.STAGED_RIDERS_SQL)
    assert_same_rows(loads.run_stage_driver_events_incremental(spark, sf001), con, staging.STAGED_EVENTS_SQL)


def test_monthly_backfill_equals_full_load_on_dated_rows(spark, sf001):
    con = duck(sf001)
    got = loads.run_backfill_staged_trips_monthly(spark, sf001)
    # Keys whose only rows lack updated_at stay out once the table holds rows.
    sql = with_views({"s": staging.STAGED_TRIPS_SQL}, """
select * from s where trip_id in (select trip_id from trips where updated_at is not null)""")
    assert_same_rows(got, con, sql)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_driver_history_equals_closed_form(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = history.run_snapshot_driver_history(spark, root)
    assert_same_rows(got, duck(root), history.history_sql())
    assert history.open_version_violations(got).count() == 0


def test_drivers_as_of_and_trips_with_driver_state(spark, sf001):
    con = duck(sf001)
    point = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    hist = history.history_sql()
    assert_same_rows(history.run_drivers_as_of(spark, sf001, point), con, with_views({"h": hist}, """
select * from h where valid_from <= timestamptz '2026-01-01 00:00:00+00'
  and (valid_to is null or valid_to > timestamptz '2026-01-01 00:00:00+00')"""))
    assert_same_rows(history.run_trips_with_driver_state(spark, sf001), con, with_views(
        {"h": hist, "t": staging.STAGED_TRIPS_SQL}, """
select t.trip_id, t.driver_id, t.requested_at, h.driver_status, h.rating, h.city_id as driver_city_id,
  h.vehicle_id as driver_vehicle_id
from t left join h on t.driver_id = h.driver_id and h.valid_from <= t.requested_at
  and (h.valid_to is null or h.valid_to > t.requested_at)"""))


def test_full_refresh_counts_match_models(spark, sf001):
    got = {r.table_name: r.row_count for r in pipeline.run_full_refresh_star_schema(spark, sf001, "2026-07-01")
           .collect()}
    m = models.RawModels(spark, sf001, "2026-07-01")
    assert got["fct_trips"] == m.fct_trips.count() == got["staged_trips"]
    assert got["dim_drivers"] == m.dim_drivers.count()
    assert got["dim_riders"] == m.dim_riders.count()
    assert got["surge_thresholds"] == 1
    assert len(got) == 15


def test_date_dimension_matches_sql(spark, sf001):
    assert_same_rows(calendar.run_date_dimension(spark, sf001), duck(sf001), calendar.DATE_DIMENSION_SQL)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_fact_assertions_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    fct = trips.FCT_TRIPS_VIEWS
    assert_same_rows(checks.run_test_negative_revenue(spark, root), con, with_views(fct, checks.NEGATIVE_REVENUE_BODY))
    assert_same_rows(checks.run_test_non_positive_duration(spark, root), con,
                     with_views(fct, checks.NON_POSITIVE_DURATION_BODY))
    assert_same_rows(checks.run_test_unpaid_completed_trips(spark, root), con,
                     with_views(fct, checks.UNPAID_COMPLETED_BODY))
    assert_same_rows(checks.run_completed_trips_without_successful_payment(spark, root), con,
                     with_views(fct, checks.NO_SUCCESSFUL_PAYMENT_BODY))
    assert_same_rows(checks.run_check_completed_trip_duration(spark, root), con,
                     with_views({"enriched": trips.ENRICHED_TRIPS_SQL}, checks.COMPLETED_WITHOUT_DURATION_BODY))


def test_raw_source_tests_match_brute_force(spark, odd):
    con = duck(odd)
    got = {(r.check_type, r.table_name, r.column_name): r.failures for r in
           checks.run_raw_source_tests(spark, odd).collect()}
    assert len(got) == 33
    from ridestar.plans.declared_checks import RAW_CHECKS

    for _, table, kind, col, arg in RAW_CHECKS:
        if kind == "not_null":
            want = con.execute(f"select count(*) from {table} where {col} is null").fetchone()[0]
        elif kind == "unique":
            want = con.execute(f"select count(*) from (select {col} from {table} where {col} is not null "
                               f"group by 1 having count(*) > 1)").fetchone()[0]
        else:
            vals = ", ".join(f"'{v}'" for v in arg)
            want = con.execute(f"select count(distinct {col}) from {table} where {col} not in ({vals})").fetchone()[0]
        assert got[(kind, table, col)] == want, (kind, table, col)


def test_orphans_duplicates_and_accepted_values(spark, odd):
    con = duck(odd)
    dup = checks.run_check_duplicate_keys(spark, odd)
    want = con.execute("select count(*) from (select trip_id from trips where trip_id is not null "
                       "group by 1 having count(*) > 1)").fetchone()[0]
    assert dup.where("table_name = 'trips'").count() == want
    orphans = {(r.child_table, r.child_column, r.value): r.row_count for r in
               checks.run_check_orphan_keys(spark, odd).collect()}
    city_orphans = con.execute(with_views(
        {"t": staging.STAGED_TRIPS_SQL, "c": staging.STAGED_CITIES_SQL},
        "select city_id, count(*) from t where city_id is not null and city_id not in (select city_id from c) "
        "group by 1")).fetchall()
    assert {v: n for (t, c, v), n in orphans.items() if (t, c) == ("trips", "city_id")} == dict(city_orphans)
    av = checks.run_check_accepted_values(spark, odd)
    staged_status = {r.value for r in av.where("layer = 'staged' and table_name = 'trips' "
                                                "and column_name = 'status'").collect()}
    assert " completed" in staged_status and "completed" not in staged_status


def test_source_freshness_grades(spark, sf001):
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = {r.table_name: r for r in checks.run_source_freshness(spark, sf001, now).collect()}
    assert set(rows) == {"trips", "drivers", "riders", "payments", "driver_status_events"}
    limits = checks.FRESHNESS_LIMITS
    for name, r in rows.items():
        _, warn, error = limits[name]
        want = "error" if r.age_hours > error else "warn" if r.age_hours > warn else "pass"
        assert r.status == want


def test_declared_tests_report_every_check(spark, sf001):
    out = spark_rows(checks.run_declared_tests(spark, sf001, "2026-07-01"))
    assert len(out) == 133
