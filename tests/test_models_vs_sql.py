"""Every model and report equals its DuckDB SQL statement run over the same raw tables.

Runs on the sf0.01 tables and on the small copy with extra NULLs, replays and
repeated keys.
"""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck

from ridestar.plans import drivers, marts, models, reports, riders, staging, trips

AS_OF = "2026-07-01"

CASES = {
    "staged_trips": (lambda s, r: models.RawModels(s, r).staged_trips, staging.STAGED_TRIPS_SQL, False),
    "staged_payments": (lambda s, r: models.RawModels(s, r).staged_payments, staging.STAGED_PAYMENTS_SQL, False),
    "staged_riders": (lambda s, r: models.RawModels(s, r).staged_riders, staging.STAGED_RIDERS_SQL, False),
    "staged_drivers": (lambda s, r: models.RawModels(s, r).staged_drivers, staging.STAGED_DRIVERS_SQL, False),
    "staged_cities": (lambda s, r: models.RawModels(s, r).staged_cities, staging.STAGED_CITIES_SQL, False),
    "staged_events": (lambda s, r: models.RawModels(s, r).staged_events, staging.STAGED_EVENTS_SQL, False),
    "collapsed_payments": (models.run_collapse_payments,
                           "with staged_payments as (" + staging.STAGED_PAYMENTS_SQL + ") "
                           + trips.COLLAPSED_PAYMENTS_SQL, False),
    "trips_enriched": (models.run_trips_enriched, trips.ENRICHED_TRIPS_SQL, False),
    "surge_thresholds_exact": (models.run_surge_thresholds_exact, trips.EXACT_THRESHOLDS_SQL, False),
    "trips_flagged": (models.run_trips_flagged, trips.FLAGGED_TRIPS_SQL, False),
    "trips_revenue": (models.run_trips_revenue, trips.TRIPS_REVENUE_SQL, False),
    "online_sessions": (models.run_online_sessions, drivers.ONLINE_SESSIONS_SQL, False),
    "driver_activity": (models.run_driver_activity, drivers.DRIVER_ACTIVITY_SQL, False),
    "driver_city_performance": (models.run_driver_city_performance, drivers.DRIVER_CITY_PERFORMANCE_SQL, False),
    "driver_trip_summary": (lambda s, r: models.run_driver_trip_summary(s, r, AS_OF),
                            drivers.driver_trip_summary_sql(AS_OF), False),
    "rider_lifetime_value": (lambda s, r: models.run_rider_lifetime_value(s, r, AS_OF),
                             riders.rider_lifetime_value_sql(AS_OF), False),
    "dim_drivers": (lambda s, r: models.RawModels(s, r, AS_OF).dim_drivers, marts.dim_drivers_sql(AS_OF), False),
    "dim_riders": (lambda s, r: models.RawModels(s, r, AS_OF).dim_riders, marts.dim_riders_sql(AS_OF), False),
    "dim_cities": (lambda s, r: models.RawModels(s, r).dim_cities, marts.DIM_CITIES_SQL, False),
    "fct_trips": (lambda s, r: models.RawModels(s, r).fct_trips, trips.FCT_TRIPS_SQL, False),
    "daily_city_revenue": (models.run_daily_city_revenue, reports.DAILY_CITY_REVENUE_SQL, True),
    "revenue_split": (models.run_revenue_split, reports.REVENUE_SPLIT_SQL, False),
    "payment_failure_rate": (models.run_payment_failure_rate, reports.PAYMENT_FAILURE_RATE_SQL, False),
    "surge_impact": (models.run_surge_impact, reports.SURGE_IMPACT_SQL, False),
    "fraud_monitor": (models.run_fraud_monitor, reports.FRAUD_MONITOR_SQL, True),
    "top_drivers": (lambda s, r: models.run_top_drivers(s, r, AS_OF), reports.top_drivers_sql(AS_OF), True),
    "driver_churn": (lambda s, r: models.run_driver_churn(s, r, AS_OF), reports.driver_churn_sql(AS_OF), True),
    "rider_value": (lambda s, r: models.run_rider_value(s, r, AS_OF), reports.rider_value_sql(AS_OF), False),
}


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_model_matches_duckdb_sql(spark, request, root_name, case):
    root = request.getfixturevalue(root_name)
    build, sql, ordered = CASES[case]
    assert_same_rows(build(spark, root), duck(root), sql, ordered=ordered)
