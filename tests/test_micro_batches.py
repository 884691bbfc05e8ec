"""Streaming micro-batch logic over several out-of-order batches, including replays.

The raw rows are dealt into batches in a shuffled order (so late rows and
older versions arrive after newer ones); the final tables must equal the
batch models over all rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck

from ridestar.plans import drivers, pipeline, staging, trips
from ridestar.plans.models import RawModels, fact_models
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import RAW_SCHEMAS
from ridestar.sources.store import TableStore
from ridestar.streaming import fact_stream, session_stream, staging_stream


def _dealt(df, n, seed):
    """``df`` dealt into ``n`` batches by a hash of the whole row (a shuffled arrival order)."""
    h = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(n))
    return [df.where(h == i) for i in range(n)]


def test_staging_micro_batches_out_of_order_and_replayed(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw = read_raw(spark, odd, "trips")
    batches = _dealt(raw, 4, 1)
    for i, b in enumerate(batches):
        staging_stream.upsert_micro_batch(store, "trips", b, f"s-{i}")
    staging_stream.upsert_micro_batch(store, "trips", batches[2], "s-2")  # a replayed micro-batch
    assert_same_rows(store.read("staged_trips"), duck(odd), staging.STAGED_TRIPS_SQL)


def test_session_micro_batches_revise_sessions_for_late_events(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw = read_raw(spark, odd, "driver_status_events")
    batches = _dealt(raw, 4, 2)
    for i, b in enumerate(batches):
        session_stream.apply_event_batch(store, b, f"s-{i}")
    session_stream.apply_event_batch(store, batches[1], "s-1")  # a replayed micro-batch
    assert_same_rows(store.read(session_stream.SESSIONS), duck(odd), drivers.ONLINE_SESSIONS_SQL)


def test_fact_micro_batches_with_late_payments_and_moving_p99(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path))
    t = _dealt(read_raw(spark, odd, "trips"), 3, 3)
    p = _dealt(read_raw(spark, odd, "payments"), 3, 4)
    cities = read_raw(spark, odd, "cities")
    # Payments of a batch may arrive before their trips; the last batch brings late payments only.
    pipeline.apply_trip_changes(store, t[0], p[1], cities, step="s-1")
    pipeline.apply_trip_changes(store, t[1], p[0], cities, step="s-2")
    pipeline.apply_trip_changes(store, t[2], p[2].limit(0), cities, step="s-3")
    pipeline.apply_trip_changes(store, t[2].limit(0), p[2], cities, step="s-4")
    pipeline.apply_trip_changes(store, t[1], p[0], cities, step="s-2")  # replay: already committed
    assert_same_rows(store.read(pipeline.FACT), duck(odd), trips.FCT_TRIPS_SQL)


@pytest.fixture(scope="module")
def small_files(spark, tmp_path_factory) -> str:
    """Made-up raw tables, each a folder of six small files; some keys come twice."""
    root = tmp_path_factory.mktemp("small_files")
    at = "timestamp_seconds(1750000000 + id * 977 % 90000)"
    columns = {
        "trips": {"trip_id": "id % 50", "driver_id": "id % 7", "city_id": "id % 3", "requested_at": at, "pickup_at": at,
                  "dropoff_at": f"{at} + interval 9 minutes", "status": "' Completed'", "actual_fare": "id + 5",
                  "surge_multiplier": "1 + id % 9 / 4", "updated_at": at},
        "payments": {"payment_id": "id % 55", "trip_id": "id % 40", "payment_status": "if(id % 4 = 0, 'failed', 'success')",
                     "fee": "id / 10", "created_at": at},
        "cities": {"city_id": "id % 3", "city_name": "'Leeds'"},
        "driver_status_events": {"event_id": "id", "driver_id": "id % 5", "status": "if(id % 3 = 0, 'offline', 'online')",
                                 "event_timestamp": at},
    }
    for table, made in columns.items():
        rows = spark.range(0, 60, 1, 6).selectExpr(
            *[f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in RAW_SCHEMAS[table]])
        rows.write.parquet(f"{root}/{table}.parquet")
    return str(root)


def _rows(df):
    return sorted(map(str, df.collect()))


def _run(job, spark, root, tmp_path, table):
    """The rows that a stream returns, and how many versions of its table it wrote."""
    store = TableStore(spark, str(tmp_path / "tables"))
    return _rows(job(spark, root, store, str(tmp_path / "checkpoint"))), len(store.versions(table))


def test_the_fact_takes_a_backlog_of_small_files_at_once(spark, small_files, tmp_path):
    want = _rows(fact_models(spark, small_files).fct_trips)
    assert _run(fact_stream.run_stream_fct_trips, spark, small_files, tmp_path, pipeline.FACT) == (want, 1)


def test_sessions_take_a_backlog_of_small_files_at_once(spark, small_files, tmp_path):
    want = _rows(RawModels(spark, small_files).sessions)
    assert want
    assert _run(session_stream.run_stream_driver_sessions, spark, small_files, tmp_path, session_stream.SESSIONS) == (want, 1)


def test_staged_trips_take_a_backlog_of_small_files_at_once(spark, small_files, tmp_path):
    want = _rows(staging.stage_trips(read_raw(spark, small_files, "trips")))
    assert _run(staging_stream.run_stream_stage_trips, spark, small_files, tmp_path, "staged_trips") == (want, 1)


def test_staged_payments_take_a_backlog_of_small_files_at_once(spark, small_files, tmp_path):
    want = _rows(staging.stage_payments(read_raw(spark, small_files, "payments")))
    assert _run(staging_stream.run_stream_stage_payments, spark, small_files, tmp_path, "staged_payments") == (want, 1)
