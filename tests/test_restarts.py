"""Jobs that stop half way, tables that batch jobs and streams share, and clocks that are set back."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType
from support import assert_same_rows, duck

from ridestar.functions.time import standardize_timestamp
from ridestar.operators.incremental import high_water_mark, rows_above
from ridestar.plans import loads, pipeline, staging, trips
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import TRIPS
from ridestar.sources.store import TableStore
from ridestar.streaming import staging_stream


class Stopped(Exception):
    pass


def test_refresh_gives_the_same_fact_after_a_stop_and_newly_landed_rows(spark, odd, tmp_path, monkeypatch):
    t, p, c = (read_raw(spark, odd, n) for n in ("trips", "payments", "cities"))
    cut = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    put = TableStore._put
    later = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    for stop_at in (0, 2, 4):
        store = TableStore(spark, str(tmp_path / str(stop_at)))
        pipeline.refresh_fct_trips(store, t.where(F.col("updated_at") < F.lit(cut)), p.where(F.col("created_at") < F.lit(cut)), c)
        done = []

        def stopping(self, name, *args, **kwargs):
            if len(done) == stop_at:
                raise Stopped
            done.append(name)
            return put(self, name, *args, **kwargs)

        monkeypatch.setattr(TableStore, "_put", stopping)
        with pytest.raises(Stopped):
            pipeline.refresh_fct_trips(store, t.where(F.col("updated_at") < F.lit(later)), p, c)
        monkeypatch.setattr(TableStore, "_put", put)
        assert_same_rows(pipeline.refresh_fct_trips(store, t, p, c), duck(odd), trips.FCT_TRIPS_SQL)


def test_surge_counts_of_joined_parts_need_no_shuffle_of_trips(spark, tmp_path):
    made = {"trip_id": "id % 90", "surge_multiplier": "1 + id % 7 / 4", "updated_at": "timestamp_seconds(id)"}
    store, raw = TableStore(spark, str(tmp_path)), spark.range(100).selectExpr(
        *[f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in TRIPS])
    pipeline.add_rows(store, "trips", raw.where("trip_id % 4 = 0"))
    first = pipeline.current_counts(store, None, 0, None, "first")
    assert first.count()
    pipeline.add_rows(store, "trips", raw.where("trip_id % 4 > 0"))
    written = []
    store.write = lambda name, df, step: written.append(df) or df
    counts = pipeline.current_counts(store, store.added_since("staged_trips", 1), 1, "first", "second")
    want = trips.surge_counts(staging.stage_trips(raw))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))
    assert "Join" not in written[0]._jdf.queryExecution().optimizedPlan().toString()


def test_payments_that_land_before_any_trip_reach_the_fact_at_once(spark, odd, tmp_path):
    t, p, c = (read_raw(spark, odd, n) for n in ("trips", "payments", "cities"))
    store = TableStore(spark, str(tmp_path))
    assert pipeline.refresh_fct_trips(store, t.limit(0), p, c) is None
    assert_same_rows(pipeline.refresh_fct_trips(store, t, p, c), duck(odd), trips.FCT_TRIPS_SQL)
    version = store.current_version("fct_trips")
    pipeline.refresh_fct_trips(store, t, p, c)
    assert store.current_version("fct_trips") == version


def test_stopped_backfill_goes_on_with_the_next_month(spark, odd, tmp_path, monkeypatch):
    store, raw, months = TableStore(spark, str(tmp_path)), read_raw(spark, odd, "trips"), []
    load = loads.load_table

    def counted(*args, step, **kwargs):
        months.append(step)
        if len(months) == 4:
            raise Stopped
        return load(*args, step=step, **kwargs)

    monkeypatch.setattr(loads, "load_table", counted)
    with pytest.raises(Stopped):
        loads.backfill_by_month(spark, raw, store)
    loads.backfill_by_month(spark, raw, store)
    assert months[3] == months[4] and len(set(months)) == len(months) - 1
    dated = raw.where("updated_at is not null and trip_id is not null").select("trip_id").distinct().count()
    assert store.read("staged_trips").count() == dated


def test_stream_continues_a_batch_loaded_table_and_resumes(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    raw = read_raw(spark, odd, "trips")
    loads.load_table(store, "trips", raw.where(F.col("trip_id") % 2 == 0))
    for _ in range(2):
        staging_stream.stage_stream(spark, odd, "trips", store, str(tmp_path / "checkpoint")).awaitTermination()
        assert_same_rows(store.read("staged_trips"), duck(odd), staging.STAGED_TRIPS_SQL)


def test_mark_survives_a_clock_that_is_set_back(spark, monkeypatch):
    monkeypatch.setitem(os.environ, "TZ", "Europe/London")
    time.tzset()
    try:
        times = ["2024-10-27 00:30:00", "2024-10-27 00:45:00", "2024-10-27 01:30:00"]
        rows = spark.createDataFrame([(x,) for x in times], "s string").select(F.col("s").cast("timestamp").alias("t"))
        mark = high_water_mark(rows.orderBy("t").limit(1), "t")
        assert rows_above(rows, "t", mark).count() == 2
        assert rows_above(rows, "t", mark, dt.timedelta(minutes=1)).count() == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_datetime_keeps_its_clock_time_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        made = spark.sql("select timestamp_ntz'2025-03-01 12:00:00' as t").select(standardize_timestamp("t", TimestampNTZType()).alias("t"))
        assert made.select(F.unix_seconds("t")).first()[0] == 1740830400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_loaded_trips_without_a_time_are_not_missed(spark):
    schema = "trip_id long, updated_at timestamp"
    now = dt.datetime(2025, 1, 1)
    loaded = spark.createDataFrame([(1, None), (2, None), (4, now)], schema)
    raw = spark.createDataFrame([(1, None), (2, now), (3, None), (4, now)], schema)
    assert {r["trip_id"] for r in loads.late_version_loss(loaded, raw).collect()} == {2, 3}
