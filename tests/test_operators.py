"""Operators on small hand-made tables, including odd rows, checked against hand results or brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridestar.operators.dedup import latest_per_key
from ridestar.operators.history import as_of, point_in_time_join, scd2_merge
from ridestar.operators.incremental import align_columns, guarded_upsert, high_water_mark, rows_above, upsert
from ridestar.operators.joins import skew_safe_join
from ridestar.operators.sequence import with_next_time
from ridestar.plans.drivers import driver_activity, online_sessions
from ridestar.sources.store import TableStore

def ts(h, m=0, s=0, day=1, month=1):
    """A naive timestamp; PySpark converts naive values the same way in and out."""
    return dt.datetime(2024, month, day, h, m, s)


def test_latest_per_key_drops_nothing_and_sorts_null_versions_last(spark):
    df = spark.createDataFrame(
        [(1, ts(10), "a"), (1, ts(11), "b"), (1, None, "c"), (None, ts(9), "d"), (2, None, "e")],
        "k bigint, v timestamp, x string")
    got = {(r.k, r.x) for r in latest_per_key(df, "k", "v").collect()}
    assert got == {(1, "b"), (None, "d"), (2, "e")}


def test_latest_per_key_tie_break_is_deterministic(spark):
    df = spark.createDataFrame([(1, ts(10), "b"), (1, ts(10), "a")], "k bigint, v timestamp, x string")
    assert latest_per_key(df, "k", "v").collect()[0].x == "a"


def test_incremental_load_skips_rows_at_or_below_mark(spark):
    target = spark.createDataFrame([(1, ts(10), "old")], "k bigint, v timestamp, x string")
    source = spark.createDataFrame(
        [(1, ts(11), "new"), (2, ts(10), "late"), (3, ts(9), "older"), (4, ts(12), "fresh")],
        "k bigint, v timestamp, x string")
    mark = high_water_mark(target, "v")
    batch = latest_per_key(rows_above(source, "v", mark), "k", "v")
    got = {(r.k, r.x) for r in upsert(target, batch, "k").collect()}
    assert got == {(1, "new"), (4, "fresh")}


def test_upsert_follows_batch_columns(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, a string")
    batch = spark.createDataFrame([(2, 20)], "id bigint, b int")
    out = upsert(target, batch, "id")
    assert out.columns == ["id", "b"]
    assert sorted(out.collect()) == sorted([(1, None), (2, 20)])
    assert align_columns(target, batch).schema["b"].dataType.simpleString() == "int"


def test_guarded_upsert_never_moves_backwards(spark):
    target = spark.createDataFrame([(1, ts(10), "t1"), (2, None, "t2"), (3, ts(5), "t3")],
                                   "k bigint, v timestamp, x string")
    batch = spark.createDataFrame([(1, ts(9), "older"), (2, ts(1), "dated"), (3, ts(5), "same"), (4, None, "n")],
                                  "k bigint, v timestamp, x string")
    got = {(r.k, r.x) for r in guarded_upsert(target, batch, "k", "v").collect()}
    assert got == {(1, "t1"), (2, "dated"), (3, "same"), (4, "n")}
    again = guarded_upsert(guarded_upsert(target, batch, "k", "v"), batch, "k", "v")
    assert {(r.k, r.x) for r in again.collect()} == got


def test_online_sessions_hand_case(spark):
    # online 08:00, offline 09:30:30, online 10:00, online 10:20, offline 10:20:40, online 23:00
    rows = [(1, 1, "online", ts(8)), (2, 1, "offline", ts(9, 30, 30)), (3, 1, "online", ts(10)),
            (4, 1, "online", ts(10, 20)), (5, 1, "offline", ts(10, 20, 40)), (6, 1, "online", ts(23)),
            (7, None, "online", ts(1)), (8, None, "offline", ts(2)), (9, 2, "online", None),
            (10, 3, "online", ts(5)), (11, 3, "offline", ts(5))]
    ev = spark.createDataFrame(rows, "event_id bigint, driver_id bigint, status string, event_timestamp timestamp")
    sessions = online_sessions(ev, bucket_seconds=3600)
    got = sorted((r.driver_id or -1, r.session_duration_minutes) for r in sessions.collect())
    assert got == [(-1, 60), (1, 0), (1, 20), (1, 90)]
    act = {r.driver_id: r for r in driver_activity(sessions).collect()}
    assert act[1].total_online_hours == 1.83
    assert act[1].avg_session_duration_minutes == 36.67
    assert act[1].total_online_sessions == 3


def test_next_time_needs_no_join(spark, capsys):
    df = spark.createDataFrame([(1, 1)], "d bigint, id bigint").withColumn("t", F.timestamp_seconds("id"))
    with_next_time(df, ["d"], "t", "nxt", tie_break=["id"]).explain()
    assert "Join" not in capsys.readouterr().out


def test_with_next_time_equals_plain_lead(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        d = rnd.choice([1, 1, 1, 2, 3, None])
        t = None if rnd.random() < 0.05 else ts(0) + dt.timedelta(minutes=rnd.randrange(0, 5000))
        rows.append((i, d, t))
    df = spark.createDataFrame(rows, "id bigint, d bigint, t timestamp")
    got = with_next_time(df, ["d"], "t", "nxt", tie_break=["id"], bucket_seconds=1800)
    w = Window.partitionBy("d").orderBy("t", "id")
    want = df.where(F.col("t").isNotNull()).withColumn("nxt", F.lead("t").over(w)).unionByName(
        df.where(F.col("t").isNull()).withColumn("nxt", F.lit(None).cast("timestamp")))
    assert sorted(map(tuple, got.select("id", "nxt").collect())) == \
        sorted(map(tuple, want.select("id", "nxt").collect()))


def _merged(store, history, changes):
    """One snapshot run: merge and store, as a scheduled run does."""
    return store.write("h", scd2_merge(history, changes, "driver_id", "updated_at"))


def test_scd2_merge_hand_case(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    cols = "driver_id bigint, driver_status string, rating double, updated_at timestamp"
    jan1, feb1 = ts(0, day=1, month=1), ts(0, day=1, month=2)
    h1 = _merged(store, None, spark.createDataFrame([(1, "active", 4.0, jan1)], cols))
    h2 = _merged(store, h1, spark.createDataFrame([(1, "suspended", 4.0, feb1)], cols))
    # Same time, other rating: no change.
    h3 = _merged(store, h2, spark.createDataFrame([(1, "suspended", 3.0, feb1)], cols))
    # Absent from input: stays open.
    h4 = _merged(store, h3, spark.createDataFrame([(2, "active", 5.0, feb1)], cols))
    rows = sorted((r.driver_id, r.driver_status, r.rating, r.valid_from, r.valid_to) for r in h4.collect())
    assert rows == [(1, "active", 4.0, jan1, feb1), (1, "suspended", 4.0, feb1, None), (2, "active", 5.0, feb1, None)]
    assert sorted(r.driver_id for r in as_of(h4, ts(0, day=31, month=12) - dt.timedelta(days=366)).collect()) == []
    assert [r.driver_status for r in as_of(h4, ts(0, day=31, month=1)).where("driver_id = 1").collect()] == ["active"]
    assert [r.driver_status for r in as_of(h4, feb1).where("driver_id = 1").collect()] == ["suspended"]


def test_scd2_merge_of_many_versions_equals_run_by_run(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    cols = "driver_id bigint, s string, updated_at timestamp"
    versions = [(1, "a", ts(1)), (1, "b", ts(2)), (1, "c", ts(2)), (2, "x", ts(3)), (3, "n", None),
                (1, "d", ts(5)), (2, "y", ts(1))]
    at_once = scd2_merge(None, spark.createDataFrame(versions, cols), "driver_id", "updated_at")
    h = None
    for t in sorted({v[2] for v in versions if v[2] is not None}):
        landed = [v for v in versions if v[2] is not None and v[2] <= t]
        current = latest_per_key(spark.createDataFrame(landed, cols), "driver_id", "updated_at")
        h = _merged(store, h, current)
    h = _merged(store, h, spark.createDataFrame([versions[4]], cols))

    def key(r):
        return (r.driver_id, r.valid_from or ts(0), r.valid_to or ts(0))

    assert sorted(map(key, at_once.collect())) == sorted(map(key, h.collect()))
    assert at_once.where("valid_to is null").groupBy("driver_id").count().where("count > 1").count() == 0


def test_point_in_time_join_salted_path_matches_broadcast_path(spark):
    facts = spark.createDataFrame(
        [(i, 1 if i % 3 else 2, ts(0) + dt.timedelta(hours=i)) for i in range(60)] + [(999, 1, None), (1000, 7, ts(5))],
        "trip_id bigint, driver_id bigint, requested_at timestamp")
    hist = spark.createDataFrame(
        [(1, "a", ts(0) + dt.timedelta(hours=10), ts(0) + dt.timedelta(hours=30)),
         (1, "b", ts(0) + dt.timedelta(hours=30), None), (2, "z", ts(0), None)],
        "driver_id bigint, status string, valid_from timestamp, valid_to timestamp")
    fast = point_in_time_join(facts, hist, "driver_id", "requested_at", ["status"], spread_by="trip_id")

    def cond(b, r):
        return (r["__vf"] <= b["requested_at"]) & (r["__vt"].isNull() | (r["__vt"] > b["requested_at"]))

    h = hist.select("driver_id", F.col("valid_from").alias("__vf"), F.col("valid_to").alias("__vt"), "status")
    salted = skew_safe_join(facts, h, "driver_id", "left", extra=cond, spread_by="trip_id",
                            hot_rows=5, broadcast_rows=0).drop("__vf", "__vt")
    def norm(df):
        return sorted(map(tuple, df.select("trip_id", "status").collect()))

    assert norm(fast) == norm(salted)
    assert fast.count() == facts.count()
    assert dict(norm(fast))[999] is None and dict(norm(fast))[1000] is None


def test_store_versions_are_atomic_and_never_overwritten(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read("t") is None
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert store.read("t", below=2).count() == 3
    # A pinned version that is already committed is not written again.
    store.write("t", spark.range(100), version=2)
    assert store.read("t").count() == 5
    # An unfinished attempt (no _SUCCESS) is ignored by readers and retried under a new folder.
    (tmp_path / "store" / "t" / "v=000003").mkdir()
    assert store.current_version("t") == 2
    store.write("t", spark.range(7), version=3)
    assert store.read("t").count() == 7


def test_standardize_timestamp_strict_and_lenient(spark):
    import pytest
    from pyspark.sql.types import DateType, StringType

    from ridestar.functions import standardize_timestamp

    df = spark.createDataFrame([("2024-03-01 10:00:00",), ("junk",), (None,)], "s string")
    lenient = [r[0] for r in df.select(standardize_timestamp("s", StringType(), strict=False)).collect()]
    assert lenient[0] == dt.datetime(2024, 3, 1, 10) and lenient[1] is None and lenient[2] is None
    with pytest.raises(Exception):
        df.select(standardize_timestamp("s", StringType())).collect()
    d = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    assert d.select(standardize_timestamp("d", DateType())).first()[0] == dt.datetime(2024, 3, 1)


def test_freshness_grades_hand_case(spark, tmp_path):
    from ridestar.plans.checks import run_source_freshness
    from ridestar.sources.schemas import RAW_SCHEMAS

    now = dt.datetime(2024, 1, 2, 12)
    # Payments aged 2 h (pass), events 3 h (warn: 2 h), drivers 9 h (error: 8 h); riders have no times.
    ages = {"payments": 2, "driver_status_events": 3, "drivers": 9, "trips": 1}
    cols = {"payments": "created_at", "driver_status_events": "event_timestamp", "drivers": "updated_at",
            "trips": "updated_at", "riders": "created_at"}
    for table, schema in RAW_SCHEMAS.items():
        row = {f.name: None for f in schema.fields}
        if table in ages:
            row[cols[table]] = now - dt.timedelta(hours=ages[table])
        spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema) \
            .write.parquet(str(tmp_path / f"{table}.parquet"))
    got = {r.table_name: r.status for r in run_source_freshness(spark, str(tmp_path), now).collect()}
    assert got == {"payments": "pass", "driver_status_events": "warn", "drivers": "error", "trips": "pass",
                   "riders": "error"}
