"""Planted faults in every kind of check, table layer and history rule."""

from __future__ import annotations

import datetime as dt

from ridestar.plans import checks, history
from ridestar.sources.store import TableStore

DAY = dt.datetime(2025, 1, 1)
HISTORY = "driver_id bigint, driver_status string, rating double, updated_at timestamp"


def test_faults_are_found_while_tables_are_written(spark, tmp_path):
    store, known, tables, declared = TableStore(spark, str(tmp_path)), {}, {}, []
    schema = "k bigint, parent bigint, state string, score double"
    rows = [(1, 1, "on", 1.0), (1, 2, "of", 9.0), (None, 7, "off", None), (2, None, None, -1.0), (3, 7, "of", 2.0), (3, 8, "un", 2.0)]
    for layer in ("staged", "intermediate", "mart", "history"):
        mine = [(layer, "t", "not_null", "k", None), (layer, "t", "not_null", "score", "state = 'on'"),
                (layer, "t", "unique", "k", None), (layer, "t", "accepted_values", "state", ["on", "off"]),
                (layer, "t", "accepted_range", "score", (0, 5)), (layer, "t", "relationships", "parent", ("t", "k")),
                (layer, "t", "rows", "high", "score > 1"), (layer, "t", "accepted_values", "state", ["on", "off", "of", "un"])]
        declared += mine
    for layer in ("staged", "intermediate", "mart", "history"):
        tables[layer, "t"] = checks.write_checked(store, layer, "t", spark.createDataFrame(rows, schema), declared, known)
    assert len(known) == 4 * 5  # the others need more than single rows
    got = [r["failures"] for r in checks.run_checks(spark, tables, declared, known).collect()]
    assert got == [1, 0, 2, 2, 2, 3, 3, 0] * 4
    assert [r["failures"] for r in checks.run_checks(spark, tables, declared).collect()] == got


def test_each_snapshot_reports_bad_ratings_and_statuses(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = [(1, "active", 4.0, DAY), (2, "retired", 5.5, DAY), (3, None, None, DAY)]
    history.snapshot_drivers(store, spark.createDataFrame(first, HISTORY))
    history.snapshot_drivers(store, spark.createDataFrame([(1, "active", -1.0, DAY + dt.timedelta(1))], HISTORY))
    report = {(r["history_version"], r["rule"]): r["failures"] for r in store.read(history.HISTORY_REPORT).collect()}
    assert report == {(1, "rating_out_of_range"): 1, (1, "unknown_status"): 1, (2, "rating_out_of_range"): 2, (2, "unknown_status"): 1}
    bad = history.rating_out_of_range(store.read(history.HISTORY_TABLE))
    assert sorted((r["driver_id"], r["rating"]) for r in bad.collect()) == [(1, -1.0), (2, 5.5)]


def test_two_open_versions_are_found_and_never_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = HISTORY + ", valid_from timestamp, valid_to timestamp"
    bad = spark.createDataFrame([(1, "active", 4.0, DAY, DAY, None), (1, "active", 4.0, DAY, DAY, None), (2, "active", 4.0, DAY, DAY, None)], schema)
    assert [tuple(r) for r in history.open_version_violations(bad).collect()] == [(1, 2)]
    try:
        store.write(history.HISTORY_TABLE, bad, check=history.validate_history)
    except ValueError:
        pass
    assert not store.exists(history.HISTORY_TABLE)


def test_null_counts_of_raw_tables(spark, odd):
    got = {(r["table_name"], r["column_name"]): (r["null_count"], r["status"]) for r in checks.run_check_not_null_raw(spark, odd).collect()}
    for (table, column), (nulls, status) in got.items():
        want = spark.read.parquet(f"{odd}/{table}.parquet").where(f"{column} is null").count()
        assert (nulls, status) == (want, "fail" if want else "pass")
    assert any(n for n, _ in got.values())


def test_repeated_keys_are_grouped_by_their_own_column(spark):
    df = spark.sql("select * from values (1, 'a'), (1, 'b'), (2, 'a'), (2, 'a'), (3, 'c'), (null, 'd'), (null, 'd') as t(k, v)")
    found = checks.table_check_failures(df, [(4, "unique", "k", None), (5, "unique", "k", "v = 'a'"), (6, "not_null", "k", None)])
    assert sorted(map(tuple, found.collect())) == [(4, 2), (5, 1), (6, 2)]
    alone = checks.table_check_failures(df, [(4, "unique", "k", None)])
    assert "Generate" not in alone._jdf.queryExecution().optimizedPlan().toString()
