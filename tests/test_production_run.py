"""The scheduled run against a full refresh over all rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import spark_rows

from ridestar.plans import pipeline, production
from ridestar.sources.raw import read_raw
from ridestar.sources.schemas import KEYS
from ridestar.sources.store import TableStore


def table(store, name):
    df = store.read(name)
    return sorted(spark_rows(df.select(*sorted(df.columns))), key=repr)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_run_equals_full_refresh_and_reports_changes(spark, request, tmp_path, root_name):
    root = request.getfixturevalue(root_name)
    raw = {t: read_raw(spark, root, t) for t in pipeline.STAGES}
    cut = F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    earlier = {t: df if t == "cities" else df.where(F.col(KEYS[t][1]) < cut) for t, df in raw.items()}
    store, whole = TableStore(spark, str(tmp_path / "run")), TableStore(spark, str(tmp_path / "whole"))
    pipeline.full_refresh(spark, root, store, "2026-06-01", earlier)
    production.finish_run(store)
    before = {name: {r[0]: r for r in spark_rows(store.read(name))} for name in pipeline.MART_KEYS}
    changes = production.update_star_schema(store, raw, "2026-07-01")
    pipeline.full_refresh(spark, root, whole, "2026-07-01")
    for name in pipeline.STAR_TABLES:
        assert table(store, name) == table(whole, name), name

    want = set()
    for name in ("fct_trips", "dim_drivers", "dim_riders"):
        for r in spark_rows(whole.read(name)):
            old = before[name].get(r[0])
            if old != r:
                want.add((name, r[0], "updated" if old else "inserted"))
    assert set(spark_rows(changes)) == want and changes.count() == len(want)
    assert production.update_star_schema(store, raw, "2026-07-01").count() == 0
