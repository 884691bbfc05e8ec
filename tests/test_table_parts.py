"""Tables made of parts, checks before a table becomes current, and exact ranks over value ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ridestar.operators.ranks import with_rows_upto
from ridestar.plans import pipeline, trips
from ridestar.sources.store import TableStore

SCHEMA = "k bigint, v bigint, x string"


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_a_load_writes_its_batch_only(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.range(200_000).select(F.col("id").alias("k"), F.lit(5).cast("long").alias("v"), F.md5(F.col("id").cast("string")).alias("x")), "k", "v")
    base = store._bytes(store._chain("t")[0])
    for batch in ([(1, 6, "new"), (2, 4, "old")], [(1, 5, "late"), (200_000, None, "added")], [(3, 9, "z")]):
        store.append("t", spark.createDataFrame(batch, SCHEMA), "k", "v")
    sizes = [store._bytes(v) for v in store._attempts("t")]
    assert sizes[0] == base and sum(sizes[1:]) < base / 20
    assert rows(store.read("t").where("k in (1, 3, 200000)")) == [(1, 6, "new"), (200000, None, "added"), (3, 9, "z")]
    assert store.read("t").where("k = 2").first()["v"] == 5
    assert store.read("t").count() == 200_001 and store.read("t", below=2).count() == 200_000


def test_parts_equal_a_dictionary(spark, tmp_path):
    rng, store, want = random.Random(1), TableStore(spark, str(tmp_path)), {}
    for i in range(9):
        batch = {rng.randrange(40): f"{i}-{rng.random()}" for _ in range(rng.choice([1, 2, 15]))}
        want |= batch
        part = spark.createDataFrame([(k, i, x) for k, x in batch.items()], SCHEMA)
        store.append("t", part, "k", step=f"s{i}")
        store.append("t", part.limit(0), "k", step=f"s{i}")  # a replay adds nothing
    assert dict(rows(store.read("t"), "k", "x")) == want
    assert len(store._chain("t")) <= 4


def test_a_second_part_of_like_size_is_not_joined_at_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(2):
        store.append("t", spark.range(i * 500, i * 500 + 1000).selectExpr("id as k", f"{i}L as v", "'x' as x"), "k")
    assert len(store.versions("t")) == 2
    assert rows(store.read("t").groupBy("v").count()) == [(0, 500), (1, 1000)]


def test_a_dropped_column_does_not_come_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], SCHEMA), "k")
    store.append("t", spark.createDataFrame([(2, 2)], "k bigint, v bigint"), "k")
    assert store.read("t").columns == ["k", "v"]
    store.append("t", spark.createDataFrame([(3, 3, "c")], SCHEMA), "k")
    assert rows(store.read("t")) == [(1, 1, None), (2, 2, None), (3, 3, "c")]


def test_bad_keys_never_become_current(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    good = spark.createDataFrame([(1, "London"), (2, "Leeds")], "city_id bigint, city_name string")
    pipeline.write_mart(store, "dim_cities", good)
    for bad in (good.union(good), good.select(F.lit(None).cast("bigint").alias("city_id"), "city_name")):
        with pytest.raises(ValueError):
            pipeline.write_mart(store, "dim_cities", bad)
    assert rows(store.read("dim_cities")) == rows(good)


def test_two_runs_leave_one_current_mart(spark, odd):
    first = pipeline.run_build_dim_cities(spark, odd)
    version = pipeline.mart_store(spark, odd).current_version("dim_cities")
    second = pipeline.run_build_dim_cities(spark, odd)
    store = pipeline.mart_store(spark, odd)
    assert store.current_version("dim_cities") == version + 1
    assert rows(store.read("dim_cities")) == rows(first) == rows(second)


@pytest.mark.parametrize("kind", ["spread", "few", "one", "none"])
def test_ranks_and_percentiles_of_arbitrary_doubles(spark, kind):
    rng = random.Random(2)
    values = {"spread": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(5000)] + [0.5] * 900,
              "few": [1.0] * 95 + [2.0] * 4 + [3.0], "one": [7.5], "none": []}[kind]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "surge_multiplier double")
    counts = trips.surge_counts(df)
    got = {r["surge_multiplier"]: (r["upto"], r["total"]) for r in with_rows_upto(counts, "surge_multiplier").collect()}
    ordered = sorted(values)
    assert got == {v: (i + 1, len(ordered)) for i, v in enumerate(ordered)}
    row = trips.thresholds_from_counts(counts).first()
    at = [ordered[-(-len(ordered) * p // 100) - 1] if ordered else None for p in (95, 99)]
    assert [row["p95_surge"], row["p99_surge"]] == at and row["total_trips_analysed"] == len(values)


def test_approximate_percentiles_lie_near_the_exact_ones(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 20_001)], "surge_multiplier double")
    row = trips.surge_thresholds(df).first()
    assert abs(row["p95_surge"] - 19_000) <= 4 and abs(row["p99_surge"] - 19_800) <= 4
    assert (row["max_surge"], row["avg_surge"], row["total_trips_analysed"]) == (20_000, 10_000.5, 20_000)
