"""Shards keep their limit, split only where they must, and hold every row."""

from __future__ import annotations

from collections import defaultdict

from ridestar.llm.scratch import Scratch
from ridestar.llm.sharding import build_directory, shard_report, write_shards


def test_shards_fit_and_split_only_when_too_large(make_docs):
    rows = [(i, "x" * (i % 90)) for i in range(1500)] + [(7, f"{i} " * 40) for i in range(600)] + [(8, None), (9, "")]
    got = shard_report(make_docs(rows), 2000).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in rows)
    shards = {r["shard"]: (r["shard_bytes"], r["shard_docs"]) for r in got}
    assert all(size <= 2000 for size, _ in shards.values())
    assert sum(size for size, _ in shards.values()) == sum(len(t or "") for _, t in rows)
    count = defaultdict(int)
    for r in got:
        count[r["shard"]] += 1
    assert count == {s: n for s, (_, n) in shards.items()}
    for a in shards:
        assert not any(b != a and b.startswith(a) for b in shards)
        parent = sum(size for b, (size, _) in shards.items() if b.startswith(a[:-1]))
        assert parent > 2000


def test_equal_rows_and_long_texts_stay_whole(make_docs):
    got = shard_report(make_docs([(1, "abc" * 10)] * 5 + [(2, "y" * 500)]), 100).collect()
    assert {(r["doc_id"], r["shard_bytes"], r["shard_docs"]) for r in got} == {(1, 150, 5), (2, 500, 1)}


def test_files_and_empty_table(spark, make_docs):
    docs = make_docs([(i, "word " * 10) for i in range(40)])
    path = f"{Scratch(spark, 'test').root}/shards"
    write_shards(docs, build_directory(docs, 500), path)
    back = spark.read.parquet(path)
    assert back.count() == 40 and back.select("shard").distinct().count() >= 4
    assert {r["shard"] for r in shard_report(docs).collect()} == {"s"}
    assert shard_report(make_docs([])).count() == 0
