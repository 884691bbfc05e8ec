"""Kept steps are planned by what their tables take in memory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from ridestar.llm.scratch import Scratch, step_settings


def test_tables_that_are_only_small_on_disk_are_not_broadcast(spark, capsys):
    scratch = Scratch(spark, "test")
    # Some 2 MB on disk, many times that as a table to look ids up in.
    ids = scratch.keep(spark.range(500_000).select("id", F.lit(7).cast("long").alias("component")), "ids")
    factor = spark.conf.get("spark.sql.sources.fileCompressionFactor")
    with step_settings(spark):
        ids.join(ids.withColumnRenamed("component", "other"), "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert spark.conf.get("spark.sql.sources.fileCompressionFactor") == factor


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("ten bytes "), 1000).alias("text"))
    got = Scratch(spark, "test").keep(texts.mapInArrow(sizes, "size long"), "sizes").toPandas()["size"]
    assert got.sum() > 29_000_000 and got.max() < 10_000_000
