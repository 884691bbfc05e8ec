"""What each stage drops and keeps on a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np
from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F
from ridestar.llm.scratch import Scratch


def test_stages(spark, make_docs):
    rng = np.random.default_rng(12)
    word = lambda n: [f"{''.join(rng.choice(list('aeilnorst'), 5))}" for _ in range(n)]
    item = " ".join(word(40))
    rows = [(i, " ".join(word(int(rng.integers(20, 90))))) for i in range(300)]
    rows += [(300, "Ж" * 400), (301, None), (302, rows[7][1]), (303, rows[8][1] + " more"), (304, rows[9][1] + " " + item), (305, "12 34")]
    folder = Scratch(spark, "test").root
    docs = make_docs(rows, langs={300: None}, sources={i: "ab"[i % 2] for i in range(306)})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept, now = [], docs
    for _, stage in STAGES[:-1]:
        now = stage(spark, now, folder)
        assert now.columns == docs.columns
        kept.append({r["doc_id"] for r in now.select("doc_id").collect()})
    everything = set(range(306))
    assert kept[0] == everything - {300, 301, 305}
    assert kept[1] == kept[0] - {302, 303}
    assert kept[2] == kept[1] - {304}
    assert kept[3] <= kept[2]
    assert run(spark, folder).count() == now.count()


def test_odd_rows_pass_through_every_stage(spark, make_docs, tmp_path):
    words = "the small river runs along old stone walls and turns under quiet bridges before it meets open water near town".split()
    rng = random.Random(6)
    texts = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(60)]
    item = "which of these seven planets has the longest day when it is measured in hours on earth"
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0]), (None, "x " + item + " y"), (None, texts[7] + " New end."), (70, None), (71, "")]
    docs = make_docs(rows).withColumn("language", F.lit("kept")).withColumn("_times", F.lit(1))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.where("language != 'kept' or language is null").count() == 0
        if name == "near-copies":
            assert docs.where("doc_id is null").count() == 1  # the others are copies of named documents
            assert docs.where("doc_id = 3").count() == 1
    assert docs.where("doc_id is null").count() == 0 and docs.count() > 0
    assert STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()


def test_empty_table(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "an item")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
