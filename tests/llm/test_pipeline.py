"""The corpus pipeline on the small corpus: what goes, and what stays."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import data_dir


def test_stages_take_effect(spark, make_docs):
    folder = data_dir("sf0.01")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    text = " ".join(f"word{i} the" for i in range(60))
    known = [(i, f"the words of text {'abcdefghij'[i]} and others that go on", "en", "s") for i in range(10)]
    docs = make_docs([*known, (20, text), (21, text), (22, text + " end"), (30, item), (40, "1234 !"), (41, None)])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language identification"] == {*range(10), 20, 21, 22, 30}
    assert kept["near duplicates"] == {*range(10), 20, 30}
    assert kept["benchmark decontamination"] == {*range(10), 20}


def test_whole_run(spark):
    out = corpus_pipeline.run(spark, data_dir("sf0.001"))
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and out.count() > 100
    assert out.agg(F.max("slot")).first()[0] == max(sizes) - 1
