"""The stages together: each takes effect and hands on the columns of documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, odd):
    docs = start = spark.read.parquet(f"{odd}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd).checkpoint()
        assert name == "mix" or docs.columns == start.columns
        left.append(docs.count())
    assert start.count() > left[0] > left[1] > left[2] == left[3] and left[4] > 0
    assert docs.columns == ["slot", "doc_id", "source", "text"]
    assert docs.where(F.col("text").contains("AKIA") | (F.col("text") == "")).count() == 0
