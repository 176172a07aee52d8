"""The classifier is measured on labels it did not learn from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tipwright.llm import jobs, quality


def test_held_out_accuracy(spark, medium):
    scores = jobs.document_quality(spark, medium)
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 100
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.93
    everything = scores.agg(F.count("*"), F.min("score"), F.max("score")).first()
    assert everything[0] == 1000 and 0 <= everything[1] <= everything[2] <= 1


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "word", "c"), (3, "word", "c"), (4, "x " * 50_000, "d")],
        "doc_id long, text string, score string",
    )
    labels = spark.createDataFrame([(1, None), (3, 1), (None, 0)], "doc_id long, quality int")
    rows = quality.score_documents(docs, labels).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3, 4]
    assert all(0 <= r.score <= 1 for r in rows)
    assert quality.score_documents(docs.limit(0), labels.limit(0)).count() == 0
