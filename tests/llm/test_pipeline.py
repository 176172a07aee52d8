"""The whole corpus pipeline over a small set of tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline as cp


def test_each_stage_works_on_what_is_left(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    leaks = spark.read.parquet(os.path.join(small, "benchmark.parquet")).collect()
    kept = docs.count()
    for _, stage in cp.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, small).collect(), docs.schema)
        assert docs.columns == cp.COLUMNS
        assert 0.5 * kept < docs.count() <= kept
        kept = docs.count()
    rows = docs.collect()
    assert len({r.doc_id for r in rows}) == kept and all(r.n_chars == len(r.text) for r in rows)
    assert not [r for r in rows for item in leaks if item.text in r.text]
    pieces = cp.pack(spark, docs, small).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in rows}


def made_up(spark, *texts):
    """Rows of `documents` with texts that are made up for the test."""
    rows = [(i, t, "en", "test", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_near_copies_from_80_percent(spark, small):
    rng = random.Random(3)
    base = [str(rng.random()) for _ in range(94)]
    copy = [*base[:-9], *(str(rng.random()) for _ in range(9))]  # 81 of 99 shingles
    docs = made_up(spark, " ".join(base), " ".join(copy))
    assert [r.doc_id for r in cp.keep_one_of_each(spark, docs, small).collect()] == [0]


def test_cuts_within_characters(spark, small):
    passage = "".join(random.Random(4).choices("abcdefgh ", k=150))
    docs = made_up(spark, f"one é{passage}ñ two", f"three \ufffd è{passage}ó four", passage)
    rows = {r.doc_id: r.text for r in cp.remove_repeats(spark, docs, small).collect()}
    assert rows == {0: f"one é{passage}ñ two", 1: "three \ufffd è four"}


def test_odd_rows_pass_every_stage(spark, small):
    """Equal, empty and missing values neither stop a stage nor add rows."""
    long = " ".join(str(n) for n in range(1000, 1100))
    texts = [long, "quite another text", "", None, "short", long, None]
    docs = made_up(spark, *texts)
    odd = spark.createDataFrame([(None, None, None, None, None)], docs.schema)
    docs = docs.unionByName(docs.where("doc_id = 1")).unionByName(odd)
    for _, stage in cp.STAGES[1:-1]:
        rows = spark.createDataFrame(stage(spark, docs, small).collect(), docs.schema)
        assert 0 < rows.count() <= docs.count()
        assert {0, 1} <= {r.doc_id for r in rows.collect()}
    assert cp.pack(spark, docs, small).count() >= docs.count()
    for _, stage in cp.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small).count() == 0
