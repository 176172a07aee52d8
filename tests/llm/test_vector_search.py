"""The search against scores of all pairs."""

from __future__ import annotations

import random

import pytest

from tipwright.llm.vector_search import top_products

SCHEMA = "vec_id long, vector array<long>, label string"


def brute(rows, k):
    out = set()
    for q, v in rows:
        scores = sorted(
            ((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
        )[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


def found(spark, rows, k):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    return {tuple(r) for r in top_products(df, df, k).collect()}


@pytest.mark.parametrize("size", [5, 400])
def test_equals_all_pairs(spark, size):
    rng = random.Random(size)
    rows = [(i * 3, [rng.randint(-200, 200) for _ in range(8)]) for i in range(size)]
    rows += [(10_000 + i, rows[0][1]) for i in range(9)]  # ties go to the smaller id
    assert found(spark, rows, 5) == brute(rows, 5)


def test_odd_rows(spark):
    rows = [(1, []), (2, [5]), (3, [5, 7]), (-4, [0, 0, 0])]
    assert found(spark, rows, 5) == brute(rows, 5)
    df = spark.createDataFrame([(None, [1], "a"), (1, None, "b"), (2, [3], "c")], SCHEMA)
    assert top_products(df, df).count() == 0
    assert top_products(df.limit(0), df.limit(0)).count() == 0
