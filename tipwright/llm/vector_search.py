"""Exact search for the vectors with the largest inner product.

The distances of every vector to a few pivots are computed once.  By the triangle
inequality they give a lower bound of the distance between a query and a
candidate, hence an upper bound of their inner product.  Candidates are evaluated
in the order of that bound, until the bound falls below the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors used as pivots, whatever the size of the table.
PIVOTS = 24
#: Queries whose bounds are held at once.
QUERY_ROWS = 64
#: Candidates evaluated before the bound is looked at again; doubles each time.
FIRST_STEP = 64


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    flat = column.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _widen(m: np.ndarray, width: int) -> np.ndarray:
    return np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m


def _packer(pivots: np.ndarray, names: list[str]):
    """Turns each batch of `id, vector` into one row: ids, vectors, squared
    lengths and distances to the pivots."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            m = _matrix(batch.column(1))
            width = max(m.shape[1], pivots.shape[1])
            m, p = _widen(m, width), _widen(pivots, width).astype(float)
            x = m.astype(float)
            square = (x * x).sum(1)
            gap = square[:, None] + (p * p).sum(1) - 2 * (x @ p.T)
            parts = [batch.column(0).to_numpy(), m, square, np.sqrt(np.maximum(gap, 0))]
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in parts], names)

    return pack


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search_one(q, q_id, order, bound, ids, vectors, k):
    """The k best of one block of candidates, evaluated in bound order."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = 0, FIRST_STEP
    while at < len(order) and (len(best) < k or bound[order[at]] >= best[-1]):
        take = order[at : at + step]
        take = take[ids[take] != q_id]
        best_ids = np.concatenate([best_ids, ids[take]])
        best = np.concatenate([best, vectors[take] @ q])
        keep = _best(best_ids, best, k)
        best_ids, best = best_ids[keep], best[keep]
        at, step = at + step, step * 2
    return best_ids, best


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids = (np.frombuffer(row[n], np.int64) for n in ("q_ids", "ids"))
                q, x = (
                    np.frombuffer(row[n], np.int64).reshape(len(i), -1)
                    for n, i in (("q_vectors", q_ids), ("vectors", ids))
                )
                width = max(q.shape[1], x.shape[1])
                q, x = _widen(q, width), _widen(x, width)
                q_square, square = (np.frombuffer(row[n]) for n in ("q_squares", "squares"))
                q_far, far = (
                    np.frombuffer(row[n]).reshape(-1, PIVOTS).T for n in ("q_pivots", "pivots")
                )
                out = []
                for a in range(0, len(q), QUERY_ROWS):
                    b = min(len(q), a + QUERY_ROWS)
                    low = np.zeros((b - a, len(x)))
                    for u, v in zip(q_far, far):
                        np.maximum(low, np.abs(u[a:b, None] - v), out=low)
                    size = q_square[a:b, None] + square
                    # One more than the bound, for rounding.
                    bound = (size - low * low) / 2 + 1 + 1e-9 * size
                    order = np.argsort(-bound, axis=1)
                    for i in range(a, b):
                        found, scores = _search_one(
                            q[i], q_ids[i], order[i - a], bound[i - a], ids, x, k
                        )
                        out.append((np.full(len(found), q_ids[i]), found, scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)],
                    ["query_id", "vec_id", "score"],
                )

    return search


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query the `k` other vectors with the largest inner product.

    Both tables have `vec_id` (long, unique) and `vector` (array of long).  Returns
    `query_id, rank, vec_id, score`, rank from 1, ties to the smaller `vec_id`; a
    query with fewer than `k` others gets all of them.  Shorter vectors count as
    filled up with zeros.  Null vectors and null ids take no part.

    Queries and vectors meet in blocks, one row each, so a task holds one block of
    either, and no pair of single vectors is ever a row.
    """
    queries, vectors = (
        d.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
        for d in (queries, vectors)
    )
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((PIVOTS, max([1, *(len(r.vector) for r in chosen)])), np.int64)
    for i, r in enumerate(chosen):
        pivots[i, : len(r.vector)] = r.vector

    def blocks(rows: DataFrame, names: list[str]) -> DataFrame:
        return rows.mapInArrow(_packer(pivots, names), ", ".join(f"{n} binary" for n in names))

    q = blocks(queries.hint("rebalance"), ["q_ids", "q_vectors", "q_squares", "q_pivots"])
    x = blocks(vectors, ["ids", "vectors", "squares", "pivots"])
    found = x.crossJoin(q).mapInArrow(_searcher(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
