"""Aggregation helpers that stay safe when one key holds a large share of the
rows: distinct values are reduced map-side before any list is built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_list(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Per `keys`: the distinct non-NULL `value`s, sorted ascending, with their count.

    The `(keys, value)` pairs are deduplicated first, so each list is built
    from one row per distinct value however often it repeats.
    """
    pairs = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(
        F.count("*").alias(f"{out}_count"),
        F.array_sort(F.collect_list(value)).alias(out),
    )


def linked(df: DataFrame, keys: Sequence[str], report_col: str = "report_id") -> DataFrame:
    """Keys present in at least two distinct reports, with the sorted report ids."""
    lists = distinct_list(df, keys, report_col, "report_ids")
    return lists.where(F.col("report_ids_count") >= 2).select(
        *keys, F.col("report_ids_count").alias("report_count"), "report_ids"
    )


def top_n(df: DataFrame, n: int, order: Sequence, cols: Sequence[str]) -> DataFrame:
    """The first `n` rows by `order` with `rank` from 1.  The sort keeps only
    `n` rows per partition before merging, so the ranking never gathers more
    than `n` rows per task."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *cols)
