"""One-row-per-key selection, written as aggregations so that hot keys are
collapsed by partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def keep_smallest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per `keys`: the smallest by `order`, ascending with NULLs last.

    Remaining columns break ties in their own order, so the choice never
    depends on partitioning.  `extra` aggregates (aliased) are computed in
    the same pass and appended.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c)]
    for i, c in enumerate(rest):
        fields += [F.col(c).isNull().alias(f"_r{i}"), F.col(c)]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra)
    names = [c for c in out.columns if c not in keys and c != "_best"]
    picked = out.select(
        *keys, *[F.col("_best")[c].alias(c) for c in list(order) + rest], *names
    )
    return picked.select(*df.columns, *names)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per `keys`: the largest by `order` (e.g. latest time, then
    highest id).  Order columns must be non-NULL."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in list(order) + rest]).select(
        *df.columns
    )
