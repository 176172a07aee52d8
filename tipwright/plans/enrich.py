"""Stage one: extraction results to enriched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright import config, schemas
from tipwright.operators import entries, lookups
from tipwright.sources.results import current_results


def enrich(
    current: DataFrame,
    lookups_df: DataFrame,
    cfg: config.PipelineConfig = config.DEFAULT,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Enriched rows of parsed current results: one per IP entry (or one per
    result without entries), with the parsed entry and the address's current
    lookup answer.  Columns in `schemas.ENRICHED_COLUMNS` order, then the
    `extra` columns of `current` (such as its version) carried along."""
    attrs = lookups.address_attributes(lookups.latest_lookups(lookups_df))
    return enrich_with_attributes(current, attrs, cfg, extra)


def enrich_with_attributes(
    current: DataFrame,
    attributes: DataFrame,
    cfg: config.PipelineConfig = config.DEFAULT,
    extra: Sequence[str] = (),
) -> DataFrame:
    """As `enrich`, with the address attributes already resolved (one row per
    address), so a stream can resolve them once and reuse them per batch."""
    parsed = entries.parse_ip_entries(entries.explode_ip_entries(current), cfg)
    rows = lookups.enrich_with(parsed, attributes)
    report_id = F.nullif(F.col("report_id"), F.lit(""))
    return rows.withColumn("report_id", report_id).select(*schemas.ENRICHED_COLUMNS, *extra)


def enrich_results(
    docs: DataFrame, lookups_df: DataFrame, cfg: config.PipelineConfig = config.DEFAULT
) -> DataFrame:
    """Enriched rows of every current result in `docs`."""
    return enrich(current_results(docs, cfg), lookups_df, cfg)
