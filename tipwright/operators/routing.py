"""Routing of enriched rows: suspect numbers to carrier outputs and target-ISP
addresses to the ISP output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright import config, schemas
from tipwright.functions.phones import is_target_isp, mobile_columns
from tipwright.operators.dedupe import keep_smallest


def classify_numbers(rows: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Add `mobile_clean`, `prefix` and `operator` (NULL when unclassified)."""
    cols = mobile_columns("mobile_phone", cfg)
    return rows.select("*", *[c.alias(n) for n, c in cols.items()])


def carrier_rows(enriched: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Classified numbers before deduplication; `mobile_phone` becomes the
    cleaned number and unclassified or missing numbers are dropped."""
    base = enriched.select("report_id", "priority_level", "mobile_phone", "report_number", "esp")
    return (
        classify_numbers(base, cfg)
        .where(F.col("operator").isNotNull())
        .withColumn("mobile_phone", F.col("mobile_clean"))
        .select(*schemas.MOBILE_ROUTE_COLUMNS)
    )


def route_carrier_numbers(
    enriched: DataFrame, cfg: config.PipelineConfig = config.DEFAULT
) -> DataFrame:
    """One row per `(report_id, mobile_phone)`; of several, the smallest by
    `priority_level, report_number, esp`, ascending with NULLs last."""
    return keep_smallest(
        carrier_rows(enriched, cfg),
        ["report_id", "mobile_phone"],
        ["priority_level", "report_number", "esp"],
    )


def isp_entries(enriched: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Enriched rows whose owner contains one of the target-ISP substrings."""
    return enriched.where(is_target_isp("hosting_company", cfg.isp_needles))


def route_isp_addresses(
    enriched: DataFrame, cfg: config.PipelineConfig = config.DEFAULT
) -> DataFrame:
    """One row per `(report_id, ip_address, timestamp_pkt)`, NULLs equal; of
    several, the smallest by `priority_level, report_number, esp,
    hosting_company`, ascending with NULLs last."""
    rows = isp_entries(enriched, cfg).select(*schemas.ISP_ROUTE_COLUMNS)
    return keep_smallest(
        rows,
        ["report_id", "ip_address", "timestamp_pkt"],
        ["priority_level", "report_number", "esp", "hosting_company"],
    )


def routed_rows(mobiles: DataFrame, ips: DataFrame) -> DataFrame:
    """Both routes in one table: `route` is the lower-cased carrier or `ptcl`;
    columns a route lacks are NULL."""
    m = mobiles.select("*", F.lower("operator").alias("route"))
    i = ips.select("*", F.lit(config.ISP_ROUTE).alias("route"))
    return m.unionByName(i, allowMissingColumns=True).select(*schemas.ROUTED_COLUMNS)
