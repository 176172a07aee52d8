"""The search table from identifiers to the reports naming them, so that a known
suspect is recognised in any report, old or new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright.functions.emails import canonical_email
from tipwright.operators import routing
from tipwright.plans import results
from tipwright.sources import legacy_csv
from tipwright.sources.tables import read_table


def identifier_links(rows: DataFrame) -> DataFrame:
    """Distinct `kind, value, report_id` of enriched rows: cleaned numbers, e-mails,
    device ids, addresses, and sessions (address and local time)."""
    rows = routing.classify_numbers(rows)
    value = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("value"))
    values = F.array(
        value("number", F.col("mobile_clean")),
        value("email", canonical_email("email")),
        value("imei", F.col("imei")),
        value("address", F.col("ip_address")),
        value("session", F.concat("ip_address", F.lit(" "), "timestamp_pkt")),
    )
    return (
        rows.where("report_id IS NOT NULL")
        .select("report_id", F.inline(values))
        .where("value <> ''")
        .select("kind", "value", "report_id")
        .distinct()
    )


def index_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Every identifier with each report naming it and the number of such reports.

    One row per report, never a list, and counts are joined back, so an identifier
    that very many reports name is spread over tasks.
    """
    old = legacy_csv.legacy_enriched_rows(
        legacy_csv.scan_legacy_table(read_table(spark, root, "legacy_enriched"))
    )
    links = identifier_links(results.enrich_results(spark, root).unionByName(old))
    counts = links.groupBy("kind", "value").agg(F.count("*").alias("report_count"))
    return links.join(counts, ["kind", "value"]).select(
        "kind", "value", "report_id", "report_count"
    )
