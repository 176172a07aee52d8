"""Analyses over enriched rows: per owner, per provider, per day, per report
and per address, plus audits of what the parser lets through or misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright.functions.addresses import has_invalid_octet
from tipwright.functions.entries import ipv6_text
from tipwright.functions.keys import report_id_from_key
from tipwright.functions.phones import is_target_isp
from tipwright.operators import routing
from tipwright.operators.aggregates import top_n
from tipwright.plans import results
from tipwright.sources.results import result_rows
from tipwright.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches; estimates then
# fall well inside 5% of the exact count.
SKETCH_RSD = 0.01


def _local_date(c: str = "timestamp_pkt"):
    return F.to_date(F.substring(F.col(c), 1, 10))


def entries_per_org(spark: SparkSession, root: str) -> DataFrame:
    """Entries, distinct addresses and reports per network owner."""
    rows = results.enrich_results(spark, root).where(F.col("ip_address").isNotNull())
    return rows.groupBy("hosting_company").agg(
        F.count("*").alias("entries"),
        F.count_distinct("ip_address").alias("addresses"),
        F.count_distinct("report_id").alias("reports"),
    )


def entry_parse_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per service provider: entries and how many yield each parsed field."""
    rows = results.enrich_results(spark, root).where(F.col("raw_ip_entry").isNotNull())
    return rows.groupBy("esp").agg(
        F.count("*").alias("entries"),
        F.count("ip_address").alias("with_ip"),
        F.count("ip_type").alias("with_type"),
        F.count("port").alias("with_port"),
        F.count("timestamp_utc").alias("with_time"),
    )


def daily_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries, addresses and reports per local calendar day."""
    rows = results.enrich_results(spark, root).where(F.col("timestamp_pkt").isNotNull())
    return rows.groupBy(_local_date().alias("local_date")).agg(
        F.count("*").alias("entries"),
        F.count_distinct("ip_address").alias("addresses"),
        F.count_distinct("report_id").alias("reports"),
    )


def report_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per report: results, entries, addresses, routed rows and time span."""
    enriched = results.enrich_results(spark, root).where(F.col("report_id").isNotNull())
    # Routes keep one row per address and time, and one per number, so both are
    # distinct counts over the same rows.
    isp = F.when(is_target_isp("hosting_company"), F.struct("ip_address", "timestamp_pkt"))
    number = F.when(F.col("operator").isNotNull(), F.col("mobile_clean"))
    return routing.classify_numbers(enriched).groupBy("report_id").agg(
        F.count_distinct("source_bucket", "source_key").alias("results"),
        F.count("raw_ip_entry").alias("entries"),
        F.count_distinct("ip_address").alias("addresses"),
        F.count_distinct(isp).alias("isp_rows"),
        F.count_distinct(number).alias("carrier_numbers"),
        F.min("timestamp_pkt").alias("first_pkt"),
        F.max("timestamp_pkt").alias("last_pkt"),
    )


def top_addresses_by_reports(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The `n` addresses named in the most reports."""
    rows = results.enrich_results(spark, root).where(F.col("ip_address").isNotNull())
    per = rows.groupBy("ip_address").agg(
        F.count_distinct("report_id").alias("reports"),
        F.max("hosting_company").alias("hosting_company"),
    )
    return top_n(
        per, n, [F.col("reports").desc(), F.col("ip_address").asc()],
        ["ip_address", "reports", "hosting_company"],
    )


def top_esps_by_reports(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The `n` service providers with the most reports."""
    rows = results.report_fields(spark, root).where(F.col("esp").isNotNull())
    per = rows.groupBy("esp").agg(F.count_distinct("report_id").alias("reports"))
    return top_n(per, n, [F.col("reports").desc(), F.col("esp").asc()], ["esp", "reports"])


def multi_result_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports with two or more results, and the result keys to merge."""
    keys = (
        result_rows(read_table(spark, root, "result_docs"))
        .select("source_bucket", "source_key")
        .distinct()
        .select(report_id_from_key("source_key").alias("report_id"), "source_bucket", "source_key")
    )
    per = keys.groupBy("report_id").agg(
        F.count("*").alias("results"),
        F.array_sort(F.collect_set("source_key")).alias("source_keys"),
    )
    return per.where(F.col("results") >= 2)


def ipv6_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries holding an IPv6 address, which the parser does not extract."""
    rows = results.parse_ip_entries(spark, root).where(F.col("ip_address").isNull())
    return rows.select(
        "source_bucket", "source_key", "pos", "raw_ip_entry",
        ipv6_text("raw_ip_entry").alias("ipv6_text"),
    ).where(F.col("ipv6_text").isNotNull())


def invalid_octet_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Parsed addresses with an octet above 255."""
    rows = results.parse_ip_entries(spark, root).where(has_invalid_octet("ip_address"))
    return rows.groupBy("ip_address").agg(
        F.count("*").alias("entries"),
        F.count_distinct(report_id_from_key("source_key")).alias("reports"),
    )


def address_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed address with its activity span and reach, whatever its owner."""
    rows = results.enrich_results(spark, root).where(F.col("ip_address").isNotNull())
    return rows.groupBy("ip_address").agg(
        F.count("*").alias("entries"),
        F.count_distinct("report_id").alias("reports"),
        F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"),
        F.max("hosting_company").alias("hosting_company"),
    )


def approx_distinct_addresses_per_org(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct addresses per network owner."""
    rows = results.enrich_results(spark, root).where(
        F.col("ip_address").isNotNull() & F.col("hosting_company").isNotNull()
    )
    return rows.groupBy("hosting_company").agg(
        F.approx_count_distinct("ip_address", SKETCH_RSD).cast("double").alias("addresses_est")
    )


def approx_reports_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct reports active on each local day."""
    rows = results.enrich_results(spark, root).where(F.col("timestamp_pkt").isNotNull())
    return rows.groupBy(_local_date().alias("local_date")).agg(
        F.approx_count_distinct("report_id", SKETCH_RSD).cast("double").alias("reports_est")
    )


def report_number_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Results whose path report id differs from the extracted report number."""
    rows = results.report_fields(spark, root)
    return rows.where(~F.col("report_id").eqNullSafe(F.col("report_number"))).select(
        "source_bucket", "source_key", "report_id", "report_number"
    )
