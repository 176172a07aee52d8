"""Stage two: routing enriched rows to carrier and ISP outputs, and the
analyses analysts run on the routed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright.operators import routing
from tipwright.operators.aggregates import distinct_list, linked
from tipwright.operators.dedupe import keep_smallest
from tipwright.plans import results


def route_carrier_numbers(spark: SparkSession, root: str) -> DataFrame:
    """One classified number per report, ready for its carrier's output.  A result
    has one number however many entries it lists, so none is exploded."""
    return routing.route_carrier_numbers(results.current(spark, root))


def route_isp_addresses(spark: SparkSession, root: str) -> DataFrame:
    """One target-ISP row per report, address and local time."""
    return routing.route_isp_addresses(results.enrich_results(spark, root))


def classify_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every result's number normalised and classified; unclassified ones keep NULL."""
    rows = results.report_fields(spark, root).select("source_bucket", "source_key", "mobile_phone")
    return routing.classify_numbers(rows)


ISP_ENTRY_COLUMNS = [
    "source_bucket", "source_key", "pos", "report_id", "ip_address", "timestamp_pkt",
    "hosting_company",
]


def isp_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched entry owned by the target ISP, repeats included."""
    return routing.isp_entries(results.enrich_results(spark, root)).select(*ISP_ENTRY_COLUMNS)


def dedupe_numbers_global(spark: SparkSession, root: str) -> DataFrame:
    """Classified numbers with one row per number across all reports; the
    kept row is the smallest by report, priority, report number and ESP."""
    rows = routing.carrier_rows(results.current(spark, root))
    return keep_smallest(
        rows,
        ["mobile_phone"],
        ["report_id", "priority_level", "report_number", "esp"],
        [F.count_distinct("report_id").alias("reports")],
    )


def dedupe_isp_events_global(spark: SparkSession, root: str) -> DataFrame:
    """Target-ISP rows with one row per address and local time across all reports."""
    rows = routing.isp_entries(results.enrich_results(spark, root)).select(
        "report_id", "priority_level", "report_number", "esp", "ip_address", "timestamp_pkt",
        "hosting_company",
    )
    return keep_smallest(
        rows,
        ["ip_address", "timestamp_pkt"],
        ["report_id", "priority_level", "report_number", "esp", "hosting_company"],
        [F.count_distinct("report_id").alias("reports")],
    )


def unclassified_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Reported numbers the carrier routes drop, with the cleaned text and prefix."""
    rows = routing.classify_numbers(
        results.report_fields(spark, root).select("report_id", "mobile_phone")
    ).where(F.col("mobile_phone").isNotNull() & F.col("operator").isNull())
    return rows.groupBy("report_id", "mobile_phone").agg(
        F.first("mobile_clean").alias("mobile_clean"),
        F.first("prefix").alias("prefix"),
        F.count("*").alias("results"),
    )


def carrier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: distinct numbers, distinct reports and routed rows."""
    return route_carrier_numbers(spark, root).groupBy("operator").agg(
        F.count_distinct("mobile_clean").alias("numbers"),
        F.count_distinct("report_id").alias("reports"),
        F.count("*").alias("row_count"),
    )


def isp_address_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request list for the target ISP: each address with the reports
    naming it and the local time span of its activity."""
    routed = route_isp_addresses(spark, root)
    keys = ["hosting_company", "ip_address"]
    spans = routed.groupBy(*keys).agg(
        F.count_distinct("report_id").alias("reports"),
        F.count("*").alias("events"),
        F.min("timestamp_pkt").alias("first_pkt"),
        F.max("timestamp_pkt").alias("last_pkt"),
    )
    ids = distinct_list(routed, keys, "report_id", "report_ids").drop("report_ids_count")
    joined = spans.join(
        ids, [spans[k].eqNullSafe(ids[k]) for k in keys], "left"
    ).select(*[spans[c] for c in spans.columns], ids["report_ids"])
    return joined.select(
        *spans.columns, F.coalesce("report_ids", F.array().cast("array<string>")).alias("report_ids")
    )


def link_reports_by_number(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned numbers routed in two or more reports, with those reports."""
    return linked(route_carrier_numbers(spark, root), ["operator", "mobile_clean"])


def link_reports_by_address_time(spark: SparkSession, root: str) -> DataFrame:
    """Address and local-time pairs named in two or more reports, any owner."""
    rows = results.enrich_results(spark, root).where(
        F.col("ip_address").isNotNull() & F.col("timestamp_pkt").isNotNull()
    )
    return linked(rows, ["ip_address", "timestamp_pkt"])


def suspect_number_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per classified number and report naming it: the report number and the
    report's activity span in local time, with its entry and address counts,
    so an analyst following one suspect sees every report and when it was
    active.

    Entries are counted per report first and then joined to the report's
    numbers, so a report with many entries is never repeated per number.
    """
    enriched = results.enrich_results(spark, root)
    activity = enriched.groupBy("report_id").agg(
        F.min("timestamp_pkt").alias("first_pkt"),
        F.max("timestamp_pkt").alias("last_pkt"),
        F.count("raw_ip_entry").alias("entries"),
        F.count_distinct("ip_address").alias("addresses"),
    )
    numbers = route_carrier_numbers(spark, root).select(
        "operator", "mobile_clean", "report_id", "report_number"
    )
    return numbers.join(activity, "report_id").select(
        "operator", "mobile_clean", "report_id", "report_number",
        "first_pkt", "last_pkt", "entries", "addresses",
    )
