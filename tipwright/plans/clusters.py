"""Report clusters: reports tied together, directly or through a chain of
other reports, by a shared suspect phone number, e-mail or device id.

Analysts review one suspect at a time; a cluster collects every report that
may concern the same person.  The links are a bipartite graph of reports and
identifier values, solved as connected components without ever pairing
reports, so an identifier shared by a third of all reports costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright.functions.emails import canonical_email
from tipwright.operators import routing
from tipwright.operators.aggregates import distinct_list
from tipwright.operators.components import components
from tipwright.plans import results


def identity_links(enriched: DataFrame) -> DataFrame:
    """`node, value`: each report with every identifier it names.  Values are
    tagged by kind so a number never meets an e-mail of the same text."""
    numbers = routing.route_carrier_numbers(enriched).select(
        F.col("report_id").alias("node"), F.concat(F.lit("m:"), "mobile_clean").alias("value")
    )
    fields = enriched.select(
        F.col("report_id").alias("node"),
        canonical_email("email").alias("email"),
        F.col("imei").cast("string").alias("imei"),
    ).distinct()
    emails = fields.select("node", F.concat(F.lit("e:"), "email").alias("value"))
    imeis = fields.select("node", F.concat(F.lit("i:"), "imei").alias("value"))
    return numbers.unionByName(emails).unionByName(imeis).where(F.col("value").isNotNull())


def cluster_reports(enriched: DataFrame) -> DataFrame:
    """`report_id, cluster_id, cluster_size` for every non-NULL report id."""
    nodes = enriched.select(F.col("report_id").alias("node")).where("node IS NOT NULL").distinct()
    comp = components(nodes, identity_links(enriched))
    return comp.select(
        F.col("node").alias("report_id"),
        F.col("label").alias("cluster_id"),
        F.col("size").cast("bigint").alias("cluster_size"),
    )


def report_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every report with the cluster it belongs to and the cluster's size."""
    return cluster_reports(results.enrich_results(spark, root))


def describe_clusters(enriched: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster with its report count and the distinct numbers,
    e-mails, device ids and addresses its reports name, each ascending."""
    numbers = routing.route_carrier_numbers(enriched).select("report_id", "mobile_clean")
    per_report = enriched.select(
        "report_id",
        canonical_email("email").alias("email"),
        F.col("imei").cast("string").alias("imei"),
        F.col("ip_address"),
    )
    c = clusters.select("report_id", "cluster_id")
    counts = c.groupBy("cluster_id").agg(F.count("*").alias("reports"))

    def values(rows: DataFrame, col: str, name: str) -> DataFrame:
        tagged = rows.join(c, "report_id").select("cluster_id", F.col(col).alias("v"))
        return distinct_list(tagged, ["cluster_id"], "v", name)

    out = counts
    for rows, col, name in (
        (numbers, "mobile_clean", "numbers"),
        (per_report, "email", "emails"),
        (per_report, "imei", "imeis"),
        (per_report, "ip_address", "addresses"),
    ):
        out = out.join(values(rows, col, name), "cluster_id", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "cluster_id",
        F.col("reports").cast("bigint").alias("reports"),
        *[F.coalesce(n, empty).alias(n) for n in ("numbers", "emails", "imeis", "addresses")],
    )


def cluster_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Every cluster described by the identifiers that tie it together."""
    enriched = results.enrich_results(spark, root)
    return describe_clusters(enriched, cluster_reports(enriched))
