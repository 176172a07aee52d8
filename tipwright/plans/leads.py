"""What became of uploaded documents and how sure the extraction was of each lead.

A lead is a suspect's number that a carrier can be asked about, or an address of the
target provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import config
from tipwright.operators import entries, lookups, routing
from tipwright.plans.intake import result_document_keys
from tipwright.plans.reruns import with_confidence
from tipwright.session import work_folder
from tipwright.sources import results as result_src
from tipwright.sources.tables import read_table

LEAD = ["route", "report_id", "mobile_phone", "ip_address", "timestamp_pkt"]
FILE = ["source_bucket", "source_key"]
#: Leads go out without a check if the extraction was surer than this.
SURE = 0.83


def result_leads(
    current: DataFrame, lookups_df: DataFrame, cfg: config.PipelineConfig = config.DEFAULT
) -> DataFrame:
    """`LEAD` columns, the result file and its `confidence` for every lead that a
    current result gives; several results may give the same lead.

    `current` has a `confidence` struct as `with_confidence` adds it.  Only addresses of
    the target provider are joined, so the other entries end at the join.
    """
    report_id = F.nullif("report_id", F.lit("")).alias("report_id")
    numbers = routing.classify_numbers(
        current.where("is_object").select(*FILE, report_id, "mobile_phone", "confidence"), cfg
    ).where("operator IS NOT NULL").select(
        *FILE, F.lower("operator").alias("route"), "report_id",
        F.col("mobile_clean").alias("mobile_phone"),
        F.col("confidence.mobile_phone").alias("confidence"),
    )
    owners = routing.isp_entries(
        lookups.address_attributes(lookups.latest_lookups(lookups_df)), cfg
    ).select("ip_address")
    listed = current.select(
        *FILE, "is_object", report_id, "ip_entries", F.col("confidence.ip_entries").alias("confidence")
    )
    addresses = entries.parse_ip_entries(entries.explode_ip_entries(listed), cfg).join(
        owners, "ip_address"
    ).select(
        *FILE, F.lit(config.ISP_ROUTE).alias("route"), "report_id", "ip_address", "timestamp_pkt",
        "confidence",
    )
    return numbers.unionByName(addresses, allowMissingColumns=True)


def lead_decisions(leads: DataFrame, sure: float = SURE) -> DataFrame:
    """Each lead once, with the highest confidence of any result that gives it.

    `decision` is `send` above `sure`, else `review`; a lead without a confidence is
    reviewed.
    """
    decision = F.when(F.col("confidence") > sure, "send").otherwise("review")
    return leads.groupBy(*LEAD).agg(F.max("confidence").alias("confidence")).withColumn(
        "decision", decision
    )


def write_decisions(decisions: DataFrame, out: str) -> None:
    """Leads to send and leads to review, each in a folder of its own under `out`."""
    decisions.write.mode("overwrite").partitionBy("decision").parquet(out)


def review_uncertain_leads(spark: SparkSession, root: str) -> DataFrame:
    """Routed numbers and addresses, split into those that can be sent and those that a
    person must check first, since a misread digit points at an uninvolved person."""
    docs = with_confidence(read_table(spark, root, "result_docs"))
    leads = result_leads(
        result_src.current_results(docs, extra=("confidence",)), read_table(spark, root, "ip_lookups")
    )
    decisions = lead_decisions(leads)
    out = work_folder(spark, "review_uncertain_leads")
    write_decisions(decisions, out)
    return spark.read.schema(decisions.schema).parquet(out).select(*decisions.columns)


def trace_documents(uploads: DataFrame, docs: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """One row per `(bucket, object_key)` of `uploads` with its number of result files,
    the routes that their leads take, and the stage where it stopped.

    Results are reduced to one row per file before they meet documents, and a file
    has at most one row per document key that its own key can stand for.
    """
    current = result_src.current_results(with_confidence(docs), extra=("confidence",))
    stored = docs.select(*FILE)
    usable = current.where("is_object").select(*FILE, F.lit(True).alias("usable"))
    leads = result_leads(current, lookups_df).select(*FILE, "route")
    files = (
        stored.unionByName(usable, allowMissingColumns=True)
        .unionByName(leads, allowMissingColumns=True)
        .groupBy(*FILE)
        .agg(F.max("usable").alias("usable"), F.collect_set("route").alias("routes"))
    )
    # There are few routes, so there are few distinct lists of them to collect.
    traced = result_document_keys(files.withColumn("routes", F.array_sort("routes"))).groupBy(
        "object_key"
    ).agg(
        F.count("*").alias("results"),
        F.max("usable").alias("usable"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("routes")))).alias("routes"),
    )
    stage = (
        F.when(F.col("results").isNull(), "awaiting_extraction")
        .when(F.col("usable").isNull(), "unusable_result")
        .when(F.size("routes") == 0, "no_lead")
        .otherwise("routed")
    )
    return uploads.select("bucket", "object_key").distinct().join(traced, "object_key", "left").select(
        "bucket", "object_key",
        F.coalesce("results", F.lit(0).cast("bigint")).alias("results"),
        stage.alias("stage"),
        F.coalesce("routes", F.array().cast("array<string>")).alias("routes"),
    )


def trace_documents_to_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded document with the stage where it stopped, so no tip is lost unseen."""
    return trace_documents(*[
        read_table(spark, root, t) for t in ("source_pdfs", "result_docs", "ip_lookups")
    ])
