"""Jobs over the intake listing (`source_pdfs`): where each document's
result goes, how long extraction took, what is still pending, and where each
report's enriched file is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import config
from tipwright.functions import keys
from tipwright.operators.dedupe import keep_latest
from tipwright.plans import results as result_jobs
from tipwright.sources.tables import read_table


def extraction_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded object with its input location and extraction target."""
    pdfs = read_table(spark, root, "source_pdfs").select("bucket", "object_key").distinct()
    return pdfs.select(
        "bucket", "object_key",
        keys.object_uri("bucket", "object_key").alias("input_uri"),
        keys.extraction_target("object_key").alias("output_uri"),
    )


def documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per `(bucket, object_key)`: its latest upload."""
    pdfs = read_table(spark, root, "source_pdfs").select(
        "bucket", "object_key", "uploaded_at", "size_bytes", "etag"
    )
    return keep_latest(pdfs, ["bucket", "object_key"], ["uploaded_at", "size_bytes", "etag"])


def result_document_keys(docs: DataFrame, prefix: str = config.EXTRACTED_PREFIX) -> DataFrame:
    """Every document key a result key could belong to.

    A result belongs to document `K` when its key starts with
    `extracted/K.json/`.  Each `.json/` in the key gives one candidate `K`,
    so the prefix relation becomes an equi-join instead of a range scan.  The other
    columns of `docs` are carried along.
    """
    lead = prefix + "/"
    rest = F.substring(F.col("source_key"), len(lead) + 1, 1 << 30)
    parts = F.split(rest, r"\.json/", -1)
    candidates = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.array_join(F.slice(parts, 1, i), ".json/"),
    )
    with_parts = docs.where(F.col("source_key").startswith(lead) & (F.size(parts) > 1))
    return with_parts.select("*", F.explode(candidates).alias("object_key"))


def pdf_to_result_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per document with a result: result count, first result time and delay."""
    docs = documents(spark, root)
    stored = read_table(spark, root, "result_docs").select("source_key", "written_at")
    res = result_document_keys(stored)
    per = res.groupBy("object_key").agg(
        F.count_distinct("source_key").alias("results"),
        F.min("written_at").alias("first_result_at"),
    )
    out = docs.join(per, "object_key")
    latency = (F.unix_micros("first_result_at") - F.unix_micros("uploaded_at")) / F.lit(1e6)
    return out.select(
        "bucket", "object_key", "results", "first_result_at",
        latency.cast("double").alias("latency_seconds"),
    )


def pending_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded documents that have no extraction result yet."""
    docs = documents(spark, root)
    res = result_document_keys(read_table(spark, root, "result_docs")).select("object_key")
    return docs.join(res, "object_key", "left_anti").select(
        "bucket", "object_key", "uploaded_at", "size_bytes"
    )


def result_source_pdf(spark: SparkSession, root: str) -> DataFrame:
    """Each current result traced to the uploaded document it was made from."""
    cur = result_jobs.current(spark, root).select(
        "source_bucket", "source_key", keys.pdf_key_from_result_key("source_key").alias("pdf_key")
    )
    listed = read_table(spark, root, "source_pdfs").select(
        F.col("object_key").alias("pdf_key"), F.lit(True).alias("in_listing")
    ).distinct()
    return cur.join(listed, "pdf_key", "left").select(
        "source_bucket", "source_key", "pdf_key",
        F.coalesce("in_listing", F.lit(False)).alias("in_listing"),
    )


def enriched_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per report: the key and full location of its enriched output file."""
    ids = (
        result_jobs.current(spark, root)
        .select("report_id")
        .where(F.col("report_id").isNotNull())
        .distinct()
    )
    ek = keys.enriched_key("report_id")
    return ids.select(
        "report_id", ek.alias("enriched_key"),
        keys.object_uri(F.lit(config.OUTPUT_BUCKET), ek).alias("enriched_uri"),
    )
