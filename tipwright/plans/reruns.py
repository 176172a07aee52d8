"""One best record per uploaded document, out of all runs of the extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipwright import config, schemas
from tipwright.functions.documents import STRICT
from tipwright.functions.keys import pdf_key_from_result_key
from tipwright.sources import results as result_src
from tipwright.sources.tables import read_table


def _confidence_keys(cfg: config.PipelineConfig) -> dict[str, str]:
    return {**cfg.report_fields, "ip_entries": cfg.ip_list_field}


def _confidence_schema(cfg: config.PipelineConfig) -> T.StructType:
    sure = T.StructType([T.StructField("confidence", T.DoubleType())])
    fields = T.StructType([T.StructField(k, sure) for k in _confidence_keys(cfg).values()])
    return T.StructType([
        T.StructField("explainability_info", T.ArrayType(fields)),
        T.StructField(schemas.CORRUPT_FIELD, T.StringType()),
    ])


def with_confidence(docs: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Adds `confidence`: for each report column and for `ip_entries` the number that the
    extraction gave for it in the body, or NULL."""
    read = F.from_json("body", _confidence_schema(cfg), STRICT)
    first = F.get(read["explainability_info"], 0)
    return docs.withColumn("confidence", F.struct(
        *[first[k]["confidence"].alias(c) for c, k in _confidence_keys(cfg).items()]
    ))


def best_records(docs: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """One row per `pdf_key` over all its current results.

    Each field has the value that its run was surest of; a value without a confidence
    counts least, and the latest run decides ties.  `ip_entries` lists the distinct
    entries of all runs, and `disputed_fields` names the fields on which they differ.
    """
    rows = result_src.current_results(with_confidence(docs, cfg), cfg, extra=("confidence",)).where("is_object")
    rows = rows.withColumn("pdf_key", pdf_key_from_result_key("source_key")).where(
        "pdf_key IS NOT NULL"
    )
    best, disputed = [], []
    for c in sorted(schemas.REPORT_COLUMNS):
        sure = F.col("confidence")[c]
        rank = F.struct(sure.isNotNull(), sure, "written_at", "doc_id", F.col(c).alias("value"))
        best.append(F.max(F.when(F.col(c).isNotNull(), rank))["value"].alias(c))
        disputed.append(F.when(F.min(c) != F.max(c), F.lit(c)))
    entries = F.flatten(F.collect_list(F.coalesce("ip_entries", F.array().cast("array<string>"))))
    return rows.groupBy("pdf_key").agg(
        F.count("*").alias("results"), *best,
        F.array_sort(F.array_distinct(F.array_compact(entries))).alias("ip_entries"),
        F.array_compact(F.array(*disputed)).alias("disputed_fields"),
    ).select("pdf_key", "results", *schemas.REPORT_COLUMNS, "ip_entries", "disputed_fields")


def merge_extraction_reruns(spark: SparkSession, root: str) -> DataFrame:
    """The best record of every uploaded document that has a result."""
    return best_records(read_table(spark, root, "result_docs"))
