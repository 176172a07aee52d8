"""Jobs over the table of landed extraction results (`result_docs`) and the
lookup table (`ip_lookups`) under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipwright.functions.keys import report_id_from_key
from tipwright.operators import entries as entry_ops
from tipwright.plans.enrich import enrich
from tipwright.sources import results as result_src
from tipwright.sources.tables import read_table


def current(spark: SparkSession, root: str) -> DataFrame:
    """Parsed current results of `<root>/result_docs.parquet`."""
    return result_src.current_results(read_table(spark, root, "result_docs"))


def enrich_results(spark: SparkSession, root: str) -> DataFrame:
    """Every current result as enriched rows: one per IP entry, with the
    parsed entry and the address's current lookup answer."""
    return enrich(current(spark, root), read_table(spark, root, "ip_lookups"))


def scan_result_json(spark: SparkSession, root: str) -> DataFrame:
    """Current results with `malformed`, `has_result` and the IP list as text."""
    return result_src.scan_result_json(read_table(spark, root, "result_docs"))


def quarantine_results(spark: SparkSession, root: str) -> DataFrame:
    """Current results that cannot be processed in full, with the reason."""
    return result_src.quarantine(current(spark, root))


def report_fields(spark: SparkSession, root: str) -> DataFrame:
    """The six report fields of every current result, with lineage and report id."""
    return entry_ops.report_fields(current(spark, root))


def explode_ip_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per IP-list element of every current result."""
    rows = entry_ops.explode_ip_entries(current(spark, root))
    return rows.select("source_bucket", "source_key", "pos", "raw_ip_entry")


def parse_ip_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL IP entry parsed into address, type, port and times."""
    rows = explode_ip_entries(spark, root).where("raw_ip_entry IS NOT NULL")
    return entry_ops.parse_ip_entries(rows)


def source_lineage(spark: SparkSession, files_root: str) -> DataFrame:
    """Bucket, key and report id of every result file stored under
    `<files_root>/<bucket>/<key>`, named exactly as the object was."""
    docs = result_src.read_result_files(spark, files_root)
    return docs.select(
        "source_bucket", "source_key", report_id_from_key("source_key").alias("report_id")
    )
