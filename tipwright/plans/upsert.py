"""Incremental maintenance of the enriched table.

A merge finds the reports that gained or changed a result, recomputes only those
from all their current results, and writes them under its own merge id with a
marker for each.  Readers take every report's rows from its latest merge.  So a
report is replaced whole, or disappears when none of its results can be read any
more, and all other reports stay as they were written.  A merge that is repeated
under its id replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import config, schemas
from tipwright.functions.keys import report_id_from_key
from tipwright.plans.enrich import enrich_results
from tipwright.sources.results import result_rows


def _report_id():
    return F.nullif(report_id_from_key("source_key"), F.lit(""))


def touched_reports(new_docs: DataFrame, cfg=config.DEFAULT) -> DataFrame:
    """Distinct `report_id` of the results in `new_docs`, NULL among them."""
    return result_rows(new_docs, cfg).select(
        _report_id().alias("report_id")
    ).distinct()


def merge_results(
    table: str,
    merge_id: int,
    all_docs: DataFrame,
    new_docs: DataFrame,
    lookups: DataFrame,
    cfg=config.DEFAULT,
) -> None:
    """Merge `new_docs` (already part of `all_docs`) into the table.  Merge ids
    ascend; the first merge is the initial load."""
    touched = touched_reports(new_docs, cfg)
    scope = all_docs.join(
        touched, _report_id().eqNullSafe(touched["report_id"]), "left_semi"
    )
    rows = enrich_results(scope, lookups, cfg).withColumn("is_row", F.lit(True))
    markers = touched.withColumn("is_row", F.lit(False))
    rows.unionByName(markers, allowMissingColumns=True).write.mode("overwrite").parquet(
        f"{table}/merge_id={merge_id}"
    )


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """Every report's enriched rows as its latest merge wrote them.

    Only markers are grouped; a report with very many rows is joined, not gathered.
    """
    log = spark.read.parquet(table)
    latest = (
        log.where("NOT is_row").groupBy("report_id").agg(F.max("merge_id").alias("merge_id"))
    )
    rows = log.where("is_row")
    return rows.join(
        latest,
        rows["report_id"].eqNullSafe(latest["report_id"]) & (rows["merge_id"] == latest["merge_id"]),
        "left_semi",
    ).select(*schemas.ENRICHED_COLUMNS)
