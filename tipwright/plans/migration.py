"""The earlier system's enriched rows beside the new ones, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import schemas
from tipwright.functions.keys import report_folder_from_key
from tipwright.operators import lookups
from tipwright.plans import results as result_jobs
from tipwright.session import work_folder
from tipwright.sources import legacy_csv
from tipwright.sources.tables import read_table


def complete_legacy_rows(files: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rows of the earlier system's files shaped as enriched rows.

    A row with an address and none of the six lookup columns comes from a failed
    lookup; it takes them from `attributes`, which has one row per address.
    """
    parsed = legacy_csv.scan_legacy_table(files)
    failed = F.col("ip_address").isNotNull() & F.coalesce(*schemas.ATTRIBUTE_COLUMNS).isNull()
    found = attributes.select(
        "ip_address", *[F.col(c).alias(f"found_{c}") for c in schemas.ATTRIBUTE_COLUMNS]
    )
    return (
        parsed.withColumn("failed", failed)
        .join(found, "ip_address", "left")
        .withColumns({
            c: F.when(F.col("failed"), F.col(f"found_{c}")).otherwise(F.col(c))
            for c in schemas.ATTRIBUTE_COLUMNS
        })
        .withColumn("report_id", report_folder_from_key("file_key"))
        .withColumn("pos", F.when(F.col("has_entries"), F.col("row_no") - 1))
        .select(*schemas.ENRICHED_COLUMNS)
    )


def migrate(new: DataFrame, old: DataFrame, table: str) -> None:
    """Write both kinds of rows to `table`, by `origin`.

    Old rows stay out if a new row comes from the same result file.  Each run
    replaces both parts by their present rows, so running again changes nothing, and
    a result that was processed since takes the place of its old rows.
    """
    replaced = new.select("source_bucket", "source_key").distinct()
    kept = old.join(replaced, ["source_bucket", "source_key"], "left_anti")
    for origin, rows in (("result", new), ("legacy", kept)):
        rows.select(*schemas.ENRICHED_COLUMNS).write.mode("overwrite").parquet(
            f"{table}/origin={origin}"
        )


def migrate_legacy_reports(spark: SparkSession, root: str) -> DataFrame:
    """Old and new enriched rows in one table, read back as stored."""
    table = work_folder(spark, "migrate_legacy_reports")
    attributes = lookups.address_attributes(
        lookups.latest_lookups(read_table(spark, root, "ip_lookups"))
    )
    old = complete_legacy_rows(read_table(spark, root, "legacy_enriched"), attributes)
    migrate(result_jobs.enrich_results(spark, root), old, table)
    return spark.read.parquet(table).select("origin", *schemas.ENRICHED_COLUMNS)
