"""Jobs that write the pipeline's outputs: per-report CSV files, route
folders, the partitioned carrier dataset, the incremental enriched table and
the end-to-end run over announced results.

Each job writes under a fresh run folder in the session's shared checkpoint
location and returns what reading its output back gives.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import config, schemas
from tipwright.operators import routing
from tipwright.plans import enrich as enrich_plan
from tipwright.plans import results as result_jobs
from tipwright.session import work_folder
from tipwright.sinks import csv as csv_sink
from tipwright.plans.upsert import merge_results, read_merged
from tipwright.sources import legacy_csv, notifications
from tipwright.sources import results as result_src
from tipwright.sources.files import read_texts
from tipwright.sources.tables import is_missing_path, read_table


def write_enriched_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every report's enriched rows as one CSV with header and read them back."""
    out = work_folder(spark, "write_enriched_csv")
    csv_sink.write_report_csv(
        result_jobs.enrich_results(spark, root), out, csv_sink.REPORT_GROUPS
    )
    return csv_sink.read_report_csv(spark, out)


def route_outputs(enriched: DataFrame, out: str, run_id: str) -> dict[str, int]:
    """Route enriched rows and write the five route folders under `out`."""
    routed = routing.routed_rows(
        routing.route_carrier_numbers(enriched), routing.route_isp_addresses(enriched)
    )
    return csv_sink.write_routes(routed, out, run_id)


def route_write_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per route, and whether the route's folder was written."""
    out = work_folder(spark, "route_write_summary")
    counts = route_outputs(result_jobs.enrich_results(spark, root), out, uuid.uuid4().hex)
    rows = [(r, n, n > 0) for r, n in counts.items()]
    return spark.createDataFrame(rows, "route string, row_count bigint, written boolean")


def write_carrier_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write classified numbers as one dataset partitioned by carrier and read it back."""
    out = work_folder(spark, "write_carrier_partitioned")
    mobiles = routing.route_carrier_numbers(result_jobs.enrich_results(spark, root))
    csv_sink.write_carrier_partitioned(mobiles, out)
    return csv_sink.read_carrier_partitioned(spark, out)


def scan_legacy_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the earlier system's enriched CSV files, all as text."""
    parsed = legacy_csv.scan_legacy_table(read_table(spark, root, "legacy_enriched"))
    return parsed.drop("file_key", "has_entries")


def legacy_routed(spark: SparkSession, root: str) -> DataFrame:
    """Both routes over the legacy files' rows."""
    rows = legacy_csv.legacy_enriched_rows(
        legacy_csv.scan_legacy_table(read_table(spark, root, "legacy_enriched"))
    )
    return routing.routed_rows(
        routing.route_carrier_numbers(rows), routing.route_isp_addresses(rows)
    )


def route_legacy_files(spark: SparkSession, root: str) -> DataFrame:
    """Route the legacy files' rows, writing one folder per non-empty route,
    and return the routed rows as written."""
    out = work_folder(spark, "route_legacy_files")
    run_id = uuid.uuid4().hex
    csv_sink.write_routes(legacy_routed(spark, root), out, run_id)
    return spark.read.parquet(f"{out}/_staging/run_id={run_id}").select(*schemas.ROUTED_COLUMNS)


def route_announced_files(
    records: DataFrame, files_root: str, out: str, run_id: str
) -> DataFrame:
    """Route the enriched CSV files that notification `records` announce.

    The files lie at `<files_root>/<bucket>/<key>`, and only announced ones are
    opened, each once; announcements without a file give nothing.  Every route with
    rows is written under `out` and `run_id`, and the routed rows are returned as
    written.
    """
    spark = records.sparkSession
    announced = notifications.enriched_events(records).select("bucket", "object_key").distinct()
    # Announcements are few bytes and files are many, so spread them by count.
    tasks = spark.sparkContext.defaultParallelism * 4
    path = F.concat_ws("/", "bucket", "object_key")
    files = announced.repartition(tasks, "bucket", "object_key").withColumn("path", path)
    texts = read_texts(files, files_root).select(
        F.lit(None).cast("long").alias("file_id"), F.col("object_key").alias("source_key"),
        F.col("text").alias("csv_text"),
    )
    rows = legacy_csv.legacy_enriched_rows(legacy_csv.parse_csv_text(texts))
    route_outputs(rows, out, run_id)
    try:
        return spark.read.parquet(f"{out}/_staging/run_id={run_id}").select(*schemas.ROUTED_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], csv_sink.text_schema(schemas.ROUTED_COLUMNS))


def announced_results(spark: SparkSession, root: str) -> DataFrame:
    """Current results announced by a notification that matches the result rule."""
    docs = read_table(spark, root, "result_docs")
    announced = (
        notifications.result_events(notifications.unnest_records(read_table(spark, root, "arrivals")))
        .select(F.col("bucket").alias("source_bucket"), F.col("object_key").alias("source_key"))
        .distinct()
    )
    return result_src.current_results(
        docs.join(announced, ["source_bucket", "source_key"], "left_semi")
    )


def process_arrived_results(spark: SparkSession, root: str) -> DataFrame:
    """End to end over announced results: enrich once, then write the
    enriched CSV per report, the five route folders and the quarantine list.
    Returns the enriched rows as stored."""
    out = work_folder(spark, "process_arrived_results")
    # Enrichment and the quarantine list both start from the parsed results:
    # parse once.  Lost blocks are recomputed from the tables.
    current = announced_results(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        enriched = enrich_plan.enrich(current, read_table(spark, root, "ip_lookups"))
        enriched.write.mode("overwrite").parquet(f"{out}/enriched")
        result_src.quarantine(current).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        current.unpersist()
    stored = spark.read.parquet(f"{out}/enriched")
    csv_sink.write_report_csv(stored, f"{out}/reports", csv_sink.REPORT_GROUPS)
    route_outputs(stored, f"{out}/routes", uuid.uuid4().hex)
    return stored


UPSERT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def upsert_enriched_reports(spark: SparkSession, root: str) -> DataFrame:
    """Build the enriched table from results written before the cut-off,
    then merge the rest twice (the second merge changes nothing) and read
    the table back."""
    table = work_folder(spark, "upsert_enriched_reports")
    docs = read_table(spark, root, "result_docs")
    lookups = read_table(spark, root, "ip_lookups")
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp")
    early = docs.where(F.col("written_at") < cutoff)
    later = docs.where(F.col("written_at") >= cutoff)
    merge_results(table, 0, early, early, lookups)
    for merge_id in (1, 2):
        merge_results(table, merge_id, docs, later, lookups)
    return read_merged(spark, table)



def route_changes(
    spark: SparkSession,
    routes_root: str,
    old_run: str,
    new_run: str,
    routes: tuple[str, ...] = config.ALL_ROUTES,
) -> DataFrame:
    """Rows each route gained (`added`) or lost (`removed`) between two runs
    written under `routes_root`, so a recipient can be sent only the change.

    Rows compare on every column the route writes, as multisets; a route
    without rows in a run counts as empty.  Each route is one shuffle on its
    columns, whatever the number of rows.
    """
    parts = []
    for route in routes:
        try:
            runs = csv_sink.read_route(spark, routes_root, route)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            continue
        cols = csv_sink.route_columns(route)
        old = runs.where(F.col("run_id") == old_run).select(*cols)
        new = runs.where(F.col("run_id") == new_run).select(*cols)
        for change, rows in (("added", new.exceptAll(old)), ("removed", old.exceptAll(new))):
            parts.append(rows.select(F.lit(route).alias("route"), F.lit(change).alias("change"), *cols))
    columns = ["change", *schemas.ROUTED_COLUMNS]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*columns)
