"""Route folders that follow the results as they land.

Each micro-batch of results is enriched and its routable rows join the route log.
The reports it names are then routed as before the batch and as after it.  Only
routes in which these differ are published again, each folder as a whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipwright import config, schemas
from tipwright.functions.keys import report_id_from_key
from tipwright.operators import lookups
from tipwright.session import checkpoint_root
from tipwright.sinks import csv as csv_sink
from tipwright.sinks.folders import FolderPublisher, names_in
from tipwright.sources.results import current_results
from tipwright.streaming import batches
from tipwright.streaming.results import KEY, VERSION, enrich_current
from tipwright.streaming.routes import ROUTE_LOG, SOURCE_BATCH, route_batch, routes_of


def changed_routes(
    spark: SparkSession, log: str, batch_id: int, cfg: config.PipelineConfig = config.DEFAULT
) -> list[str]:
    """The routes whose rows batch `batch_id` of the route log changed.

    Only reports that the batch names are routed, so this costs one pass over the
    log and no comparison of whole routes.
    """
    report = report_id_from_key("source_key")
    new = batches.read_batch(spark, log, ROUTE_LOG, batch_id)
    named = new.select(report.alias("report")).distinct()
    old = batches.read_log(spark, log, ROUTE_LOG, batch_id).withColumn("report", report)
    old = old.join(named, old["report"].eqNullSafe(named["report"]), "left_semi").drop("report")
    after = old.unionByName(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = after.where(F.col(batches.BATCH_COLUMN) < batch_id)
        sides = [
            routes_of(rows, cfg).withColumn("count", F.lit(count))
            for rows, count in ((before, -1), (after, 1))
        ]
        differing = (
            sides[0].unionByName(sides[1]).groupBy(*schemas.ROUTED_COLUMNS)
            .agg(F.sum("count").alias("count")).where("count <> 0")
        )
        return sorted(r.route for r in differing.select("route").distinct().collect())
    finally:
        after.unpersist()


def start_publish_stream(
    docs: DataFrame,
    lookups_df: DataFrame,
    log: str,
    routes_root: str,
    checkpoint: str,
    cfg: config.PipelineConfig = config.DEFAULT,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep the folders `<routes_root>/<route>` current while `docs` arrive.

    A batch counts as done only when its folders are published, so a stop at any
    point repeats the batch and ends with the same folders.
    """
    checkpoint_root(docs.sparkSession)
    attributes = lookups.address_attributes(lookups.latest_lookups(lookups_df)).checkpoint()
    publisher = FolderPublisher(routes_root)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Rows and markers both start from the parsed results: parse once.
        current = current_results(batch, cfg).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, _ = enrich_current(current, attributes, cfg)
            rows = rows.withColumn(batches.BATCH_COLUMN, F.lit(batch_id).cast("long"))
            batches.write_batch(route_batch(rows, cfg), log, batch_id)
        finally:
            current.unpersist()
        changed = changed_routes(spark, log, batch_id, cfg)
        # All folders come from one pass over the log.
        routed = routes_of(batches.read_log(spark, log, ROUTE_LOG, batch_id + 1), cfg)
        routed = routed.where(F.col("route").isin(changed)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for route in changed:
                part = routed.where(F.col("route") == route).select(*csv_sink.route_columns(route))
                publisher.publish(part, route, **csv_sink.WRITE_OPTIONS)
        finally:
            routed.unpersist()
        batches.resolve_log(
            spark, log, ROUTE_LOG, KEY, VERSION + [SOURCE_BATCH], batch_id
        )

    writer = docs.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_published(spark: SparkSession, routes_root: str) -> DataFrame:
    """The rows of all published folders; `route` is the folder's name."""
    out = spark.createDataFrame([], csv_sink.text_schema(schemas.ROUTED_COLUMNS))
    for route in sorted(set(names_in(spark, routes_root)) & set(config.ALL_ROUTES)):
        schema = csv_sink.text_schema(csv_sink.route_columns(route))
        rows = spark.read.schema(schema).options(**csv_sink.READ_OPTIONS).csv(f"{routes_root}/{route}")
        out = out.unionByName(rows.withColumn("route", F.lit(route)), allowMissingColumns=True)
    return out
