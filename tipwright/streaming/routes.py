"""Enriched rows routed to carrier and ISP outputs as they arrive.

The enriched log is read as a stream.  Each micro-batch keeps only the rows a
route can use (a classified number or a target-ISP owner) plus one version
marker per document version, and writes them under the batch id.  The routes
are taken on read: the latest version of every document, then the batch
routing with its per-report deduplication, so a report whose results arrive
in different batches, or are replaced, routes exactly as in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tipwright import config
from tipwright.functions.phones import is_target_isp, mobile_columns
from tipwright.operators import routing
from tipwright.sinks import csv as csv_sink
from tipwright.streaming import batches
from tipwright.streaming.results import KEY, VERSION

S = T.StringType()
DATA_COLUMNS = [
    "report_id", "priority_level", "report_number", "esp", "mobile_phone", "ip_address",
    "timestamp_pkt", "hosting_company",
]
SOURCE_BATCH = "source_batch"
ROUTE_LOG = T.StructType(
    [T.StructField(c, S) for c in KEY]
    + [
        T.StructField("written_at", T.TimestampType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField(SOURCE_BATCH, T.LongType()),
        T.StructField(batches.ROW_FLAG, T.BooleanType()),
    ]
    + [T.StructField(c, S) for c in DATA_COLUMNS]
)


def route_batch(enriched_log: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Route-log rows of one batch of the enriched log.

    Each document version has exactly one row with `pos` 0 or NULL (its
    first entry, its only row, or its marker); that row also becomes the
    version's marker, so a new version without routable rows still hides the
    old ones.  One pass, no shuffle.
    """
    marker = F.col("pos").isNull() | (F.col("pos") == 0)
    routable = (
        mobile_columns("mobile_phone", cfg)["operator"].isNotNull()
        | is_target_isp("hosting_company", cfg.isp_needles)
    )
    kinds = F.array_compact(F.array(
        F.when(F.col(batches.ROW_FLAG) & routable, True), F.when(marker, False)
    ))
    return enriched_log.select("*", F.explode(kinds).alias("_data")).select(
        *KEY, *VERSION,
        F.col(batches.BATCH_COLUMN).alias(SOURCE_BATCH),
        F.col("_data").alias(batches.ROW_FLAG),
        *[F.when(F.col("_data"), F.col(c)).alias(c) for c in DATA_COLUMNS],
    )


def start_route_stream(
    enriched_log: DataFrame,
    out: str,
    checkpoint: str,
    cfg: config.PipelineConfig = config.DEFAULT,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start routing the enriched-log stream into the route log at `out`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(route_batch(batch, cfg), out, batch_id)
        batches.resolve_log(
            batch.sparkSession, out, ROUTE_LOG, KEY, VERSION + [SOURCE_BATCH], batch_id
        )

    writer = enriched_log.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_routes(spark: SparkSession, out: str, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Routed rows of everything the stream has seen: both routes in one
    table, `route` naming the carrier folder or the ISP folder."""
    return routes_of(batches.read_log(spark, out, ROUTE_LOG), cfg)


def routes_of(log: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Routed rows of the route log's current versions."""
    current = batches.latest_versions(log, KEY, VERSION + [SOURCE_BATCH])
    mobiles = routing.route_carrier_numbers(current, cfg)
    ips = routing.route_isp_addresses(current, cfg)
    return routing.routed_rows(mobiles, ips)


def publish_routes(
    spark: SparkSession, out: str, routes_root: str, run_id: str, cfg: config.PipelineConfig = config.DEFAULT
) -> dict[str, int]:
    """Write the routes the stream has resolved so far as one run of the five
    route folders under `routes_root`; returns the rows per route."""
    return csv_sink.write_routes(read_routes(spark, out, cfg), routes_root, run_id)
