"""Counts of set-aside results per hour, kept current while results land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tipwright import config, schemas
from tipwright.functions import keys
from tipwright.functions.documents import is_one_object, one_json_object
from tipwright.streaming import batches

HOUR_COUNTS = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("results", T.LongType()),
    T.StructField(batches.ROW_FLAG, T.BooleanType()),
])
GROUP = ["hour_start", "reason"]
BARE_NAME = "result.json"


def set_aside(docs: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """`hour_start, reason, source_bucket, source_key` of results that cannot be used:
    `invalid_json`, or `no_report_id` where the key names no report."""
    parsed = one_json_object("body", schemas.result_body_schema(cfg))
    report = F.nullif(keys.report_id_from_key("source_key"), F.lit(""))
    reason = F.when(~is_one_object(parsed), "invalid_json").when(report.isNull(), "no_report_id")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("written_at") / 3600) * 3600)
    named = keys.is_result_key("source_key", cfg.result_key_like) | (F.col("source_key") == BARE_NAME)
    return docs.where(named).select(
        hour.alias("hour_start"), reason.alias("reason"), "source_bucket", "source_key"
    ).where("reason IS NOT NULL")


def start_quarantine_counts(
    docs: DataFrame, log: str, checkpoint: str, cfg: config.PipelineConfig = config.DEFAULT,
    available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start counting the stream `docs` into `log`.

    Spark keeps in its state which objects an hour has counted, so one that lands
    again in that hour adds nothing, however late.  A batch writes the new counts of
    the hours it touches; a repeated batch starts from the counts before it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = batch.groupBy(*GROUP).agg(F.count("*").alias("added"))
        before = counts_of(batches.read_log(spark, log, HOUR_COUNTS, batch_id))
        counts = added.join(before, GROUP, "left").select(
            *GROUP, (F.col("added") + F.coalesce("results", F.lit(0))).alias("results"),
            F.lit(True).alias(batches.ROW_FLAG),
        )
        batches.write_batch(counts, log, batch_id)
        batches.resolve_log(spark, log, HOUR_COUNTS, GROUP, [batches.BATCH_COLUMN], batch_id)

    once = set_aside(docs, cfg).dropDuplicates()
    writer = once.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def counts_of(log: DataFrame) -> DataFrame:
    return batches.latest_versions(log, GROUP, [batches.BATCH_COLUMN]).select(*GROUP, "results")


def read_quarantine_counts(spark: SparkSession, log: str) -> DataFrame:
    """`hour_start, reason, results` so far."""
    return counts_of(batches.read_log(spark, log, HOUR_COUNTS))
