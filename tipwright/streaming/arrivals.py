"""The notification feed filtered and counted as it is delivered.

Both streams apply the result rule first and then drop redelivered records with
streaming deduplication.  Its state holds the ids of all matching records so far,
so one redelivered much later is still dropped.  No watermark is set: a watermark
would forget old ids and count late redeliveries again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tipwright import config
from tipwright.sources import notifications as ntf
from tipwright.sources.tables import is_missing_path
from tipwright.streaming import batches

S = T.StringType()

ARRIVALS = T.StructType(
    [
        T.StructField("message_id", S),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("channel", S),
        T.StructField("envelope", S),
    ]
)
RESULT_EVENTS = T.StructType(
    [
        T.StructField("message_id", S),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("bucket", S),
        T.StructField("object_key", S),
        T.StructField("report_id", S),
    ]
)
HOURLY_LOG = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("results", T.LongType()),
        T.StructField("messages", T.LongType()),
    ]
)


def read_arrival_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed `arrivals` parquet files as a stream, new files only."""
    reader = spark.readStream.schema(ARRIVALS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool, processing_time: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def start_result_event_stream(
    arrivals: DataFrame,
    out: str,
    checkpoint: str,
    cfg: config.PipelineConfig = config.DEFAULT,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start writing the result-announcing records of `arrivals` to the
    parquet folder `out`.  The file sink records each committed batch in its
    own log, so a restart never writes a batch's records twice."""
    events = ntf.distinct_records(ntf.result_events(ntf.unnest_records(arrivals), cfg))
    writer = (
        events.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def read_result_events(spark: SparkSession, out: str) -> DataFrame:
    """Records the event stream has committed (only committed batches count)."""
    try:
        return spark.read.schema(RESULT_EVENTS).parquet(out)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], RESULT_EVENTS)


def hourly_counts(records: DataFrame) -> DataFrame:
    """Distinct result records and their messages per UTC hour of `sent_at`; hours
    without a record are absent."""
    # Hours are UTC hours whatever the session time zone: whole hours since
    # the epoch, back to a timestamp.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return records.groupBy(hour.alias("hour_start")).agg(
        F.count("*").alias("results"),
        F.count_distinct("message_id").alias("messages"),
    )


def start_hourly_stream(
    arrivals: DataFrame,
    out: str,
    checkpoint: str,
    cfg: config.PipelineConfig = config.DEFAULT,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start counting result records per hour into the log at `out`.

    Records are deduplicated across batches in state; each micro-batch then
    holds records never counted before, so its per-hour counts are written
    under the batch id and added to the hour on read.  A late message adds
    to its hour's counts in the batch it arrives in.
    """
    events = ntf.result_events(ntf.unnest_records(arrivals), cfg, extra=("sent_at",))

    def run(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(hourly_counts(batch), out, batch_id)

    writer = ntf.distinct_records(events).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    """Current counts per hour: the sum of every batch's counts."""
    log = batches.read_log(spark, out, HOURLY_LOG)
    return log.groupBy("hour_start").agg(
        F.sum("results").cast("bigint").alias("results"),
        F.sum("messages").cast("bigint").alias("messages"),
    )
