"""Results enriched continuously as they land.

`result_docs` rows (or files of them) are read as a stream.  Each micro-batch
keeps the latest version of every key it holds, enriches it against the
address attributes (resolved once per run, not per batch), and writes the
rows, carrying the version `(written_at, doc_id)`, to the enriched log under
the batch id.  A document that is not one JSON object leaves a marker row, so
it still replaces older rows of its key.  Unparsable bodies are also written
to the quarantine log.  `read_enriched` resolves the log: for each key the
rows of its latest version, which equals the batch enrichment of all input.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tipwright import config, schemas
from tipwright.operators import lookups
from tipwright.plans.enrich import enrich_with_attributes
from tipwright.session import checkpoint_root
from tipwright.sources.results import current_results, quarantine
from tipwright.streaming import batches

S = T.StringType()
KEY = ["source_bucket", "source_key"]
VERSION = ["written_at", "doc_id"]

ENRICHED_LOG = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "pos" else S) for c in schemas.ENRICHED_COLUMNS]
    + [
        T.StructField("written_at", T.TimestampType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField(batches.ROW_FLAG, T.BooleanType()),
    ]
)
QUARANTINE_LOG = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source_bucket", S),
        T.StructField("source_key", S),
        T.StructField("reason", S),
    ]
)


def rows_log(out: str) -> str:
    return f"{out.rstrip('/')}/rows"


def quarantine_log(out: str) -> str:
    return f"{out.rstrip('/')}/quarantine"


def read_result_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed `result_docs` parquet files as a stream, new files only."""
    reader = spark.readStream.schema(schemas.RESULT_DOCS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def enrich_batch(
    docs: DataFrame, attributes: DataFrame, cfg: config.PipelineConfig = config.DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Enriched log rows and quarantined results of one batch of documents."""
    return enrich_current(current_results(docs, cfg), attributes, cfg)


def enrich_current(
    current: DataFrame, attributes: DataFrame, cfg: config.PipelineConfig = config.DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Enriched log rows and quarantined results of a batch's parsed current results."""
    rows = enrich_with_attributes(current, attributes, cfg, extra=VERSION).withColumn(
        batches.ROW_FLAG, F.lit(True)
    )
    markers = current.where(~F.col("is_object")).select(
        *[
            F.col(f.name) if f.name in KEY + VERSION else F.lit(None).cast(f.dataType).alias(f.name)
            for f in ENRICHED_LOG.fields
            if f.name != batches.ROW_FLAG
        ],
        F.lit(False).alias(batches.ROW_FLAG),
    )
    log_rows = rows.select(*ENRICHED_LOG.fieldNames()).unionByName(markers)
    return log_rows, quarantine(current)


def start_enrich_stream(
    docs: DataFrame,
    lookups_df: DataFrame,
    out: str,
    checkpoint: str,
    cfg: config.PipelineConfig = config.DEFAULT,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start enriching the stream `docs` into `out`.

    Progress is kept in `checkpoint`; a restart reads only documents not yet
    processed, and a retried batch rewrites only its own folder.  With
    `available_now` the query drains what has landed and stops; otherwise it
    runs every `processing_time`.
    """
    spark = docs.sparkSession
    # The static side is resolved once per run and written to the checkpoint
    # folder, so micro-batches reuse it without re-aggregating the lookups.
    checkpoint_root(spark)
    attributes = lookups.address_attributes(lookups.latest_lookups(lookups_df)).checkpoint(eager=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from the batch's parsed results: parse once.  A
        # lost block is recomputed from the batch's input files.
        current = current_results(batch, cfg).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            log_rows, quarantined = enrich_current(current, attributes, cfg)
            batches.write_batch(log_rows, rows_log(out), batch_id)
            batches.resolve_log(
                spark, rows_log(out), ENRICHED_LOG, KEY, VERSION + [batches.BATCH_COLUMN], batch_id
            )
            batches.write_batch(quarantined, quarantine_log(out), batch_id)
        finally:
            current.unpersist()

    writer = docs.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    """The enriched table the stream maintains: per key, the rows of its
    latest version (later batches win ties, so a re-landed copy is counted
    once)."""
    log = batches.read_log(spark, rows_log(out), ENRICHED_LOG)
    current = batches.latest_versions(log, KEY, VERSION + [batches.BATCH_COLUMN])
    return current.select(*schemas.ENRICHED_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Every quarantined document with its reason and the batch that saw it."""
    return batches.read_log(spark, quarantine_log(out), QUARANTINE_LOG)


def stream_enriched_log(spark: SparkSession, out: str, max_files: int | None = None) -> DataFrame:
    """The enriched log read as a stream, for stages downstream of enrichment."""
    return batches.stream_log(spark, rows_log(out), ENRICHED_LOG, max_files)
