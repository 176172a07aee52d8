"""Addresses looked up as enriched rows arrive.

Each micro-batch of the enriched log asks the lookup service about its
distinct addresses that have no successful answer yet, neither in the lookup
table nor among answers earlier batches stored.  The answers, with their
status, are written under the batch id.  A retried batch leaves its own
earlier answers out of "already answered", so it asks the same addresses
again and rewrites the same folder.  Failed lookups are stored and asked
again when the address arrives again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipwright import schemas
from tipwright.operators import lookups as ops
from tipwright.streaming import batches


def read_answers(spark: SparkSession, answers: str) -> DataFrame:
    """Every answer the stream has stored, with the batch that asked."""
    return batches.read_log(spark, answers, schemas.IP_LOOKUPS)


def resolve_batch(
    enriched_log: DataFrame, lookups_df: DataFrame, answers: str, batch_id: int, resolver, partitions: int
) -> DataFrame:
    """Answers for one batch of enriched-log rows, `ip_lookups` columns."""
    spark = enriched_log.sparkSession
    earlier = read_answers(spark, answers).where(F.col(batches.BATCH_COLUMN) != batch_id).drop(
        batches.BATCH_COLUMN
    )
    known = lookups_df.select(*schemas.IP_LOOKUPS.fieldNames()).unionByName(earlier)
    seen = ops.distinct_addresses(enriched_log.where(F.col(batches.ROW_FLAG)))
    todo = ops.uncached(seen, known)
    base = known.agg(F.coalesce(F.max("lookup_id"), F.lit(0))).first()[0]
    return ops.resolve(todo, resolver, partitions).select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("lookup_id"),
        *[c for c in schemas.IP_LOOKUPS.fieldNames() if c != "lookup_id"],
    )


def start_resolve_stream(
    enriched_log: DataFrame,
    lookups_df: DataFrame,
    answers: str,
    checkpoint: str,
    resolver,
    partitions: int = 64,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start looking up the new addresses of the enriched-log stream."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(
            resolve_batch(batch, lookups_df, answers, batch_id, resolver, partitions), answers, batch_id
        )

    writer = enriched_log.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def lookup_table(spark: SparkSession, lookups_df: DataFrame, answers: str) -> DataFrame:
    """The lookup table with every answer the stream stored appended."""
    return lookups_df.select(*schemas.IP_LOOKUPS.fieldNames()).unionByName(
        read_answers(spark, answers).drop(batches.BATCH_COLUMN)
    )
