"""Micro-batch logs and their resolution.

A stream's `foreachBatch` writes each micro-batch to `<log>/batch_id=<id>`
with overwrite, so a batch that is retried after a failure replaces its own
output and never adds a second copy.  Readers resolve the log: for every key
only the rows of its latest version count, and a version without rows
(a marker) hides the older rows of its key.

Every few batches the log is resolved and the result kept beside it, in
`<log>/_resolved/<id>`.  Readers start from the newest such copy and add the
batches after it, so reading costs the current rows however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tipwright.sinks.folders import names_in
from tipwright.sources.tables import is_missing_path

BATCH_COLUMN = "batch_id"
ROW_FLAG = "is_row"
#: Batches after which a log is resolved again.
RESOLVE_EVERY = 20


def batch_path(log: str, batch_id: int) -> str:
    return f"{log.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Write one micro-batch under its own id, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(log, batch_id))


def read_batch(spark: SparkSession, log: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one micro-batch wrote, with its `batch_id`."""
    rows = spark.read.schema(schema).parquet(batch_path(log, batch_id))
    return rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))


def log_schema(schema: T.StructType) -> T.StructType:
    """`schema` plus the batch id the log's folders carry."""
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def resolved_path(log: str, batch_id: int | str) -> str:
    return f"{log.rstrip('/')}/_resolved/{batch_id}"


def _resolved(spark: SparkSession, log: str, before: int | None) -> int | None:
    """The last batch in the newest complete resolved copy (older than `before`)."""
    ids = [int(name) for name in names_in(spark, resolved_path(log, "")) if name.isdigit()]
    for found in sorted(ids, reverse=True):
        if (before is None or found < before) and "_SUCCESS" in names_in(
            spark, resolved_path(log, found)
        ):
            return found
    return None


def read_log(
    spark: SparkSession, log: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """A log's rows with their `batch_id`, from its newest resolved copy on; empty
    before the first batch.  `before` leaves out that batch and all after it."""
    full = log_schema(schema)
    try:
        rows = spark.read.schema(full).option("basePath", log).parquet(log)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    start = _resolved(spark, log, before)
    if start is None:
        return rows
    copy = spark.read.schema(full).parquet(resolved_path(log, start))
    return copy.unionByName(rows.where(F.col(BATCH_COLUMN) > start))


def resolve_log(
    spark: SparkSession, log: str, schema: T.StructType, keys: Sequence[str],
    version: Sequence[str], batch_id: int, every: int = RESOLVE_EVERY,
) -> None:
    """After each `every` batches, keep the latest version of every key, its marker
    too, as the copy that readers start from."""
    if (batch_id + 1) % every == 0:
        rows = latest_versions(read_log(spark, log, schema, batch_id + 1), keys, version, None)
        rows.write.mode("overwrite").parquet(resolved_path(log, batch_id))


def stream_log(spark: SparkSession, log: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A log read as a stream: each new batch folder's files arrive once."""
    reader = spark.readStream.schema(log_schema(schema)).option("basePath", log)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(log)


def latest_versions(
    log: DataFrame, keys: Sequence[str], version: Sequence[str], flag: str | None = ROW_FLAG
) -> DataFrame:
    """Rows of the latest version of each key, without markers unless `flag` is None.

    `version` columns order the versions of one key (NULLs lowest); all rows
    of the winning version are kept, so a key's rows are replaced together.
    One shuffle on the key; a key holds one document's rows, so no group
    grows with the data.
    """
    v = F.struct(*[F.col(c) for c in version])
    latest = F.max(v).over(Window.partitionBy(*keys))
    return (
        log.withColumn("_latest", latest)
        .where(v.eqNullSafe(F.col("_latest")) & (F.col(flag) if flag else F.lit(True)))
        .drop("_latest")
    )


def run_until_caught_up(query) -> None:
    """Wait for an `availableNow` query to drain its input and stop; a
    failure inside the query is raised here."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
