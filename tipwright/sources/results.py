"""Extraction results: one JSON document per landed `result.json` object.

Results arrive as rows of `(doc_id, source_bucket, source_key, written_at,
body)`, whether from a table of landed objects, from files in storage or from
a stream.  `parse_results` reads each body once with a declared schema and
flags documents that cannot be processed instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import config, schemas
from tipwright.functions import keys
from tipwright.functions.documents import is_one_object, one_json_object
from tipwright.operators.dedupe import keep_latest
from tipwright.sources.files import find_files, read_texts

PARSED_COLUMNS = [
    "doc_id", "source_bucket", "source_key", "written_at", "report_id",
    "is_object", "has_result", "list_not_array",
    *schemas.REPORT_COLUMNS, "ip_entries",
]


def result_rows(docs: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Rows whose key names a result (`*/custom_output/*/result.json`)."""
    return docs.where(keys.is_result_key("source_key", cfg.result_key_like))


def parse_results(
    docs: DataFrame, cfg: config.PipelineConfig = config.DEFAULT, extra: Sequence[str] = ()
) -> DataFrame:
    """Parse each body with the declared result schema.

    Adds `is_object` (the body is one JSON object), `has_result`
    (`inference_result` is present and not null), `list_not_array` (the IP
    list is present, not null and not an array), the six report fields
    verbatim with empty strings as NULL, and `ip_entries`, the IP list with
    every element as text (numbers as JSON text, nulls and `''` as NULL).
    The `extra` columns of `docs` are carried along.
    """
    parsed = one_json_object("body", schemas.result_body_schema(cfg))
    j = F.get(F.col("_j.items"), 0)
    ir = j["inference_result"]
    corrupt = F.col("_j")[schemas.CORRUPT_FIELD]
    ip_list = ir[cfg.ip_list_field]
    # A failed conversion of a field keeps the rest of the record and sets the
    # corrupt column; a syntax error discards the record.
    is_object = is_one_object(F.col("_j"))
    out = docs.select(
        "doc_id", "source_bucket", "source_key", "written_at",
        keys.report_id_from_key("source_key").alias("report_id"),
        parsed.alias("_j"), "body", *extra,
    ).select(
        "doc_id", "source_bucket", "source_key", "written_at", "report_id",
        is_object.alias("is_object"),
        (ir.isNotNull() | corrupt.isNotNull()).alias("_present"),
        (ir.isNotNull() & corrupt.isNotNull() & ip_list.isNull()).alias("list_not_array"),
        *[F.nullif(ir[k], F.lit("")).alias(c) for c, k in cfg.report_fields.items()],
        F.transform(ip_list, lambda e: F.nullif(e, F.lit(""))).alias("ip_entries"),
        *extra,
    )
    ok = F.col("is_object")
    return out.select(
        "doc_id", "source_bucket", "source_key", "written_at", "report_id", "is_object",
        (ok & F.col("_present")).alias("has_result"),
        (ok & F.col("list_not_array")).alias("list_not_array"),
        *[F.when(ok, F.col(c)).alias(c) for c in schemas.REPORT_COLUMNS],
        F.when(ok, F.col("ip_entries")).alias("ip_entries"),
        *extra,
    )


def current_results(
    docs: DataFrame, cfg: config.PipelineConfig = config.DEFAULT, extra: Sequence[str] = ()
) -> DataFrame:
    """Parsed current version of every result: keys outside the result rule are
    skipped and, per `(source_bucket, source_key)`, only the row with the
    latest `written_at`, then highest `doc_id`, counts.

    Bodies are parsed before the shuffle, so only the declared fields travel.
    """
    parsed = parse_results(result_rows(docs, cfg), cfg, extra)
    return keep_latest(parsed, ["source_bucket", "source_key"], ["written_at", "doc_id"])


def scan_result_json(docs: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """One row per current result with `malformed`, `has_result` and the IP list as text."""
    cur = current_results(docs, cfg)
    return cur.select(
        "doc_id", "source_bucket", "source_key",
        (~F.col("is_object")).alias("malformed"),
        F.when(F.col("is_object"), F.col("has_result")).alias("has_result"),
        "ip_entries",
    )


def quarantine(current: DataFrame) -> DataFrame:
    """Current results that cannot be processed in full, with the reason:
    `invalid_json`, `ip_list_not_array` or `no_report_id`."""
    reason = (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("list_not_array"), F.lit("ip_list_not_array"))
        .when(F.col("report_id").isNull(), F.lit("no_report_id"))
    )
    return (
        current.select("doc_id", "source_bucket", "source_key", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _stamp_files(files: DataFrame, root: str) -> DataFrame:
    """Result rows of whole-file reads: bucket and key from the location,
    decoded back to the object's exact name, so spaces, `+`, `%` and
    non-ASCII letters survive.  `written_at` is the file's modification time
    and `doc_id` is NULL."""
    root_path = root.rstrip("/")
    # `_metadata.file_path` is a URI: decode it, then cut at the root.
    path = keys.decode_file_path(F.col("_metadata.file_path"))
    marker = root_path.split("://", 1)[-1] + "/"
    rel = F.substring(path, F.instr(path, F.lit(marker)) + len(marker), 1 << 30)
    return files.select(
        F.lit(None).cast("bigint").alias("doc_id"),
        F.substring_index(rel, "/", 1).alias("source_bucket"),
        F.substring(rel, F.instr(rel, F.lit("/")) + 1, 1 << 30).alias("source_key"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )


def read_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Result documents stored as files under `<root>/<bucket>/<key>`, each
    `result.json` file read whole as one row, with the columns of a result stream."""
    texts = read_texts(find_files(spark, root, "result.json"), root)
    return texts.select(
        F.lit(None).cast("bigint").alias("doc_id"),
        F.substring_index("path", "/", 1).alias("source_bucket"),
        F.substring(F.col("path"), F.instr("path", "/") + 1, F.lit(1 << 30)).alias("source_key"),
        "written_at", F.col("text").alias("body"),
    )


def read_result_file_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """As `read_result_files`, as a stream: each file is read once, when it
    first appears under `root`."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "result.json")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _stamp_files(reader.load(root.rstrip("/")), root)
