"""Declared schemas and column orders of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

from tipwright import config

S = T.StringType()

RESULT_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source_bucket", S),
        T.StructField("source_key", S),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", S),
    ]
)

CORRUPT_FIELD = "_corrupt_record"


def result_body_schema(cfg: config.PipelineConfig = config.DEFAULT) -> T.StructType:
    """The part of an extraction result the pipeline reads.  Only these keys
    are materialised; everything else in the document is skipped."""
    inner = [T.StructField(k, S) for k in cfg.report_fields.values()]
    inner.append(T.StructField(cfg.ip_list_field, T.ArrayType(S)))
    return T.StructType(
        [
            T.StructField("inference_result", T.StructType(inner)),
            T.StructField(CORRUPT_FIELD, S),
        ]
    )


REPORT_COLUMNS = ["priority_level", "mobile_phone", "report_number", "esp", "imei", "email"]
ENTRY_COLUMNS = ["ip_address", "ip_type", "port", "timestamp_utc", "timestamp_pkt"]
ATTRIBUTE_COLUMNS = ["hosting_company", "asn_org", "hostname", "country", "region", "city"]

# The earlier system's file layout: 20 columns, or the first 8 when a report
# had no IP entries.
CSV_COLUMNS = (
    ["source_bucket", "source_key"]
    + REPORT_COLUMNS
    + ["raw_ip_entry"]
    + ENTRY_COLUMNS
    + ATTRIBUTE_COLUMNS
)
CSV_SCHEMA = T.StructType([T.StructField(c, S) for c in CSV_COLUMNS])

ENRICHED_COLUMNS = ["report_id", "pos"] + CSV_COLUMNS

MOBILE_ROUTE_COLUMNS = [
    "report_id", "priority_level", "mobile_phone", "report_number", "esp",
    "mobile_clean", "prefix", "operator",
]
ISP_ROUTE_COLUMNS = [
    "report_id", "priority_level", "report_number", "esp", "ip_address",
    "timestamp_pkt", "hosting_company",
]
ROUTED_COLUMNS = [
    "route", "report_id", "priority_level", "report_number", "esp", "mobile_phone",
    "mobile_clean", "prefix", "operator", "ip_address", "timestamp_pkt", "hosting_company",
]

IP_LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("ip_address", S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("org", S),
        T.StructField("hostname", S),
        T.StructField("country", S),
        T.StructField("region", S),
        T.StructField("city", S),
    ]
)

_BUCKET_KEY = T.StructType(
    [
        T.StructField("bucket", T.StructType([T.StructField("name", S)])),
        T.StructField("object", T.StructType([T.StructField("key", S)])),
    ]
)

# One element of a store notification's `Records`.
STORE_RECORD = T.StructType([T.StructField("s3", _BUCKET_KEY)])

# Both notification shapes in one schema: a store notification carries
# `Records`, a bus event carries `source`, `detail-type` and `detail`.  Records are
# kept as text, so that one odd element does not spoil the others.
ENVELOPE = T.StructType(
    [
        T.StructField("Records", T.ArrayType(S)),
        T.StructField("source", S),
        T.StructField("detail-type", S),
        T.StructField("detail", _BUCKET_KEY),
        T.StructField(CORRUPT_FIELD, S),
    ]
)
