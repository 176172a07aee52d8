"""Enriched CSV files written by the earlier system.

They hold a header and 20 text columns, or only the first 8 when a report had
no IP entries.  Values may be quoted and hold commas, doubled quotes and
newlines.  Everything is read as text, so a phone such as `0300...` keeps its
leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import config, schemas
from tipwright.functions.keys import decode_file_path, report_folder_from_key
from tipwright.operators.dedupe import keep_latest

# Inside quotes, separators are written as a private-use character and a letter.  So
# is that character itself, first, so that values which hold it come back unchanged.
HIDDEN = {"\ue000": "\ue000e", ",": "\ue000c", "\r": "\ue000r", "\n": "\ue000n"}


def _hide(text):
    for plain, code in HIDDEN.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _show(text):
    for plain, code in reversed(HIDDEN.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _hide_quoted(text):
    """The text with the separators inside quoted values replaced.  Every second
    piece between quotes is quoted; a doubled quote only adds an empty piece."""
    pieces = F.transform(
        F.split(text, '"'),
        lambda s, i: F.when(i % 2 == 1, _hide(s)).otherwise(s),
    )
    return F.array_join(pieces, '"')


def latest_files(files: DataFrame) -> DataFrame:
    """Per `source_key`, the file with the latest `written_at`, then highest `file_id`."""
    return keep_latest(
        files.select("file_id", "source_bucket", "source_key", "written_at", "csv_text"),
        ["source_key"],
        ["written_at", "file_id"],
    )


def parse_csv_text(files: DataFrame) -> DataFrame:
    """One row per data record of each file's `csv_text`, `row_no` from 1.

    Columns are matched to the header by name, so files with only the first
    8 columns give NULL for the other 12.  Empty values become NULL.  The
    file's own key is kept as `file_key`, and `has_entries` tells whether the file
    has the columns of IP entries.
    """
    recs = files.select(
        "file_id", F.col("source_key").alias("file_key"),
        F.filter(
            F.split(_hide_quoted(F.col("csv_text")), r"[\r\n]"), lambda r: r != ""
        ).alias("_recs"),
    )
    header = F.transform(F.split(F.get(F.col("_recs"), 0), ","), lambda h: F.trim(h))
    # Header and data records are split before the explode, so each exploded
    # record carries only the header, never its file's whole record list.
    split = recs.select(
        "file_id", "file_key", header.alias("_header"),
        F.slice("_recs", 2, 1 << 30).alias("_data"),
    )
    rows = split.select(
        "file_id", "file_key", "_header", F.posexplode("_data").alias("_i", "_rec"),
    )
    fields = F.transform(F.split("_rec", ","), _unquote)
    out = rows.select(
        "file_id", "file_key", "_header", (F.col("_i") + 1).alias("row_no"), fields.alias("_v")
    )

    def pick(name: str):
        # `array_position` is 0 when the header lacks the column, and `get`
        # of index -1 is NULL, so each column reads the field list once.
        idx = F.array_position(F.col("_header"), F.lit(name)) - 1
        return F.get(F.col("_v"), idx.cast("int")).alias(name)

    return out.select(
        "file_id", F.col("row_no").cast("int").alias("row_no"), "file_key",
        F.array_contains("_header", "raw_ip_entry").alias("has_entries"),
        *[pick(c) for c in schemas.CSV_COLUMNS],
    )


def _unquote(v):
    """A field's value: quotes stripped and doubled quotes undone; empty is NULL."""
    inner = F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))
    inner = _show(inner)
    return F.nullif(F.when(v.startswith('"'), inner).otherwise(v), F.lit(""))


def scan_legacy_table(files: DataFrame) -> DataFrame:
    """Parsed rows of the current version of every legacy file."""
    return parse_csv_text(latest_files(files))


def legacy_enriched_rows(parsed: DataFrame) -> DataFrame:
    """Parsed legacy rows shaped as enriched rows; `report_id` is the
    second segment of the file's key (`enriched/<id>/<id>_enriched.csv`)."""
    return parsed.select(
        report_folder_from_key("file_key").alias("report_id"),
        F.lit(None).cast("int").alias("pos"),
        *schemas.CSV_COLUMNS,
    )


def read_legacy_files(spark: SparkSession, path: str) -> DataFrame:
    """Legacy files in storage, read with the fixed all-text schema.  Files
    with 8 columns are padded with NULL; `file_key` is the object's key,
    `enriched/<id>/<id>_enriched.csv`, wherever the folder lies."""
    df = (
        spark.read.schema(schemas.CSV_SCHEMA)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*_enriched.csv")
        .csv(path)
    )
    name = F.substring_index(decode_file_path("_metadata.file_path"), "/", -2)
    key = F.concat(F.lit(f"{config.ENRICHED_PREFIX}/"), name)
    return df.select(key.alias("file_key"), *schemas.CSV_COLUMNS)
