"""Report fields and IP entries of parsed results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright import config, schemas
from tipwright.functions.entries import entry_columns


def report_fields(current: DataFrame) -> DataFrame:
    """The six report fields of every result that is one JSON object."""
    return current.where("is_object").select(
        "source_bucket", "source_key", "report_id", *schemas.REPORT_COLUMNS
    )


def explode_ip_entries(current: DataFrame) -> DataFrame:
    """One row per IP-list element, `pos` from 0 in list order, repeats kept.

    A result whose list is absent, null, empty or not an array still gives
    one row, with `pos` and `raw_ip_entry` NULL, so its report fields flow on.
    Results that are not JSON objects give no rows.
    """
    keep = [c for c in current.columns if c != "ip_entries"]
    return current.where("is_object").select(
        *keep, F.posexplode_outer("ip_entries").alias("pos", "raw_ip_entry")
    )


def parse_ip_entries(entries: DataFrame, cfg: config.PipelineConfig = config.DEFAULT) -> DataFrame:
    """Add the five parsed columns of `raw_ip_entry`."""
    parsed = entry_columns("raw_ip_entry", cfg.local_offset_hours)
    return entries.select("*", *[c.alias(n) for n, c in parsed.items()])
