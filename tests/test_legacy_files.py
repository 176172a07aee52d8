"""Legacy enriched CSV files read from storage agree with the parser for the
same text stored in a table.  The file contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from tipwright import schemas
from tipwright.sources import legacy_csv

FULL = ",".join(schemas.CSV_COLUMNS) + "\n" + ",".join([
    "tip-extraction-output", "extracted/1.pdf.json/j/custom_output/0/result.json", "1",
    "03001234567", "RN-1", '"Mail, Inc."', "", "a@example.org",
    '"192.0.2.1 (Login) ""quoted""\nsecond line"', "192.0.2.1", "Login", "", "2024-01-01 00:00:00",
    "2024-01-01 05:00:00", "AS1 PTCL", "AS1 PTCL", "", "PK", "", "",
]) + "\n"
SHORT = ",".join(schemas.CSV_COLUMNS[:8]) + "\n" + ",".join([
    "tip-extraction-output", "extracted/2.pdf.json/j/custom_output/0/result.json", "2",
    "+923311234567", "RN-2", "ExampleMail", "  spaced  ", "",
]) + "\n"


def test_file_reader_matches_table_parser(spark, scratch_dir):
    root = os.path.join(scratch_dir, "legacy")
    texts = {"enriched/1/1_enriched.csv": FULL, "enriched/2/2_enriched.csv": SHORT}
    for key, text in texts.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    from_files = legacy_csv.read_legacy_files(spark, root).drop("file_key")
    table = spark.createDataFrame(
        [(i, "tip-extraction-output", k, dt.datetime(2024, 1, 1), t) for i, (k, t) in enumerate(texts.items())],
        "file_id bigint, source_bucket string, source_key string, written_at timestamp, csv_text string",
    )
    parsed = legacy_csv.scan_legacy_table(table).select(*schemas.CSV_COLUMNS)

    def rows(df):
        # The file reader keeps empty fields as NULL too.
        return Counter(tuple(r) for r in df.collect())

    assert rows(from_files) == rows(parsed)
    got = {r["priority_level"]: r for r in parsed.collect()}
    assert got["1"]["esp"] == "Mail, Inc."
    assert got["1"]["raw_ip_entry"] == '192.0.2.1 (Login) "quoted"\nsecond line'
    assert got["2"]["imei"] == "  spaced  " and got["2"]["raw_ip_entry"] is None
