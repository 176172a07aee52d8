"""Quoted values of any length in the earlier system's files, and routing of files
from storage.  The file contents are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from tipwright import schemas
from tipwright.operators import routing
from tipwright.sources import legacy_csv


def text_of(rows):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([schemas.CSV_COLUMNS, *rows])
    return out.getvalue()


def row(esp, phone="03001234567"):
    values = {"priority_level": "1", "mobile_phone": phone, "report_number": "n", "esp": esp}
    return [values.get(c, "") for c in schemas.CSV_COLUMNS]


def test_awkward_values(spark):
    values = ['"' * 20_000, '"', 'a"b,c\n"d"', ",", "\n", '""', 'x""', "plain", "a\r\nb"]
    table = spark.createDataFrame(
        [(1, "b", "enriched/1/1_enriched.csv", dt.datetime(2024, 1, 1), text_of(map(row, values)))],
        "file_id long, source_bucket string, source_key string, written_at timestamp, csv_text string",
    )
    got = legacy_csv.scan_legacy_table(table).orderBy("row_no").collect()
    assert [r.esp for r in got] == values


def test_files_from_storage_keep_their_report(spark, scratch_dir):
    for report in ("11", "12"):
        folder = os.path.join(scratch_dir, "old", report)
        os.makedirs(folder)
        with open(f"{folder}/{report}_enriched.csv", "w", newline="") as f:
            f.write(text_of([row("Mail")]))
    rows = legacy_csv.legacy_enriched_rows(legacy_csv.read_legacy_files(spark, f"{scratch_dir}/old"))
    assert sorted(r.report_id for r in routing.route_carrier_numbers(rows).collect()) == ["11", "12"]
