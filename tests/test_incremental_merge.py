"""The merged table holds each report as its latest merge left it.  All result
documents and lookups here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from tipwright import schemas
from tipwright.plans.upsert import merge_results, read_merged


def doc(i, report, entries, body=None):
    key = f"extracted/{report}.pdf.json/j{i}/custom_output/0/result.json"
    body = body or json.dumps({"inference_result": {
        "IP Addresses of the Suspect in CyberTipline Report": entries}})
    return (i, "out", key, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), body)


def lookups(spark, org):
    row = (1, "192.0.2.1", dt.datetime(2024, 1, 1), 200, org, None, None, None, None)
    return spark.createDataFrame([row], schemas.IP_LOOKUPS)


def test_only_touched_reports_change(spark, scratch_dir):
    frame = lambda rows: spark.createDataFrame(rows, schemas.RESULT_DOCS)
    first = [doc(1, "a", ["192.0.2.1 x"]), doc(2, "b", ["192.0.2.1 y"]), doc(3, "c", ["192.0.2.1 z"])]
    table = f"{scratch_dir}/merged"
    merge_results(table, 0, frame(first), frame(first), lookups(spark, "o1"))
    assert {(r.report_id, r.hosting_company) for r in read_merged(spark, table).collect()} == {
        ("a", "o1"), ("b", "o1"), ("c", "o1")}
    broken = (9, *first[1][1:3], dt.datetime(2025, 1, 1), '{"inference_result": ')
    new = [broken, doc(10, "a", ["192.0.2.7 more", "192.0.2.1 more"])]
    for merge_id in (1, 2):  # a repeated merge changes nothing
        merge_results(table, merge_id, frame(first + new), frame(new), lookups(spark, "o2"))
        rows = read_merged(spark, table).collect()
        assert sorted((r.report_id, r.ip_address, r.hosting_company) for r in rows if r.ip_address) == [
            ("a", "192.0.2.1", "o2"), ("a", "192.0.2.1", "o2"), ("a", "192.0.2.7", None),
            ("c", "192.0.2.1", "o1"),
        ]
        assert not [r for r in rows if r.report_id == "b" and r.raw_ip_entry]
