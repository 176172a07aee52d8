"""The identifier search table, from rows written out by hand (all made up)."""

from __future__ import annotations

from tipwright.plans import identifiers


def test_links(spark):
    columns = ["report_id", "mobile_phone", "email", "imei", "ip_address", "timestamp_pkt"]
    rows = [
        ("1", "+923001234567", " A@x.example ", "77", "192.0.2.1", "2024-01-01 05:00:00"),
        ("1", "+923001234567", "a@x.example", "77", "192.0.2.1", None),
        ("2", None, "", None, None, "2024-01-01 05:00:00"),
        (None, "+923001234567", "b@x.example", "78", "192.0.2.2", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = {tuple(r) for r in identifiers.identifier_links(df).collect()}
    number = next(v for k, v, _ in got if k == "number")
    assert number.endswith("3001234567")
    assert got == {
        ("number", number, "1"), ("email", "a@x.example", "1"), ("imei", "77", "1"),
        ("address", "192.0.2.1", "1"), ("session", "192.0.2.1 2024-01-01 05:00:00", "1"),
    }


def test_counts(spark, medium):
    rows = identifiers.index_identifiers(spark, medium).collect()
    reports = {}
    for r in rows:
        reports.setdefault((r.kind, r.value), []).append(r.report_id)
    assert {k for k, _ in reports} == {"number", "email", "imei", "address", "session"}
    assert all(r.report_count == len(set(reports[r.kind, r.value])) for r in rows)
    assert len(rows) == len(set(rows))
