"""How sure a lead is, and where a document stopped.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from tipwright import config, schemas
from tipwright.plans import leads
from tipwright.plans.reruns import with_confidence
from tipwright.sources.results import current_results

PHONE, LIST = config.REPORT_FIELDS["mobile_phone"], config.IP_LIST_FIELD


def result(i, document, phone=None, ips=(), sure=None, listed=None, body=None, tail="custom_output/0"):
    body = body or json.dumps({
        "inference_result": {PHONE: phone, LIST: list(ips)},
        "explainability_info": [{PHONE: {"confidence": sure}, LIST: {"confidence": listed}}],
    })
    return (i, "b", f"extracted/{document}.json/{i}/{tail}/result.json", dt.datetime(2024, 1, 1), body)


def lookups(spark):
    row = lambda i, ip, org: (i, ip, dt.datetime(2024, 1, 1), 200, org, None, None, None, None)
    return spark.createDataFrame(
        [row(1, "192.0.2.1", "AS1 PTCL"), row(2, "192.0.2.2", "Other")], schemas.IP_LOOKUPS
    )


def test_surest_result_decides(spark):
    docs = spark.createDataFrame([
        result(1, "in/7.pdf", "+923001234567", sure=0.5),
        result(2, "in/7.pdf", "03001234567", sure=0.9),
        result(3, "in/8.pdf", "03101234567", sure="0.99"),
        result(4, "in/8.pdf", "03301234567", sure=0.83),
        result(5, "in/9.pdf", ips=["192.0.2.1", "192.0.2.1", "192.0.2.2"], listed=1),
        result(6, "in/9.pdf", "+449991234", sure=1.0),
    ], schemas.RESULT_DOCS)
    current = current_results(with_confidence(docs), extra=("confidence",))
    rows = leads.lead_decisions(leads.result_leads(current, lookups(spark))).collect()
    assert {(r.route, r.mobile_phone or r.ip_address, r.confidence, r.decision) for r in rows} == {
        ("mobilink", "923001234567", 0.9, "send"), ("zong", "923101234567", None, "review"),
        ("ufone", "923301234567", 0.83, "review"), ("ptcl", "192.0.2.1", 1.0, "send"),
    }
    assert len(rows) == 4


def test_stage_of_each_document(spark):
    docs = spark.createDataFrame([
        result(1, "in/a.pdf", "+923001234567", ["192.0.2.1"]),
        result(2, "in/a.pdf", "+923401234567"),
        result(2, "in/a.pdf", "+923401234567"),
        result(3, "in/b.pdf", body="{"),
        result(4, "in/c.pdf", "123", ["192.0.2.2"]),
        result(5, "in/d.pdf", "+923001234567", tail="standard_output/0"),
        result(6, "in/e.json/f.pdf", "+923101234567"),
    ], schemas.RESULT_DOCS)
    names = ["a.pdf", "a.pdf", "b.pdf", "c.pdf", "d.pdf", "e", "e.json/f.pdf", "A.pdf"]
    uploads = spark.createDataFrame([("up", f"in/{n}") for n in names], "bucket string, object_key string")
    rows = leads.trace_documents(uploads, docs, lookups(spark)).collect()
    assert {r.object_key[3:]: (r.results, r.stage, r.routes) for r in rows} == {
        "a.pdf": (2, "routed", ["mobilink", "ptcl", "telenor"]),
        "b.pdf": (1, "unusable_result", []), "c.pdf": (1, "no_lead", []),
        "d.pdf": (1, "unusable_result", []), "e": (1, "routed", ["zong"]),
        "e.json/f.pdf": (1, "routed", ["zong"]), "A.pdf": (0, "awaiting_extraction", []),
    }
    assert len(rows) == len(set(names))
