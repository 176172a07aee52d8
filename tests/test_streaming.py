"""Streams against the batch jobs over small made-up inputs, landed in steps
with a stop and restart after each step.  All reports, numbers and addresses
below are invented for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter


from tipwright import config, schemas
from tipwright.operators import routing
from tipwright.plans.enrich import enrich_results
from tipwright.streaming import arrivals as arrival_streams
from tipwright.streaming import batches
from tipwright.streaming import results as result_streams
from tipwright.streaming import routes as route_streams

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
BUCKET = config.OUTPUT_BUCKET


def body(phone, entries, esp="ExampleMail"):
    f = config.REPORT_FIELDS
    return json.dumps({
        "inference_result": {
            f["priority_level"]: "1",
            f["mobile_phone"]: phone,
            f["report_number"]: "RN-1",
            f["esp"]: esp,
            f["imei"]: "",
            f["email"]: "someone@example.org",
            config.IP_LIST_FIELD: entries,
        }
    })


def key(report, job="job-a"):
    return f"extracted/{report}.pdf.json/{job}/custom_output/0/result.json"


ENTRY = "10.1.2.3 (IPv4) Port: 443 01-02-2024 10:11:12 UTC"
ISP_ENTRY = "10.9.9.9 (IPv4) 03-04-2024 01:02:03 UTC"

# Steps of landed documents: (doc_id, key, minutes after T0, body).
STEPS = [
    [
        (1, key("100"), 0, body("03001234567", [ENTRY, ISP_ENTRY])),
        (2, key("101"), 1, body("+923311234567", [])),
        (3, key("102"), 2, body("0345 1234567", [ISP_ENTRY, ISP_ENTRY])),
        (4, "extracted/other/file.txt", 3, body("03001234567", [ENTRY])),
    ],
    [
        # Later version of 100: new number, no ISP entry.
        (5, key("100"), 10, body("03101234567", [ENTRY])),
        # Second result of report 101 in another job folder.
        (6, key("101", "job-b"), 11, body("03001112223", [ISP_ENTRY])),
        # Identical re-landing of 102.
        (7, key("102"), 12, body("0345 1234567", [ISP_ENTRY, ISP_ENTRY])),
    ],
    [
        # 102 becomes unparsable: its rows disappear.
        (8, key("102"), 20, "{not json"),
        # An older version of 101/job-b landing late changes nothing.
        (9, key("101", "job-b"), 5, body("03009999999", [])),
        (10, "result.json", 21, "[1, 2]"),
    ],
]

LOOKUPS = [
    (1, "10.1.2.3", T0, 200, "AS1 Example Hosting", None, "PK", None, None),
    (2, "10.9.9.9", T0, 200, "AS2 PTCL Example", None, "PK", None, None),
    (3, "10.9.9.9", T0 - dt.timedelta(days=1), 500, None, None, None, None, None),
]


def doc_rows(step):
    return [(i, BUCKET, k, T0 + dt.timedelta(minutes=m), b) for i, k, m, b in step]


def counter(df):
    return Counter(tuple(r) for r in df.collect())


def run_steps(spark, scratch, route=False):
    lookups = spark.createDataFrame(LOOKUPS, schemas.IP_LOOKUPS)
    landing = os.path.join(scratch, "landing")
    for n, step in enumerate(STEPS):
        spark.createDataFrame(doc_rows(step), schemas.RESULT_DOCS).coalesce(1).write.mode(
            "append"
        ).parquet(landing)
        q = result_streams.start_enrich_stream(
            result_streams.read_result_stream(spark, landing, max_files=1),
            lookups,
            os.path.join(scratch, "enriched"),
            os.path.join(scratch, "enrich-ckpt"),
        )
        batches.run_until_caught_up(q)
        if route:
            q = route_streams.start_route_stream(
                result_streams.stream_enriched_log(spark, os.path.join(scratch, "enriched")),
                os.path.join(scratch, "routes"),
                os.path.join(scratch, "route-ckpt"),
            )
            batches.run_until_caught_up(q)
    all_docs = spark.createDataFrame(
        [r for step in STEPS for r in doc_rows(step)], schemas.RESULT_DOCS
    )
    return all_docs, lookups


def test_enrich_stream_equals_batch(spark, scratch_dir):
    docs, lookups = run_steps(spark, scratch_dir)
    got = result_streams.read_enriched(spark, os.path.join(scratch_dir, "enriched"))
    expected = enrich_results(docs, lookups)
    assert counter(got) == counter(expected)
    # 102 ended unparsable and the non-result key was skipped.
    ids = {r["report_id"] for r in got.collect()}
    assert ids == {"100", "101"}
    quarantined = result_streams.read_quarantine(spark, os.path.join(scratch_dir, "enriched"))
    assert {r["source_key"] for r in quarantined.collect()} == {key("102")}


def test_route_stream_equals_batch(spark, scratch_dir):
    docs, lookups = run_steps(spark, scratch_dir, route=True)
    got = route_streams.read_routes(spark, os.path.join(scratch_dir, "routes"))
    enriched = enrich_results(docs, lookups)
    expected = routing.routed_rows(
        routing.route_carrier_numbers(enriched), routing.route_isp_addresses(enriched)
    )
    assert counter(got) == counter(expected)
    routes = Counter(r["route"] for r in got.collect())
    # 100 moved from Mobilink to Zong; 101 has a Ufone and a Mobilink number.
    assert routes == Counter({"zong": 1, "ufone": 1, "mobilink": 1, "ptcl": 1})
    published = os.path.join(scratch_dir, "published")
    counts = route_streams.publish_routes(spark, os.path.join(scratch_dir, "routes"), published, "r1")
    assert counts == {"mobilink": 1, "ufone": 1, "telenor": 0, "zong": 1, "ptcl": 1}
    assert not os.path.exists(os.path.join(published, "telenor"))


def test_retried_batch_replaces_itself(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    batches.write_batch(df, log, 7)
    batches.write_batch(df, log, 7)
    assert batches.read_log(spark, log, df.schema).count() == 1


def envelope_store(key_):
    return json.dumps({"Records": [{"s3": {"bucket": {"name": BUCKET}, "object": {"key": key_}}}]})


def envelope_bus(key_, kind="Object Created"):
    return json.dumps({
        "source": "store", "detail-type": kind,
        "detail": {"bucket": {"name": BUCKET}, "object": {"key": key_}},
    })


ARRIVAL_STEPS = [
    [
        ("m1", T0, "store", envelope_store("extracted/200.pdf.json/j/custom_output/0/result.json")),
        ("m2", T0 + dt.timedelta(minutes=70), "bus",
         envelope_bus("extracted/CT+report+201+%281%29.pdf.json/j/custom_output/0/result.json")),
        ("m3", T0, "bus", envelope_bus("extracted/202.pdf.json/j/standard_output/0/result.json")),
    ],
    [
        # m1 redelivered much later, a late message for the first hour, and junk.
        ("m1", T0, "store", envelope_store("extracted/200.pdf.json/j/custom_output/0/result.json")),
        ("m4", T0 + dt.timedelta(minutes=5), "bus",
         envelope_bus("extracted/203.pdf.json/j/custom_output/0/result.json")),
        ("m5", T0, "bus", "not an envelope"),
    ],
    [
        ("m2", T0 + dt.timedelta(minutes=70), "bus",
         envelope_bus("extracted/CT+report+201+%281%29.pdf.json/j/custom_output/0/result.json")),
    ],
]


def land_arrivals(spark, scratch, start):
    landing = os.path.join(scratch, "arrivals")
    for step in ARRIVAL_STEPS:
        spark.createDataFrame(step, arrival_streams.ARRIVALS).coalesce(1).write.mode(
            "append"
        ).parquet(landing)
        batches.run_until_caught_up(start(arrival_streams.read_arrival_stream(spark, landing)))
    return spark.createDataFrame(
        [r for step in ARRIVAL_STEPS for r in step], arrival_streams.ARRIVALS
    )


def test_hourly_stream_updates_late_hours(spark, scratch_dir):
    out = os.path.join(scratch_dir, "hourly")
    land_arrivals(
        spark, scratch_dir,
        lambda s: arrival_streams.start_hourly_stream(s, out, os.path.join(scratch_dir, "ck")),
    )
    got = {r["hour_start"]: (r["results"], r["messages"]) for r in
           arrival_streams.read_hourly(spark, out).collect()}
    assert got == {T0: (2, 2), T0 + dt.timedelta(hours=1): (1, 1)}


def test_enrich_stream_over_result_files(spark, scratch_dir):
    from tipwright.sources.results import read_result_file_stream, read_result_files

    root = os.path.join(scratch_dir, "objects")
    lookups = spark.createDataFrame(LOOKUPS, schemas.IP_LOOKUPS)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    # Each step writes new objects; the second rewrites none, so no version races.
    files = [
        [(key("300"), body("03001234567", [ENTRY])), ("extracted/CT report 301 (1).pdf.json/j/custom_output/0/result.json", body(None, [ISP_ENTRY]))],
        [(key("302"), "{broken"), ("extracted/a+b%41.pdf.json/j/custom_output/0/result.json", body("03451234567", []))],
    ]
    for step in files:
        for k, b in step:
            path = os.path.join(root, BUCKET, k)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8") as f:
                f.write(b)
        q = result_streams.start_enrich_stream(read_result_file_stream(spark, root), lookups, out, ckpt)
        batches.run_until_caught_up(q)
    got = result_streams.read_enriched(spark, out)
    assert counter(got) == counter(enrich_results(read_result_files(spark, root), lookups))
    assert {r["report_id"] for r in got.collect()} == {"300", "CT report 301 (1)", "a+b%41"}


def test_resolve_stream_asks_each_new_address_once(spark, scratch_dir):
    import pandas as pd

    from tipwright.streaming import lookups as lookup_streams

    def service(addresses):
        # Made up: 10.9.9.9 never answers, everything else does.
        return pd.DataFrame([
            {"status": None} if a == "10.9.9.9" else {"status": 200, "org": "AS7 Test"}
            for a in addresses
        ])

    asked = []
    lookups = spark.createDataFrame(LOOKUPS[:1], schemas.IP_LOOKUPS)
    landing = os.path.join(scratch_dir, "landing")
    enriched, answers = os.path.join(scratch_dir, "enriched"), os.path.join(scratch_dir, "answers")
    steps = [
        [(1, key("400"), 0, body("0300", [ENTRY, ISP_ENTRY, "10.5.5.5 x"]))],
        [(2, key("401"), 1, body("0300", ["10.5.5.5 again", ISP_ENTRY, "10.6.6.6 x"]))],
    ]
    for step in steps:
        spark.createDataFrame(doc_rows(step), schemas.RESULT_DOCS).coalesce(1).write.mode("append").parquet(landing)
        batches.run_until_caught_up(result_streams.start_enrich_stream(
            result_streams.read_result_stream(spark, landing), lookups, enriched,
            os.path.join(scratch_dir, "enrich-ckpt"),
        ))
        batches.run_until_caught_up(lookup_streams.start_resolve_stream(
            result_streams.stream_enriched_log(spark, enriched), lookups, answers,
            os.path.join(scratch_dir, "resolve-ckpt"), service, partitions=2,
        ))
        asked.append(sorted(
            r["ip_address"] for r in lookup_streams.read_answers(spark, answers).collect()
        ))
    # 10.1.2.3 was answered already; 10.5.5.5 is asked once; the failed
    # 10.9.9.9 is asked again when it arrives again.
    assert asked[0] == ["10.5.5.5", "10.9.9.9"]
    assert asked[1] == ["10.5.5.5", "10.6.6.6", "10.9.9.9", "10.9.9.9"]
    table = lookup_streams.lookup_table(spark, lookups, answers)
    ids = [r["lookup_id"] for r in table.collect()]
    assert len(ids) == len(set(ids)) == 5


def test_retried_resolve_batch_rewrites_its_own_answers(spark, scratch_dir):
    import pandas as pd

    from tipwright.streaming import lookups as lookup_streams

    def service(addresses):
        return pd.DataFrame([{"status": 200, "org": "AS7 Test"} for _ in addresses])

    answers = os.path.join(scratch_dir, "answers")
    rows = spark.createDataFrame(
        [("10.7.7.7", True), ("10.7.7.8", True), ("10.7.7.9", False)], "ip_address string, is_row boolean"
    )
    lookups = spark.createDataFrame([], schemas.IP_LOOKUPS)
    for _ in range(2):
        batches.write_batch(lookup_streams.resolve_batch(rows, lookups, answers, 0, service, 2), answers, 0)
    got = sorted(r["ip_address"] for r in lookup_streams.read_answers(spark, answers).collect())
    assert got == ["10.7.7.7", "10.7.7.8"]
