"""Result files read back with their exact object names, and the address
resolve job against an in-process service.  Names, addresses and answers
below are invented for the test."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import functions as F

from tipwright import schemas
from tipwright.operators import lookups as lookup_ops
from tipwright.plans import lookups, results
from tipwright.sources.lookup_service import http_resolver

NAMES = [
    ("tip-extraction-output", "extracted/CT report 1 (1).pdf.json/job-a/custom_output/0/result.json", "CT report 1 (1)"),
    ("tip-extraction-output", "extracted/a+b%41c.pdf.json/job-b/custom_output/0/result.json", "a+b%41c"),
    ("tip-extraction-replay", "extracted/Bericht_ü_7.pdf.json/job-c/standard_output/0/result.json", "Bericht_ü_7"),
    ("tip-extraction-output", "result.json", None),
]


def test_lineage_keeps_exact_names(spark, scratch_dir):
    root = os.path.join(scratch_dir, "objects")
    for bucket, key, _ in NAMES:
        path = os.path.join(root, bucket, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("{}")
    # A file that is not a result is not read.
    with open(os.path.join(root, "tip-extraction-output", "notes.txt"), "w") as f:
        f.write("x")
    got = sorted(tuple(r) for r in results.source_lineage(spark, root).collect())
    assert got == sorted(NAMES, key=lambda t: (t[0], t[1]))


def test_result_files_parse_like_table_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, "objects")
    key = "extracted/9.pdf.json/job/custom_output/0/result.json"
    path = os.path.join(root, "tip-extraction-output", key)
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"inference_result": {"CyberTipline Report Number": "42"}}')
    docs = results.result_src.read_result_files(spark, root)
    cur = results.result_src.current_results(docs.withColumn("doc_id", F.lit(1).cast("bigint")))
    row = cur.select("report_id", "report_number", "has_result").first()
    assert tuple(row) == ("9", "42", True)


def write_docs(spark, root, entries):
    """A result_docs and ip_lookups table pair with the given IP entries."""
    body = '{"inference_result": {"IP Addresses of the Suspect in CyberTipline Report": [%s]}}' % (
        ", ".join(f'"{e}"' for e in entries)
    )
    key = "extracted/1.pdf.json/j/custom_output/0/result.json"
    spark.createDataFrame(
        [(1, "tip-extraction-output", key, None, body)], schemas.RESULT_DOCS
    ).write.parquet(os.path.join(root, "result_docs.parquet"))
    spark.createDataFrame(
        [
            (10, "10.0.0.1", None, 200, "AS1 Known", None, None, None, None),
            (11, "10.0.0.2", None, 429, None, None, None, None, None),
        ],
        schemas.IP_LOOKUPS,
    ).write.parquet(os.path.join(root, "ip_lookups.parquet"))


def flaky_service(addresses):
    """Answers 200 except for addresses ending in .2, which time out."""
    rows = [
        {"status": None} if a.endswith(".2") else {"status": 200, "org": f"AS{zlib.crc32(a.encode()) % 100} Test"}
        for a in addresses
    ]
    return pd.DataFrame(rows)


def test_resolve_asks_once_and_keeps_failures(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    write_docs(spark, root, ["10.0.0.1 x", "10.0.0.2 x", "10.0.0.3 x", "10.0.0.3 again", "999.1.1.1 x"])
    table = os.path.join(scratch_dir, "answers")
    out = lookups.resolve_addresses(spark, root, table, flaky_service, partitions=3)
    answers = spark.read.parquet(table)
    asked = sorted(r["ip_address"] for r in answers.collect())
    assert asked == ["10.0.0.2", "10.0.0.3", "999.1.1.1"]
    assert out.count() == 2 + 3
    ids = [r["lookup_id"] for r in out.collect()]
    assert len(set(ids)) == len(ids) and min(r["lookup_id"] for r in answers.collect()) > 11
    failed = answers.where("ip_address = '10.0.0.2'").first()
    assert failed["status"] is None and failed["org"] is None
    # A second run asks only about the address that failed.
    lookups.resolve_addresses(spark, root, table, flaky_service, partitions=3)
    again = spark.read.parquet(table).groupBy("ip_address").count()
    assert {r["ip_address"]: r["count"] for r in again.collect()} == {
        "10.0.0.2": 2, "10.0.0.3": 1, "999.1.1.1": 1,
    }


def test_resolve_spreads_calls_over_tasks(spark):
    addrs = spark.range(50).select(F.concat(F.lit("10.1.0."), F.col("id").cast("string")).alias("ip_address"))
    out = lookup_ops.resolve(addrs, flaky_service, partitions=5)
    assert out.count() == 50
    assert out.where("status = 200").count() == 49


def test_http_resolver_without_a_response_stores_null_status():
    resolver = http_resolver("unknown-scheme://lookup/{ip}")
    got = resolver(pd.Series(["10.0.0.1"]))
    assert got["status"].isna().all() and got["org"].isna().all()


def picky_service(addresses):
    """Raises for any batch holding 10.1.0.3, as a broken client might."""
    if any(a == "10.1.0.3" for a in addresses):
        raise RuntimeError("service error")
    return pd.DataFrame([{"status": 200, "org": "AS9 Test"} for _ in addresses])


def test_resolver_failure_keeps_the_address_with_null_status(spark):
    addrs = spark.range(6).select(F.concat(F.lit("10.1.0."), F.col("id").cast("string")).alias("ip_address"))
    out = {r["ip_address"]: (r["status"], r["org"]) for r in
           lookup_ops.resolve(addrs, picky_service, partitions=1).collect()}
    assert len(out) == 6
    assert out["10.1.0.3"] == (None, None)
    assert all(v == (200, "AS9 Test") for k, v in out.items() if k != "10.1.0.3")


class _Reply:
    def __init__(self, status, body):
        self.status, self._body = status, body

    def read(self):
        return self._body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_resolver_maps_answers_and_errors():
    import urllib.error

    def open_url(req, timeout):
        # Made-up service replies, keyed on the address in the URL.
        if req.full_url.endswith("/10.0.0.1"):
            return _Reply(200, b'{"org": "AS1 Example", "city": "", "country": "PK", "extra": 1}')
        if req.full_url.endswith("/10.0.0.2"):
            raise urllib.error.HTTPError(req.full_url, 429, "too many", {}, None)
        if req.full_url.endswith("/10.0.0.3"):
            return _Reply(200, b"not json")
        raise TimeoutError()

    resolver = http_resolver("https://lookup.example/{ip}", open_url=open_url)
    got = resolver(pd.Series(["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4"]))
    rows = [{k: (None if pd.isna(v) else v) for k, v in r.items()} for r in got.to_dict("records")]
    assert rows[0] == {"status": 200, "org": "AS1 Example", "hostname": None, "country": "PK",
                       "region": None, "city": None}
    assert rows[1]["status"] == 429 and rows[1]["org"] is None
    assert rows[2]["status"] is None
    assert rows[3]["status"] is None


def test_result_files_are_listed_by_tasks(spark, scratch_dir):
    """Files at every depth are found without Spark's index of files on the driver."""
    keys = ["result.json", "a/result.json", "a/b/c/result.json", "a/b/c/d/e/f/g/result.json"]
    for key in [*keys, "a/b/c/d/other.json"]:
        path = os.path.join(scratch_dir, "bucket", key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(key)
    docs = results.result_src.read_result_files(spark, scratch_dir)
    assert not docs.inputFiles()
    got = docs.where("written_at IS NOT NULL").select("source_key", "body").collect()
    assert sorted(map(tuple, got)) == sorted((k, k) for k in keys)
