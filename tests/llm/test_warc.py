"""Archives are read back as they were written."""

from __future__ import annotations

import hashlib

from tipwright.llm import warc


def test_round_trip(spark, scratch_dir, monkeypatch):
    long = "é<p>" * 700_000  # several chunks
    copy = "c" * 1000
    rows = [
        (1, "http://a.example/1", "short", 0), (2, None, None, 0), (3, "x\r\ny", copy, 0),
        (4, "http://a.example/ü", copy, 0), (9, "u", copy, 0), (-5, "u", long, 0),
        (6, "u", "short", 0), (7, "u", "WARC/1.1\r\n\r\n", 0), (8, "u", "", 0),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string, file int")
    archives = warc.write_archives(pages, f"{scratch_dir}/archives")
    chunks = warc.read_archives(archives, f"{scratch_dir}/archives")
    got = {r.page_id: r for r in warc.record_payloads(chunks).collect()}
    assert len(got) == len(rows)
    for page_id, _, text, _ in rows:
        data = (text or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        shared = page_id in (3, 4)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if shared else ("response", None))
    parts = chunks.where("page_id = -5").orderBy("chunk").collect()
    assert len(parts) > 1 and all(len(p.data) <= warc.CHUNK_BYTES for p in parts)
    assert b"".join(p.data for p in parts).decode() == long


def test_repeated_rows_and_missing_ids(spark, scratch_dir):
    long = "d" * 1500
    rows = [(1, long), (1, long), (2, long), (2, long), (2, "other"), (None, long), (None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, payload string").selectExpr(
        "page_id", "'u' AS url", "payload", "1 AS digest"
    )
    archives = warc.write_archives(pages, f"{scratch_dir}/archives")
    out = warc.record_payloads(warc.read_archives(archives, f"{scratch_dir}/archives"))
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in out.collect()]
    expected = [(1, 1500, "revisit", 2)] * 2 + [(2, 1500, "response", None)] * 2
    expected += [(2, 5, "response", None), (None, 1500, "response", None), (None, 1, "response", None)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_a_task_for_each_archive(spark, scratch_dir):
    pages = spark.range(60).selectExpr("id AS page_id", "'u' AS url", "'p' AS payload")
    archives = warc.write_archives(pages.repartition(12), f"{scratch_dir}/archives")
    chunks = warc.read_archives(archives, f"{scratch_dir}/archives")
    files = archives.count()
    assert files > 1 and chunks.rdd.getNumPartitions() == files
    assert chunks.count() == 60


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, payload string")
    archives = warc.write_archives(pages, f"{scratch_dir}/archives")
    chunks = warc.read_archives(archives, f"{scratch_dir}/archives")
    assert warc.record_payloads(chunks).count() == 0
