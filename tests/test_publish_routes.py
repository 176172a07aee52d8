"""Published route folders follow the stream.  All results are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from tipwright import config, schemas
from tipwright.streaming import batches, publish
from tipwright.streaming import results as result_streams

FIELDS = config.DEFAULT.report_fields
LOOKUPS = [(1, "198.51.100.7", dt.datetime(2024, 1, 1), 200, "AS1 PTCL", None, None, None, None)]


def doc(doc_id, report, phone=None, address=None):
    body = {FIELDS["mobile_phone"]: phone, config.IP_LIST_FIELD: [address] if address else []}
    key = f"extracted/{report}.pdf.json/j/custom_output/0/result.json"
    return doc_id, "b", key, dt.datetime(2024, 1, 1), json.dumps({"inference_result": body})


def land(spark, scratch_dir, *docs):
    """Land results as one batch and run the stream from its saved progress."""
    spark.createDataFrame(docs, schemas.RESULT_DOCS).coalesce(1).write.mode("append").parquet(
        f"{scratch_dir}/landing"
    )
    query = publish.start_publish_stream(
        result_streams.read_result_stream(spark, f"{scratch_dir}/landing"),
        spark.createDataFrame(LOOKUPS, schemas.IP_LOOKUPS),
        f"{scratch_dir}/log", f"{scratch_dir}/routes", f"{scratch_dir}/checkpoint",
    )
    batches.run_until_caught_up(query)
    found = publish.read_published(spark, f"{scratch_dir}/routes").collect()
    return sorted((r.route, r.report_id) for r in found)


def files(scratch_dir, route):
    return sorted(os.listdir(f"{scratch_dir}/routes/{route}"))


def test_only_changed_routes_are_replaced(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batches.resolve_log, "__defaults__", (2,))
    first = land(
        spark, scratch_dir, doc(1, "1", phone="+923001234567"), doc(2, "2", address="198.51.100.7")
    )
    assert first == [("mobilink", "1"), ("ptcl", "2")]
    kept, replaced = files(scratch_dir, "ptcl"), files(scratch_dir, "mobilink")
    # The number's carrier changes, and a new result routes nothing.
    second = land(spark, scratch_dir, doc(3, "1", phone="+923401234567"), doc(4, "3"))
    assert second == [("ptcl", "2"), ("telenor", "1")]
    assert files(scratch_dir, "ptcl") == kept
    assert "mobilink" not in os.listdir(f"{scratch_dir}/routes")
    # A version that cannot be read takes its rows away, also after the log was resolved.
    assert os.listdir(f"{scratch_dir}/log/_resolved") == ["1"]
    broken = (*doc(5, "2")[:4], "{")
    assert land(spark, scratch_dir, broken) == [("telenor", "1")]
    # An older version that lands late changes nothing.
    late = (0, *doc(0, "2", address="198.51.100.7")[1:])
    assert land(spark, scratch_dir, late) == [("telenor", "1")]


def test_all_folders_come_from_one_pass(spark, scratch_dir, monkeypatch):
    """However many routes change, each routed row is computed once for them."""
    computed = spark.sparkContext.accumulator(0)
    inner = publish.routes_of

    def counted(log, cfg):
        def count(parts):
            for part in parts:
                computed.add(part.num_rows)
                yield part

        rows = inner(log, cfg)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(publish, "changed_routes", lambda *_: list(config.ALL_ROUTES))
    monkeypatch.setattr(publish, "routes_of", counted)
    found = land(
        spark, scratch_dir, doc(1, "1", phone="+923001234567"), doc(2, "2", phone="+923401234567"),
        doc(3, "3", address="198.51.100.7"),
    )
    assert found == [("mobilink", "1"), ("ptcl", "3"), ("telenor", "2")]
    assert computed.value == 3
