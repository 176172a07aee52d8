"""Hand-worked cases for entry parsing, number classification and key
decoding, and properties of the enriched and routed rows.  The addresses are
documentation ranges and the numbers are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tipwright.functions.entries import entry_columns
from tipwright.functions.keys import decode_object_key, report_id_from_key
from tipwright.functions.phones import mobile_columns
from tipwright.operators import routing
from tipwright.operators.dedupe import keep_smallest
from tipwright.plans import results

NBSP = " "

ENTRIES = [
    ("192.0.2.1 (Login) Port: 443 03-15-2024 21:30:05 UTC",
     "192.0.2.1", "Login", "443", "2024-03-15 21:30:05", "2024-03-16 02:30:05"),
    ("12-31-2023   19:00:00UTC Port:080 192.0.2.2",
     "192.0.2.2", None, "080", "2023-12-31 19:00:00", "2024-01-01 00:00:00"),
    ("2001:db8::1 (Upload) 02-29-2024 23:00:00 UTC",
     None, "Upload", None, "2024-02-29 23:00:00", "2024-03-01 04:00:00"),
    ("192.0.2.3 (A) 192.0.2.4 (B)", "192.0.2.3", "A", None, None, None),
    ("192.0.2.5:8080 port: 22 ()", "192.0.2.5", None, None, None, None),
    ("192.0.2.6 15-03-2024 10:00:00 UTC", "192.0.2.6", None, None, None, None),
    ("192.0.2.7 02-30-2024 10:00:00 UTC", "192.0.2.7", None, None, None, None),
    ("192.0.2.8 03-15-2024 10:00:00 (UTC)", "192.0.2.8", "UTC", None, None, None),
    ("192.0.2.9 07-01-2009 12:00:00 UTC",
     "192.0.2.9", None, None, "2009-07-01 12:00:00", "2009-07-01 17:00:00"),
    ("192.0.2.10 03-10-2024 02:30:00 UTC",
     "192.0.2.10", None, None, "2024-03-10 02:30:00", "2024-03-10 07:30:00"),
    (f"Port:{NBSP}25 01-02-2024{NBSP}03:04:05{NBSP}UTC",
     None, None, "25", "2024-01-02 03:04:05", "2024-01-02 08:04:05"),
    ("1999.999.0.12345 (a (b) c)", "999.999.0.123", "a (b", None, None, None),
    ("no data", None, None, None, None, None),
]

NUMBERS = [
    ("+923000000001", "923000000001", "300", "Mobilink"),
    ("923290000001", "923290000001", "329", "Mobilink"),
    ("+923190000001", "923190000001", "319", "Zong"),
    ("+923370000001", "923370000001", "337", "Ufone"),
    ("00923490000001", "923490000001", "349", "Telenor"),
    ("+923380000001", "923380000001", "338", None),
    ("+923550000001", "923550000001", "355", None),
    ("03000000001", "923000000001", "300", "Mobilink"),
    ("03430000001", "923430000001", "343", "Telenor"),
    ("0300-0000001", "92300-0000001", "300", "Mobilink"),
    ("+92 300 0000001", "92 300 0000001", " 30", None),
    ("+443000000001", "443000000001", "300", "Mobilink"),
    (None, None, None, None),
]

KEYS = [
    ("extracted/007.pdf.json/j/custom_output/0/result.json",
     "extracted/007.pdf.json/j/custom_output/0/result.json", "007"),
    ("extracted/a+b%2Bc%281%29.pdf.json/j", "extracted/a b+c(1).pdf.json/j", "a b+c(1)"),
    ("extracted/inbox/1.pdf.json/j", "extracted/inbox/1.pdf.json/j", "inbox"),
    ("extracted/100%.v2.pdf.json", "extracted/100%.v2.pdf.json", "100%"),
    ("result.json", "result.json", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_entries(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(e[0],) for e in ENTRIES], "raw string")
        cols = entry_columns("raw")
        got = df.select(
            "raw", *[cols[c].alias(c) for c in
                     ["ip_address", "ip_type", "port", "timestamp_utc", "timestamp_pkt"]]
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(tuple(r) for r in got) == sorted(ENTRIES)


def test_numbers(spark):
    df = spark.createDataFrame([(n[0],) for n in NUMBERS], "phone string")
    cols = mobile_columns("phone")
    got = df.select("phone", *[cols[c].alias(c) for c in ["mobile_clean", "prefix", "operator"]])
    assert sorted(got.collect(), key=str) == sorted([tuple(n) for n in NUMBERS], key=str)


def test_keys(spark):
    df = spark.createDataFrame([(k[0],) for k in KEYS], "k string")
    decoded = decode_object_key("k")
    got = df.select("k", decoded.alias("d"), report_id_from_key(decoded).alias("r")).collect()
    assert sorted(tuple(r) for r in got) == sorted(KEYS)


@pytest.fixture(scope="module")
def enriched(spark, medium):
    return results.enrich_results(spark, medium).cache()


def test_one_row_per_entry_or_result(spark, medium, enriched):
    cur = results.current(spark, medium).where("is_object")
    expected = cur.select(
        F.sum(F.greatest(F.lit(1), F.coalesce(F.size("ip_entries"), F.lit(0))))
    ).first()[0]
    # `size` of a NULL list is -1 under legacy settings and NULL otherwise;
    # either way such a result gives one row.
    assert enriched.count() == expected


def test_local_time_is_utc_plus_five(enriched):
    bad = enriched.where(
        F.col("timestamp_utc").isNotNull()
        & (
            F.col("timestamp_utc").cast("timestamp_ntz") + F.expr("INTERVAL 5 HOURS")
            != F.col("timestamp_pkt").cast("timestamp_ntz")
        )
    )
    assert bad.count() == 0
    assert enriched.where(F.col("timestamp_utc").isNull() != F.col("timestamp_pkt").isNull()).count() == 0


def test_carriers_are_disjoint_and_keys_unique(enriched):
    routed = routing.route_carrier_numbers(enriched)
    per_number = routed.groupBy("mobile_clean").agg(F.count_distinct("operator").alias("n"))
    assert per_number.where("n > 1").count() == 0
    assert routed.count() == routed.select("report_id", "mobile_phone").distinct().count()


def test_dedupe_is_idempotent_and_partition_independent(enriched):
    isp = routing.route_isp_addresses(enriched)
    again = routing.route_isp_addresses(isp)
    shuffled = routing.route_isp_addresses(enriched.repartition(7, "source_key"))
    a = Counter(tuple(r) for r in isp.collect())
    assert a == Counter(tuple(r) for r in again.collect())
    assert a == Counter(tuple(r) for r in shuffled.collect())


def test_keep_smallest_breaks_ties_on_every_column(spark):
    # Two rows tie on the order column; the rest decides, NULLs last.
    df = spark.createDataFrame(
        [("k", "1", "b"), ("k", "1", "a"), ("k", None, "0"), ("j", None, None), ("j", None, "z")],
        "key string, o string, rest string",
    )
    got = {r["key"]: (r["o"], r["rest"]) for r in keep_smallest(df, ["key"], ["o"]).collect()}
    assert got == {"k": ("1", "a"), "j": (None, "z")}


def test_timestamps_render_as_text(enriched):
    row = enriched.where(F.col("timestamp_pkt").isNotNull()).select("timestamp_pkt").first()
    assert dt.datetime.strptime(row[0], "%Y-%m-%d %H:%M:%S")
