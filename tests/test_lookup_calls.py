"""Every address is asked once, and answers carry the time at which they came."""

from __future__ import annotations

import datetime as dt
import http.client
import os

from pyspark.sql import functions as F

from tipwright.operators.lookups import resolve
from tipwright.sources.lookup_service import http_resolver


def test_one_call_per_address(spark, scratch_dir):
    log = os.path.join(scratch_dir, "calls")

    def resolver(addresses):
        import pandas as pd

        with open(log, "a") as f:
            f.write("".join(a + "\n" for a in addresses))
        if "192.0.2.3" in set(addresses):
            raise RuntimeError("no answer")
        return pd.DataFrame({"status": [200] * len(addresses), "org": ["o"] * len(addresses)})

    rows = spark.createDataFrame([(f"192.0.2.{i}",) for i in range(6)], "ip_address string")
    got = {r.ip_address: r.status for r in resolve(rows, resolver, 2).collect()}
    assert got == {f"192.0.2.{i}": None if i == 3 else 200 for i in range(6)}
    assert sorted(open(log).read().split()) == sorted(got)


def test_time_does_not_depend_on_the_session_zone(spark):
    def resolver(addresses):
        import pandas as pd

        return pd.DataFrame({"status": [200] * len(addresses)})

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("192.0.2.1",)], "ip_address string")
        seconds = resolve(rows, resolver, 1).select(F.unix_seconds("fetched_at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(seconds - dt.datetime.now(dt.timezone.utc).timestamp()) < 300


def test_broken_answers_have_no_status():
    def open_url(request, timeout):
        raise http.client.IncompleteRead(b"")

    answer = http_resolver("http://lookup.example/{ip}", open_url=open_url)(["192.0.2.1"])
    assert answer["status"].isna().all()
