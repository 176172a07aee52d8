"""Estimated counts stay within 5% of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tipwright.plans import analytics, results


def within(estimates, exact):
    assert set(estimates) == set(exact)
    assert all(abs(estimates[k] - n) <= 0.05 * n for k, n in exact.items())


def test_addresses_per_org(spark, medium):
    rows = results.enrich_results(spark, medium).where(
        "ip_address IS NOT NULL AND hosting_company IS NOT NULL"
    )
    exact = rows.groupBy("hosting_company").agg(F.count_distinct("ip_address")).collect()
    within(
        dict(map(tuple, analytics.approx_distinct_addresses_per_org(spark, medium).collect())),
        dict(map(tuple, exact)),
    )


def test_reports_per_day(spark, medium):
    exact = {r.local_date: r.reports for r in analytics.daily_entry_counts(spark, medium).collect()}
    within(dict(map(tuple, analytics.approx_reports_per_day(spark, medium).collect())), exact)
