"""Jobs over the address dimension: current answers, offline range lookups,
and which addresses still need a lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwright import schemas
from tipwright.functions.keys import report_id_from_key
from tipwright.operators import entries as entry_ops
from tipwright.operators import lookups as ops
from tipwright.plans import results
from tipwright.sources.tables import is_missing_path, read_table


def _lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_lookups")


def distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed addresses with their entry and report counts."""
    rows = results.parse_ip_entries(spark, root).where(F.col("ip_address").isNotNull())
    return rows.groupBy("ip_address").agg(
        F.count("*").alias("entries"),
        F.count_distinct(report_id_from_key("source_key")).alias("reports"),
    )


def latest_ip_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One current successful answer per address."""
    return ops.latest_lookups(_lookups(spark, root))


def enrich_by_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest owned block of every distinct valid parsed address."""
    addrs = results.parse_ip_entries(spark, root).select("ip_address")
    addrs = ops.distinct_addresses(addrs)
    return ops.lookup_ranges(addrs, read_table(spark, root, "ip_blocks")).where(
        F.col("ip_number").isNotNull()
    )


def range_lookup_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose stored owner differs from the owner of their block."""
    lk = latest_ip_lookup(spark, root).select("ip_address", F.col("org").alias("lookup_org"))
    rg = enrich_by_ranges(spark, root).where(F.col("block_id").isNotNull())
    both = lk.join(rg, "ip_address")
    return both.where(~F.col("lookup_org").eqNullSafe(F.col("hosting_company"))).select(
        "ip_address", "lookup_org", F.col("hosting_company").alias("block_org"), "block_id"
    )


def lookup_drift(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose successful lookups gave different owners over time."""
    ok = _lookups(spark, root).where(F.col("status") == ops.OK_STATUS)
    order = F.struct("fetched_at", "lookup_id", "org")
    per = ok.groupBy("ip_address").agg(
        (F.count_distinct("org") + F.max(F.col("org").isNull().cast("int"))).alias("org_count"),
        F.min(order)["org"].alias("first_org"),
        F.max(order)["org"].alias("last_org"),
    )
    return per.where(F.col("org_count") > 1)


def stale_lookups(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
    max_age_days: int = 365,
) -> DataFrame:
    """Addresses seen in results whose newest successful answer is older than
    `max_age_days` before `as_of`."""
    seen = ops.distinct_addresses(results.enrich_results(spark, root))
    last = (
        _lookups(spark, root)
        .where(F.col("status") == ops.OK_STATUS)
        .groupBy("ip_address")
        .agg(F.max("fetched_at").alias("last_success"))
    )
    cutoff = F.lit(as_of - dt.timedelta(days=max_age_days)).cast("timestamp")
    return seen.join(last, "ip_address").where(F.col("last_success") < cutoff)


def failed_lookups_to_retry(spark: SparkSession, root: str) -> DataFrame:
    """Addresses looked up but never answered, with their attempt history."""
    lk = _lookups(spark, root)
    per = lk.groupBy("ip_address").agg(
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        F.max(F.struct("fetched_at", "lookup_id", "status"))["status"].alias("last_status"),
        F.max((F.col("status") == ops.OK_STATUS).cast("int")).alias("_ok"),
    )
    return per.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).drop("_ok")


def _lookup_state(lk: DataFrame) -> DataFrame:
    return lk.groupBy("ip_address").agg(
        F.max(F.coalesce((F.col("status") == ops.OK_STATUS).cast("int"), F.lit(0))).alias("ok")
    )


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct addresses in results are resolved, failed only, or never tried."""
    seen = ops.distinct_addresses(results.enrich_results(spark, root))
    state = seen.join(_lookup_state(_lookups(spark, root)), "ip_address", "left")
    return state.agg(
        F.count("*").alias("addresses"),
        F.count(F.when(F.col("ok") == 1, 1)).alias("resolved"),
        F.count(F.when(F.col("ok") == 0, 1)).alias("failed_only"),
        F.count(F.when(F.col("ok").isNull(), 1)).alias("never"),
    )


def uncached_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses in results with no stored successful answer."""
    seen = ops.distinct_addresses(results.enrich_results(spark, root))
    return ops.uncached(seen, _lookups(spark, root))


def _answers(spark: SparkSession, answers_table: str) -> DataFrame:
    try:
        return spark.read.schema(schemas.IP_LOOKUPS).parquet(answers_table)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schemas.IP_LOOKUPS)


def resolve_addresses(
    spark: SparkSession, root: str, answers_table: str, resolver, partitions: int = 64
) -> DataFrame:
    """Look up every address in results that has no successful answer yet,
    once each, append the answers with their status to `answers_table`, and
    return the whole lookup table (stored lookups plus every appended answer).

    An address counts as answered only by a status-200 row, so failed or
    timed-out lookups are stored but asked again on the next run.  Answers
    are written to storage before anything reads them, so no later step
    calls the service again.  A task that Spark retries asks its addresses
    again, and only one attempt's answers are kept.  New `lookup_id`s follow
    the largest one in use.
    """
    known = _lookups(spark, root).unionByName(_answers(spark, answers_table))
    seen = ops.distinct_addresses(results.parse_ip_entries(spark, root))
    todo = ops.uncached(seen, known)
    base = known.agg(F.coalesce(F.max("lookup_id"), F.lit(0))).first()[0]
    answers = ops.resolve(todo, resolver, partitions).select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("lookup_id"),
        *[c for c in schemas.IP_LOOKUPS.fieldNames() if c != "lookup_id"],
    )
    answers.write.mode("append").parquet(answers_table)
    return _lookups(spark, root).unionByName(_answers(spark, answers_table))


def enrich_with_range_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows whose attributes come from the address's latest
    successful lookup or, when it has none, from the narrowest owned block
    containing it, so entries never looked up still reach the ISP route when
    their range is known.  `attribute_source` is `lookup`, `range` or NULL.

    The range lookup runs only on distinct addresses without an answer, and
    both answer sets are unique per address, so the final join keeps one
    row per entry.
    """
    current = results.current(spark, root)
    rows = entry_ops.parse_ip_entries(entry_ops.explode_ip_entries(current))
    answered = ops.address_attributes(ops.latest_lookups(_lookups(spark, root))).withColumn(
        "attribute_source", F.lit("lookup")
    )
    unanswered = ops.distinct_addresses(rows).join(answered.select("ip_address"), "ip_address", "left_anti")
    ranged = (
        ops.lookup_ranges(unanswered, read_table(spark, root, "ip_blocks"))
        .where(F.col("block_id").isNotNull())
        .select(
            "ip_address", "hosting_company", F.col("hosting_company").alias("asn_org"),
            F.lit(None).cast("string").alias("hostname"), "country", "region", "city",
            F.lit("range").alias("attribute_source"),
        )
    )
    attrs = answered.unionByName(ranged)
    return ops.enrich_with(rows, attrs).select(*schemas.ENRICHED_COLUMNS, "attribute_source")
