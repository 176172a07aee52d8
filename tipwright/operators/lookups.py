"""The address dimension and its use: exact lookups, offline range lookups,
and the bookkeeping of which addresses still need an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.functions.addresses import ipv4_number
from tipwright.operators.dedupe import keep_latest

OK_STATUS = 200


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """One current successful answer per address: of the status-200 rows, the
    latest `fetched_at`, ties to the higher `lookup_id`.  Failures are ignored."""
    ok = lookups.where(F.col("status") == OK_STATUS).select(
        "ip_address", "lookup_id", "fetched_at", "org", "hostname", "country", "region", "city"
    )
    return keep_latest(ok, ["ip_address"], ["fetched_at", "lookup_id"])


def address_attributes(dimension: DataFrame) -> DataFrame:
    """The six enrichment columns keyed by address, NULL where empty; the owner fills
    both `hosting_company` and `asn_org`."""
    filled = {c: F.nullif(F.col(c), F.lit("")) for c in ("org", "hostname", "country", "region", "city")}
    return dimension.withColumns(filled).select(
        "ip_address",
        F.col("org").alias("hosting_company"),
        F.col("org").alias("asn_org"),
        "hostname", "country", "region", "city",
    )


def enrich_with(entries: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join of entries to a dimension unique on `ip_address`.

    Entries without an address or a match keep their row with NULL
    attributes.  The join strategy is left to the planner: adaptive execution
    broadcasts the dimension only when its measured size is under the
    broadcast threshold and splits partitions of hot addresses otherwise.
    """
    return entries.join(attributes, "ip_address", "left")


def range_prefixes(blocks: DataFrame) -> DataFrame:
    """Adds `free_bits, prefix` to each block: the addresses whose number without its last
    `free_bits` bits is `prefix` are in the block.

    A network in CIDR form is one such prefix and so one row, whatever its size.  Any
    other range from `ip_start` to `ip_end` is the sum of at most 62.
    """
    def ends(bits):
        # The first whole prefix in the range and the first one after it.
        size = F.pow(F.lit(2), bits).cast("bigint")
        first = F.floor((F.col("ip_start") + size - 1) / size).cast("bigint")
        after = F.floor((F.col("ip_end") + 1) / size).cast("bigint")
        # One that starts or ends a pair belongs to no wider prefix in the range.
        part = lambda prefix: F.struct(bits.alias("free_bits"), prefix.alias("prefix"))
        return F.array(
            F.when((first < after) & (first % 2 == 1), part(first)),
            F.when((first < after) & (after % 2 == 1), part(after - 1)),
        )

    parts = F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(32)), ends)))
    return blocks.select("*", F.inline(parts))


def lookup_ranges(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Narrowest containing block of every distinct address.

    `addresses` holds an `ip_address` column.  Addresses with an octet above
    255 get no number and no block.  Among containing blocks the smallest
    `ip_end - ip_start` wins, ties to the lower `block_id`.

    Each address is looked up once per prefix length that the blocks have, at most 33,
    so it meets only blocks that contain it.
    """
    nums = addresses.select("ip_address", ipv4_number("ip_address").alias("ip_number"))
    prefixes = range_prefixes(
        blocks.select("block_id", "ip_start", "ip_end", "org", "country", "region", "city")
    )
    lengths = prefixes.agg(F.collect_set("free_bits")).scalar()
    asked = nums.where("ip_number IS NOT NULL").select(
        "ip_address", "ip_number", F.explode(lengths).alias("free_bits")
    ).withColumn("prefix", F.expr("shiftright(ip_number, free_bits)"))
    best = asked.join(prefixes, ["free_bits", "prefix"]).groupBy("ip_address").agg(
        F.min(
            F.struct(
                (F.col("ip_end") - F.col("ip_start")).alias("width"),
                "block_id", "org", "country", "region", "city",
            )
        ).alias("b")
    )
    return nums.join(best, "ip_address", "left").select(
        "ip_address", "ip_number",
        F.col("b.block_id").alias("block_id"),
        F.col("b.org").alias("hosting_company"),
        F.col("b.country").alias("country"),
        F.col("b.region").alias("region"),
        F.col("b.city").alias("city"),
    )


def distinct_addresses(entries: DataFrame) -> DataFrame:
    """Distinct non-NULL `ip_address` values of entries."""
    return entries.select("ip_address").where(F.col("ip_address").isNotNull()).distinct()


def uncached(addresses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Addresses with no stored successful answer."""
    answered = lookups.where(F.col("status") == OK_STATUS).select("ip_address")
    return addresses.join(answered, "ip_address", "left_anti")


ANSWER_COLUMNS = ["status", "org", "hostname", "country", "region", "city"]
ANSWER_SCHEMA = (
    "ip_address string, status int, org string, hostname string, country string, "
    "region string, city string"
)


def _answers(resolver, addresses):
    """The resolver's answer for each address, asked once and alone; one that
    raises gets a row with NULL status."""
    import pandas as pd

    rows = []
    for a in addresses:
        try:
            rows.append(resolver(pd.Series([a])).iloc[0].to_dict())
        except Exception:
            rows.append({"status": None})
    return pd.DataFrame(rows)


def resolve(addresses: DataFrame, resolver, partitions: int) -> DataFrame:
    """Ask `resolver` about every row of `addresses` (one `ip_address` each).

    `resolver` takes a pandas Series of addresses and returns a pandas
    DataFrame, row for row, with any of `ANSWER_COLUMNS`; `status` is the
    service's status or NULL when it gave none.  It is called once per address,
    so a failure never asks another address again.  An address the resolver
    fails on is stored with a NULL status, never dropped.  Addresses are
    spread over `partitions` tasks by hash, which bounds how many callers
    run at once; each task calls the service from its own Arrow batches.
    """
    import pandas as pd

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            out = _answers(resolver, pdf["ip_address"]).reindex(columns=ANSWER_COLUMNS)
            out.insert(0, "ip_address", pdf["ip_address"].to_numpy())
            for c in ANSWER_COLUMNS:
                out[c] = [None if pd.isna(v) else (int(v) if c == "status" else str(v)) for v in out[c]]
            yield out

    answers = addresses.select("ip_address").repartition(partitions, "ip_address").mapInPandas(
        run, ANSWER_SCHEMA
    )
    return answers.select("ip_address", F.current_timestamp().alias("fetched_at"), *ANSWER_COLUMNS)
