"""The narrowest address range that holds an address, against a plain search."""

from __future__ import annotations

import random

from tipwright.operators.lookups import lookup_ranges, range_prefixes

SCHEMA = "block_id long, ip_start long, ip_end long, org string, country string, region string, city string"


def address(n: int) -> str:
    return ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))


def test_ranges_of_any_size(spark):
    rng = random.Random(5)
    ranges = [(0, 2**32 - 1), (7, 7), (9, 8), (None, 5), (2**31, 2**32 - 1)]
    for _ in range(150):
        start = rng.randrange(4000)
        ranges.append((start, start + rng.randrange(1, 600)))
    blocks = [(i, a, b, f"o{i}", None, None, None) for i, (a, b) in enumerate(ranges)]
    blocks.append((900, 7, 7, "later", None, None, None))
    numbers = [0, 2**32 - 1, 2**31 - 1, *rng.sample(range(5000), 400), 7]
    ips = [(address(n),) for n in dict.fromkeys(numbers)]
    got = lookup_ranges(
        spark.createDataFrame([*ips, ("1.2.3.256",)], "ip_address string"),
        spark.createDataFrame(blocks, SCHEMA),
    ).collect()
    want = {address(n): min((b - a, i) for i, a, b, *_ in blocks if a is not None and a <= n <= b)[1]
            for n in numbers}
    assert {r.ip_address: r.block_id for r in got} == {**want, "1.2.3.256": None}
    assert len(got) == len(ips) + 1


def test_a_network_is_one_row(spark):
    networks = [(i, 10 << 24, (10 << 24) + 2**i - 1, None, None, None, None) for i in range(25)]
    rows = range_prefixes(spark.createDataFrame(networks, SCHEMA)).collect()
    assert [r.free_bits for r in sorted(rows)] == list(range(25))


def test_without_ranges(spark):
    ips = spark.createDataFrame([("10.0.0.1",)], "ip_address string")
    assert lookup_ranges(ips, spark.createDataFrame([], SCHEMA)).first().block_id is None
