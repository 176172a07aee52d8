"""IPv4 address arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def octets(ip: Column | str) -> Column:
    """The dot-separated groups of an address as an array of strings."""
    return F.split(_col(ip), r"\.")


def has_invalid_octet(ip: Column | str) -> Column:
    """True when any group of the address is a number above 255."""
    return F.exists(octets(ip), lambda o: o.cast("int") > 255)


def ipv4_number(ip: Column | str) -> Column:
    """`a*2^24 + b*2^16 + c*2^8 + d` for a dotted quad whose octets are 0-255
    (leading zeros allowed), else NULL."""
    parts = octets(ip)
    valid = (F.size(parts) == 4) & F.forall(
        parts, lambda o: o.rlike(r"^\d{1,3}$") & (o.cast("int") <= 255)
    )
    number = F.aggregate(
        parts, F.lit(0).cast("bigint"), lambda acc, o: acc * 256 + o.cast("bigint")
    )
    return F.when(valid, number)
