"""Parsing of free-text IP entries such as
`100.64.1.2 (Login) Port: 443 03-15-2024 21:30:05 UTC`.

Each field takes its own first match and is NULL when there is none.  White
space means any Unicode space (`\\s`, the `Z` categories and the separators
U+001C-U+001F and U+0085), so no-break spaces between the parts are accepted.
Digits are ASCII only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipwright import config

WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# Patterns of the four fields; group 1 is the value.
IPV4_PATTERN = r"(\d{1,3}(?:\.\d{1,3}){3})"
IP_TYPE_PATTERN = r"\(([^)\n]*)\)"
PORT_PATTERN = r"Port:" + WS + r"*(\d+)"
TIMESTAMP_PATTERN = r"(\d\d)-(\d\d)-(\d{4})" + WS + r"+(\d\d:\d\d:\d\d)" + WS + r"*UTC"

# A maximal run of hex digits and colons; it looks like IPv6 when it holds
# `::` or at least seven colons.
HEX_COLON_RUN_PATTERN = r"([0-9A-Fa-f:]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of `pattern`'s group, NULL when absent or empty."""
    return F.nullif(F.regexp_extract(_col(text), pattern, group), F.lit(""))


def extract_ipv4(entry: Column | str) -> Column:
    """Leftmost dotted quad, no range check: `1999.999.0.12345` gives `999.999.0.123`."""
    return first_match(entry, IPV4_PATTERN)


def extract_ip_type(entry: Column | str) -> Column:
    """Text between the first `(` and the next `)` on the same line."""
    return first_match(entry, IP_TYPE_PATTERN)


def extract_port(entry: Column | str) -> Column:
    """Digits after a case-sensitive `Port:`, kept as text (`080` stays)."""
    return first_match(entry, PORT_PATTERN)


def parse_utc_timestamp(entry: Column | str) -> Column:
    """`MM-DD-YYYY HH:MM:SS UTC` as a zone-less timestamp; impossible dates give NULL."""
    e = _col(entry)
    month = F.regexp_extract(e, TIMESTAMP_PATTERN, 1)
    day = F.regexp_extract(e, TIMESTAMP_PATTERN, 2)
    year = F.regexp_extract(e, TIMESTAMP_PATTERN, 3)
    clock = F.regexp_extract(e, TIMESTAMP_PATTERN, 4)
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), clock)
    return F.when(year != "", iso.try_cast("timestamp_ntz"))


def shift_hours(ts: Column, hours: int = config.LOCAL_OFFSET_HOURS) -> Column:
    """A fixed offset, independent of the session time zone and its DST rules."""
    return ts + F.expr(f"INTERVAL {int(hours)} HOURS")


def render_timestamp(ts: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text of a zone-less timestamp."""
    return ts.cast("string")


def entry_columns(
    entry: Column | str, offset_hours: int = config.LOCAL_OFFSET_HOURS
) -> dict[str, Column]:
    """The five parsed columns of an entry, in output order."""
    utc = parse_utc_timestamp(entry)
    return {
        "ip_address": extract_ipv4(entry),
        "ip_type": extract_ip_type(entry),
        "port": extract_port(entry),
        "timestamp_utc": render_timestamp(utc),
        "timestamp_pkt": render_timestamp(shift_hours(utc, offset_hours)),
    }


def ipv6_text(entry: Column | str) -> Column:
    """First maximal run of hex digits and colons that looks like IPv6."""
    runs = F.regexp_extract_all(_col(entry), F.lit(HEX_COLON_RUN_PATTERN), 1)
    looks_v6 = F.filter(runs, lambda r: r.contains("::") | (F.size(F.split(r, ":")) >= 8))
    return F.get(looks_v6, 0)
