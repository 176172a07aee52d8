"""Mobile-number normalisation and carrier classification by prefix."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipwright import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_mobile(phone: Column | str, country_code: str = config.COUNTRY_CODE) -> Column:
    """Remove every `+`, then one leading `00`, then turn one leading `0`
    into the country code.  Spaces and dashes stay."""
    c = F.translate(_col(phone), "+", "")
    c = F.regexp_replace(c, r"^00", "")
    return F.regexp_replace(c, r"^0", country_code)


def mobile_prefix(clean: Column | str) -> Column:
    """Characters 3 to 5 of the cleaned number (fewer when it is short)."""
    return F.substring(_col(clean), 3, 3)


def prefix_plan(ranges=config.CARRIER_PREFIX_RANGES) -> dict[str, str]:
    """Three-digit prefix to carrier, expanded from the numbering plan."""
    plan: dict[str, str] = {}
    for carrier, spans in ranges:
        for lo, hi in spans:
            for n in range(lo, hi + 1):
                plan[f"{n:03d}"] = carrier
    return plan


def classify_carrier(prefix: Column | str, ranges=config.CARRIER_PREFIX_RANGES) -> Column:
    """Carrier of a prefix, NULL when the plan has none.  Position only:
    `+443001234567` gives prefix `300` and so Mobilink."""
    plan = prefix_plan(ranges)
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in plan.items()))
    return F.try_element_at(lookup, _col(prefix))


def mobile_columns(phone: Column | str, cfg: config.PipelineConfig = config.DEFAULT) -> dict[str, Column]:
    """`mobile_clean`, `prefix` and `operator` of a reported number."""
    clean = clean_mobile(phone, cfg.country_code)
    prefix = mobile_prefix(clean)
    return {
        "mobile_clean": clean,
        "prefix": prefix,
        "operator": classify_carrier(prefix, cfg.carrier_prefix_ranges),
    }


def is_target_isp(owner: Column | str, needles=config.ISP_NEEDLES) -> Column:
    """Case-sensitive substring test on the network owner; NULL is false."""
    o = _col(owner)
    test = None
    for n in needles:
        t = o.contains(n)
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))
