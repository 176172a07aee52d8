"""Defaults for the tip-report pipeline.

Every value here is a parameter of the jobs that use it; callers can pass
their own.  The defaults describe the extraction blueprint, the carrier
numbering plan and the target internet provider the pipeline is built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Keys of the extraction blueprint's `inference_result` object, mapped to the
# column each becomes.  The ESP key really is spelled "Cybertipline".
REPORT_FIELDS: dict[str, str] = {
    "priority_level": "Priority Level of the CyberTipline Report",
    "mobile_phone": "Mobile Phone Number of the Suspect in CyberTipline Report",
    "report_number": "CyberTipline Report Number",
    "esp": "Electronic Service Provider (ESP) of Cybertipline Report",
    "imei": "IMEI of the Mobile of Suspect",
    "email": "Email Address of the Suspect in CyberTipline Report",
}

# Key of the list of free-text IP entries inside `inference_result`.
IP_LIST_FIELD = "IP Addresses of the Suspect in CyberTipline Report"

# Mobile numbering plan: carrier name and the inclusive ranges of the three
# digits that follow the country code.
CARRIER_PREFIX_RANGES: tuple[tuple[str, tuple[tuple[int, int], ...]], ...] = (
    ("Mobilink", ((300, 309), (320, 329))),
    ("Zong", ((310, 319),)),
    ("Ufone", ((330, 337),)),
    ("Telenor", ((340, 349),)),
)

# Case-sensitive substrings of the network owner that mark the target ISP.
ISP_NEEDLES: tuple[str, ...] = ("PTCL", "Pakistan Telecommunication")

# Route folder names: one per carrier (lower-cased name) and one for the ISP.
ISP_ROUTE = "ptcl"

COUNTRY_CODE = "92"
LOCAL_OFFSET_HOURS = 5

# Object-key rule of the notification filter: any text, then
# `/custom_output/`, any text, then `/result.json`.  `_` is literal.
RESULT_KEY_LIKE = r"%/custom\_output/%/result.json"

# Suffix of enriched CSV objects that start the routing stage.
ENRICHED_SUFFIX = "_enriched.csv"

OUTPUT_BUCKET = "tip-extraction-output"
EXTRACTED_PREFIX = "extracted"
ENRICHED_PREFIX = "enriched"
URI_SCHEME = "s3://"

# Notification rule: accepted source, event type and bucket.
RULE_SOURCES: tuple[str, ...] = ("store",)
RULE_DETAIL_TYPES: tuple[str, ...] = ("Object Created",)
RULE_BUCKETS: tuple[str, ...] = (OUTPUT_BUCKET,)


# Folder name of each carrier route, in output order.
CARRIER_ROUTES: tuple[str, ...] = ("mobilink", "ufone", "telenor", "zong")
ALL_ROUTES: tuple[str, ...] = CARRIER_ROUTES + (ISP_ROUTE,)


@dataclass(frozen=True)
class PipelineConfig:
    """Bundle of the parameters above, so a job can be re-aimed in one place."""

    report_fields: dict[str, str] = field(default_factory=lambda: dict(REPORT_FIELDS))
    ip_list_field: str = IP_LIST_FIELD
    carrier_prefix_ranges: tuple = CARRIER_PREFIX_RANGES
    isp_needles: tuple[str, ...] = ISP_NEEDLES
    country_code: str = COUNTRY_CODE
    local_offset_hours: int = LOCAL_OFFSET_HOURS
    result_key_like: str = RESULT_KEY_LIKE
    output_bucket: str = OUTPUT_BUCKET
    enriched_prefix: str = ENRICHED_PREFIX
    extracted_prefix: str = EXTRACTED_PREFIX


DEFAULT = PipelineConfig()
