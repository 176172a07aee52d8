"""Only text that is one complete JSON object counts.  All documents and
notifications here are made up for the test, most of them broken on purpose."""

from __future__ import annotations

import datetime as dt

import pytest

from tipwright import schemas
from tipwright.sources import results

GOOD = '{"inference_result": {"IMEI of the Mobile of Suspect": "1"}}'
KEY = "extracted/1.pdf.json/j/custom_output/0/result.json"


@pytest.mark.parametrize("body, valid", [
    (GOOD, True), (f"  {GOOD}\n", True), ("{}", True), ('{"inference_result": null}', True),
    (GOOD + " xyz", False), (GOOD + GOOD, False), (GOOD + "}", False), (f"{GOOD},{GOOD}", False),
    ("{'inference_result': {}}", False), ('{"inference_result": NaN}', False), (GOOD[:-1], False),
    (GOOD + "]}", False), (GOOD + "]} junk", False), (GOOD + '],"items":[' + GOOD, False),
    (GOOD + ',5],"items":[' + GOOD, False), (GOOD + "],[" + GOOD, False),
    ("", False), ("null", False), ("5", False), ('"text"', False), (f"[{GOOD}]", False),
])
def test_results(spark, body, valid):
    docs = spark.createDataFrame(
        [(1, "b", KEY, dt.datetime(2024, 1, 1), body)], schemas.RESULT_DOCS
    )
    row = results.parse_results(docs).first()
    assert row.is_object is valid
    assert row.imei == ("1" if valid and body.strip() == GOOD else None)


RECORD = '{"s3": {"bucket": {"name": "b"}, "object": {"key": "k"}}}'
