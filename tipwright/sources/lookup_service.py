"""Client for an address lookup web service answering JSON per address.

`http_resolver` builds a resolver for `operators.lookups.resolve`: one GET per
address with a timeout and no retry.  The status is the HTTP status, or NULL
when no response came; only a 200 answer carries attributes.  Addresses are
never logged.
"""

from __future__ import annotations

import http.client
import json
import urllib.error
import urllib.parse
import urllib.request

FIELDS = ("org", "hostname", "country", "region", "city")


def http_resolver(
    url_template: str,
    timeout: float = 10.0,
    headers: dict[str, str] | None = None,
    open_url=urllib.request.urlopen,
):
    """Resolver calling `url_template.format(ip=<address>)` for every address.
    `open_url` opens a request (by default `urllib.request.urlopen`)."""

    def ask(address: str) -> dict:
        url = url_template.format(ip=urllib.parse.quote(address, safe=""))
        req = urllib.request.Request(url, headers=headers or {})
        try:
            with open_url(req, timeout=timeout) as resp:
                status = resp.status
                body = json.loads(resp.read().decode("utf-8")) if status == 200 else {}
        except urllib.error.HTTPError as e:
            return {"status": e.code}
        except (OSError, ValueError, http.client.HTTPException):
            return {"status": None}
        if status != 200 or not isinstance(body, dict):
            return {"status": status}
        return {"status": status, **{f: _text(body.get(f)) for f in FIELDS}}

    def resolver(addresses):
        import pandas as pd

        return pd.DataFrame([ask(a) for a in addresses], columns=["status", *FIELDS])

    return resolver


def _text(v) -> str | None:
    return None if v in (None, "") else str(v)
