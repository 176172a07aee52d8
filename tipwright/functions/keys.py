"""Object keys, report identities and storage locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipwright import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_segment(key: Column | str, index: int) -> Column:
    """The `index`-th (0-based) `/`-separated segment of a key, NULL if absent."""
    return F.get(F.split(_col(key), "/"), index)


def report_id_from_key(key: Column | str) -> Column:
    """Report id: the key's second `/`-segment up to its first `.`.

    `extracted/007.pdf.json/...` gives `007`; a key without `/` gives NULL.
    PDFs uploaded into one folder all share that folder's name.
    """
    return F.substring_index(key_segment(key, 1), ".", 1)


def report_folder_from_key(key: Column | str) -> Column:
    """Second `/`-segment of an enriched key (`enriched/<id>/<id>_enriched.csv`)."""
    return key_segment(key, 1)


def is_result_key(key: Column | str, like: str = config.RESULT_KEY_LIKE) -> Column:
    """True when the key names an extraction result: `*/custom_output/*/result.json`."""
    return _col(key).like(like)


def decode_object_key(key: Column | str) -> Column:
    """Form-decode a notification key.

    `+` becomes a space and valid `%XX` escapes become UTF-8 bytes; a `%` that
    is not followed by two hex digits stays as it is.
    """
    protected = F.regexp_replace(_col(key), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(protected)


def object_uri(bucket: Column | str, key: Column | str) -> Column:
    """`s3://<bucket>/<key>`."""
    return F.concat(F.lit(config.URI_SCHEME), _col(bucket), F.lit("/"), _col(key))


def enriched_key(report_id: Column | str, prefix: str = config.ENRICHED_PREFIX) -> Column:
    """`<prefix>/<id>/<id>_enriched.csv`, the enriched file of one report."""
    rid = _col(report_id)
    return F.concat(F.lit(prefix + "/"), rid, F.lit("/"), rid, F.lit(config.ENRICHED_SUFFIX))


def extraction_target(
    object_key: Column | str,
    bucket: str = config.OUTPUT_BUCKET,
    prefix: str = config.EXTRACTED_PREFIX,
) -> Column:
    """Where the extraction service writes a document's result: the key is
    kept whole (`.pdf` included) and `.json` is appended."""
    return F.concat(
        F.lit(f"{config.URI_SCHEME}{bucket}/{prefix}/"), _col(object_key), F.lit(".json")
    )


def pdf_key_from_result_key(key: Column | str, prefix: str = config.EXTRACTED_PREFIX) -> Column:
    """Uploaded-document key a result was made from: the text between a
    leading `extracted/` and the first `.json/` after it, else NULL."""
    k = _col(key)
    rest = F.substring(k, len(prefix) + 2, 1 << 30)
    pos = F.instr(rest, ".json/")
    return F.when(k.startswith(prefix + "/") & (pos > 0), F.substring(rest, 1, pos - 1))


def decode_file_path(path: Column | str) -> Column:
    """Decode the URI in Spark's `_metadata.file_path`.

    Spaces and `%` arrive escaped while `+` does not, so `+` is protected
    before decoding and names come back exactly as stored.
    """
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))
