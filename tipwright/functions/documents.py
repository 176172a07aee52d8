"""Reading JSON text that must be one complete object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipwright import schemas

STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def one_json_object(text: str, schema: T.StructType) -> Column:
    """The column `text` parsed as the only element of `items`.

    The text stands inside an array, so further text after the object breaks the
    syntax or adds an element.  `items` has other than one non-NULL element unless
    the text is one JSON object.  NULL if the text closes that array itself.
    """
    inner = T.StructType([f for f in schema.fields if f.name != schemas.CORRUPT_FIELD])
    around = T.StructType([
        T.StructField("items", T.ArrayType(inner)), T.StructField(schemas.CORRUPT_FIELD, T.StringType()),
    ])
    parsed = F.from_json(F.concat(F.lit('{"items":['), F.col(text), F.lit("]}")), around, STRICT)
    # No text holds its own digest.  So the digest comes second only if the text did
    # not end its array and begin something else.
    digest = F.md5(F.col(text).cast("binary"))
    closed = F.concat(F.lit("[["), F.col(text), F.lit('],"'), digest, F.lit('"]'))
    return F.when(F.get_json_object(closed, "$[1]") == digest, parsed)


def is_one_object(parsed: Column) -> Column:
    """Whether what `one_json_object` read was one JSON object."""
    items = parsed["items"]
    return F.coalesce((F.size(items) == 1) & F.get(items, 0).isNotNull(), F.lit(False))
